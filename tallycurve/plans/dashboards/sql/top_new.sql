-- uses: latest_cells
WITH areas AS (
    SELECT final_state, sum(new_cases_t0)::BIGINT AS new_cases_t0
    FROM latest_cells
    WHERE country = 'US' AND var_name = 'conf'
    GROUP BY final_state
)
SELECT (row_number() OVER (ORDER BY new_cases_t0 DESC, final_state NULLS LAST))::INT AS position, *
FROM areas
QUALIFY position <= 19
