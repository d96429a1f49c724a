-- uses: latest_cells
WITH areas AS (
    SELECT final_state, sum(var)::BIGINT AS var
    FROM latest_cells
    WHERE country = 'US' AND var_name = 'conf'
    GROUP BY final_state
)
SELECT (row_number() OVER (ORDER BY var DESC NULLS LAST, final_state NULLS LAST))::INT AS position,
       *
FROM areas
QUALIFY position <= 19
