-- uses: area_cells, states_daily_tests
WITH cases AS (
    SELECT final_state, date, sum(var)::BIGINT AS confirmed
    FROM area_cells
    WHERE country = 'US' AND var_name = 'conf' AND final_state IS NOT NULL
    GROUP BY ALL
), tests AS (
    SELECT full_state AS final_state, date,
           sum(positive)::BIGINT AS positive, sum(total)::BIGINT AS total
    FROM states_daily_tests
    WHERE full_state IS NOT NULL
    GROUP BY ALL
)
SELECT final_state, date, confirmed, positive, total, confirmed - positive AS difference,
       CASE WHEN tests.date IS NULL THEN 'cases'
            WHEN cases.date IS NULL THEN 'tests'
            ELSE 'both' END AS found_in
FROM cases FULL JOIN tests USING (final_state, date)
