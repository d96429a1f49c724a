-- uses: area_cells
WITH sums AS (
    SELECT country, final_state, date,
           sum(new_cases_t0)::BIGINT AS new_cases_t0, sum(new_cases_t1)::BIGINT AS new_cases_t1
    FROM area_cells
    WHERE var_name = 'conf' AND date >= DATE '2020-02-19'
    GROUP BY ALL
)
SELECT *, new_cases_t0 / nullif(new_cases_t1, 0) AS growth_rate, growth_rate > 1 AS above_one
FROM sums
