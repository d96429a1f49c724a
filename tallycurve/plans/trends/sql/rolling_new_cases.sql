-- uses: feed_cells
SELECT region, country, date,
       sum(new_cases_t0) OVER this_week / 7 AS mean_7,
       sum(new_cases_t0) OVER this_week / nullif(sum(new_cases_t0) OVER last_week, 0) AS week_growth
FROM feed_cells
WHERE var_name = 'conf'
WINDOW place AS (PARTITION BY region, country ORDER BY date),
       this_week AS (place RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW),
       last_week AS (place RANGE BETWEEN INTERVAL 13 DAYS PRECEDING AND INTERVAL 7 DAYS PRECEDING)
