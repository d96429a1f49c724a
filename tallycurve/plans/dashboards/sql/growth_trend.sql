-- uses: feed_cells
SELECT date, sum(new_cases_t0) / nullif(sum(new_cases_t1), 0) AS growth_rate,
       growth_rate > 1 AS above_one
FROM feed_cells
WHERE country = 'US' AND var_name = 'conf' AND date >= DATE '2020-02-19'
GROUP BY date
