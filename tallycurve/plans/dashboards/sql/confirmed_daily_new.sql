-- uses: feed_cells
SELECT date, sum(new_cases_t0)::BIGINT AS new_cases_t0
FROM feed_cells
WHERE country = 'US' AND var_name = 'conf'
GROUP BY date
