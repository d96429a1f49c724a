-- uses: latest_cells, days_since
WITH cards AS (
    SELECT country, date,
           (sum(var) FILTER (var_name = 'conf'))::BIGINT AS confirmed,
           (sum(var) FILTER (var_name = 'death'))::BIGINT AS deaths,
           (sum(var) FILTER (var_name = 'recovered'))::BIGINT AS recovered,
           (sum(new_cases_t0) FILTER (var_name = 'conf'))::BIGINT AS new_confirmed,
           new_confirmed / nullif(sum(new_cases_t1) FILTER (var_name = 'conf'), 0) AS growth_rate
    FROM latest_cells
    WHERE country IS NOT NULL
    GROUP BY country, date
)
SELECT cards.* EXCLUDE (date), days_since_100
FROM cards
LEFT JOIN (FROM days_since WHERE var_name = 'conf') USING (country, date)
