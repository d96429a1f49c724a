-- uses: feed_cells
WITH days AS (
    SELECT region, country, date, list(var_name) AS metrics,
           sum(var) FILTER (var_name = 'conf') < coalesce(sum(var) FILTER (var_name <> 'conf'), 0)
               AS impossible
    FROM feed_cells
    GROUP BY region, country, date
)
SELECT region, country,
       bool_or('conf' IN metrics) AS in_conf,
       bool_or('death' IN metrics) AS in_death,
       bool_or('recovered' IN metrics) AS in_recovered,
       count(*) FILTER (impossible) AS impossible_days,
       min(date) FILTER (impossible) AS first_impossible
FROM days
GROUP BY region, country
HAVING impossible_days > 0 OR NOT (in_conf AND in_death AND in_recovered)
