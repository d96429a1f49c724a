-- One row per metric, place and date, with its two changes.
-- uses: feed_rows
WITH merged AS (
    SELECT var_name, region, country, date, max(lat) AS lat, max(long) AS long, max(var) AS var
    FROM feed_rows
    GROUP BY ALL
), changed AS (
    SELECT *, coalesce(var - lag(var) OVER series, 0) AS new_cases_t0
    FROM merged
    WINDOW series AS (PARTITION BY var_name, region, country ORDER BY date)
)
SELECT *,
       lag(new_cases_t0, 1, 0) OVER (PARTITION BY var_name, region, country ORDER BY date)
           AS new_cases_t1,
       CASE WHEN region LIKE '%,%' THEN 1 ELSE 0 END AS city
FROM changed
