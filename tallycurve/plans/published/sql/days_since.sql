-- uses: feed_cells
WITH totals AS (
    SELECT country, date, var_name, coalesce(sum(var), 0)::BIGINT AS var
    FROM feed_cells
    WHERE country IS NOT NULL
    GROUP BY ALL
)
SELECT *,
       CASE WHEN var_name = 'conf' THEN
           row_number() OVER (PARTITION BY country, var_name ORDER BY date) - 1
           - count(*) FILTER (var < 100) OVER (PARTITION BY country, var_name)
       END AS days_since_100
FROM totals
