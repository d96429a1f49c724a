-- uses: feed_cells
SELECT var_name, region, country,
       count(*) FILTER (coalesce(var, 0) < 100) AS rows_below,
       count(*) FILTER (var >= 100) AS rows_reached,
       min(date) FILTER (var >= 100) AS first_reached,
       list(date ORDER BY date)[rows_below + 1] AS day_zero
FROM feed_cells
GROUP BY var_name, region, country
