-- uses: feed_rows
SELECT var_name, region, country, date,
       count(var) AS reports, min(var) AS least_var, max(var) AS kept_var
FROM feed_rows
GROUP BY ALL
HAVING count(DISTINCT var) > 1
