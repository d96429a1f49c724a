-- uses: days_since, merge_case_updates
WITH renewed AS (
    SELECT country, date, var_name, coalesce(sum(var), 0)::BIGINT AS var
    FROM merge_case_updates
    WHERE country IS NOT NULL
    GROUP BY ALL
)
SELECT renewed.*,
       CASE WHEN var_name = 'conf' THEN
           row_number() OVER (PARTITION BY country, var_name ORDER BY date) - 1
           - count(*) FILTER (renewed.var < 100) OVER (PARTITION BY country, var_name)
       END AS days_since_100,
       stored.var AS old_var, stored.days_since_100 AS old_days_since_100
FROM renewed
LEFT JOIN days_since AS stored USING (country, date, var_name)
