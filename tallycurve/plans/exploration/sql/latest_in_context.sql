-- uses: merge_case_updates
SELECT country, var_name, date, count(*) AS places, sum(var)::BIGINT AS var,
       (max(date) OVER () - date)::INT AS days_behind
FROM merge_case_updates
GROUP BY country, var_name, date
QUALIFY date = max(date) OVER (PARTITION BY country, var_name)
