-- uses: current_updates
SELECT var_name, region, country, date, var,
       coalesce(var - lag(var) OVER by_date, 0) AS new_cases_t0,
       coalesce(lag(var) OVER by_date - lag(var, 2) OVER by_date, 0) AS new_cases_t1
FROM current_updates
WINDOW by_date AS (PARTITION BY var_name, region, country ORDER BY date)
