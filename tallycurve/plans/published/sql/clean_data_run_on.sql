-- uses: clean_data
SELECT * REPLACE (
    coalesce(var - lag(var) OVER metric, 0) AS new_cases_t0,
    coalesce(lag(var) OVER metric - lag(var, 2) OVER metric, 0) AS new_cases_t1
)
FROM clean_data
WINDOW metric AS (PARTITION BY var_name ORDER BY region NULLS LAST, country NULLS LAST, date)
