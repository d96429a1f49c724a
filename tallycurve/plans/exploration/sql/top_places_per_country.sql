-- uses: latest_cells
SELECT country, var_name,
       (row_number() OVER (
           PARTITION BY country, var_name ORDER BY new_cases_t0 DESC, region NULLS LAST
       ))::INT AS position,
       region, new_cases_t0, var
FROM latest_cells
QUALIFY position <= 19
