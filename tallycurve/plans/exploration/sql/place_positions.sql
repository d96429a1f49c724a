-- uses: latest_cells
SELECT var_name,
       row_number() OVER (
           PARTITION BY var_name ORDER BY var DESC NULLS LAST, country NULLS LAST, region NULLS LAST
       ) AS position,
       country, region, var
FROM latest_cells
