-- uses: area_cells
SELECT region,
       CASE WHEN region IS NULL THEN 'no_label'
            WHEN region LIKE '%,%' THEN 'unknown_code'
            ELSE 'no_comma' END AS reason,
       regexp_replace(string_split(region, ',')[2], '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')
           AS token,
       max(var) FILTER (var_name = 'conf' AND date = (SELECT max(date) FROM area_cells))
           AS confirmed
FROM area_cells
ANTI JOIN state_codes ON name = final_state
WHERE country = 'US'
GROUP BY region
