-- uses: merge_case_updates
WITH renewed AS (
    SELECT var_name, region, country, date,
           CASE WHEN country = 'US' THEN coalesce(name, region) ELSE country END AS final_state,
           var,
           coalesce(var - lag(var) OVER by_date, 0) AS new_cases_t0,
           coalesce(lag(var) OVER by_date - lag(var, 2) OVER by_date, 0) AS new_cases_t1
    FROM merge_case_updates
    LEFT JOIN state_codes ON code = regexp_replace(
        string_split(region, ',')[2], '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'
    )
    WINDOW by_date AS (PARTITION BY var_name, region, country ORDER BY date)
)
SELECT renewed.*, CASE WHEN stored.date IS NULL THEN 'inserted' ELSE 'updated' END AS action
FROM renewed
LEFT JOIN feed_cells AS stored
    ON stored.var_name = renewed.var_name AND stored.date = renewed.date
    AND stored.region IS NOT DISTINCT FROM renewed.region
    AND stored.country IS NOT DISTINCT FROM renewed.country
WHERE stored.date IS NULL OR stored.var IS DISTINCT FROM renewed.var
   OR stored.new_cases_t0 <> renewed.new_cases_t0 OR stored.new_cases_t1 <> renewed.new_cases_t1
