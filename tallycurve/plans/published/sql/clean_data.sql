-- uses: area_cells
WITH means AS (
    SELECT final_state, country_join, favg(lat) AS mean_lat, favg(long) AS mean_long
    FROM area_cells
    WHERE city = 0
    GROUP BY ALL
)
SELECT date, country, final_state, var_name, region, lat, long, var, new_cases_t0, new_cases_t1,
       city, coalesce(mean_lat, lat) AS state_lat, coalesce(mean_long, long) AS state_long
FROM area_cells
LEFT JOIN means USING (final_state, country_join)
