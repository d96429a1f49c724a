-- uses: area_cells
SELECT final_state, country_join, favg(lat) AS state_lat, favg(long) AS state_long
FROM area_cells
WHERE city = 0 AND final_state IS NOT NULL
GROUP BY ALL
