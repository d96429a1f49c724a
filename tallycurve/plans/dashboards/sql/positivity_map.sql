-- The range starts at 1/194, which puts the edges between the classes at 21, 40, 59 and 78 in 388.
-- uses: latest_tests, area_centroids
SELECT state, full_state, positive, positive / nullif(total, 0) AS positivity,
       1 + (positivity >= 21 / 388)::INT + (positivity >= 40 / 388)::INT
         + (positivity >= 59 / 388)::INT + (positivity >= 78 / 388)::INT AS positivity_class,
       state_lat, state_long
FROM latest_tests
LEFT JOIN area_centroids ON final_state = full_state AND country_join = 'US'
