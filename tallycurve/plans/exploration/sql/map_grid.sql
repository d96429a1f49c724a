-- uses: feed_cells
WITH placed AS (
    SELECT *, unnest([1, 4, 16]) AS cell_degrees
    FROM feed_cells
    WHERE var_name = 'conf' AND date = (SELECT max(date) FROM feed_cells WHERE var_name = 'conf')
      AND lat BETWEEN -90 AND 90 AND long BETWEEN -180 AND 180 AND NOT (lat = 0 AND long = 0)
)
SELECT cell_degrees,
       floor(lat / cell_degrees)::INT AS cell_lat, floor(long / cell_degrees)::INT AS cell_long,
       count(*) AS places, sum(var)::BIGINT AS var, sum(new_cases_t0)::BIGINT AS new_cases_t0
FROM placed
GROUP BY ALL
