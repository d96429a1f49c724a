-- uses: map_grid
WITH RECURSIVE rising AS (
    SELECT * FROM map_grid WHERE cell_degrees = 1 AND new_cases_t0 > 0
), reached AS (
    SELECT cell_lat, cell_long, [cell_lat, cell_long] AS origin FROM rising
    UNION
    SELECT rising.cell_lat, rising.cell_long, origin
    FROM reached
    JOIN rising
        ON abs(rising.cell_lat - reached.cell_lat) <= 1
        AND abs(rising.cell_long - reached.cell_long) <= 1
    WHERE origin < [rising.cell_lat, rising.cell_long]
), zoned AS (
    SELECT cell_lat, cell_long, min(origin) AS least_cell FROM reached GROUP BY ALL
)
SELECT cell_lat, cell_long, least_cell[1] AS zone_lat, least_cell[2] AS zone_long,
       count(*) OVER (PARTITION BY least_cell) AS zone_cells,
       (sum(new_cases_t0) OVER (PARTITION BY least_cell))::BIGINT AS zone_new_cases
FROM zoned JOIN rising USING (cell_lat, cell_long)
