-- The cells on the latest date of all countries and metrics.
-- uses: area_cells
SELECT * FROM area_cells WHERE date = (SELECT max(date) FROM area_cells)
