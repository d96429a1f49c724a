-- The cells, each with whether the saved selections let it pass.
-- uses: area_cells
SELECT *,
       NOT EXISTS (FROM area_selections)
       OR EXISTS (
           FROM area_selections AS pick WHERE pick.final_state IS NOT DISTINCT FROM cell.final_state
       ) AS picked
FROM area_cells AS cell
