-- uses: picked_cells
SELECT 'country' AS field, country AS member, coalesce(country = 'US', false) AS chosen
FROM picked_cells
WHERE var_name = 'conf' AND picked
UNION
SELECT 'var_name', var_name, var_name = 'conf' FROM picked_cells WHERE country = 'US' AND picked
UNION
SELECT 'final_state', final_state, picked
FROM picked_cells
WHERE country = 'US' AND var_name = 'conf'
