-- uses: picked_cells
SELECT var_name, region, country, date, final_state, var, new_cases_t0
FROM picked_cells
WHERE picked
