-- uses: area_cells
SELECT var_name, final_state, date,
       (sum(var) FILTER (city = 0))::BIGINT AS state_var,
       (sum(var) FILTER (city = 1))::BIGINT AS county_var,
       count(*) FILTER (city = 1) AS counties,
       least(state_var, county_var) AS counted_twice,
       state_var - county_var AS unassigned
FROM area_cells
WHERE country = 'US' AND var IS NOT NULL
GROUP BY var_name, final_state, date
HAVING count(DISTINCT city) = 2
