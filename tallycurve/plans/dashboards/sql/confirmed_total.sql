-- uses: latest_cells
SELECT max(date) AS date, (sum(var) FILTER (country = 'US' AND var_name = 'conf'))::BIGINT AS var
FROM latest_cells
