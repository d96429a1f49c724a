-- uses: latest_cells
SELECT (SELECT max(date) FROM latest_cells) AS date,
       sum(var)::BIGINT AS var,
       CASE WHEN count(DISTINCT [final_state]) > 1 THEN '*' ELSE min(final_state) END AS final_state
FROM latest_cells
WHERE country = 'US' AND var_name = 'death'
