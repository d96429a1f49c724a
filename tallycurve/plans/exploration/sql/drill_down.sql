-- uses: latest_cells
SELECT var_name, (2 - grouping(country) - grouping(final_state))::INT AS level,
       country, final_state,
       CASE WHEN count(DISTINCT [region]) > 1 THEN '*' ELSE min(region) END AS region,
       sum(var)::BIGINT AS var, sum(new_cases_t0)::BIGINT AS new_cases_t0, count(*) AS record_count
FROM latest_cells
GROUP BY var_name, ROLLUP (country, final_state)
