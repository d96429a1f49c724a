-- uses: latest_cells
SELECT var_name, country, final_state,
       unnest(['var', 'new_cases_t0', 'growth_rate']) AS measure,
       unnest([1, 2, 3]) AS measure_order,
       unnest([sum(var), sum(new_cases_t0), sum(new_cases_t0) / nullif(sum(new_cases_t1), 0)])
           AS value
FROM latest_cells
GROUP BY var_name, country, final_state
