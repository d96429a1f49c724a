-- uses: clean_data
SELECT var_name, country, final_state, state_lat, state_long, sum(var)::BIGINT AS var,
       sum(new_cases_t0)::BIGINT AS new_cases_t0, sum(new_cases_t1)::BIGINT AS new_cases_t1
FROM clean_data
WHERE country = 'US' AND var_name = 'conf'
  AND date = (SELECT max(date) FROM clean_data WHERE var_name = 'conf')
GROUP BY ALL
