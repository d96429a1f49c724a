-- uses: clean_data
SELECT DISTINCT var_name, region, country, city,
       regexp_replace(string_split(region, ',')[2], '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')
           AS label_code,
       final_state, CASE WHEN country = 'US' THEN 'US' ELSE 'other' END AS country_join,
       lat, long, state_lat, state_long
FROM clean_data
