-- uses: current_updates
SELECT var_name, country,
       CASE WHEN country = 'US' THEN coalesce(name, region) ELSE country END AS final_state,
       date, count(*) AS places, sum(var)::BIGINT AS var
FROM current_updates
LEFT JOIN state_codes ON code = regexp_replace(
    string_split(region, ',')[2], '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'
)
GROUP BY ALL
