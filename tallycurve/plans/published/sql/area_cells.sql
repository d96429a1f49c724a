-- The cells with their reporting areas.
-- uses: feed_cells
SELECT cell.*,
       CASE WHEN country = 'US' THEN coalesce(name, region) ELSE country END AS final_state,
       CASE WHEN country = 'US' THEN 'US' ELSE 'other' END AS country_join
FROM feed_cells AS cell
LEFT JOIN state_codes ON code = regexp_replace(
    string_split(region, ',')[2], '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'
)
