-- Every cell of the three wide feeds, repeated rows included.
WITH long_rows AS (
    SELECT 'conf' AS var_name, *
    FROM conf_feed UNPIVOT INCLUDE NULLS (var FOR header IN (COLUMNS('^d[0-9]')))
    UNION ALL
    SELECT 'death', *
    FROM death_feed UNPIVOT INCLUDE NULLS (var FOR header IN (COLUMNS('^d[0-9]')))
    UNION ALL
    SELECT 'recovered', *
    FROM recovered_feed UNPIVOT INCLUDE NULLS (var FOR header IN (COLUMNS('^d[0-9]')))
)
SELECT var_name, nullif(state, '') AS region, nullif(country, '') AS country,
       strptime(header, 'd%m_%d_%y')::DATE AS date,
       CASE WHEN NOT isnan(lat) THEN lat END AS lat,
       CASE WHEN NOT isnan(long) THEN long END AS long,
       var
FROM long_rows
