-- uses: ingest_case_files
WITH counting AS (
    SELECT file_id, fetched_at
    FROM accepted_files
    QUALIFY row_number() OVER (
        PARTITION BY publisher, var_name ORDER BY fetched_at DESC, file_id DESC
    ) = 1
), offered AS (
    SELECT file_id, fetched_at, var_name, region, country, date,
           max(lat) AS lat, max(long) AS long, max(var) AS var
    FROM ingest_case_files JOIN counting USING (file_id)
    GROUP BY ALL
), settled AS (
    SELECT *, count(*) OVER cell AS publishers, count(DISTINCT var) OVER cell > 1 AS disputed
    FROM offered
    WINDOW cell AS (PARTITION BY var_name, region, country, date)
    QUALIFY row_number() OVER (cell ORDER BY var IS NULL, fetched_at DESC, file_id DESC) = 1
), resolved AS (
    SELECT settled.*,
           CASE WHEN country = 'US' THEN coalesce(name, region) ELSE country END AS final_state,
           country IS NOT DISTINCT FROM 'US' AS at_home,
           CASE WHEN region LIKE '%,%' THEN 1 ELSE 0 END AS city,
           coalesce(var - lag(var) OVER (PARTITION BY var_name, region, country ORDER BY date), 0)
               AS new_cases_t0
    FROM settled
    LEFT JOIN state_codes ON code = regexp_replace(
        string_split(region, ',')[2], '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'
    )
), means AS (
    SELECT final_state, at_home, favg(lat) AS mean_lat, favg(long) AS mean_long
    FROM resolved
    WHERE city = 0
    GROUP BY ALL
)
SELECT date, country, final_state, var_name, region, lat, long, var, new_cases_t0,
       lag(new_cases_t0, 1, 0) OVER (PARTITION BY var_name, region, country ORDER BY date)
           AS new_cases_t1,
       city, coalesce(mean_lat, lat) AS state_lat, coalesce(mean_long, long) AS state_long,
       file_id, publishers, disputed
FROM resolved
LEFT JOIN means USING (final_state, at_home)
