-- uses: merge_case_updates
WITH located AS (
    SELECT DISTINCT var_name, region, country, lat, long, true AS fed FROM feed_cells
    UNION ALL BY NAME
    SELECT var_name, nullif(state, '') AS region, nullif(country, '') AS country,
           nullif(lat, 'NaN') AS lat, nullif(long, 'NaN') AS long, false AS fed,
           published_at, update_id
    FROM case_updates
), places AS (
    SELECT var_name, region, country, lat, long
    FROM located
    QUALIFY row_number() OVER (
        PARTITION BY var_name, region, country ORDER BY fed DESC, published_at DESC, update_id DESC
    ) = 1
), fields AS (
    SELECT places.*, calendar.date, cell.var
    FROM places
    JOIN (SELECT DISTINCT var_name, date FROM merge_case_updates) AS calendar USING (var_name)
    LEFT JOIN merge_case_updates AS cell
        ON cell.var_name = places.var_name AND cell.date = calendar.date
        AND cell.region IS NOT DISTINCT FROM places.region
        AND cell.country IS NOT DISTINCT FROM places.country
)
SELECT var_name, region, country, lat, long, count(*)::INT AS date_columns,
       min(date) AS first_date, max(date) AS last_date,
       string_agg(coalesce(var::TEXT, ''), ',' ORDER BY date) AS counts
FROM fields
GROUP BY ALL
