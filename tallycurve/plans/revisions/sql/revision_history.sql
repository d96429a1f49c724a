-- uses: cell_updates
WITH changes AS (
    SELECT *
    FROM cell_updates
    WINDOW deliveries AS (
        PARTITION BY var_name, region, country, date ORDER BY published_at, update_id
    )
    QUALIFY row_number() OVER deliveries = 1 OR var IS DISTINCT FROM lag(var) OVER deliveries
)
SELECT var_name, region, country, date, (row_number() OVER versions)::INT AS version,
       update_id, var, published_at AS valid_from, lead(published_at) OVER versions AS valid_to
FROM changes
WINDOW versions AS (PARTITION BY var_name, region, country, date ORDER BY published_at, update_id)
