-- uses: cell_updates
WITH confirmed AS (
    SELECT region, country, update_id, published_at, date, var,
           first_value(coalesce(var >= 100, false)) OVER (
               PARTITION BY region, country ORDER BY date DESC, published_at DESC, update_id DESC
           ) AS still_reached
    FROM cell_updates
    WHERE var_name = 'conf'
)
SELECT *
FROM confirmed
WHERE var >= 100
QUALIFY row_number() OVER (PARTITION BY region, country ORDER BY published_at, update_id) = 1
