-- Each cell's last update.
-- uses: cell_updates
SELECT *
FROM cell_updates
QUALIFY row_number() OVER (
    PARTITION BY var_name, region, country, date ORDER BY published_at DESC, update_id DESC
) = 1
