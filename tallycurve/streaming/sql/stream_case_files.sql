-- uses: file_cells
WITH newest AS (
    SELECT *
    FROM accepted_files
    QUALIFY row_number() OVER (
        PARTITION BY publisher, var_name ORDER BY fetched_at DESC, file_id DESC
    ) = 1
)
SELECT publisher, var_name, country, date, coalesce(sum(var), 0)::BIGINT AS var, file_id
FROM newest JOIN file_cells USING (file_id)
WHERE country IS NOT NULL
GROUP BY ALL
