-- uses: file_cells
WITH pairs AS (
    SELECT file_id,
           lag(file_id) OVER (PARTITION BY publisher, var_name ORDER BY fetched_at, file_id)
               AS previous_file_id
    FROM accepted_files
    QUALIFY previous_file_id IS NOT NULL
), sides AS (
    SELECT pairs.*, cell.* EXCLUDE (file_id), true AS is_new
    FROM pairs JOIN file_cells AS cell ON cell.file_id = pairs.file_id
    UNION ALL
    SELECT pairs.*, cell.* EXCLUDE (file_id), false
    FROM pairs JOIN file_cells AS cell ON cell.file_id = pairs.previous_file_id
)
SELECT file_id, previous_file_id, region, country, date,
       CASE WHEN count(*) = 2 THEN 'changed' WHEN bool_or(is_new) THEN 'added' ELSE 'removed' END
           AS change,
       max(var) FILTER (NOT is_new) AS old_var, max(var) FILTER (is_new) AS new_var
FROM sides
GROUP BY file_id, previous_file_id, region, country, date
HAVING count(*) = 1 OR old_var IS DISTINCT FROM new_var
