-- uses: data_lines
SELECT file_id,
       CASE WHEN status IS DISTINCT FROM 200 THEN 'failed'
            WHEN coalesce(body, '') = '' THEN 'empty'
            WHEN dates IS NULL THEN 'bad_header'
            ELSE 'accepted' END AS verdict,
       len(dates)::INT AS date_columns, list_min(dates) AS first_date, list_max(dates) AS last_date,
       CASE WHEN dates IS NOT NULL THEN coalesce(kept, 0) END AS good_lines,
       CASE WHEN dates IS NOT NULL THEN coalesce(rejected, 0) END AS rejected_lines
FROM case_files
LEFT JOIN accepted_files USING (file_id)
LEFT JOIN (
    SELECT file_id, count(*) FILTER (good) AS kept, count(*) FILTER (NOT good) AS rejected
    FROM data_lines
    GROUP BY file_id
) USING (file_id)
