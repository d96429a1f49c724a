-- The downloads with an acceptable header, and its dates.
-- uses: file_lines
WITH headers AS (
    SELECT file_id, [
        CASE
            WHEN regexp_matches(text, '^0000|/0000') THEN NULL
            WHEN regexp_full_match(text, '\d\d?/\d\d?/\d\d')
                THEN try_strptime(text[:-3] || '20' || text[-2:], '%m/%d/%Y')
            WHEN regexp_full_match(text, '\d\d?/\d\d?/\d{4}') THEN try_strptime(text, '%m/%d/%Y')
            WHEN regexp_full_match(text, '\d{4}-\d\d-\d\d') THEN try_strptime(text, '%Y-%m-%d')
            WHEN regexp_full_match(text, '\d{8}') THEN try_strptime(text, '%Y%m%d')
        END::DATE
        FOR text IN fields[5:]
    ] AS dates
    FROM file_lines
    WHERE line_no = 1
)
SELECT file_id, publisher, var_name, fetched_at, dates
FROM headers JOIN case_files USING (file_id)
WHERE len(dates) > 0 AND list_unique(dates) = len(dates)
