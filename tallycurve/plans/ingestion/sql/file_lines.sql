-- Every line of every download, with its unquoted fields; those are null where quoting is broken.
WITH split AS (
    SELECT file_id, regexp_split_to_array(regexp_replace(body, '^\x{FEFF}', ''), '\r?\n') AS texts
    FROM case_files
    WHERE status = 200
), lines AS (
    SELECT file_id, generate_subscripts(texts, 1)::INT AS line_no, unnest(texts) AS text FROM split
)
SELECT file_id, line_no,
       CASE WHEN regexp_full_match(',' || text, '(,("([^"]|"")*"|[^",]*))+') THEN [
           nullif(CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
           FOR field IN regexp_extract_all(',' || text, ',("(?:[^"]|"")*"|[^",]*)', 1)
       ] END AS fields
FROM lines
WHERE text <> ''
