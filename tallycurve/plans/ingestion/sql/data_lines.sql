-- The data lines of accepted files, each with whether it is good.
-- uses: accepted_files
SELECT file_id, line_no, var_name, dates, fields,
       coalesce(
           len(fields) = len(dates) + 4
           AND len([x FOR x IN fields[3:4] IF NOT regexp_full_match(x, '-?\d+(\.\d+)?')]) = 0
           AND len([x FOR x IN fields[5:] IF NOT regexp_full_match(x, '-?\d+(\.0)?')]) = 0
           AND list_count([TRY_CAST(split_part(x, '.', 1) AS BIGINT) FOR x IN fields[5:]])
               = list_count(fields[5:]),
           false
       ) AS good
FROM file_lines JOIN accepted_files USING (file_id)
WHERE line_no > 1
