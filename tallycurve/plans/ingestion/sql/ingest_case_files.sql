-- uses: data_lines
SELECT file_id, line_no, var_name, fields[1] AS region, fields[2] AS country,
       fields[3]::DOUBLE AS lat, fields[4]::DOUBLE AS long, unnest(dates) AS date,
       regexp_replace(unnest(fields[5:]), '\.0$', '')::BIGINT AS var
FROM data_lines
WHERE good
