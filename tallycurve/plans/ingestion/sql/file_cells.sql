-- The accepted files' cells, with repeated lines merged.
-- uses: ingest_case_files
SELECT file_id, region, country, date, max(var) AS var FROM ingest_case_files GROUP BY ALL
