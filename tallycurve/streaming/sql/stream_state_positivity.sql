-- uses: ingest_test_responses
WITH days AS (
    SELECT state, date, coalesce(positive, 0) AS positive, total
    FROM ingest_test_responses
    QUALIFY row_number() OVER (
        PARTITION BY state, date ORDER BY fetched_at DESC, response_id DESC, record_no DESC
    ) = 1
)
SELECT state, name AS full_state, date, positive, total,
       positive / nullif(total, 0) AS positivity,
       total - lag(total) OVER (PARTITION BY state ORDER BY date) AS daily_new_tst_rcrd
FROM days
LEFT JOIN state_codes ON code = regexp_replace(state, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')
QUALIFY date = max(date) OVER (PARTITION BY state)
