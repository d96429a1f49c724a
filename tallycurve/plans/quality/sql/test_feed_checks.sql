-- uses: dated_test_feed
WITH flags AS (
    SELECT state,
           count(*) OVER (PARTITION BY state) AS state_rows,
           coalesce(state, '') = '' AS no_state,
           state <> '' AND code IS NULL AS unknown_code,
           day IS NULL AS bad_date,
           count(*) OVER (PARTITION BY state, date) > 1 AS repeated_key,
           positive IS NULL OR total IS NULL AS missing_count,
           total <> coalesce(positive, 0)::HUGEINT + coalesce(negative, 0) + coalesce(pending, 0)
               AS total_mismatch,
           make_timestamp(epoch_us(date_checked))::DATE > day AS checked_late
    FROM dated_test_feed
    LEFT JOIN state_codes
        ON code = regexp_replace(state, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')
)
SELECT state, rule, count(*) AS failing_rows, state_rows
FROM flags UNPIVOT (broken FOR rule IN (COLUMNS(* EXCLUDE (state, state_rows))))
WHERE broken
GROUP BY state, rule, state_rows
