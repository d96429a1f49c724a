-- uses: state_days
SELECT day.* REPLACE (coalesce(day.positive, 0) AS positive),
       total - lag(total) OVER by_date AS daily_new_tst_rcrd,
       lag(total) OVER by_date - lag(total, 2) OVER by_date AS daily_new_tst_rcrd_t1,
       day.positive - lag(day.positive) OVER by_date AS daily_new_positive,
       lag(day.positive) OVER by_date - lag(day.positive, 2) OVER by_date AS daily_new_positive_t1,
       name AS full_state,
       row_number() OVER by_date - 1
           - count(*) FILTER (coalesce(day.positive, 0) < 100) OVER (PARTITION BY state)
           AS days_since_100
FROM state_days AS day
LEFT JOIN state_codes ON code = regexp_replace(state, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')
WINDOW by_date AS (PARTITION BY state ORDER BY date)
