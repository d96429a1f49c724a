-- uses: states_daily_tests
SELECT state, date_trunc('week', date)::DATE AS week_start,
       (sum(daily_new_tst_rcrd) FILTER (daily_new_positive IS NOT NULL))::BIGINT AS new_tests,
       (sum(daily_new_positive) FILTER (daily_new_tst_rcrd IS NOT NULL))::BIGINT AS new_positive,
       CASE WHEN new_tests > 0 THEN new_positive / new_tests END AS week_positivity,
       last(positive / nullif(total, 0) ORDER BY date) AS positivity
FROM states_daily_tests
GROUP BY state, week_start
