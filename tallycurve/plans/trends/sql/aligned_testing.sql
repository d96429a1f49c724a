-- uses: states_daily_tests
SELECT state, days_since_100, date, positive, total, positive / nullif(total, 0) AS positivity,
       daily_new_positive / nullif(daily_new_positive_t1, 0) AS positive_growth,
       daily_new_tst_rcrd / nullif(daily_new_tst_rcrd_t1, 0) AS test_growth
FROM states_daily_tests
WHERE days_since_100 BETWEEN -4 AND 40
