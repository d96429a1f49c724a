-- uses: states_daily_tests
SELECT date, sum(positive) / nullif(sum(total), 0) AS positivity,
       sum(daily_new_tst_rcrd)::BIGINT AS daily_new_tst_rcrd
FROM states_daily_tests
GROUP BY date
