-- uses: latest_tests
SELECT (row_number() OVER (ORDER BY daily_new_tst_rcrd DESC NULLS LAST, state))::INT AS position,
       state, daily_new_tst_rcrd, positive / nullif(total, 0) AS positivity
FROM latest_tests
QUALIFY position <= 15
