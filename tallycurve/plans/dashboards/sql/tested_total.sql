-- uses: latest_tests
SELECT max(date) AS date, sum(total)::BIGINT AS total FROM latest_tests
