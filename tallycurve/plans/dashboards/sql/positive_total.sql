-- uses: latest_tests
SELECT max(date) AS date, sum(positive)::BIGINT AS positive FROM latest_tests
