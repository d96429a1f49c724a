-- The test feed with each row's real date, if it has one, as day.
SELECT *,
       CASE WHEN date BETWEEN 10000000 AND 99999999
            THEN try_strptime(date::VARCHAR, '%Y%m%d')::DATE END AS day
FROM test_feed
