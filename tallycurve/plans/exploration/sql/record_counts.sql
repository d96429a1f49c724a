-- uses: feed_cells, days_since, state_days
SELECT table_name, strftime(date, '%Y%m%d') AS date_key, count(*) AS record_count
FROM (
    SELECT 'clean_data' AS table_name, date FROM feed_cells
    UNION ALL SELECT 'days_since', date FROM days_since
    UNION ALL SELECT 'states_daily_tests', date FROM state_days
)
GROUP BY ALL
