-- uses: clean_data, days_since, states_daily_tests
SELECT 'clean_data' AS table_name, count(*) AS row_count,
       min(date) AS first_date, max(date) AS last_date,
       sum(var)::BIGINT AS count_sum, sum(new_cases_t0)::BIGINT AS derived_sum
FROM clean_data
UNION ALL
SELECT 'days_since', count(*), min(date), max(date), sum(var)::BIGINT, sum(days_since_100)::BIGINT
FROM days_since
UNION ALL
SELECT 'states_daily_tests', count(*), min(date), max(date),
       sum(total)::BIGINT, sum(daily_new_tst_rcrd)::BIGINT
FROM states_daily_tests
