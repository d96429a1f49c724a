-- The states' rows on the latest date of the test table.
-- uses: states_daily_tests
SELECT * FROM states_daily_tests WHERE date = (SELECT max(date) FROM states_daily_tests)
