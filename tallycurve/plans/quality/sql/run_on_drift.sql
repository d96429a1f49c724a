-- uses: clean_data_run_on
WITH versions AS (
    SELECT *, false AS run_on FROM clean_data UNION ALL SELECT *, true FROM clean_data_run_on
), sums AS (
    SELECT country, var_name, date,
           (sum(new_cases_t0) FILTER (NOT run_on))::BIGINT AS new_cases_t0,
           (sum(new_cases_t1) FILTER (NOT run_on))::BIGINT AS new_cases_t1,
           (sum(new_cases_t0) FILTER (run_on))::BIGINT AS run_on_new_cases_t0,
           (sum(new_cases_t1) FILTER (run_on))::BIGINT AS run_on_new_cases_t1
    FROM versions
    GROUP BY ALL
)
SELECT * FROM sums WHERE new_cases_t0 <> run_on_new_cases_t0 OR new_cases_t1 <> run_on_new_cases_t1
