-- uses: clean_data, days_since, states_daily_tests
WITH summaries AS (
    UNPIVOT (
        SELECT 'clean_data' AS table_name, count(*) AS row_count,
               {kind: typeof(min(COLUMNS(*))), texts: list(COLUMNS(*)::VARCHAR)}
        FROM clean_data
    ) ON COLUMNS(* EXCLUDE (table_name, row_count))
    UNION ALL
    (UNPIVOT (
        SELECT 'days_since' AS table_name, count(*) AS row_count,
               {kind: typeof(min(COLUMNS(*))), texts: list(COLUMNS(*)::VARCHAR)}
        FROM days_since
    ) ON COLUMNS(* EXCLUDE (table_name, row_count)))
    UNION ALL
    (UNPIVOT (
        SELECT 'states_daily_tests' AS table_name, count(*) AS row_count,
               {kind: typeof(min(COLUMNS(*))), texts: list(COLUMNS(*)::VARCHAR)}
        FROM states_daily_tests
    ) ON COLUMNS(* EXCLUDE (table_name, row_count)))
)
SELECT table_name, name AS column_name, row_count,
       row_count - coalesce(list_count(value.texts), 0) AS null_count,
       CASE
           WHEN value.kind IN ('INTEGER', 'BIGINT')
               THEN coalesce(list_sum(TRY_CAST(value.texts AS BIGINT[])), 0)
           WHEN value.kind = 'VARCHAR'
               THEN coalesce(list_sum([length(text) FOR text IN value.texts]), 0)
       END::BIGINT AS control_sum
FROM summaries
