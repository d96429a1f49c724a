-- uses: states_daily_tests
WITH views AS (
    SELECT selection_id FROM state_selections UNION SELECT NULL
), tests AS (
    SELECT *, date = max(date) OVER () AS latest FROM states_daily_tests
), shown AS (
    SELECT NULL::BIGINT AS selection_id, * FROM tests
    UNION ALL
    SELECT selection_id, tests.*
    FROM tests
    JOIN (SELECT DISTINCT * FROM state_selections) AS pick
        ON pick.state = tests.state AND pick.full_state IS NOT DISTINCT FROM tests.full_state
)
SELECT views.selection_id, unnest(['positive_total', 'tested_total']) AS sheet,
       NULL::DATE AS date, NULL::INT AS position, NULL::VARCHAR AS state,
       unnest([sum(positive), sum(total)])::BIGINT AS amount, NULL::DOUBLE AS positivity
FROM views
LEFT JOIN shown ON latest AND shown.selection_id IS NOT DISTINCT FROM views.selection_id
GROUP BY views.selection_id
UNION ALL
SELECT selection_id, 'positivity_trend', date, NULL, NULL,
       sum(daily_new_tst_rcrd)::BIGINT, sum(positive) / nullif(sum(total), 0)
FROM shown
GROUP BY selection_id, date
UNION ALL
SELECT selection_id, 'top_testing', NULL,
       (row_number() OVER (
           PARTITION BY selection_id ORDER BY daily_new_tst_rcrd DESC NULLS LAST, state
       ))::INT AS position,
       state, daily_new_tst_rcrd, positive / nullif(total, 0)
FROM shown
WHERE latest
QUALIFY position <= 15
