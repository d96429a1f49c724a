-- uses: area_cells
WITH scores AS (
    SELECT unnest(['top_overall', 'top_new']) AS board, date, final_state,
           unnest([sum(var), sum(new_cases_t0)])::BIGINT AS value
    FROM area_cells
    WHERE var_name = 'conf' AND country = 'US'
    GROUP BY date, final_state
), ranked AS (
    SELECT board, date,
           row_number() OVER (
               PARTITION BY board, date ORDER BY value DESC NULLS LAST, final_state NULLS LAST
           ) AS position,
           final_state, value
    FROM scores
)
SELECT today.*, yesterday.position AS previous_position
FROM ranked AS today
LEFT JOIN ranked AS yesterday
    ON yesterday.board = today.board AND yesterday.date = today.date - 1
    AND yesterday.final_state IS NOT DISTINCT FROM today.final_state
WHERE today.position <= 19
