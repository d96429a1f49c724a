-- uses: state_days
WITH calendar AS (
    SELECT state,
           unnest(generate_series(min(date), (SELECT max(date) FROM state_days), INTERVAL 1 DAY))
               ::DATE AS day
    FROM state_days
    GROUP BY state
)
SELECT calendar.state, min(day) AS gap_start, max(day) AS gap_end, count(*)::INT AS missing_days,
       total AS last_total, gap_end = (SELECT max(date) FROM state_days) AS dropped_out
FROM calendar
ASOF JOIN state_days ON state_days.state = calendar.state AND day >= date
WHERE day > date
GROUP BY calendar.state, date, total
