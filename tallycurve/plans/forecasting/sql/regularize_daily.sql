-- uses: state_days
WITH observed AS (
    SELECT state, date, total FROM state_days WHERE total IS NOT NULL
), calendar AS (
    SELECT state, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS day
    FROM observed
    GROUP BY state
)
SELECT calendar.state, day AS date,
       earlier.total
           + (later.total - earlier.total) * (day - earlier.date)
           / greatest(later.date - earlier.date, 1) AS total,
       day > earlier.date AS filled
FROM calendar
ASOF JOIN observed AS earlier ON earlier.state = calendar.state AND day >= earlier.date
ASOF JOIN observed AS later ON later.state = calendar.state AND day <= later.date
