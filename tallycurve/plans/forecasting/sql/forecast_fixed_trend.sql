-- uses: feed_cells
WITH RECURSIVE observed AS (
    SELECT dense_rank() OVER (ORDER BY region, country) AS place, region, country, date, var
    FROM feed_cells
    WHERE var_name = 'conf' AND var IS NOT NULL
), places AS (
    SELECT place, region, country, min(date) AS first_day, max(date) AS last_day
    FROM observed
    GROUP BY ALL
    HAVING count(*) >= 5
), calendar AS (
    SELECT place, unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS day
    FROM places
), daily AS MATERIALIZED (
    SELECT calendar.place, day,
           earlier.var
               + (later.var - earlier.var) * (day - earlier.date)
               / greatest(later.date - earlier.date, 1) AS y
    FROM calendar
    ASOF JOIN observed AS earlier ON earlier.place = calendar.place AND day >= earlier.date
    ASOF JOIN observed AS later ON later.place = calendar.place AND day <= later.date
), smoothed AS (
    SELECT place, day, y AS level, y - lag(y) OVER (PARTITION BY place ORDER BY day) AS trend,
           0::DOUBLE AS squared
    FROM daily
    QUALIFY row_number() OVER (PARTITION BY place ORDER BY day) = 2
    UNION ALL
    SELECT daily.place, daily.day, level + trend + 0.5 * (y - level - trend),
           trend + 0.2 * (y - level - trend), squared + (y - level - trend) ^ 2
    FROM smoothed
    JOIN daily ON daily.place = smoothed.place AND daily.day = smoothed.day + 1
), steps AS (
    SELECT *, unnest(range(1, 15))::INT AS step
    FROM smoothed JOIN places USING (place)
    WHERE day = last_day
), forecasts AS (
    SELECT region, country, step, last_day + step AS date, level + step * trend AS estimate,
           2.5758293035489 * sqrt(squared / (last_day - first_day - 1))
               * sqrt(1 + coalesce(list_sum([(0.5 + 0.2 * j) ^ 2 FOR j IN range(1, step)]), 0))
               AS margin
    FROM steps
)
SELECT * REPLACE (
    CASE WHEN abs(estimate) < 0.000001 THEN 0 ELSE estimate END AS estimate,
    CASE WHEN margin < 0.000001 THEN 0 ELSE margin END AS margin
)
FROM forecasts
