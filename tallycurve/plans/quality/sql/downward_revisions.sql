-- uses: feed_cells
WITH peaks AS (
    SELECT var_name, region, country, date, var,
           max({height: var, day: date}) OVER (
               PARTITION BY var_name, region, country ORDER BY date
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS peak
    FROM feed_cells
    WHERE var IS NOT NULL
)
SELECT * EXCLUDE (peak),
       peak.height AS peak_var, peak.day AS peak_date, peak.height - var AS shortfall
FROM peaks
WHERE var < peak.height
