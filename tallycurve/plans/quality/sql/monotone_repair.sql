-- A row's fit is the greatest, over all starts up to it, of the least mean that reaches past it.
-- uses: feed_cells
WITH known AS (
    SELECT dense_rank() OVER (ORDER BY region, country) AS place, region, country, date, var
    FROM feed_cells
    WHERE var_name = 'conf' AND var IS NOT NULL
), means AS (
    SELECT place, opening.date AS start, closing.date,
           avg(closing.var) OVER (PARTITION BY place, opening.date ORDER BY closing.date) AS mean
    FROM known AS opening
    JOIN known AS closing USING (place)
    WHERE closing.date >= opening.date
), least_means AS (
    SELECT place, date, min(mean) OVER (PARTITION BY place, start ORDER BY date DESC) AS mean
    FROM means
)
SELECT region, country, date, var, max(mean) AS repaired
FROM known JOIN least_means USING (place, date)
GROUP BY ALL
