-- The logarithms of each country's totals on the aligned days 0 to 13.
-- uses: days_since
SELECT country, list(log10(var) ORDER BY days_since_100) AS curve
FROM days_since
WHERE days_since_100 BETWEEN 0 AND 13 AND var > 0
GROUP BY country
HAVING count(*) = 14
