-- uses: days_since
SELECT country, days_since_100, var, CASE WHEN var > 0 THEN log10(var) END AS log_var
FROM days_since
WHERE var_name = 'conf' AND days_since_100 > -5 AND days_since_100 <= 40
  AND country IN (SELECT country FROM watched_countries)
