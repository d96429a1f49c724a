-- uses: days_since
SELECT now.country, now.date, now.days_since_100, now.var, earlier.var AS var_week_ago,
       CASE WHEN now.var > earlier.var THEN 7 / log2(now.var / earlier.var) END AS doubling_days
FROM days_since AS now
JOIN days_since AS earlier
    ON earlier.country = now.country AND earlier.var_name = 'conf' AND earlier.date = now.date - 7
WHERE now.var_name = 'conf' AND earlier.var >= 100
