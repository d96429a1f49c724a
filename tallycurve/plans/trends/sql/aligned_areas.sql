-- uses: area_cells
WITH daily AS (
    SELECT country, final_state, date,
           coalesce(sum(var) FILTER (var_name = 'conf'), 0)::BIGINT AS confirmed,
           (sum(var) FILTER (var_name = 'death'))::BIGINT AS deaths
    FROM area_cells
    GROUP BY country, final_state, date
    HAVING bool_or(var_name = 'conf')
)
SELECT country, final_state,
       row_number() OVER (PARTITION BY country, final_state ORDER BY date) - 1
           - count(*) FILTER (confirmed < 100) OVER (PARTITION BY country, final_state)
           AS days_since_100,
       date, confirmed, CASE WHEN confirmed > 0 THEN log10(confirmed) END AS log_confirmed, deaths
FROM daily
QUALIFY days_since_100 BETWEEN -4 AND 40
