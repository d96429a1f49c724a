-- uses: area_growth
WITH starts AS (
    SELECT *, lag(date) OVER (PARTITION BY country, final_state ORDER BY date)
                  IS DISTINCT FROM date - 1 AS is_start
    FROM area_growth
    WHERE above_one
), runs AS (
    SELECT *, max(date) FILTER (is_start) OVER (PARTITION BY country, final_state ORDER BY date)
                  AS start_date
    FROM starts
)
SELECT country, final_state, start_date, max(date) AS end_date, count(*)::INT AS days,
       sum(new_cases_t0)::BIGINT AS new_cases,
       end_date = (SELECT max(date) FROM area_growth) AS ongoing
FROM runs
GROUP BY country, final_state, start_date
HAVING count(*) >= 3
