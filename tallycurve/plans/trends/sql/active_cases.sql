-- uses: area_cells
WITH places AS (
    SELECT country, final_state, region, date,
           max(var) FILTER (var_name = 'conf') AS cases,
           max(var) FILTER (var_name = 'death') AS dead,
           max(var) FILTER (var_name = 'recovered') AS well
    FROM area_cells
    GROUP BY ALL
)
SELECT country, final_state, date, sum(cases)::BIGINT AS confirmed, sum(dead)::BIGINT AS deaths,
       sum(well)::BIGINT AS recovered, count(cases - dead - well) AS complete_places,
       sum(cases - dead - well)::BIGINT AS active,
       CASE WHEN sum(cases) FILTER (dead IS NOT NULL) > 0
            THEN sum(dead) FILTER (cases IS NOT NULL) / sum(cases) FILTER (dead IS NOT NULL)
       END AS fatality_ratio
FROM places
GROUP BY country, final_state, date
