-- uses: area_cells
WITH names (var_name, prefix) AS (
    VALUES ('conf', 'confirmed'), ('death', 'death'), ('recovered', 'recovered')
), shown AS (
    SELECT *, date = (SELECT max(date) FROM area_cells) AS latest
    FROM area_cells
    WHERE country IS NOT NULL
), scores AS (
    SELECT country, final_state,
           unnest(['top_new', 'top_overall']) AS sheet,
           unnest([sum(new_cases_t0), sum(var)]) AS value
    FROM shown
    WHERE latest AND var_name = 'conf'
    GROUP BY country, final_state
)
SELECT country, unnest(['confirmed_total', 'death_total', 'recovered_total']) AS sheet,
       NULL::DATE AS date, NULL::INT AS position, NULL::VARCHAR AS final_state,
       unnest([
           sum(var) FILTER (latest AND var_name = 'conf'),
           sum(var) FILTER (latest AND var_name = 'death'),
           sum(var) FILTER (latest AND var_name = 'recovered')
       ])::DOUBLE AS value
FROM shown
GROUP BY country
UNION ALL
SELECT country, prefix || '_trend', date, NULL, NULL, sum(var)
FROM shown JOIN names USING (var_name)
GROUP BY country, prefix, date
UNION ALL
SELECT country, 'growth_trend', date, NULL, NULL, sum(new_cases_t0) / nullif(sum(new_cases_t1), 0)
FROM shown
WHERE var_name = 'conf' AND date >= DATE '2020-02-19'
GROUP BY country, date
UNION ALL
SELECT country, sheet, NULL,
       (row_number() OVER (
           PARTITION BY country, sheet ORDER BY value DESC NULLS LAST, final_state NULLS LAST
       ))::INT AS position,
       final_state, value
FROM scores
QUALIFY position <= 19
