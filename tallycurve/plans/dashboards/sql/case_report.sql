-- uses: area_cells
WITH views AS (
    SELECT selection_id FROM area_selections UNION SELECT NULL
), names (var_name, prefix) AS (
    VALUES ('conf', 'confirmed'), ('death', 'death'), ('recovered', 'recovered')
), home AS (
    SELECT *, date = (SELECT max(date) FROM area_cells) AS latest
    FROM area_cells
    WHERE country = 'US'
), shown AS (
    SELECT NULL::BIGINT AS selection_id, * FROM home
    UNION ALL
    SELECT selection_id, home.*
    FROM home
    JOIN (SELECT DISTINCT * FROM area_selections) AS pick
        ON pick.final_state IS NOT DISTINCT FROM home.final_state
), scores AS (
    SELECT selection_id, final_state,
           unnest(['top_new', 'top_overall']) AS sheet,
           unnest([sum(new_cases_t0), sum(var)]) AS value
    FROM shown
    WHERE latest AND var_name = 'conf'
    GROUP BY selection_id, final_state
)
SELECT selection_id, prefix || '_total' AS sheet,
       NULL::DATE AS date, NULL::INT AS position, NULL::VARCHAR AS final_state,
       (SELECT sum(var) FROM shown
        WHERE latest AND shown.var_name = names.var_name
          AND shown.selection_id IS NOT DISTINCT FROM views.selection_id)::DOUBLE AS value
FROM views, names
UNION ALL
SELECT selection_id, prefix || '_trend', date, NULL, NULL, sum(var)
FROM shown JOIN names USING (var_name)
GROUP BY selection_id, prefix, date
UNION ALL
SELECT selection_id, 'growth_trend', date, NULL, NULL,
       sum(new_cases_t0) / nullif(sum(new_cases_t1), 0)
FROM shown
WHERE var_name = 'conf' AND date >= DATE '2020-02-19'
GROUP BY selection_id, date
UNION ALL
SELECT selection_id, sheet, NULL,
       (row_number() OVER (
           PARTITION BY selection_id, sheet ORDER BY value DESC NULLS LAST, final_state NULLS LAST
       ))::INT AS position,
       final_state, value
FROM scores
QUALIFY position <= 19
