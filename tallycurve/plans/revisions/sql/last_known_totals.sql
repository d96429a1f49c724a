-- uses: merge_case_updates
WITH spans AS (
    SELECT var_name, country, date AS reported, var,
           coalesce(
               lead(date) OVER (PARTITION BY var_name, region, country ORDER BY date) - 1,
               (SELECT max(date) FROM merge_case_updates)
           ) AS through
    FROM merge_case_updates
    WHERE var IS NOT NULL
), known AS (
    SELECT *, unnest(generate_series(reported, through, INTERVAL 1 DAY))::DATE AS date FROM spans
)
SELECT var_name, country, date, count(*) AS places, sum(var)::BIGINT AS var,
       count(*) FILTER (reported < date) AS carried_places,
       coalesce(sum(var) FILTER (reported < date), 0)::BIGINT AS carried_var
FROM known
GROUP BY var_name, country, date
