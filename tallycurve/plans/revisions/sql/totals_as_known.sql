-- uses: cell_updates
WITH known AS (
    SELECT *
    FROM (SELECT DISTINCT published_at::DATE AS as_of FROM cell_updates)
    JOIN cell_updates ON published_at::DATE <= as_of
    QUALIFY row_number() OVER (
        PARTITION BY as_of, var_name, region, country, date
        ORDER BY published_at DESC, update_id DESC
    ) = 1
)
SELECT as_of, country, var_name, date, count(*) AS places, sum(var)::BIGINT AS var
FROM known
GROUP BY ALL
