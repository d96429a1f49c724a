-- uses: double_count_audit
WITH shown AS (
    SELECT var_name, date, sum(var)::BIGINT AS var
    FROM area_cells
    WHERE country = 'US' AND var IS NOT NULL
    GROUP BY ALL
), doubled AS (
    SELECT var_name, date, sum(counted_twice)::BIGINT AS twice FROM double_count_audit GROUP BY ALL
)
SELECT shown.*, var - coalesce(twice, 0) AS net_var
FROM shown LEFT JOIN doubled USING (var_name, date)
