-- uses: feed_cells, current_updates
SELECT var_name, region, country, date,
       last(var ORDER BY update_id NULLS FIRST) AS var, max(update_id) AS update_id,
       CASE WHEN count(*) = 2 THEN 'updated'
            WHEN count(update_id) = 1 THEN 'inserted'
            ELSE 'kept' END AS action
FROM (FROM feed_cells UNION ALL BY NAME FROM current_updates)
GROUP BY var_name, region, country, date
