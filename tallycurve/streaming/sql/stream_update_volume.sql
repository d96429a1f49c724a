-- uses: cell_updates
SELECT country, date_trunc('hour', published_at) AS hour_start, count(*) AS updates,
       count(*) FILTER (published_at::DATE - date > 1) AS back_dated,
       count(*) FILTER (var IS NULL) AS withdrawn
FROM cell_updates
GROUP BY ALL
