-- uses: feed_cells, state_days
WITH written AS (
    SELECT string_split(region, ',')[2] AS text, true AS label
    FROM (SELECT DISTINCT region FROM feed_cells WHERE country = 'US')
    UNION ALL
    SELECT state, false FROM state_days
), used AS (
    SELECT regexp_replace(text, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS code, label
    FROM written
    WHERE code <> ''
)
SELECT code, name, count(*) FILTER (label) AS labels, count(*) FILTER (NOT label) AS test_rows
FROM state_codes FULL JOIN used USING (code)
GROUP BY ALL
