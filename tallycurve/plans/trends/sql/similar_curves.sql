-- The brute-force search, which the job's pruned search must equal.
-- uses: country_curves
WITH pairs AS (
    SELECT one.country, other.country AS neighbour,
           list_distance(one.curve, other.curve) AS distance
    FROM country_curves AS one
    JOIN country_curves AS other ON other.country <> one.country
)
SELECT country,
       (row_number() OVER (PARTITION BY country ORDER BY distance, neighbour))::INT AS position,
       neighbour, distance
FROM pairs
QUALIFY position <= 5
