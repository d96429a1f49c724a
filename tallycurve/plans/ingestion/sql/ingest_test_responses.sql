WITH arrays AS (
    SELECT response_id, make_timestamp(epoch_us(fetched_at)) AS fetched_at,
           CASE WHEN json_valid(body) THEN json_extract(body, '$[*]') END AS objects
    FROM test_responses
    WHERE status = 200
), records AS (
    SELECT response_id, generate_subscripts(objects, 1)::INT AS record_no, fetched_at,
           unnest(objects) AS record
    FROM arrays
    WHERE list_bool_and([json_type(element) = 'OBJECT' FOR element IN objects])
), typed AS (
    SELECT response_id, record_no, fetched_at, record ->> 'state' AS state,
           CASE WHEN regexp_full_match(record ->> 'date', '\d{8}') AND (record ->> 'date') >= '0001'
                THEN try_strptime(record ->> 'date', '%Y%m%d')::DATE END AS date,
           [
               TRY_CAST(regexp_extract(record ->> field, '^(-?\d+)(\.0)?$', 1) AS BIGINT)
               FOR field IN ['positive', 'negative', 'pending', 'hospitalized', 'death', 'total']
           ] AS counts,
           CASE WHEN regexp_full_match(record ->> 'dateChecked', '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ')
                THEN try_strptime(record ->> 'dateChecked', '%Y-%m-%dT%H:%M:%SZ') END AS checked
    FROM records
)
SELECT response_id, record_no, fetched_at, state, date,
       counts[1] AS positive, counts[2] AS negative, counts[3] AS pending,
       counts[4] AS hospitalized, counts[5] AS death, counts[6] AS total, checked AS date_checked
FROM typed
WHERE state <> '' AND date IS NOT NULL
