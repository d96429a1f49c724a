-- The one test record that counts for each state and date.
-- uses: dated_test_feed
SELECT state, day AS date, positive, negative, pending, hospitalized, death, total,
       make_timestamp(epoch_us(date_checked)) AS date_checked
FROM dated_test_feed AS feed
WHERE state <> '' AND day IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY state, day
    ORDER BY feed.date_checked DESC NULLS LAST, positive DESC NULLS LAST, negative DESC NULLS LAST,
             pending DESC NULLS LAST, hospitalized DESC NULLS LAST, death DESC NULLS LAST,
             total DESC NULLS LAST
) = 1
