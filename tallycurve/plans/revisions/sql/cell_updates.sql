-- The update log without repeated deliveries.
SELECT DISTINCT var_name, nullif(state, '') AS region, nullif(country, '') AS country, date, var,
       make_timestamp(epoch_us(published_at)) AS published_at, update_id
FROM case_updates
