-- uses: feed_cells
SELECT date, sum(var)::BIGINT AS var FROM feed_cells WHERE country = 'US' GROUP BY date
