-- uses: feed_cells
SELECT sum(var)::BIGINT AS var FROM feed_cells WHERE country = 'US'
