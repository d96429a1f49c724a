-- uses: feed_cells
SELECT row_number() OVER (
           ORDER BY list_position(['conf', 'death', 'recovered'], var_name),
                    region NULLS LAST, country NULLS LAST, date
       ) AS position,
       var_name, region, country, date, var
FROM feed_cells
