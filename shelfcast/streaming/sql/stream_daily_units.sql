-- uses: counted_scans
SELECT item_id, store_id, day, sum(units)::BIGINT AS units, count(*) AS n_scans FROM counted_scans GROUP BY ALL
