-- uses: series_members
SELECT lvl, id, state_id, store_id, item_id, count(*) AS n_members FROM series_members GROUP BY ALL
