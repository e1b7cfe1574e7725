-- uses: counted_scans
SELECT lvl, id, day, sum(units)::BIGINT AS units, count(*) AS n_scans
FROM (
    SELECT day, units, lvl::INT AS lvl,
           ['Total_X', state_id || '_X', store_id || '_X', cat_id || '_X', dept_id || '_X',
            state_id || '_' || cat_id, state_id || '_' || dept_id, store_id || '_' || cat_id,
            store_id || '_' || dept_id, item_id || '_X', state_id || '_' || item_id,
            item_id || '_' || store_id][lvl] AS id
    FROM counted_scans, range(1, 13) levels(lvl)
)
WHERE id IS NOT NULL
GROUP BY ALL
