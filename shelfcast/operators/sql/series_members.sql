-- Every history row beside each series that it belongs to.
SELECT * FROM (
    SELECT id AS row_id, lvl::INT AS lvl,
           ['Total_X', state_id || '_X', store_id || '_X', cat_id || '_X', dept_id || '_X',
            state_id || '_' || cat_id, state_id || '_' || dept_id, store_id || '_' || cat_id,
            store_id || '_' || dept_id, item_id || '_X', state_id || '_' || item_id,
            item_id || '_' || store_id][lvl] AS id,
           CASE WHEN lvl IN (2, 6, 7, 11) THEN state_id END AS state_id,
           CASE WHEN lvl IN (3, 8, 9, 12) THEN store_id END AS store_id,
           CASE WHEN lvl IN (4, 6, 8) THEN cat_id END AS cat_id,
           CASE WHEN lvl IN (5, 7, 9) THEN dept_id END AS dept_id,
           CASE WHEN lvl IN (10, 11, 12) THEN item_id END AS item_id
    FROM unit_history, range(1, 13) levels(lvl)
)
WHERE id IS NOT NULL
