-- The full rollup before and after the winning revisions. A pair's row with the least id takes the whole change.
-- uses: series_members, history_cells, history_revision_merge
SELECT lvl, id, day,
       sum(coalesce(units, 0))::BIGINT AS old_units,
       sum(coalesce(units, 0) + coalesce(change, 0))::BIGINT AS new_units,
       count(change) AS n_cells
FROM history_cells
LEFT JOIN (
    SELECT row_id, day, coalesce(new_units, 0)::BIGINT - coalesce(old_units, 0) AS change
    FROM history_revision_merge
    JOIN (SELECT item_id, store_id, min(id) AS row_id FROM unit_history GROUP BY ALL) USING (item_id, store_id)
) USING (row_id, day)
JOIN series_members USING (row_id)
GROUP BY ALL
