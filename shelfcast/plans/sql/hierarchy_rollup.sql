-- uses: series_members, history_cells
SELECT lvl, id, state_id, m.store_id, cat_id, dept_id, m.item_id, day, coalesce(sum(units), 0)::BIGINT AS units
FROM series_members m JOIN history_cells USING (row_id)
GROUP BY ALL
