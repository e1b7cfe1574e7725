-- uses: history_cells
SELECT item_id, store_id, day, c.units AS old_units, r.units AS new_units, revision_id,
       count(*) OVER (PARTITION BY item_id, store_id, day) AS n_revisions
FROM (SELECT DISTINCT *, day_num AS day FROM count_revisions) r JOIN history_cells c USING (item_id, store_id, day)
QUALIFY row_number() OVER (PARTITION BY item_id, store_id, day ORDER BY revised_at DESC, revision_id DESC) = 1
