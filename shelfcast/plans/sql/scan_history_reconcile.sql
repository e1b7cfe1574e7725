-- uses: history_cells, stream_daily_units
SELECT item_id, store_id, day, c.units AS history_units, coalesce(s.units, 0) AS scan_units,
       CASE WHEN row_id IS NULL THEN 'unknown_pair' WHEN c.units IS NULL THEN 'null_cell'
            WHEN s.units IS NULL THEN 'no_scans' ELSE 'differs' END AS status
FROM history_cells c FULL JOIN stream_daily_units s USING (item_id, store_id, day)
WHERE day BETWEEN 1774 AND 1941 AND c.units IS DISTINCT FROM coalesce(s.units, 0)
