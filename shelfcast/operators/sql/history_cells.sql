-- The wide history with one row per cell, nulls kept.
SELECT id AS row_id, item_id, store_id, substr(label, 3)::INT AS day, units
FROM unit_history UNPIVOT INCLUDE NULLS (units FOR label IN (COLUMNS('^d_\d+$')))
