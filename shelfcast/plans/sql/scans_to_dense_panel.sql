-- uses: stream_daily_units
SELECT item_id, store_id, day::INT AS day, CASE WHEN day <= 1941 THEN coalesce(units, 0) END AS units,
       CASE WHEN day <= 1941 THEN coalesce(n_scans, 0) END AS n_scans
FROM (SELECT DISTINCT item_id, store_id FROM unit_history) CROSS JOIN range(1774, 1970) days(day)
LEFT JOIN stream_daily_units USING (item_id, store_id, day)
