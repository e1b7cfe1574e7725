-- uses: history_cells
WITH cells AS (
    SELECT 'unit_history' AS table_name, 'd_' || day AS column_name, units::BIGINT AS value FROM history_cells
    UNION ALL
    SELECT 'retail_calendar', name, value
    FROM retail_calendar UNPIVOT (value FOR name IN (wm_yr_wk, wday, month, year, snap_av, snap_ke, snap_zo))
)
SELECT table_name, column_name, min(value) AS min_value, max(value) AS max_value, count(*) - count(value) AS null_count,
       CASE WHEN min_value > -128 AND max_value < 127 THEN 'tinyint'
            WHEN min_value > -32768 AND max_value < 32767 THEN 'smallint'
            WHEN min_value IS NULL OR min_value > -2147483648 AND max_value < 2147483647 THEN 'int'
            ELSE 'bigint' END AS narrow_type
FROM cells GROUP BY table_name, column_name
