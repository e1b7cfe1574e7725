-- Each series' days, with its first sale and the absolute change since the day before.
-- uses: hierarchy_rollup
SELECT lvl, id, state_id, day, units,
       min(day) FILTER (units > 0) OVER (PARTITION BY lvl, id) AS first_sale,
       abs(units - lag(units) OVER (PARTITION BY lvl, id ORDER BY day)) AS change
FROM hierarchy_rollup
