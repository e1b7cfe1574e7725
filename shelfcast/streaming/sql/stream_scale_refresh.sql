-- uses: revised_rollup
SELECT lvl, id, sum(new_units)::BIGINT AS total_units, min(day) FILTER (new_units > 0) AS first_sale_day,
       sum(change) / 1940 AS wt, sum(n_cells)::BIGINT AS n_revised_cells
FROM (SELECT *, abs(new_units - lag(new_units) OVER (PARTITION BY lvl, id ORDER BY day)) AS change FROM revised_rollup)
GROUP BY ALL
