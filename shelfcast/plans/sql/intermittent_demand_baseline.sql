-- uses: series_scale_profile, hierarchy_rollup
WITH lists AS (
    SELECT lvl, id,
           list((units > 0)::DOUBLE ORDER BY day) FILTER (day >= first_sale_day) AS sold,
           list(units::DOUBLE ORDER BY day) FILTER (units > 0) AS sizes
    FROM hierarchy_rollup JOIN series_scale_profile USING (lvl, id)
    WHERE day <= 1913
    GROUP BY lvl, id
), levels AS (
    SELECT lvl, id,
           coalesce(list_reduce(sold, lambda so_far, today: 0.95 * so_far + 0.05 * today), 0) AS sale_chance,
           list_reduce(sizes, lambda so_far, today: 0.95 * so_far + 0.05 * today) AS sale_size
    FROM lists
)
SELECT *, coalesce(sale_chance * sale_size, 0) AS mean FROM levels
