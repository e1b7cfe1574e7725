-- uses: series_scale_profile, hierarchy_rollup
WITH measured AS (
    SELECT lvl, id,
           (count(*) FILTER (units > 0))::INTEGER AS selling_days,
           count(*) FILTER (day >= first_sale_day) / nullif(selling_days, 0) AS days_per_sale,
           selling_days * sum(pow(units, 2)) FILTER (units > 0) / pow(sum(units) FILTER (units > 0), 2) - 1
               AS size_variation
    FROM hierarchy_rollup JOIN series_scale_profile USING (lvl, id)
    WHERE day <= 1913
    GROUP BY lvl, id
)
SELECT *,
       CASE WHEN selling_days = 0 THEN 'never_sold'
            WHEN days_per_sale >= 1.32 THEN if(size_variation >= 0.49, 'lumpy', 'intermittent')
            ELSE if(size_variation >= 0.49, 'erratic', 'smooth')
       END AS pattern
FROM measured
