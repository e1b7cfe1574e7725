-- uses: hierarchy_rollup
WITH lulls AS (
    SELECT lvl, id, day + 1 AS first_day,
           lead(day, 1, 1942) OVER (PARTITION BY id ORDER BY day) - 1 AS last_day,
           1942 - min(day) OVER series AS n_active,
           count(*) OVER series AS n_sales,
           sum(units) OVER series AS sold
    FROM hierarchy_rollup
    WHERE lvl = 12 AND units > 0
    WINDOW series AS (PARTITION BY id)
), measured AS (
    SELECT *, last_day - first_day + 1 AS n_days, n_active - n_days AS other_days FROM lulls
)
SELECT lvl, id, first_day, last_day, last_day = 1941 AS is_open, sold / other_days * n_days AS lost_units
FROM measured
WHERE n_sales * pow((other_days - n_sales + 1) / (other_days + 2), n_days) < 0.001
