-- uses: hierarchy_rollup
WITH sums AS (
    SELECT lvl::INT AS lvl, day::INT AS day, count(id) AS n_series, count(*) FILTER (units > 0) AS n_selling,
           coalesce(sum(units), 0)::BIGINT AS level_units
    FROM range(1, 13) levels(lvl) CROSS JOIN range(1, 1942) days(day) LEFT JOIN hierarchy_rollup USING (lvl, day)
    GROUP BY ALL
)
SELECT s.*, t.level_units AS total_units, t.level_units - s.level_units AS gap, gap = 0 AS coherent
FROM sums s JOIN sums t ON t.day = s.day AND t.lvl = 1
