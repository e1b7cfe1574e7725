-- The flat baseline of every series, as of four origins.
-- uses: series_days
WITH days AS (
    SELECT origin_day::INT AS origin_day, lvl, id, change,
           CASE WHEN day >= first_sale THEN units END AS active,
           CASE WHEN day >= first_sale + 4 THEN units END AS label
    FROM series_days JOIN range(1829, 1914, 28) origins(origin_day) ON day <= origin_day
), means AS (
    SELECT origin_day, lvl, id, coalesce(sum(label) / count(label), avg(active), 0) AS mean, avg(change) AS scale
    FROM days GROUP BY ALL
), floors AS (
    SELECT origin_day, lvl, id, mean, scale, min(nullif(pow(label - mean, 2), 0)) / 2 AS l2
    FROM days JOIN means USING (origin_day, lvl, id) GROUP BY ALL
), logs AS (
    SELECT origin_day, lvl, id, mean, scale, l2, avg(ln(pow(label - mean, 2) + l2)) AS g
    FROM days JOIN floors USING (origin_day, lvl, id) GROUP BY ALL
)
SELECT *, coalesce(sqrt(exp(g - l2)), 0) AS sigma_default, sqrt(greatest(exp(g) - l2, 0)) AS sigma_inverse FROM logs
