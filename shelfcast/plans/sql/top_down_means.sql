-- uses: hierarchy_rollup
WITH runs AS (
    SELECT DISTINCT origin_day, id AS item, means FROM past_means WHERE lvl = 10 AND origin_day BETWEEN 1 AND 1941
), stores AS (
    SELECT origin_day, item, lvl, id, greatest(sum(units), 0) AS sold
    FROM hierarchy_rollup JOIN runs ON item = item_id || '_X' AND day BETWEEN origin_day - 55 AND origin_day
    WHERE lvl = 12
    GROUP BY ALL
), shares AS (
    SELECT *, coalesce(sold / nullif(sum(sold) OVER run, 0), 1 / count(*) OVER run) AS share
    FROM stores
    WINDOW run AS (PARTITION BY origin_day, item)
)
SELECT origin_day, lvl, id, h::INTEGER AS h, share, share * means[h] AS mean
FROM shares JOIN runs USING (origin_day, item), range(1, 29) AS steps(h)
WHERE isfinite(means[h])
