-- uses: forecast_moment_alignment, series_members
SELECT origin_day, above.lvl, above.id, h, round(sum(mean), 6) AS mean, round(sum(variance), 6) AS variance,
       count(*) AS n_forecast, n_members
FROM forecast_moment_alignment f
JOIN (
    SELECT *, count(*) OVER (PARTITION BY lvl, id) AS n_members
    FROM (SELECT DISTINCT pair.id AS pair_id, series.lvl, series.id
          FROM series_members pair JOIN series_members series USING (row_id) WHERE pair.lvl = 12)
) above ON f.lvl = 12 AND f.id = above.pair_id
WHERE status = 'ok'
GROUP BY ALL
