-- uses: archive_losses
SELECT model, coalesce(a.lvl, 0) AS lvl, coalesce(a.quantile, 'all') AS quantile,
       count(*) AS n_values, avg(loss) AS loss
FROM archive_losses a GROUP BY model, CUBE (a.lvl, a.quantile)
