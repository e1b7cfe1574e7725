-- uses: archive_losses, daily_revenue
SELECT model, origin_day, lvl, count(*) AS n_series, sum(weight) AS revenue,
       sum(weight * loss) / nullif(sum(weight), 0) AS weighted_loss, avg(loss) AS plain_loss
FROM (
    SELECT model, origin_day, lvl, id, loss,
           greatest(0, sum(revenue) FILTER (day BETWEEN origin_day - 27 AND origin_day)) AS weight
    FROM (SELECT model, origin_day, lvl, id, avg(loss) AS loss FROM archive_losses GROUP BY ALL)
    JOIN daily_revenue USING (lvl, id)
    GROUP BY ALL
)
GROUP BY ALL
