-- uses: archive_losses
SELECT lvl, id, count(*) // 9 AS n_points, avg(g.loss) AS gaussian_loss, avg(n.loss) AS network_loss,
       if(gaussian_loss - network_loss > 1e-9, 'network', 'gaussian') AS winner
FROM archive_losses g JOIN archive_losses n USING (origin_day, lvl, id, h, quantile)
WHERE g.model = 'gaussian' AND n.model = 'network'
GROUP BY lvl, id
