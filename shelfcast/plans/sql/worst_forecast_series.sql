-- uses: archive_losses
SELECT model, lvl, (row_number() OVER (PARTITION BY model, lvl ORDER BY round(loss, 6) DESC, id))::INT AS place,
       id, loss, n_points
FROM (SELECT model, lvl, id, avg(loss) AS loss, count(DISTINCT (origin_day, h)) AS n_points
      FROM archive_losses GROUP BY ALL)
QUALIFY place <= 20
