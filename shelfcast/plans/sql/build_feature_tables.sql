-- uses: series_days, day_features
SELECT * FROM (
    SELECT lvl, id, day, units AS label, lag(units, 1) OVER w AS lag1, lag(units, 2) OVER w AS lag2,
           lag(units, 3) OVER w AS lag3, lag(units, 4) OVER w AS lag4
    FROM series_days WHERE day BETWEEN first_sale AND 1913
    WINDOW w AS (PARTITION BY lvl, id ORDER BY day)
) JOIN day_features USING (lvl, id, day)
WHERE lag4 IS NOT NULL
