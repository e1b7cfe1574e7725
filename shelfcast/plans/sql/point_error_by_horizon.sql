-- uses: mean_points, series_scale_profile
SELECT lvl, h, count(*) AS n_points, avg(mean) AS mean_forecast, avg(units) AS mean_actual,
       avg(abs(units - mean)) AS mae, sqrt(avg(pow(units - mean, 2))) AS rmse,
       avg(abs(units - mean) / nullif(wt, 0)) AS scaled_mae
FROM mean_points JOIN series_scale_profile USING (lvl, id)
GROUP BY ALL
