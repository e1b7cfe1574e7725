-- uses: scaled_lag_dataset
SELECT lvl, split, count(*) AS n_rows, count(DISTINCT id) AS n_series, min(day) AS first_day, max(day) AS last_day,
       min(wt) AS min_wt, max(wt) AS max_wt, count(*) - count(scaled) AS n_missing, avg(scaled) AS mean_scaled,
       max(scaled) AS max_scaled
FROM scaled_lag_dataset GROUP BY ALL
