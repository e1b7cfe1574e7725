-- uses: series_days, known_series
SELECT lvl, id, n_members, first_sale AS first_sale_day, max(day) FILTER (units > 0) AS last_sale_day,
       sum(units)::BIGINT AS total_units, (count(*) FILTER (units = 0 AND day >= first_sale))::INT AS zero_days,
       sum(change) / 1940 AS wt, sum(change) FILTER (day <= 1913) / 1912 AS wt_train
FROM series_days JOIN known_series USING (lvl, id)
GROUP BY lvl, id, n_members, first_sale
