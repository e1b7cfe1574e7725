-- uses: series_days
SELECT lvl, id, max(units) FILTER (day = 1913) AS lag1, max(units) FILTER (day = 1912) AS lag2,
       max(units) FILTER (day = 1911) AS lag3, max(units) FILTER (day = 1910) AS lag4, count(*)::INT AS n_values
FROM series_days WHERE day BETWEEN 1910 AND 1913 AND day >= first_sale
GROUP BY ALL
