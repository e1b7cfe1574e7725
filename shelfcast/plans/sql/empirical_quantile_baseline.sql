-- uses: series_days, calendar_days
SELECT lvl, id, wday, n::INT AS n_days,
       ordered[ceil(0.005 * n)::INT] AS q005, ordered[ceil(0.025 * n)::INT] AS q025,
       ordered[ceil(0.165 * n)::INT] AS q165, ordered[ceil(0.250 * n)::INT] AS q250,
       ordered[ceil(0.500 * n)::INT] AS q500, ordered[ceil(0.750 * n)::INT] AS q750,
       ordered[ceil(0.835 * n)::INT] AS q835, ordered[ceil(0.975 * n)::INT] AS q975,
       ordered[ceil(0.995 * n)::INT] AS q995
FROM (
    SELECT lvl, id, wday, count(*) AS n, list(units ORDER BY units) AS ordered
    FROM series_days JOIN calendar_days USING (day) WHERE day BETWEEN first_sale AND 1913 GROUP BY ALL
)
