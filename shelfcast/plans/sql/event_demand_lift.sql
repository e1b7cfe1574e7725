-- uses: series_days, calendar_days
WITH active AS (
    SELECT lvl, id, day, units, event_name_1, event_name_2
    FROM series_days JOIN calendar_days USING (day) WHERE day >= first_sale
), named AS (
    SELECT lvl, id, event_name, count(*)::INT AS event_days, avg(units) AS event_mean
    FROM (SELECT DISTINCT lvl, id, day, units, unnest([event_name_1, event_name_2]) AS event_name FROM active)
    WHERE event_name IS NOT NULL GROUP BY ALL
), plain AS (
    SELECT lvl, id, avg(units) AS plain_mean FROM active WHERE coalesce(event_name_1, event_name_2) IS NULL GROUP BY ALL
)
SELECT *, event_mean / nullif(plain_mean, 0) AS lift FROM named LEFT JOIN plain USING (lvl, id)
