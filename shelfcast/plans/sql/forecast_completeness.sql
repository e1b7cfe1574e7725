-- uses: known_series, usable_quantiles
WITH runs AS (
    SELECT origin_day, lvl, id,
           CASE WHEN e.id IS NULL THEN 'unknown' WHEN p.id IS NULL THEN 'absent' ELSE 'partial' END AS status
    FROM (SELECT * FROM known_series JOIN (SELECT DISTINCT origin_day, lvl FROM past_quantiles) USING (lvl)) e
    FULL JOIN (SELECT DISTINCT origin_day, lvl, id FROM past_quantiles) p USING (origin_day, lvl, id)
)
SELECT origin_day, lvl, id, status, count(scaled_quantiles)::INT AS usable_steps,
       (min(h) FILTER (scaled_quantiles IS NULL))::INT AS first_missing_h
FROM runs CROSS JOIN range(1, 57) steps(h) LEFT JOIN usable_quantiles USING (origin_day, lvl, id, h)
GROUP BY ALL
HAVING status = 'unknown' OR usable_steps < 56
