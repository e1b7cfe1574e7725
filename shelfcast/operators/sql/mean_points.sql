-- Every finite stored mean of a known series on an observed day, beside what sold.
-- uses: hierarchy_rollup
SELECT origin_day, m.lvl, m.id, h, mean, units
FROM (SELECT DISTINCT origin_day, lvl, id, h::INT AS h, means[h] AS mean FROM past_means, range(1, 29) steps(h)) m
JOIN hierarchy_rollup r ON r.lvl = m.lvl AND r.id = m.id AND r.day = origin_day + h
WHERE isfinite(mean)
