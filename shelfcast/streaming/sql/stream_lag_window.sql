-- uses: counted_scans
SELECT item_id, store_id, last_day,
       sum(if(day = last_day, units, 0))::BIGINT AS lag1, sum(if(day = last_day - 1, units, 0))::BIGINT AS lag2,
       sum(if(day = last_day - 2, units, 0))::BIGINT AS lag3, sum(if(day = last_day - 3, units, 0))::BIGINT AS lag4,
       count(*) AS n_scans
FROM (SELECT *, max(day) OVER (PARTITION BY item_id, store_id) AS last_day FROM counted_scans)
GROUP BY ALL
