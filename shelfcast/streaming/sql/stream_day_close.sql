-- uses: counted_scans
SELECT store_id, day, sum(if(late, 0, units))::BIGINT AS closed_units, count(*) FILTER (NOT late) AS closed_scans,
       sum(if(late, units, 0))::BIGINT AS late_units, count(*) FILTER (late) AS late_scans
FROM (SELECT *, sent_at >= date_trunc('day', sold_at) + INTERVAL 96 HOURS AS late FROM counted_scans)
GROUP BY ALL
