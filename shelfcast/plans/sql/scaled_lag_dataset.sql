-- uses: series_scale_profile, hierarchy_rollup, calendar_days
WITH lagged AS (
    SELECT lvl, id, day::INT AS day, units, wt,
           lag(units, 28) OVER w / wt AS lag28, lag(units, 35) OVER w / wt AS lag35,
           lag(units, 42) OVER w / wt AS lag42, lag(units, 49) OVER w / wt AS lag49,
           lag(units, 56) OVER w / wt AS lag56, lag(units, 63) OVER w / wt AS lag63
    FROM series_scale_profile JOIN range(1000, 1970) days(day) ON day >= first_sale_day
    LEFT JOIN hierarchy_rollup USING (lvl, id, day)
    WHERE wt > 0
    WINDOW w AS (PARTITION BY lvl, id ORDER BY day)
), coded AS (
    SELECT * REPLACE (
        if(event_name_1 IS NULL, -1, dense_rank() OVER (ORDER BY event_name_1 NULLS LAST) - 1)::INT AS event_name_1,
        if(event_type_1 IS NULL, -1, dense_rank() OVER (ORDER BY event_type_1 NULLS LAST) - 1)::INT AS event_type_1,
        if(event_name_2 IS NULL, -1, dense_rank() OVER (ORDER BY event_name_2 NULLS LAST) - 1)::INT AS event_name_2,
        if(event_type_2 IS NULL, -1, dense_rank() OVER (ORDER BY event_type_2 NULLS LAST) - 1)::INT AS event_type_2
    ) FROM calendar_days
)
SELECT lvl, id, day,
       CASE WHEN day <= 1913 THEN 'train' WHEN day <= 1941 THEN 'validation' ELSE 'evaluation' END AS split,
       units, wt, units / wt AS scaled, wday, month, year - 2011 AS year_frm,
       event_name_1, event_type_1, event_name_2, event_type_2, snap_av, snap_ke, snap_zo,
       lag28, lag35, lag42, lag49, lag56, lag63,
       (dayofyear(date) - 183) / (SELECT stddev_pop(n) FROM range(1, 366) numbers(n)) AS day_of_year_s
FROM lagged JOIN coded USING (day)
WHERE lag63 IS NOT NULL
