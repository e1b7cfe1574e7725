-- uses: series_scale_profile, hierarchy_rollup
SELECT lvl, id, day::SMALLINT AS day, units::FLOAT AS units, wt::FLOAT AS wt,
       row_number() OVER (ORDER BY id, lvl, day) AS position
FROM series_scale_profile JOIN range(1000, 1970) days(day) ON day >= first_sale_day
LEFT JOIN hierarchy_rollup USING (lvl, id, day)
