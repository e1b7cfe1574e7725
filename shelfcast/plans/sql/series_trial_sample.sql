-- uses: series_scale_profile
SELECT lvl, id, (row_number() OVER (PARTITION BY lvl ORDER BY md5(id), id))::INT AS draw,
       count(*) OVER (PARTITION BY lvl) AS level_size, level_size / least(level_size, 100) AS weight, total_units
FROM series_scale_profile
QUALIFY draw <= 100
