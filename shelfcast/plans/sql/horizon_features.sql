-- uses: day_features
SELECT lvl, id, day - 1913 AS h, * EXCLUDE (lvl, id) FROM day_features WHERE day > 1913
