-- uses: known_series
SELECT lvl, id, [piece FOR piece IN string_split(id, '_') IF piece <> ''] AS tokens FROM known_series
