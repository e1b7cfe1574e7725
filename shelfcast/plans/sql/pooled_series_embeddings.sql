-- uses: series_token_codes
SELECT lvl, id, dim::INT AS dim, round(avg(weights[dim + 1]), 8) AS value
FROM series_token_codes JOIN network_weights ON tensor = 'embedding' AND row_index = code, range(200) dims(dim)
GROUP BY ALL
