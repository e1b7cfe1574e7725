-- uses: series_tokens
SELECT lvl, id, place::INT AS position, lower(tokens[place]) AS token,
       coalesce(('0x' || left(md5(token), 8))::BIGINT % 835 + 1, 0)::INT AS code
FROM series_tokens, (SELECT unnest(generate_series(1, max(len(tokens)))) AS place FROM series_tokens)
