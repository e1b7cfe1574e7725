-- uses: series_tokens
WITH counted AS (
    SELECT token, count(DISTINCT (lvl, id)) AS n_series, count(*) AS n_uses, count(*) OVER () AS vocabulary_size
    FROM (SELECT lvl, id, unnest(tokens) AS token FROM series_tokens) GROUP BY token
), coded AS (
    SELECT *, ('0x' || left(md5(lower(token)), 8))::BIGINT % (vocabulary_size - 1) + 1 AS code FROM counted
)
SELECT token, n_series, n_uses, code, count(*) OVER (PARTITION BY code) AS n_sharing, vocabulary_size,
       (SELECT max(len(tokens)) FROM series_tokens)::INT AS max_tokens
FROM coded
