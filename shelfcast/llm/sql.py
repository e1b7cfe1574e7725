"""DuckDB reference queries for validating the reports that can be fully expressed in SQL."""

QUALITY_VERDICTS = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, doc_id, coalesce(text, '') AS body,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(coalesce(text, ''), chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')]
               AS lines
    FROM documents
),
places AS (SELECT row_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
windows AS (
    SELECT row_id, place, word || ' ' || lead(word) OVER along || ' ' || lead(word, 2) OVER along AS phrase
    FROM places WINDOW along AS (PARTITION BY row_id ORDER BY place)
),
repeated AS (
    SELECT row_id, place FROM windows WHERE phrase IS NOT NULL QUALIFY count(*) OVER (PARTITION BY row_id, phrase) > 1
),
covered AS (SELECT row_id, count(DISTINCT place + step) AS n FROM repeated, range(3) AS steps(step) GROUP BY row_id),
top_words AS (
    SELECT row_id, max(n) AS n FROM (SELECT row_id, count(*) AS n FROM places GROUP BY row_id, word) GROUP BY row_id
),
counts AS (
    SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           len(lines) AS n_lines, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(covered.n, 0) AS n_repeat_words, coalesce(top_words.n, 0) AS n_top_word,
           len([w FOR w IN words IF regexp_matches(w, '[A-Za-z]|[^\x00-\x7F]')]) AS n_lettered_words,
           len([w FOR w IN words IF regexp_matches(w, '[A-Z]') AND NOT regexp_matches(w, '[a-z]')]) AS n_capital_words
    FROM texts LEFT JOIN covered USING (row_id) LEFT JOIN top_words USING (row_id)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
       NOT base_failed AND 100 * n_dup_lines <= 40 * n_lines AND 100 * n_top_word <= 30 * n_words
           AND word_chars BETWEEN 3 * n_words AND 12 * n_words AND 100 * n_symbols <= 10 * n_words
           AND 100 * n_lettered_words >= 70 * n_words AND 100 * n_capital_words <= 50 * n_words AS kept
FROM counts
"""

NEAREST_EMBEDDINGS = """
WITH vectors AS (
    SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF x IS NULL OR NOT isfinite(x)]) = 0
),
scores AS (
    SELECT query.vec_id AS query_id, other.vec_id, list_dot_product(query.vector, other.vector)::BIGINT AS score
    FROM vectors AS query JOIN vectors AS other ON query.vec_id <> other.vec_id
    WHERE query.vec_id % 20 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank, vec_id, score
FROM scores
QUALIFY rank <= 20
"""
