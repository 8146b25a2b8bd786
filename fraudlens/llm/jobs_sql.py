"""Brute-force DuckDB reference queries that reproduce the output of selected jobs with their default settings."""

_WORDS_CTE = r"""
words AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), tokens AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM words
)"""

SHINGLE_COMPONENTS_SQL = f"""
WITH RECURSIVE {_WORDS_CTE}, shingles AS (
    SELECT DISTINCT doc_id,
        concat_ws(' ', word, lead(word) OVER text, lead(word, 2) OVER text, lead(word, 3) OVER text) AS shingle
    FROM tokens WINDOW text AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY row_number() OVER text <= greatest(n_words - 3, 1)
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), links AS (
    SELECT one, other
    FROM (
        SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
        FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
    ) JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 85 * (a.n_shingles + b.n_shingles - shared)
), reach AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION SELECT doc_id, other FROM reach JOIN links ON one = reached
)
SELECT doc_id, n_shingles, min(reached) AS component_id FROM sizes JOIN reach USING (doc_id) GROUP BY ALL
"""

LEAVE_ONE_OUT_SCORES_SQL = f"""
WITH {_WORDS_CTE}, contexts AS (
    SELECT *, lag(word) OVER text AS previous, lag(word, 2) OVER text AS earlier
    FROM tokens WINDOW text AS (PARTITION BY doc_id ORDER BY place)
), elsewhere AS (
    SELECT doc_id, place, count(*) OVER () - n_words AS total,
        count(*) OVER (PARTITION BY word) - count(*) OVER (PARTITION BY doc_id, word) AS unigram,
        count(previous) OVER (PARTITION BY previous, word)
            - count(previous) OVER (PARTITION BY doc_id, previous, word) AS bigram,
        count(earlier) OVER (PARTITION BY earlier, previous, word)
            - count(earlier) OVER (PARTITION BY doc_id, earlier, previous, word) AS trigram
    FROM contexts
), scored AS (
    SELECT doc_id, (place > 2 AND trigram = 0)::INT + (place > 1 AND bigram = 0)::INT AS backoffs,
        ln(CASE WHEN trigram > 0 THEN trigram / lag(bigram) OVER text
            WHEN bigram > 0 THEN bigram / lag(unigram) OVER text
            ELSE (unigram + 1) / (total + 1) END) + backoffs * ln(0.4) AS word_score
    FROM elsewhere WINDOW text AS (PARTITION BY doc_id ORDER BY place)
)
SELECT doc_id, count(word_score) AS n_words, coalesce(sum(word_score), 0) AS log_score,
    exp(-avg(word_score)) AS perplexity, coalesce(sum(backoffs), 0)::BIGINT AS n_backoffs
FROM documents LEFT JOIN scored USING (doc_id) GROUP BY doc_id
"""

TOP_INNER_PRODUCTS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
    FROM embeddings WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id != c.vec_id WHERE q.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scores QUALIFY rank <= 5
"""

LINE_DEDUP_SQL = r"""
WITH lines AS (
    SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS number
    FROM (SELECT doc_id, string_split(text, chr(10)) AS lines FROM documents)
), worded AS (
    SELECT *, len(regexp_extract_all(line, '[^\x20\x09-\x0D]+')) AS words,
        row_number() OVER (PARTITION BY doc_id ORDER BY number) AS place
    FROM lines WHERE words > 0
), long_runs AS (
    SELECT doc_id, min(number) AS first_line, max(number) AS last_line, list(line ORDER BY number) AS run
    FROM worded, range(1, 4) lengths(length), range(3) steps(step)
    WHERE step < length GROUP BY doc_id, length, place - step
    HAVING count(*) = length AND (length = 3 OR sum(words) >= 50)
), deleted AS (
    SELECT DISTINCT doc_id, unnest(range(first_line, last_line + 1)) AS number, true AS gone
    FROM (SELECT * FROM long_runs QUALIFY row_number() OVER (PARTITION BY run ORDER BY doc_id, first_line) > 1)
)
SELECT doc_id,
    CASE WHEN count(line) > 0 THEN coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (gone IS NULL), '') END
        AS text,
    count(gone)::INT AS n_deleted_lines
FROM documents LEFT JOIN lines USING (doc_id) LEFT JOIN deleted USING (doc_id, number) GROUP BY doc_id
"""
