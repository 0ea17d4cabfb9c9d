"""Reference DuckDB SQL queries that define the expected output of the ranking jobs.

The queries evaluate every pair and share no code with the Spark jobs, so they serve as test oracles.
"""

_LOWERCASE_TEXT_SQL = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

SOURCE_DIVERGENCE_SQL = rf"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc_no, coalesce(lang, '') AS lang,
           coalesce(source, '') AS source, coalesce(text, '') AS text
    FROM documents
), tokens AS MATERIALIZED (
    SELECT doc_no, lang, source,
           unnest(regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM docs
), sources AS (
    SELECT DISTINCT lang, source FROM docs
), kept AS (
    SELECT lang, term, count(*) + 1 AS smoothed
    FROM tokens GROUP BY lang, term HAVING count(DISTINCT doc_no) >= 3
), overall AS (
    SELECT lang, term, 1 + 1000000000 * smoothed // sum(smoothed) OVER (PARTITION BY lang) AS q
    FROM kept
), counted AS (
    SELECT lang, source, term, count(doc_no) AS occurrences
    FROM sources JOIN kept USING (lang) LEFT JOIN tokens USING (lang, source, term)
    GROUP BY lang, source, term
), profiles AS MATERIALIZED (
    SELECT *, 1 + 1000000000 * (occurrences + 1)
                  // sum(occurrences + 1) OVER (PARTITION BY lang, source) AS p
    FROM counted
), distances AS (
    SELECT lang, a.source, b.source AS item, sum((a.p - b.p) * (a.p - b.p) // b.p) AS value
    FROM profiles a JOIN profiles b USING (lang, term)
    GROUP BY ALL
), pairs AS (
    SELECT lang, a.source, b.source AS item
    FROM sources a JOIN sources b USING (lang) WHERE a.source != b.source
), items AS (
    SELECT lang, source, 'pair' AS part, item, coalesce(value, 0) AS value
    FROM pairs LEFT JOIN distances USING (lang, source, item)
    UNION ALL
    SELECT lang, source, 'term', term, (p - q) * (p - q) // q
    FROM profiles JOIN overall USING (lang, term) WHERE occurrences > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value,
       (row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item))::INT AS rank
FROM items
QUALIFY part = 'pair' OR rank <= 200
"""

NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS MATERIALIZED (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id != c.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
       vec_id, score
FROM scored
QUALIFY rank <= 5
"""

_SEARCH_TERMS_SQL = rf"regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')"

BENCHMARK_MATCHES_SQL = f"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc_no, doc_id, {_SEARCH_TERMS_SQL} AS terms
    FROM documents WHERE len(terms) > 0
), corpus AS (
    SELECT count(*) AS documents, sum(len(terms)) AS total_length FROM docs
), postings AS MATERIALIZED (
    SELECT doc_no, doc_id, norm, term, count(*) AS tf
    FROM (
        SELECT doc_no, doc_id, 25 + 75 * len(terms) * documents // total_length AS norm,
               unnest(terms) AS term
        FROM docs, corpus
    )
    GROUP BY ALL
), weights AS (
    SELECT term, floor(1000 * ln((2 * documents + 2) / (2 * count(*) + 1)))::BIGINT AS weight
    FROM postings, corpus GROUP BY term, documents
), wording AS (
    SELECT item_no, item_id, unnest({_SEARCH_TERMS_SQL}) AS term
    FROM (SELECT row_number() OVER () AS item_no, item_id, text FROM benchmark)
), scored AS (
    SELECT item_no, item_id, doc_id,
           sum(weight * (1000000000 * tf // (1000 * tf + 8 * norm)))::BIGINT AS score
    FROM wording JOIN weights USING (term) JOIN postings USING (term)
    GROUP BY item_no, item_id, doc_no, doc_id
)
SELECT item_id,
       (row_number() OVER (PARTITION BY item_no ORDER BY score DESC, doc_id))::INT AS rank,
       doc_id, score
FROM scored WHERE score > 0
QUALIFY rank <= 10
"""
