"""DuckDB reference queries, used in tests to verify the corpus query results that can be expressed in SQL."""

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_WORDS = rf"regexp_extract_all(translate(coalesce(text, ''), '{_UPPER}', '{_UPPER.lower()}'), '[^\x20\x09-\x0D]+')"

NEAR_COPY_CLASSES = f"""
WITH RECURSIVE
texts AS (SELECT doc_id, {_WORDS} AS w FROM documents),
words AS (SELECT doc_id, len(w) AS n, unnest(w) AS word, generate_subscripts(w, 1) AS place FROM texts),
shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word) OVER run, lead(word, 2) OVER run) AS shingle
    FROM words WINDOW run AS (PARTITION BY doc_id ORDER BY place) QUALIFY place <= greatest(n - 2, 1)),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS (
    SELECT a.doc_id AS src, b.doc_id AS dst FROM sized a JOIN sized b USING (shingle)
    GROUP BY src, dst, a.size, b.size HAVING 100 * count(*) >= 90 * (a.size + b.size - count(*))),
reach AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION SELECT doc_id, dst FROM reach JOIN links ON src = other)
SELECT doc_id, coalesce(any_value(size), 0) AS n_shingles, min(other) AS component_id
FROM reach LEFT JOIN (SELECT DISTINCT doc_id, size FROM sized) USING (doc_id) GROUP BY doc_id
"""

# Covers everything except the hidden Markov model score. Requires a ``training`` table of the training documents.
UNIGRAM_LIKELIHOODS = f"""
WITH tokens AS (SELECT doc_id, unnest(list_append({_WORDS}, ' ')) AS token FROM documents),
counts AS (SELECT token, count(*) AS n FROM tokens SEMI JOIN training USING (doc_id) GROUP BY token),
totals AS (SELECT coalesce(sum(n), 0)::BIGINT AS train_tokens, count(*) AS kinds FROM counts)
SELECT doc_id, count(*) AS n_tokens, count(n) AS n_known, train_tokens,
       sum(log10((coalesce(n, 0) + 1) / (train_tokens + kinds + 1))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals GROUP BY doc_id, train_tokens
"""
