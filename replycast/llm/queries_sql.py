"""DuckDB queries for the parts of the results that can be expressed in SQL."""

_TEXTS_CTE = r"""
texts AS (
    SELECT row_number() OVER () AS row_id, doc_id, coalesce(text, '') AS text,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS lowered
    FROM documents
)"""

EXACT_DUPLICATES_SQL = f"""
WITH {_TEXTS_CTE}
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       row_number() OVER (copies ORDER BY doc_id DESC) = 1 AS kept, sha256(lowered) AS text_sha256
FROM texts
WINDOW copies AS (PARTITION BY lowered)
"""

UNIGRAM_SCORES_SQL = rf"""
WITH {_TEXTS_CTE},
tokens AS (
    SELECT row_id, doc_id, unnest(regexp_extract_all(lowered, '[^\x20\x09-\x0D]+') || [' ']) AS token FROM texts
),
counts AS (SELECT token, count(*) AS c FROM tokens ANTI JOIN held_out USING (doc_id) GROUP BY token),
totals AS (SELECT coalesce(sum(c), 0)::BIGINT AS n, count(*) AS v FROM counts)
SELECT doc_id, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
       sum(log10((coalesce(c, 0) + 1) / (n + v + 1))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY row_id, doc_id, n
"""

REPETITION_COUNTS_SQL = rf"""
WITH {_TEXTS_CTE},
split AS (
    SELECT *, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(text, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM texts
),
placed AS (SELECT row_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
windows AS (
    SELECT row_id, place, word || ' ' || lead(word) OVER ahead || ' ' || lead(word, 2) OVER ahead AS key
    FROM placed WINDOW ahead AS (PARTITION BY row_id ORDER BY place)
),
recurring AS (SELECT * FROM windows WHERE key IS NOT NULL QUALIFY count(*) OVER (PARTITION BY row_id, key) > 1),
repeats AS (SELECT row_id, count(DISTINCT place + step) AS n FROM recurring, range(3) AS steps(step) GROUP BY row_id)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM split LEFT JOIN repeats USING (row_id)
"""
