"""DuckDB reference queries for the corpus jobs that can be expressed in plain SQL.

The queries are independent of the operators' algorithms and provide the expected results in tests.
"""

import string


def _ascii_lower_sql(expr: str) -> str:
    return f"translate({expr}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


_TEXT_EXPR = _ascii_lower_sql("coalesce(text, '')")
_WORDS_EXPR = rf"regexp_extract_all({_TEXT_EXPR}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

BENCHMARK_LEAKS = f"""
WITH docs AS (SELECT doc_id, {_WORDS_EXPR} AS words FROM documents),
items AS (SELECT item_id, {_WORDS_EXPR} AS words FROM benchmark),
windows AS (
    SELECT item_id, least(len(words), 10) AS width, array_to_string(words[i:i + 9], ' ') AS phrase
    FROM items, range(1, greatest(len(words) - 8, 2)) AS starts(i)
    WHERE len(words) > 0
),
runs AS (
    SELECT doc_id, i, list(word) OVER (
        PARTITION BY doc_id ORDER BY i ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS run
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS i FROM docs)
),
matches AS (
    SELECT doc_id, CAST(item_id AS VARCHAR) AS item, unnest(range(i, i + width)) AS place
    FROM (SELECT doc_id, i, array_to_string(run[:width], ' ') AS phrase
          FROM runs, (SELECT DISTINCT width FROM windows))
    JOIN windows USING (phrase)
)
SELECT doc_id, any_value(n_words) AS n_words, count(DISTINCT place) AS n_hit,
       count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       n_hit > 0 AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM docs) LEFT JOIN matches USING (doc_id)
GROUP BY doc_id
"""

_LINE_KEY_EXPR = _ascii_lower_sql(
    r"regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g')"
)

TEXTS_WITHOUT_COMMON_LINES = f"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS number
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)
),
judged AS (
    SELECT *, length(line_key) >= 20 AND count(DISTINCT doc_id) OVER alike >= 3
              AND doc_id < max(doc_id) OVER alike AS dropped
    FROM (SELECT *, {_LINE_KEY_EXPR} AS line_key FROM lines)
    WINDOW alike AS (PARTITION BY line_key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (NOT dropped), ''))
           AS kept_sha256
FROM judged
GROUP BY doc_id
"""

EMBEDDING_GROUPS = """
WITH RECURSIVE usable AS (
    SELECT vec_id, CAST(embedding AS DOUBLE[]) AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
      AND len(list_filter(embedding, lambda x: x <> 0)) > 0
),
links AS (
    SELECT a.vec_id, b.vec_id AS other FROM usable a JOIN usable b ON len(a.vector) = len(b.vector)
    WHERE a.vec_id <> b.vec_id AND list_cosine_similarity(a.vector, b.vector) >= 0.9
),
reached AS (
    SELECT vec_id, vec_id AS origin FROM embeddings
    UNION
    SELECT other, origin FROM reached JOIN links USING (vec_id)
)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
       min(origin) AS component_id, vec_id = component_id AS kept
FROM reached
GROUP BY vec_id
"""
