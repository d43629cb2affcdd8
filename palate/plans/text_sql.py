"""DuckDB reference queries for the text processing jobs."""

from palate.plans.inputs_sql import (
    FREQUENT_VARIETIES_CTE,
    stem_lists_cte,
    stems_cte,
    strip_special_chars_expr,
    vocabulary_cte,
    words_cte,
)

_REVIEW_WORDS_CTE = f"""
described AS (SELECT * FROM tasting_reviews WHERE description IS NOT NULL),
{words_cte("words", "described", "review_id")}"""

CLASS_WORDS_CTE = f"""{FREQUENT_VARIETIES_CTE},
described AS (
    SELECT * FROM tasting_reviews SEMI JOIN frequent USING (variety) WHERE description IS NOT NULL
),
classes AS (SELECT variety, count(*) AS class_rows FROM described GROUP BY variety),
{words_cte("words", "described", "review_id")},
class_words AS (
    SELECT variety, word, count(*) AS uses FROM words JOIN described ON id = review_id GROUP BY ALL
)"""

DESCRIPTION_TOKENS = rf"""
SELECT review_id, CASE WHEN cleaned = '' THEN ['']
                       WHEN rtrim(cleaned, ' ') = '' THEN []
                       ELSE string_split(rtrim(cleaned, ' '), ' ') END AS tokens
FROM (SELECT review_id,
             regexp_replace(lower({strip_special_chars_expr("description")}), '[\x09-\x0d]', ' ', 'g') AS cleaned
      FROM tasting_reviews WHERE description IS NOT NULL)
"""

WORDS_WITHOUT_STOP_WORDS = f"""
WITH {_REVIEW_WORDS_CTE},
kept AS (SELECT id, list(word ORDER BY position) AS kept_words FROM words GROUP BY id)
SELECT review_id, coalesce(kept_words, []) AS words,
       (len(regexp_extract_all({strip_special_chars_expr("description")}, '[A-Za-z0-9]+'))
        - coalesce(len(kept_words), 0))::INTEGER AS removed
FROM described LEFT JOIN kept ON id = review_id
"""

STEM_DICTIONARY = f"""
WITH {_REVIEW_WORDS_CTE}, {stems_cte("words")}
SELECT word, stem, count(*) AS occurrences, count(*) OVER (PARTITION BY stem) AS forms
FROM words JOIN stems USING (word)
GROUP BY word, stem
"""

DOCUMENT_STEMS = f"""
WITH written AS (SELECT * FROM documents WHERE text IS NOT NULL),
{stem_lists_cte("written", "doc_id", "text")}
SELECT * FROM stem_lists
"""

VOCABULARY = f"""
WITH {_REVIEW_WORDS_CTE}, {vocabulary_cte("words", "described")}
SELECT * FROM vocabulary
"""

PRUNED_WORD_COUNTS = f"""
WITH {_REVIEW_WORDS_CTE}, {vocabulary_cte("words", "described", min_documents=5)}
SELECT id AS review_id, word, slot, count(*)::INTEGER AS occurrences
FROM words JOIN vocabulary USING (word)
GROUP BY id, word, slot
HAVING count(*) >= 5
"""

TF_IDF_WEIGHTS = f"""
WITH {_REVIEW_WORDS_CTE}, {vocabulary_cte("words", "described")}
SELECT id AS review_id, word, count(*)::INTEGER AS occurrences, count(*) * idf AS weight
FROM words JOIN vocabulary USING (word)
GROUP BY id, word, idf
"""

TOP_WORDS = f"""
WITH {CLASS_WORDS_CTE},
weights AS (
    SELECT word, ln(((SELECT count(*) FROM described) + 1) / (count(DISTINCT id) + 1)) AS idf
    FROM words GROUP BY word
)
SELECT variety,
       row_number() OVER (PARTITION BY variety ORDER BY mean_weight DESC, word)::INTEGER
           AS word_rank,
       word, mean_weight
FROM (SELECT variety, word, uses * idf / class_rows AS mean_weight
      FROM class_words JOIN weights USING (word) JOIN classes USING (variety))
QUALIFY word_rank <= 20
"""
