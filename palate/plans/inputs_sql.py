"""Shared CTEs and expressions for the jobs' reference SQL queries.

The ``*_sql`` modules define each job's expected output in DuckDB SQL. They favour readability over
performance, share no logic with the jobs, and provide the expected results for the tests.
"""

from __future__ import annotations

FREQUENT_VARIETIES_CTE = """
frequent AS (
    SELECT variety, count(*) AS frequency
    FROM tasting_reviews
    WHERE variety IS NOT NULL
    GROUP BY variety
    HAVING count(*) > least(3000, 0.02 * (SELECT count(*) FROM tasting_reviews))
)"""

MESSAGES_CTE = (
    "messages AS (SELECT DISTINCT * FROM review_feed WHERE description IS NOT NULL)"
)

LATEST_MESSAGES_CTE = """
latest AS (
    SELECT * FROM review_feed
    QUALIFY row_number() OVER (
        PARTITION BY review_id ORDER BY edited_at DESC NULLS LAST, message_id DESC) = 1
)"""

ENSEMBLE_WINNERS_CTE = """
members AS (
    SELECT *, list_max(probability) AS confidence,
           list_position(['logistic', 'tree', 'forest'], model_name) AS place
    FROM model_scores
    WHERE model_name IN ('logistic', 'tree', 'forest')
),
winners AS (
    SELECT * FROM members
    QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY confidence DESC, place) = 1
)"""


def strip_special_chars_expr(column: str) -> str:
    """Return a SQL expression that removes special characters from ``column``."""
    return rf"regexp_replace({column}, '[^A-Za-z0-9\x09-\x0d ]', '', 'g')"


def to_int_expr(column: str) -> str:
    """Return a SQL expression that casts a decimal string to an integer, truncating toward zero."""
    return rf"""CASE WHEN regexp_full_match({column}, ' *[+-]?[0-9]+(\.[0-9]+)? *')
        THEN try_cast(split_part(trim({column}), '.', 1) AS INTEGER) END"""


def words_cte(
    cte_name: str, table: str, key: str, text_col: str = "description"
) -> str:
    """Build a CTE of tokens (``id``, ``position``, ``word``) with stop words removed."""
    return f"""
{cte_name} AS (
    SELECT * FROM (
        SELECT id, generate_subscripts(tokens, 1) AS position, unnest(tokens) AS word
        FROM (SELECT {key} AS id, regexp_extract_all(lower({strip_special_chars_expr(text_col)}), '[a-z0-9]+') AS tokens
              FROM {table}))
    WHERE word NOT IN (SELECT lower(word) FROM stop_words)
)"""


def vocabulary_cte(
    words_table: str, documents_table: str, min_documents: int = 1
) -> str:
    """Build the ``vocabulary`` CTE: the 4,000 most frequent words with their indices and IDF."""
    return f"""
vocabulary AS (
    SELECT word, (row_number() OVER (ORDER BY count(*) DESC, word) - 1)::INTEGER AS slot,
           count(*) AS occurrences, count(DISTINCT id) AS review_count,
           ln(((SELECT count(*) FROM {documents_table}) + 1) / (count(DISTINCT id) + 1)) AS idf
    FROM {words_table}
    GROUP BY word
    HAVING count(DISTINCT id) >= {min_documents}
    QUALIFY slot < 4000
)"""


def stems_cte(words_table: str) -> str:
    """Build the ``stems`` CTE, which maps each distinct ``word`` to its Porter2 ``stem``.

    ``r1`` and ``r2`` are the start offsets of the Porter2 regions R1 and R2. In each step,
    ``suffix`` is the longest matching suffix and ``base`` is the word without it.
    """
    short_syllable_pattern = "'([^aeiouy][aeiouy][^aeiouywxY]|^[aeiouy][^aeiouy])$'"

    def step_cte(cte_name: str, previous_cte: str, suffixes: str, cases: str) -> str:
        return f"""
{cte_name} AS (
    SELECT word, r1, r2, CASE {cases} ELSE w END AS w
    FROM (SELECT *, regexp_extract(w, '({suffixes.replace(" ", "|")})$') AS suffix,
                 left(w, length(w) - length(suffix)) AS base
          FROM {previous_cte})
)"""

    regions_cte = rf"""
regions AS (
    SELECT word, regexp_replace(regexp_replace(word, '^y', 'Y'), '([aeiouy])y', '\1Y', 'g') AS w,
           length(regexp_extract(w, '^(gener|commun|arsen|.*?[aeiouy][^aeiouy]|.*)')) AS r1,
           r1 + length(regexp_extract(substr(w, r1 + 1), '^(.*?[aeiouy][^aeiouy]|.*)')) AS r2
    FROM (SELECT DISTINCT word FROM {words_table})
)"""
    step_1a_cases = """
        WHEN suffix = 'sses' THEN base || 'ss'
        WHEN suffix IN ('ied', 'ies') THEN base || if(length(base) > 1, 'i', 'ie')
        WHEN suffix = 's' AND regexp_matches(base, '[aeiouy].') THEN base"""
    step_1b_cases = f"""
        WHEN suffix IN ('eed', 'eedly') THEN if(length(base) >= r1, base || 'ee', w)
        WHEN suffix = '' OR NOT regexp_matches(base, '[aeiouy]') THEN w
        WHEN regexp_matches(base, '(at|bl|iz)$') THEN base || 'e'
        WHEN regexp_matches(base, '(bb|dd|ff|gg|mm|nn|pp|rr|tt)$') THEN left(base, -1)
        WHEN length(base) = r1 AND regexp_matches(base, {short_syllable_pattern}) THEN base || 'e'
        WHEN true THEN base"""
    step_1c_cases = (
        "WHEN suffix <> '' AND regexp_matches(base, '.[^aeiouy]$') THEN base || 'i'"
    )
    step_2_cases = """
        WHEN length(base) < r1 THEN w
        WHEN suffix = 'tional' THEN base || 'tion'
        WHEN suffix IN ('enci', 'anci', 'abli', 'bli') THEN left(w, -1) || 'e'
        WHEN suffix IN ('entli', 'alli', 'ousli', 'fulli', 'lessli') THEN left(w, -2)
        WHEN suffix IN ('fulness', 'ousness', 'iveness') THEN left(w, -4)
        WHEN suffix IN ('izer', 'ization') THEN base || 'ize'
        WHEN suffix IN ('ational', 'ation', 'ator') THEN base || 'ate'
        WHEN suffix IN ('alism', 'aliti') THEN base || 'al'
        WHEN suffix = 'iviti' THEN base || 'ive'
        WHEN suffix = 'biliti' THEN base || 'ble'
        WHEN suffix = 'ogi' AND ends_with(base, 'l') THEN base || 'og'
        WHEN suffix = 'li' AND regexp_matches(base, '[cdeghkmnrt]$') THEN base"""
    step_3_cases = """
        WHEN length(base) < r1 THEN w
        WHEN suffix = 'tional' THEN base || 'tion'
        WHEN suffix = 'ational' THEN base || 'ate'
        WHEN suffix = 'alize' THEN base || 'al'
        WHEN suffix IN ('icate', 'iciti', 'ical') THEN base || 'ic'
        WHEN suffix IN ('ful', 'ness') OR length(base) >= r2 THEN base"""
    step_4_cases = """
        WHEN length(base) >= r2 AND (suffix <> 'ion' OR regexp_matches(base, '[st]$')) THEN base"""
    step_5_cases = f"""
        WHEN suffix = 'l' THEN if(length(base) >= r2 AND ends_with(base, 'l'), base, w)
        WHEN length(base) >= r2 THEN base
        WHEN length(base) >= r1 AND NOT regexp_matches(base, {short_syllable_pattern}) THEN base"""
    exceptions_cte = """
stems AS (
    SELECT word, CASE
        WHEN length(word) <= 2 THEN word
        WHEN word IN ('sky', 'news', 'howe', 'atlas', 'cosmos', 'bias', 'andes') THEN word
        WHEN word = 'skies' THEN 'sky'
        WHEN word IN ('skis', 'idly', 'gently', 'singly') THEN left(word, -1)
        WHEN word IN ('dying', 'lying', 'tying') THEN left(word, 1) || 'ie'
        WHEN word IN ('ugly', 'early', 'only') THEN left(word, -1) || 'i'
        WHEN step_1a.w IN ('inning', 'outing', 'canning', 'herring', 'earring',
                           'proceed', 'exceed', 'succeed') THEN step_1a.w
        ELSE lower(step_5.w) END AS stem
    FROM step_5 JOIN step_1a USING (word)
)"""
    step_2_suffixes = (
        "tional enci anci abli entli izer ization ational ation ator alism aliti alli fulness"
        " ousli ousness iveness iviti biliti bli ogi fulli lessli li"
    )
    step_4_suffixes = (
        "al ance ence er ic able ible ant ement ment ent ism ate iti ous ive ize ion"
    )
    return ",".join(
        [
            regions_cte,
            step_cte("step_1a", "regions", "sses ied ies us ss s", step_1a_cases),
            step_cte(
                "step_1b", "step_1a", "eed eedly ed edly ing ingly", step_1b_cases
            ),
            step_cte("step_1c", "step_1b", "y Y", step_1c_cases),
            step_cte("step_2", "step_1c", step_2_suffixes, step_2_cases),
            step_cte(
                "step_3",
                "step_2",
                "tional ational alize icate iciti ical ful ness ative",
                step_3_cases,
            ),
            step_cte("step_4", "step_3", step_4_suffixes, step_4_cases),
            step_cte("step_5", "step_4", "e l", step_5_cases),
            exceptions_cte,
        ]
    )


def stem_lists_cte(table: str, key: str, text_col: str = "description") -> str:
    """Build the ``stem_lists`` CTE with the ``key`` and ``stems`` of every row in ``table``."""
    return f"""{words_cte("words", table, key, text_col)}, {stems_cte("words")},
stem_lists AS (
    SELECT {key}, coalesce(list(stem ORDER BY position) FILTER (stem IS NOT NULL), []) AS stems
    FROM {table} LEFT JOIN (words JOIN stems USING (word)) ON id = {key}
    GROUP BY {key}
)"""


def class_metrics_cte(table: str, group_by: str) -> str:
    """Build the ``per_class`` and ``weighted`` metric CTEs over the labelled rows of ``table``."""
    return f"""
per_class AS (
    SELECT {group_by}, class_index,
           count(*) FILTER (variety_index = class_index) AS true_rows,
           count(*) FILTER (prediction = class_index) AS predicted_rows,
           count(*) FILTER (prediction = variety_index) AS correct_rows,
           if(predicted_rows = 0, 0, correct_rows / predicted_rows) AS class_precision,
           if(true_rows = 0, 0, correct_rows / true_rows) AS class_recall,
           if(correct_rows = 0, 0, 2 / (1 / class_precision + 1 / class_recall)) AS class_f1
    FROM (SELECT *, unnest(list_distinct([variety_index, prediction])) AS class_index
          FROM {table} WHERE variety_index IS NOT NULL)
    GROUP BY {group_by}, class_index
),
weighted AS (
    SELECT {group_by}, sum(true_rows)::BIGINT AS row_count,
           sum(correct_rows) / sum(true_rows) AS accuracy,
           sum(class_precision * true_rows) / sum(true_rows) AS weighted_precision,
           sum(class_recall * true_rows) / sum(true_rows) AS weighted_recall,
           sum(class_f1 * true_rows) / sum(true_rows) AS weighted_f1
    FROM per_class
    GROUP BY {group_by}
)"""
