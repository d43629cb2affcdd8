"""DuckDB SQL reference queries for the feature jobs."""

from palate.plans.inputs_sql import stems_cte, vocabulary_cte, words_cte
from palate.plans.preparation_sql import COMPLETE_CLASS_REVIEWS_CTE

RATED_WORDS_CTE = f"""{COMPLETE_CLASS_REVIEWS_CTE},
rated AS (SELECT * FROM complete WHERE points IS NOT NULL),
{words_cte("words", "rated", "review_id")}"""


def feature_vectors_cte(table: str, key: str, words_table: str) -> str:
    """Build the ``vectors`` CTE for the rows of ``table``, with features fitted on ``rated``."""
    return f"""
rated_stems AS (SELECT id, stem AS word FROM words JOIN stems USING (word)),
{vocabulary_cte("rated_stems", "rated")},
countries AS (
    SELECT country, row_number() OVER (ORDER BY count(*) DESC, country) - 1 AS country_index
    FROM rated GROUP BY country
),
entries AS (
    SELECT id, slot, count(*) * idf AS weight
    FROM {words_table} JOIN stems USING (word) JOIN vocabulary ON vocabulary.word = stem
    GROUP BY id, slot, idf
    UNION ALL
    SELECT {key}, (SELECT count(*) FROM vocabulary),
           coalesce(country_index, (SELECT count(*) FROM countries))
    FROM {table} LEFT JOIN countries USING (country)
    UNION ALL
    SELECT {key}, (SELECT count(*) + 1 FROM vocabulary), points FROM {table}
),
vectors AS (
    SELECT id AS {key}, (SELECT count(*) + 2 FROM vocabulary)::INTEGER AS width,
           coalesce(list(slot::INTEGER ORDER BY slot) FILTER (weight <> 0), []) AS slots,
           coalesce(list(weight ORDER BY slot) FILTER (weight <> 0), []) AS weights
    FROM entries GROUP BY id
)"""


SLOT_VALUES_CTE = """
slot_values AS (
    SELECT review_id, variety, (generate_subscripts(features, 1) - 1)::INTEGER AS slot,
           unnest(features) AS value
    FROM review_features
)"""

SCALED_VALUES_CTE = f"""{SLOT_VALUES_CTE},
ranges AS (
    SELECT slot, min(value) AS low, max(value) AS high
    FROM slot_values WHERE variety IS NOT NULL GROUP BY slot
),
scaled_values AS (
    SELECT *, if(low = high, 0.5, least(1, greatest(0, (value - low) / (high - low)))) AS share
    FROM slot_values JOIN ranges USING (slot)
)"""

REVIEW_FEATURES = f"""
WITH {RATED_WORDS_CTE}, {stems_cte("words")}, {feature_vectors_cte("rated", "review_id", "words")}
SELECT review_id, variety, width, slots, weights FROM rated JOIN vectors USING (review_id)
"""

CATEGORY_INDICES = """
SELECT column_name, category,
       (row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, category) - 1)::INTEGER
           AS category_index,
       count(*) AS row_count
FROM (SELECT unnest(['variety', 'country', 'taster_twitter_handle']) AS column_name,
             unnest([variety, country, taster_twitter_handle]) AS category
      FROM tasting_reviews)
WHERE category IS NOT NULL
GROUP BY column_name, category
"""

INDEXED_FEATURES = f"""
WITH {SLOT_VALUES_CTE},
codes AS (
    SELECT slot, value, row_number() OVER (PARTITION BY slot ORDER BY value <> 0, value) - 1 AS code
    FROM (SELECT DISTINCT slot, value FROM slot_values)
    QUALIFY count(*) OVER (PARTITION BY slot) <= 20
)
SELECT review_id, list(coalesce(code, value) ORDER BY slot) AS indexed,
       coalesce(list(slot ORDER BY slot) FILTER (code IS NOT NULL), []) AS categorical_slots
FROM slot_values LEFT JOIN codes USING (slot, value)
GROUP BY review_id
"""

SCALED_FEATURES = f"""
WITH {SCALED_VALUES_CTE}
SELECT review_id, list(share ORDER BY slot) AS scaled,
       count(*) FILTER (low < high AND value NOT BETWEEN low AND high)::INTEGER AS clipped_slots
FROM scaled_values
GROUP BY review_id
"""
