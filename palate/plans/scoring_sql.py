"""DuckDB reference queries for the scoring jobs that do not require iterative training."""

from palate.plans.features_sql import RATED_WORDS_CTE, feature_vectors_cte
from palate.plans.inputs_sql import (
    MESSAGES_CTE,
    to_int_expr,
    stems_cte,
    vocabulary_cte,
    words_cte,
)
from palate.plans.text_sql import CLASS_WORDS_CTE

FEED_FEATURES = f"""
WITH {RATED_WORDS_CTE}, {MESSAGES_CTE},
scorable AS (
    SELECT * FROM (SELECT * REPLACE ({to_int_expr("points")} AS points) FROM messages)
    WHERE country IS NOT NULL AND points IS NOT NULL
),
{words_cte("message_words", "scorable", "message_id")},
{stems_cte("(SELECT word FROM words UNION SELECT word FROM message_words)")},
{feature_vectors_cte("scorable", "message_id", "message_words")}
SELECT message_id, review_id, width, slots, weights FROM scorable JOIN vectors USING (message_id)
"""

WORD_COUNT_PREDICTIONS = f"""
WITH {CLASS_WORDS_CTE}, {vocabulary_cte("words", "described")}, {MESSAGES_CTE},
{words_cte("message_words", "messages", "message_id")},
weights AS (
    SELECT variety, word,
           (coalesce(uses, 0) + 1) / sum(coalesce(uses, 0) + 1) OVER (PARTITION BY variety)
               AS weight
    FROM (SELECT word, unnest((SELECT list(variety) FROM classes)) AS variety FROM vocabulary)
    LEFT JOIN class_words USING (variety, word)
),
evidence AS (
    SELECT id AS message_id, variety, sum(ln(weight) ORDER BY position) AS log_likelihood
    FROM message_words JOIN weights USING (word)
    GROUP BY id, variety
),
scores AS (
    SELECT message_id, review_id, variety, ln(class_rows + 1) + coalesce(log_likelihood, 0) AS score
    FROM (SELECT message_id, review_id, unnest((SELECT list(variety) FROM classes)) AS variety
          FROM messages)
    JOIN classes USING (variety)
    LEFT JOIN evidence USING (message_id, variety)
)
SELECT message_id, review_id, first(variety ORDER BY score DESC, variety) AS predicted_variety,
       1 / sum(exp(score - best)) AS confidence
FROM (SELECT *, max(score) OVER (PARTITION BY message_id) AS best FROM scores)
GROUP BY message_id, review_id
"""
