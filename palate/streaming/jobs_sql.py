"""DuckDB reference queries for the streaming jobs' output after all input has been processed."""

from palate.plans.inputs_sql import (
    LATEST_MESSAGES_CTE,
    MESSAGES_CTE,
    ENSEMBLE_WINNERS_CTE,
    to_int_expr,
    class_metrics_cte,
    stem_lists_cte,
    words_cte,
)

PREPARED_MESSAGES = f"""
WITH {MESSAGES_CTE}, {stem_lists_cte("messages", "message_id")}
SELECT message_id, review_id, variety, country,
       {to_int_expr("points")} AS points, {to_int_expr("price")} AS price, stems
FROM messages JOIN stem_lists USING (message_id)
"""

VARIETY_COUNTS = f"""
WITH {LATEST_MESSAGES_CTE}
SELECT variety, count(*) AS review_count,
       count(*) > least(3000, 0.02 * (SELECT count(*) FROM latest)) AS is_frequent
FROM latest
WHERE variety IS NOT NULL
GROUP BY variety
"""

DOCUMENT_FREQUENCIES = f"""
WITH {MESSAGES_CTE}, {words_cte("words", "messages", "message_id")}
SELECT word, count(*) AS occurrences, count(DISTINCT id) AS message_count,
       ln(((SELECT count(*) FROM messages) + 1) / (count(DISTINCT id) + 1)) AS idf
FROM words
GROUP BY word
"""

DAILY_METRICS = f"""
WITH dated AS (SELECT *, make_timestamp(epoch_us(scored_at))::DATE AS score_date FROM model_scores),
{class_metrics_cte("dated", "model_name, split_name, score_date")}
SELECT model_name, split_name, score_date, row_count, accuracy, weighted_f1 FROM weighted
"""

CURRENT_WINNERS = f"""
WITH {ENSEMBLE_WINNERS_CTE}
SELECT review_id, winners.model_name, variety AS predicted_variety, winners.confidence,
       count(*)::INTEGER AS member_count, max(members.scored_at) AS last_scored_at
FROM winners JOIN members USING (review_id)
LEFT JOIN class_labels ON class_index = winners.prediction
GROUP BY ALL
"""
