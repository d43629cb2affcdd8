"""DuckDB SQL reference queries for the exact evaluation jobs."""

from palate.plans.inputs_sql import ENSEMBLE_WINNERS_CTE, class_metrics_cte

_NAMED_SCORES_CTE = """
named AS (
    SELECT model_scores.*, truth.variety, guess.variety AS predicted_variety
    FROM model_scores
    LEFT JOIN class_labels AS truth ON truth.class_index = variety_index
    LEFT JOIN class_labels AS guess ON guess.class_index = prediction
)"""


def _one_vs_rest_cte(table: str) -> str:
    return f"""
pairs AS (
    SELECT review_id, model_name, split_name, class_index,
           class_index = variety_index AS is_positive, score
    FROM (SELECT *, (generate_subscripts(probability, 1) - 1)::INTEGER AS class_index,
                 unnest(probability) AS score
          FROM {table} WHERE variety_index IS NOT NULL)
)"""


def _auc_cte(keys: str) -> str:
    """Build the ``areas`` CTE, computing AUC from the positives' mean ranks instead of a curve."""
    return f"""
areas AS (
    SELECT {keys}, count(*) FILTER (is_positive) AS positives,
           count(*) FILTER (NOT is_positive) AS negatives,
           (sum(mean_rank) FILTER (is_positive) - positives * (positives + 1) / 2)
               / nullif(positives * negatives, 0) AS auc
    FROM (SELECT *, (rank() OVER ascending + count(*) OVER ascending) / 2 AS mean_rank
          FROM pairs WINDOW ascending AS (PARTITION BY {keys} ORDER BY score))
    GROUP BY {keys}
)"""


def _roc_points_cte(keys: str) -> str:
    return f"""
thresholds AS (
    SELECT {keys}, score AS threshold,
           sum(misses) OVER descending / sum(misses) OVER whole AS fpr,
           sum(hits) OVER descending / sum(hits) OVER whole AS tpr,
           row_number() OVER descending = 1
               OR [hits, misses] IS DISTINCT FROM lead([hits, misses]) OVER descending AS kept
    FROM (SELECT {keys}, score, count(*) FILTER (is_positive) AS hits,
                 count(*) FILTER (NOT is_positive) AS misses
          FROM pairs GROUP BY ALL)
    WINDOW whole AS (PARTITION BY {keys}), descending AS (PARTITION BY {keys} ORDER BY score DESC)
    QUALIFY sum(hits) OVER whole > 0 AND sum(misses) OVER whole > 0
),
points AS (
    SELECT {keys}, row_number() OVER (PARTITION BY {keys} ORDER BY threshold DESC) AS point_index,
           threshold, fpr, tpr
    FROM thresholds WHERE kept
    UNION ALL
    SELECT DISTINCT {keys}, 0, NULL, 0, 0 FROM thresholds
)"""


_MODEL_AND_SPLIT = "model_name, split_name"
_CLASS_CURVE_KEYS = "model_name, split_name, class_index"

DECODED_PREDICTIONS = f"""
WITH {_NAMED_SCORES_CTE}
SELECT review_id, model_name, variety, predicted_variety, probability[prediction + 1] AS confidence
FROM named
"""

PREDICTION_PREVIEW = f"""
WITH {_NAMED_SCORES_CTE}
SELECT model_name, review_id, variety, variety_index, probability, prediction, predicted_variety
FROM named
WHERE split_name = 'test'
QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY review_id) <= 20
"""

CONFUSION_MATRIX = """
SELECT model_name, split_name, variety_index, prediction, count(*) AS row_count,
       count(*) / sum(count(*)) OVER (PARTITION BY model_name, split_name, variety_index)
           AS share_of_class
FROM model_scores
WHERE variety_index IS NOT NULL
GROUP BY model_name, split_name, variety_index, prediction
"""

PER_CLASS_METRICS = f"""
WITH {class_metrics_cte("model_scores", _MODEL_AND_SPLIT)}
SELECT * FROM per_class
"""

WEIGHTED_METRICS = f"""
WITH {class_metrics_cte("model_scores", _MODEL_AND_SPLIT)}
SELECT * FROM weighted
"""

TRAIN_AND_TEST_ERRORS = """
SELECT model_name,
       count(*) FILTER (split_name = 'train') AS train_rows,
       count(*) FILTER (split_name = 'test') AS test_rows,
       avg((prediction <> variety_index)::INTEGER) FILTER (split_name = 'train') AS train_error,
       avg((prediction <> variety_index)::INTEGER) FILTER (split_name = 'test') AS test_error,
       test_error - train_error AS gap
FROM model_scores
WHERE variety_index IS NOT NULL
GROUP BY model_name
"""

ACCURACY_BY_COUNTRY = """
SELECT model_name, country, count(*) AS row_count,
       count(*) FILTER (prediction = variety_index) AS correct_rows,
       correct_rows / row_count AS accuracy
FROM model_scores JOIN tasting_reviews USING (review_id)
WHERE split_name = 'test' AND variety_index IS NOT NULL AND country IS NOT NULL
GROUP BY model_name, country
"""

ENSEMBLE_WINNERS = f"""
WITH {ENSEMBLE_WINNERS_CTE}
SELECT review_id, winners.model_name, winners.split_name, winners.variety_index, winners.prediction,
       winners.confidence, count(*)::INTEGER AS member_count,
       count(*) FILTER (members.prediction = winners.prediction)::INTEGER AS agreeing_count
FROM winners JOIN members USING (review_id)
GROUP BY ALL
"""

ENSEMBLE_GAIN = f"""
WITH {ENSEMBLE_WINNERS_CTE},
contests AS (
    SELECT members.model_name, members.model_name = winners.model_name AS won,
           members.prediction = members.variety_index AS member_right,
           winners.prediction = members.variety_index AS winner_right
    FROM members JOIN winners USING (review_id)
    WHERE members.split_name = 'test' AND members.variety_index IS NOT NULL
)
SELECT model_name, count(*) AS row_count, count(*) FILTER (won) AS wins,
       count(*) FILTER (winner_right AND NOT member_right) AS repaired,
       count(*) FILTER (member_right AND NOT winner_right) AS spoiled,
       avg(member_right::INTEGER) AS member_accuracy,
       avg(winner_right::INTEGER) AS ensemble_accuracy,
       (repaired - spoiled) / row_count AS gain
FROM contests
GROUP BY model_name
"""

CALIBRATION_BANDS = """
SELECT model_name, least(floor(10 * list_max(probability)), 9)::INTEGER AS band,
       count(*) AS row_count, avg(list_max(probability)) AS mean_confidence,
       avg((prediction = variety_index)::INTEGER) AS accuracy
FROM model_scores
WHERE split_name = 'test' AND variety_index IS NOT NULL
GROUP BY ALL
"""

MODEL_COMPARISON = f"""
WITH {ENSEMBLE_WINNERS_CTE},
tested AS (
    SELECT * FROM (
        SELECT * FROM model_scores WHERE model_name <> 'ensemble'
        UNION ALL BY NAME
        SELECT * REPLACE ('ensemble' AS model_name) FROM winners)
    WHERE split_name = 'test'
),
{class_metrics_cte("tested", "model_name")}, {_one_vs_rest_cte("tested")}, {_auc_cte("model_name")}
SELECT weighted.*, auc AS micro_auc, rank() OVER (ORDER BY accuracy DESC)::INTEGER AS accuracy_rank
FROM weighted JOIN areas USING (model_name)
"""

ONE_VS_REST_SCORES = f"""
WITH {_one_vs_rest_cte("model_scores")}
SELECT * FROM pairs
"""

CLASS_ROC_CURVES = f"""
WITH {_one_vs_rest_cte("model_scores")}, {_roc_points_cte(_CLASS_CURVE_KEYS)}
SELECT * FROM points
"""

CLASS_AUC = f"""
WITH {_one_vs_rest_cte("model_scores")}, {_auc_cte(_CLASS_CURVE_KEYS)}
SELECT * FROM areas
"""

MICRO_ROC_CURVES = f"""
WITH {_one_vs_rest_cte("model_scores")}, {_roc_points_cte(_MODEL_AND_SPLIT)}, {_auc_cte(_MODEL_AND_SPLIT)}
SELECT points.*, auc FROM points JOIN areas USING ({_MODEL_AND_SPLIT})
"""

MACRO_ROC_CURVES = f"""
WITH {_one_vs_rest_cte("model_scores")}, {_roc_points_cte(_CLASS_CURVE_KEYS)},
steps AS (SELECT {_CLASS_CURVE_KEYS}, fpr, min(tpr) AS bottom, max(tpr) AS top FROM points GROUP BY ALL),
grid AS (
    SELECT * FROM (SELECT DISTINCT {_MODEL_AND_SPLIT}, fpr FROM steps)
    JOIN (SELECT DISTINCT {_CLASS_CURVE_KEYS} FROM steps) USING ({_MODEL_AND_SPLIT})
),
neighbours AS (
    SELECT {_CLASS_CURVE_KEYS}, fpr, top,
           max(if(top IS NULL, NULL, fpr)) OVER upward AS x0, max(top) OVER upward AS y0,
           min(if(top IS NULL, NULL, fpr)) OVER downward AS x1, min(bottom) OVER downward AS y1
    FROM grid LEFT JOIN steps USING ({_CLASS_CURVE_KEYS}, fpr)
    WINDOW upward AS (PARTITION BY {_CLASS_CURVE_KEYS} ORDER BY fpr),
           downward AS (PARTITION BY {_CLASS_CURVE_KEYS} ORDER BY fpr DESC)
),
means AS (
    SELECT {_MODEL_AND_SPLIT}, fpr,
           avg(coalesce(top, y0 + (y1 - y0) * (fpr - x0) / (x1 - x0))) AS tpr
    FROM neighbours GROUP BY ALL
)
SELECT * EXCLUDE (trapezoid), sum(trapezoid) OVER (PARTITION BY {_MODEL_AND_SPLIT}) AS auc
FROM (SELECT {_MODEL_AND_SPLIT}, row_number() OVER along - 1 AS point_index, fpr, tpr,
             (fpr - lag(fpr) OVER along) * (tpr + lag(tpr) OVER along) / 2 AS trapezoid
      FROM means WINDOW along AS (PARTITION BY {_MODEL_AND_SPLIT} ORDER BY fpr))
"""
