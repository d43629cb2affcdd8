"""Export of fitted model parameters as tables for inspection and SQL queries."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, get, log, posexplode

from palate.operators.classifiers import Classifier, TrainingSet
from palate.operators.sparse_rows import matrix_to_lists
from palate.operators.trees import read_trees

_NODE_SCHEMA = pa.schema(
    {
        "tree_index": pa.int32(),
        "node_id": pa.int32(),
        "slot": pa.int32(),
        "threshold": pa.float64(),
        "row_count": pa.int64(),
        "impurity": pa.float64(),
        "predicted_label": pa.string(),
    }
)


def _compute_objective(classifier: Classifier, training_set: TrainingSet) -> float:
    """Return the mean training log loss plus the penalty on standardised coefficients."""
    model = classifier.model
    true_class_prob = get(vector_to_array(col("probability")), col("label").cast("int"))
    loss, feature_std = (
        model.transform(training_set.rows)
        .agg(avg(-log(true_class_prob)), Summarizer.std(col("features")))
        .first()
    )
    scaled_coefs = model.coefficientMatrix.toArray() * feature_std.toArray()
    l1_ratio = model.getElasticNetParam()
    penalty = (
        l1_ratio * np.abs(scaled_coefs).sum()
        + (1 - l1_ratio) / 2 * np.square(scaled_coefs).sum()
    )
    return float(loss + model.getRegParam() * penalty)


def logistic_coefficients(
    classifier: Classifier, training_set: TrainingSet
) -> DataFrame:
    """Return one row per ``label`` with its unstandardised coefficients and the final objective."""
    model = classifier.model
    num_classes = len(training_set.class_rows)
    columns = {
        "label": list(training_set.class_rows),
        "training_rows": list(training_set.class_rows.values()),
        # A single-class fit has an infinite intercept, although any value is equivalent.
        "intercept": np.nan_to_num(
            model.interceptVector.toArray()[:num_classes], posinf=0.0
        ),
        "coefficients": matrix_to_lists(
            model.coefficientMatrix.toArray()[:num_classes]
        ),
        "objective": [_compute_objective(classifier, training_set)] * num_classes,
    }
    return training_set.rows.sparkSession.createDataFrame(pa.table(columns))


def naive_bayes_weights(spark: SparkSession, classifier: Classifier) -> DataFrame:
    """Return one row per ``label`` and ``slot`` with ``prior`` and ``weight`` as probabilities."""
    model = classifier.model
    priors = np.exp(model.pi.toArray())
    weights = matrix_to_lists(np.exp(model.theta.toArray()))
    class_table = pa.table(
        [classifier.trained_labels, priors, weights], ["label", "prior", "weights"]
    )
    return (
        spark.createDataFrame(class_table)
        .select("*", posexplode("weights").alias("slot", "weight"))
        .select("label", "slot", "prior", "weight")
    )


def tree_nodes(spark: SparkSession, classifier: Classifier) -> DataFrame:
    """Return one row per node of a tree or forest trained on continuous features.

    The root of each ``tree_index`` has ``node_id`` 1. Node n sends rows whose feature at index
    ``slot`` is at most ``threshold`` to node 2n and the rest to node 2n + 1; both columns are null
    for leaves. ``row_count``, the Gini ``impurity`` and ``predicted_label`` describe the training
    rows that reach the node, including duplicates from a forest's bootstrap sampling.
    """
    rows = []
    for tree_index, tree in enumerate(read_trees(spark, classifier.model)):
        for node_id, node in tree.items():
            count = int(node.class_rows.sum())
            impurity = 1 - np.square(node.class_rows / max(count, 1)).sum()
            label = classifier.trained_labels[node.class_rows.argmax()]
            rows.append(
                (tree_index, node_id, node.slot, node.threshold, count, impurity, label)
            )
    return spark.createDataFrame(pa.table(list(zip(*rows)), _NODE_SCHEMA))
