"""The dataset, train/test split and labels shared by a group of models."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.ml import Estimator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, struct, when

from palate.operators.classifiers import (
    Classifier,
    Preparation,
    Projection,
    TrainingSet,
    label_index,
    labels_by_size,
)
from palate.operators.features import DeferredFeatures
from palate.operators.selection import TEST, TRAIN, filter_split
from palate.operators.vectors import index_vector
from palate.operators.word_vectors import WordVectors
from palate.plans import inputs
from palate.plans.preparation import (
    rated,
    assign_splits,
    get_stage_lineage,
    load_or_build_corpus,
)
from palate.plans.review_model import FeatureStages
from palate.settings import Settings
from palate.sources.scratch import checkpoint_table
from palate.sources.workspace import (
    TABLE_MODEL_PATH,
    Lineage,
    Workspace,
    temporary_checkpoints,
)

_PREDICTION_COLUMNS = ("probability", "prediction", "predicted_label", "confidence")


@dataclass(frozen=True)
class Experiment:
    """A materialized dataset with ``key``, ``label``, ``features``, ``split_name`` and ``fold``.

    ``prepare`` is the default feature preprocessing, which a model can override. If ``projection``
    is set, features are stored as sparse vectors or tokens and converted to dense vectors on read.
    """

    rows: DataFrame
    label: str
    labels: Sequence[str]
    key: str = "review_id"
    prepare: Preparation | None = index_vector
    projection: Projection | None = None

    def training(self, prepare: Preparation | None = None) -> TrainingSet:
        """Build the training set from the train split, excluding all test rows."""
        train_df = filter_split(self.rows, TRAIN)
        prepare = prepare or self.prepare
        return TrainingSet.of(
            train_df,
            "features",
            self.label,
            prepare,
            self.labels,
            self.key,
            self.projection,
        )

    def fit(
        self, estimator: Estimator, prepare: Preparation | None = None
    ) -> Classifier:
        """Fit a single model, then immediately delete its checkpointed training data."""
        with temporary_checkpoints():
            return self.training(prepare).fit(estimator)

    def predict(self, classifiers: Mapping[str, Classifier]) -> DataFrame:
        """Score both splits with all models in a single pass over the features.

        Returns one row per input row and model, with ``model_name`` and the true class index as
        ``label``.
        """
        scored_df = (
            self.projection.project(self.rows, "features")
            if self.projection
            else self.rows
        )
        result_cols = [f"_{name}_answer" for name in classifiers]
        for result_col, (name, classifier) in zip(result_cols, classifiers.items()):
            result = struct(*_PREDICTION_COLUMNS, lit(name).alias("model_name"))
            scored_df = (
                classifier.predict(scored_df, "features")
                .withColumn(result_col, result)
                .drop(*_PREDICTION_COLUMNS)
            )
        label = label_index(self.label, self.labels).alias("label")
        return scored_df.select(
            self.key, self.label, "split_name", inline(array(*result_cols)), label
        )

    def answers(self, classifiers: Mapping[str, Classifier]) -> DataFrame:
        """Return the ``predict`` output for reports, with null probabilities on non-test rows."""
        test_probability = when(col("split_name") == TEST, col("probability"))
        return self.predict(classifiers).withColumn("probability", test_probability)

    def predictions(self, classifiers: Mapping[str, Classifier]) -> DataFrame:
        """Materialize the ``predict`` output, partitioned by model."""
        return checkpoint_table(self.predict(classifiers), ["model_name"])


@dataclass(frozen=True, kw_only=True)
class ReviewExperiment(Experiment):
    """An experiment on the reviews, with the fitted stages that produced its features."""

    stages: FeatureStages

    @classmethod
    def of_source(
        cls, spark: SparkSession, source: str, settings: Settings
    ) -> ReviewExperiment:
        """Build an experiment from raw reviews or the published stage in ``settings.start_from``.

        Raises:
            StaleStageError: The stage was built from a different source or with different settings.
        """
        if settings.start_from != "components":
            corpus = rated(load_or_build_corpus(spark, source, settings))
            return cls.of_corpus(corpus, inputs.stop_words(spark, source), settings)
        path = Workspace(spark).locate(
            "reduced_reviews", get_components_lineage(source, settings)
        )
        df = assign_splits(spark.read.parquet(path), "review_id", settings)
        stages = FeatureStages.load(spark, f"{path}/{TABLE_MODEL_PATH}")
        if "components" in df.columns:
            return cls._of_rows(
                df.withColumnRenamed("components", "features"), settings, stages
            )
        return replace(cls._of_rows(df, settings, stages), projection=stages)

    @classmethod
    def of_corpus(
        cls, corpus: DataFrame, stop_words: Sequence[str], settings: Settings
    ) -> ReviewExperiment:
        """Fit the feature stages on a materialized corpus and apply them to it."""
        fit_df = select_feature_fit_rows(
            assign_splits(corpus, "review_id", settings), settings
        )
        return cls.of_stages(
            corpus, settings, FeatureStages.fit(fit_df, stop_words, settings)
        )

    @classmethod
    def of_stages(
        cls, corpus: DataFrame, settings: Settings, stages: FeatureStages
    ) -> ReviewExperiment:
        """Materialize the features for reuse, in their most compact form, partitioned by split."""
        if isinstance(stages.featurizer.text, WordVectors):
            projection = DeferredFeatures(stages.featurizer)
            df = projection.pack(stages.derive(corpus), "features")
        else:
            projection = stages if stages.axes else None
            df = stages.vectorize(corpus)
        df = df.select("review_id", "variety", "features")
        if stages.axes:
            # Drop the metadata to avoid serializing thousands of feature names with every task.
            df = df.withMetadata("features", {})
        stored_df = checkpoint_table(
            assign_splits(df, "review_id", settings), ["split_name"]
        )
        return replace(cls._of_rows(stored_df, settings, stages), projection=projection)

    @classmethod
    def _of_rows(
        cls, df: DataFrame, settings: Settings, stages: FeatureStages
    ) -> ReviewExperiment:
        prepare = partial(index_vector, handle_invalid=settings.handle_invalid)
        return cls(
            df, "variety", labels_by_size(df, "variety"), prepare=prepare, stages=stages
        )


def get_components_lineage(source: str, settings: Settings) -> Lineage:
    """Return the source and settings that the published components depend on."""
    feature_keys = (
        "extractor",
        "feature_set",
        "handle_invalid",
        "vocabulary_size",
        "components",
    )
    word_vector_keys = (
        "word_vector_size",
        "min_word_occurrences",
        "word_vector_passes",
    )
    return get_stage_lineage(
        source, settings, *feature_keys, *word_vector_keys, "word_vector_tasks"
    )


def select_feature_fit_rows(df: DataFrame, settings: Settings) -> DataFrame:
    """Return the rows used to fit the feature stages: all rows or only the train split."""
    return df if settings.fit_features_on == "all" else filter_split(df, TRAIN)
