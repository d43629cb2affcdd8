"""Fitted pipeline stages that featurize raw reviews and predict their variety."""

from __future__ import annotations

import itertools
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, lit

from palate.functions.numbers import parse_int
from palate.operators.classifiers import Classifier
from palate.operators.features import Featurizer, TextModel
from palate.operators.pca import PrincipalAxes, covariance
from palate.operators.selection import cast_to_int
from palate.operators.terms import HashedTerms, Vocabulary
from palate.operators.text import prepare_text
from palate.operators.word_vectors import WordVectors
from palate.settings import Settings
from palate.sources.artifacts import read_manifest, write_manifest

SCORING_COLUMNS = ("description", "country", "points")

# With fewer reviews than components, some components are constant up to floating-point noise,
# which standardisation would amplify. Rounding removes the noise without dropping any components.
_COMPONENT_DECIMALS = 9


def is_scorable() -> Column:
    """Return a predicate for raw reviews with a description, a country and numeric points."""
    return (
        col("description").isNotNull()
        & col("country").isNotNull()
        & parse_int(col("points")).isNotNull()
    )


@dataclass(frozen=True)
class FeatureSet:
    """The input columns of a feature vector, and the raw ``taster`` columns they depend on."""

    categorical: Sequence[str] = ()
    numeric: Sequence[str] = ()
    tokens: str = "stems"
    taster: Sequence[str] = ()

    def derive(self, corpus_df: DataFrame, stop_words: Sequence[str]) -> DataFrame:
        """Add this feature set's derived columns to prepared reviews."""
        if "handle" in self.categorical:
            # The "=" prefix keeps null and empty handles in separate categories.
            handle = coalesce(concat(lit("="), "taster_twitter_handle"), lit(""))
            corpus_df = corpus_df.withColumn("handle", handle)
        if self.tokens != "stems":
            # Stemming is per token, so the name can be stemmed separately and then appended.
            filled_df = corpus_df.fillna({"taster_name": ""})
            stemmed_df = prepare_text(filled_df, "taster_name", "name", stop_words)
            corpus_df = stemmed_df.withColumn(
                self.tokens, concat("stems", "name")
            ).drop("name")
        return corpus_df


FEATURE_SETS = {
    "text": FeatureSet(),
    "country": FeatureSet(["country"]),
    "points": FeatureSet(["country"], ["points"]),
    "taster_handle": FeatureSet(
        ["country", "handle"], ["points"], "stems", ["taster_twitter_handle"]
    ),
    "taster_text": FeatureSet(
        ["country"], ["points"], "stems_with_taster", ["taster_name"]
    ),
}


def fit_word_vectors(df: DataFrame, tokens_col: str, settings: Settings) -> WordVectors:
    """Train word vectors with the configured hyperparameters."""
    size = settings.word_vector_size
    min_count = settings.min_word_occurrences
    epochs = settings.word_vector_passes
    max_tasks = settings.word_vector_tasks
    return WordVectors.fit(
        df, tokens_col, size, min_count, epochs, settings.seed, max_tasks=max_tasks
    )


def _fit_text_model(df: DataFrame, tokens_col: str, settings: Settings) -> TextModel:
    if settings.extractor == "word_vectors":
        return fit_word_vectors(df, tokens_col, settings)
    model_cls = HashedTerms if settings.extractor == "hashed" else Vocabulary
    return model_cls.fit(df, tokens_col, settings.vocabulary_size)


@dataclass(frozen=True)
class FeatureStages:
    """A fitted feature pipeline: stop words, a featurizer and an optional PCA projection."""

    stop_words: Sequence[str]
    extractor: str
    feature_set: str
    featurizer: Featurizer
    axes: PrincipalAxes | None

    @classmethod
    def fit(
        cls,
        corpus_df: DataFrame,
        stop_words: Sequence[str],
        settings: Settings,
        use_pca: bool = True,
    ) -> FeatureStages:
        """Fit the stages on a corpus prepared with ``stop_words``. Labels are not used.

        ``use_pca`` is ignored for word vectors, which are already low-dimensional.
        """
        return next(
            cls.fit_each(
                corpus_df, stop_words, settings, [settings.feature_set], use_pca
            )
        )

    @classmethod
    def fit_each(
        cls,
        corpus_df: DataFrame,
        stop_words: Sequence[str],
        settings: Settings,
        feature_sets: Sequence[str],
        use_pca: bool = True,
    ) -> Iterator[FeatureStages]:
        """Yield fitted stages for each requested feature set, in ``FEATURE_SETS`` order.

        Feature sets with the same tokens column share a text model, and their covariance matrices
        are sliced from a single matrix.
        """
        selected = [name for name in FEATURE_SETS if name in feature_sets]
        for tokens_col, group in itertools.groupby(
            selected, lambda name: FEATURE_SETS[name].tokens
        ):
            names = list(group)
            full_set = FEATURE_SETS[names[-1]]
            df = full_set.derive(corpus_df, stop_words)
            text_model = _fit_text_model(df, tokens_col, settings)
            full_featurizer = Featurizer.fit(
                df,
                tokens_col,
                text_model,
                full_set.categorical,
                full_set.numeric,
                settings.handle_invalid,
            )
            full_cov = None
            if use_pca and not isinstance(text_model, WordVectors):
                full_cov = covariance(
                    full_featurizer.transform(df, "vector"),
                    "vector",
                    full_featurizer.width,
                )
            for name in names:
                subset = FEATURE_SETS[name]
                (featurizer, indices), axes = (
                    full_featurizer.narrowed([*subset.categorical, *subset.numeric]),
                    None,
                )
                if full_cov is not None:
                    cov = (
                        full_cov
                        if subset is full_set
                        else full_cov[np.ix_(indices, indices)]
                    )
                    axes = PrincipalAxes.of_covariance(cov, settings.components)
                yield cls(stop_words, settings.extractor, name, featurizer, axes)

    @property
    def inputs(self) -> tuple[str, ...]:
        """The raw review columns required by the stages."""
        return *SCORING_COLUMNS, *FEATURE_SETS[self.feature_set].taster

    @property
    def width(self) -> int:
        """The dimension of the output feature vector."""
        return len(self.axes.eigenvalues) if self.axes else self.featurizer.width

    def derive(self, corpus_df: DataFrame) -> DataFrame:
        """Add the derived columns required by the featurizer to prepared reviews."""
        return FEATURE_SETS[self.feature_set].derive(corpus_df, self.stop_words)

    def vectorize(self, corpus_df: DataFrame) -> DataFrame:
        """Add a ``features`` vector column to prepared reviews, without applying PCA."""
        return self.featurizer.transform(self.derive(corpus_df), "features")

    def project(self, vectors_df: DataFrame, column: str) -> DataFrame:
        """Replace the vectors in ``column`` with principal component arrays, if PCA was fitted."""
        if not self.axes:
            return vectors_df
        return self.axes.transform(vectors_df, column, column, _COMPONENT_DECIMALS)

    def transform(self, corpus_df: DataFrame) -> DataFrame:
        """Add ``features`` to prepared reviews: an array if PCA was fitted, otherwise a vector."""
        return self.project(self.vectorize(corpus_df), "features")

    def transform_raw(self, reviews_df: DataFrame) -> DataFrame:
        """Filter to scorable raw reviews, preprocess them as in training and add ``features``."""
        scorable_df = cast_to_int(reviews_df.filter(is_scorable()), ["points"])
        prepared_df = prepare_text(scorable_df, "description", "stems", self.stop_words)
        return self.transform(prepared_df.drop("description"))

    def save(self, spark: SparkSession, path: str) -> None:
        self.featurizer.save(spark, f"{path}/featurizer")
        if self.axes:
            self.axes.save(spark, f"{path}/axes")
        manifest = {
            name: getattr(self, name)
            for name in ("stop_words", "extractor", "feature_set")
        }
        write_manifest(spark, {**manifest, "reduced": bool(self.axes)}, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FeatureStages:
        manifest = read_manifest(spark, path)
        axes = (
            PrincipalAxes.load(spark, f"{path}/axes")
            if manifest.pop("reduced")
            else None
        )
        return cls(
            **manifest,
            featurizer=Featurizer.load(spark, f"{path}/featurizer"),
            axes=axes,
        )


@dataclass(frozen=True)
class ReviewModel:
    """A classifier bundled with the feature stages needed to score raw reviews."""

    stages: FeatureStages
    classifier: Classifier

    def predict(self, reviews_df: DataFrame, *keep_cols: str) -> DataFrame:
        """Return ``keep_cols``, ``predicted_variety`` and ``confidence`` for each scorable review.

        Rows are scored independently, so streaming and batch results are identical.
        """
        return self._predict(self.stages.transform_raw(reviews_df), keep_cols)

    def predict_prepared(self, corpus_df: DataFrame, *keep_cols: str) -> DataFrame:
        """Like ``predict``, but for reviews already prepared with the model's stop words."""
        return self._predict(self.stages.transform(corpus_df), keep_cols)

    def _predict(self, features_df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        return self.classifier.predict(
            features_df.select(*keep_cols, "features"), "features"
        ).select(
            *keep_cols, col("predicted_label").alias("predicted_variety"), "confidence"
        )

    def save(self, spark: SparkSession, path: str) -> None:
        self.stages.save(spark, f"{path}/features")
        self.classifier.save(spark, f"{path}/classifier")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ReviewModel:
        stages = FeatureStages.load(spark, f"{path}/features")
        return cls(stages, Classifier.load(spark, f"{path}/classifier"))
