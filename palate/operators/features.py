"""Assembly of feature vectors from text, categorical and numeric columns."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from palate.operators.categories import CategoryIndex
from palate.operators.terms import HashedTerms, Vocabulary
from palate.operators.vectors import assemble_features
from palate.operators.word_vectors import WordVectors
from palate.sources.artifacts import read_manifest, write_manifest

TextModel = Vocabulary | HashedTerms | WordVectors

_TEXT_MODELS = {
    model.__name__: model for model in (Vocabulary, HashedTerms, WordVectors)
}


@dataclass(frozen=True)
class Featurizer:
    """Fitted stages that output text features, then one per categorical and numeric column."""

    tokens: str
    text: TextModel
    categories: Mapping[str, CategoryIndex]
    numeric: Sequence[str]
    handle_invalid: str = "keep"

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        tokens_col: str,
        text_model: TextModel,
        categorical_cols: Sequence[str] = (),
        numeric_cols: Sequence[str] = (),
        handle_invalid: str = "keep",
    ) -> Featurizer:
        """Fit an index for each categorical column and combine them with a fitted text model."""
        categories = {
            column: CategoryIndex.fit(df, column) for column in categorical_cols
        }
        return cls(
            tokens_col, text_model, categories, list(numeric_cols), handle_invalid
        )

    @property
    def width(self) -> int:
        return self.text.width + len(self.categories) + len(self.numeric)

    def narrowed(self, columns: Collection[str]) -> tuple[Featurizer, list[int]]:
        """Return a featurizer for only the text and ``columns``, and their original indices."""
        categories = {
            name: index for name, index in self.categories.items() if name in columns
        }
        numeric_cols = [name for name in self.numeric if name in columns]
        non_text_features = enumerate(
            [*self.categories, *self.numeric], start=self.text.width
        )
        indices = [
            *range(self.text.width),
            *(i for i, name in non_text_features if name in columns),
        ]
        return replace(self, categories=categories, numeric=numeric_cols), indices

    def index_categories(self, df: DataFrame) -> DataFrame:
        """Append an index column for each categorical column."""
        for column, index in self.categories.items():
            df = index.transform(df, column, f"_{column}_index", self.handle_invalid)
        return df

    def transform(self, df: DataFrame, out: str) -> DataFrame:
        """Add the feature vector column ``out``.

        A row's vector never depends on the other rows, whether or not they were seen in fitting.
        """
        encoded_df = (
            self.text.transform(df, self.tokens, "_text") if self.text.width else df
        )
        encoded_df = self.index_categories(encoded_df)
        encoded_cols = encoded_df.columns[len(df.columns) :]
        return assemble_features(
            encoded_df, [*encoded_cols, *self.numeric], out
        ).select(*df.columns, out)

    def save(self, spark: SparkSession, folder: str) -> None:
        self.text.save(spark, f"{folder}/text")
        for column, index in self.categories.items():
            index.save(f"{folder}/categories/{column}")
        manifest = {
            "tokens": self.tokens,
            "text": type(self.text).__name__,
            "categorical": list(self.categories),
            "numeric": list(self.numeric),
            "handle_invalid": self.handle_invalid,
        }
        write_manifest(spark, manifest, folder)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Featurizer:
        manifest = read_manifest(spark, folder)
        text_model = _TEXT_MODELS[manifest["text"]].load(spark, f"{folder}/text")
        categories = {
            column: CategoryIndex.load(spark, f"{folder}/categories/{column}")
            for column in manifest["categorical"]
        }
        handle_invalid = manifest.get("handle_invalid", "keep")
        return cls(
            manifest["tokens"],
            text_model,
            categories,
            manifest["numeric"],
            handle_invalid,
        )


@dataclass(frozen=True)
class DeferredFeatures:
    """A two-step featurizer that lets rows be checkpointed before text becomes dense vectors."""

    featurizer: Featurizer
    axes = None

    @property
    def width(self) -> int:
        return self.featurizer.width

    def pack(self, df: DataFrame, out: str) -> DataFrame:
        """Add the struct column ``out`` with the tokens, category indices and numeric values."""
        indexed_df = self.featurizer.index_categories(df)
        non_text_cols = [
            *indexed_df.columns[len(df.columns) :],
            *self.featurizer.numeric,
        ]
        fields = enumerate([self.featurizer.tokens, *non_text_cols])
        packed_struct = struct(*(col(name).alias(f"_part{i}") for i, name in fields))
        return indexed_df.select(*df.columns, packed_struct.alias(out))

    def project(self, df: DataFrame, column: str) -> DataFrame:
        """Replace a struct column created by ``pack`` with the feature vector."""
        tokens_col, *non_text_cols = df.schema[column].dataType.names
        unpacked_df = df.select("*", f"{column}.*").drop(column)
        unpacked_df = self.featurizer.text.transform(unpacked_df, tokens_col, "_text")
        return assemble_features(unpacked_df, ["_text", *non_text_cols], column).select(
            *df.columns
        )
