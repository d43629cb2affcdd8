"""Configuration shared by the jobs."""

from __future__ import annotations

from dataclasses import dataclass

SEED = 12345

CHOICES = {
    "extractor": ("vocabulary", "hashed", "word_vectors"),
    "feature_set": ("text", "country", "points", "taster_handle", "taster_text"),
    "handle_invalid": ("keep", "error"),
    "fit_features_on": ("all", "train"),
    "start_from": ("raw", "corpus", "components"),
}


@dataclass(frozen=True)
class Settings:
    """Settings for class filtering, feature extraction and train/test splitting.

    Attributes:
        class_rows, class_share: A label is used as a class if its row count exceeds the smaller of
            ``class_rows`` and ``class_share`` times the total row count.
        extractor: Text vectorization method: TF-IDF over a ``vocabulary`` or ``hashed`` buckets,
            both followed by PCA, or averaged ``word_vectors``.
        feature_set: Model inputs. ``text`` uses only the description, ``country`` adds the country,
            and ``points`` adds the points as well. ``taster_handle`` and ``taster_text`` extend
            ``points`` with the taster's handle or stemmed name, respectively.
        handle_invalid: Whether to ``keep`` rows with an unseen category or raise an ``error``.
        vocabulary_size: Number of terms or hash buckets in a text vector.
        components: Number of principal components passed to the classifiers.
        word_vector_size, min_word_occurrences: Word vector dimension, and the minimum number of
            occurrences for a word to get a vector.
        word_vector_passes: Number of skip-gram training epochs.
        word_vector_tasks: Maximum number of tasks per epoch. Each shuffles a copy of the model.
        train_share, folds, seed: Training fraction, number of validation folds within the training
            split, and random seed.
        fit_features_on: ``all`` fits the vocabulary, weights and PCA on the text of both splits;
            ``train`` uses the training split only. Test labels are never used.
        start_from: Input of a review job: the ``raw`` table, or the ``corpus`` or ``components``
            published by an earlier job with the same source and settings.
        files_per_batch: Maximum number of new files per streaming micro-batch.
    """

    class_rows: int = 3000
    class_share: float = 0.02
    extractor: str = "vocabulary"
    feature_set: str = "points"
    handle_invalid: str = "keep"
    vocabulary_size: int = 4000
    components: int = 500
    word_vector_size: int = 100
    min_word_occurrences: int = 5
    word_vector_passes: int = 5
    word_vector_tasks: int = 12
    train_share: float = 0.7
    folds: int = 3
    seed: int = SEED
    fit_features_on: str = "all"
    start_from: str = "raw"
    files_per_batch: int = 10_000

    def __post_init__(self) -> None:
        for name, allowed in CHOICES.items():
            if getattr(self, name) not in allowed:
                raise ValueError(f"{name} must be one of {', '.join(allowed)}")
        if (self.start_from, self.fit_features_on) == ("components", "train"):
            raise ValueError("the published components were fitted on all rows")


DEFAULTS = Settings()
