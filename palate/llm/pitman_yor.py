"""Document scoring with a hierarchical Pitman-Yor n-gram model (Teh, 2006).

The model is as large as the corpus, so its tree of restaurants (one per context) is distributed in
two tiers. The root and the few hot contexts below it are *shared*: they are partitioned by word,
and only their totals are collected. Every other subtree is small and fits entirely in one *local*
shard, to which its tokens are shuffled. This prevents frequent contexts and words from causing skew.

The tiers alternate Gibbs sweeps. Local shards send customer counts to the shared restaurants, one
customer per table ("orders" messages), and receive predictive probabilities in return ("offers"
messages). Finally, each token's probability is averaged over several samples of both tiers, and the
log probabilities are summed by document.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import starmap

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, desc, lit

from palate.llm.batches import (
    slice_by_bytes,
    factorize,
    splitmix64,
    concat_ranges,
    run_starts,
    small_arrow_batches,
)
from palate.llm.parcels import (
    MESSAGE_SCHEMA,
    Inbox,
    Message,
    to_record_batch,
    group_by_partition,
    partition_records,
    pack,
    shuffle_to_rows,
    shuffle_to_messages,
    shuffle_and_checkpoint,
    unpack,
    cogroup_with_checkpoint,
)
from palate.llm.restaurants import Franchise, Prior
from palate.llm.rows import texts_by_id
from palate.settings import SEED
from palate.sources.scratch import Scratch, eager_shuffle_cleanup, store
from palate.sources.workspace import temporary_checkpoints

TRIGRAM_PRIORS = (Prior(0.7, 10.0), Prior(0.85, 10.0), Prior(0.9, 10.0))

# Maximum number of frequent words that get short codes, and of shared contexts per context length.
# All other words and contexts are modelled identically, but in the local shards.
_BROADCAST_LIMIT = 1 << 19
_INDEX_BITS = 20

# Text is processed in cache-sized slices, then shuffled in larger batches to keep messages large.
_SLICE_BYTES = 1 << 18
_BATCH_BYTES = 9 << 20

# Partial log10 scores are shuffled as fixed-point integers with these resolutions.
_BASE_UNIT = 2.0**-32
_SCORE_UNIT = 2.0**-24


@dataclass(frozen=True)
class Sampling:
    """Configuration for the model and its Gibbs sampler.

    Attributes:
        priors: One prior per context length, starting at 0. Three priors give a trigram model.
        exchanges: Number of rounds in which the local and shared tiers alternate.
        sweeps: Number of burn-in Gibbs sweeps per round.
        samples: Number of additional sweeps whose predictive probabilities are averaged.
        shard_tokens: Target number of tokens per local shard. Each token uses about 300 bytes.
    """

    priors: Sequence[Prior] = TRIGRAM_PRIORS
    exchanges: int = 2
    sweeps: int = 2
    samples: int = 3
    shard_tokens: int = 500_000
    seed: int = SEED

    def __post_init__(self) -> None:
        if len(self.priors) < 2:
            raise ValueError("a hierarchy needs two or more priors")
        if not all(
            0 < discount < 1 and strength > 0 for discount, strength in self.priors
        ):
            raise ValueError(
                "a discount lies between 0 and 1, and a strength is positive"
            )
        if min(self.exchanges, self.sweeps, self.samples, self.shard_tokens) < 1:
            raise ValueError(
                "exchanges, sweeps, samples and shard_tokens must be positive"
            )


def _tokenize(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the token count of each text and a 64-bit hash of every token.

    Hashes are negative, reserving positive values for short codes. The end-of-text token is -1.
    """
    texts = batch["text"].cast("binary").to_pylist()
    # A period is the placeholder for each end-of-text token. The trailing padding keeps an 8-byte
    # read in bounds from any position in a token.
    data = b" " + b" . ".join([*texts, b" " * 8]).lower()
    byte_values = np.frombuffer(data, np.uint8)
    is_whitespace = (byte_values == 0x20) | (
        (byte_values >= 0x09) & (byte_values <= 0x0D)
    )
    starts, ends = run_starts(is_whitespace)[1:].reshape(-1, 2).T
    uint64_windows = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))

    def hash_chunks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        remaining = remaining.view(np.uint64)
        chunks = uint64_windows[positions] << (8 - np.minimum(remaining, 8)) * 8
        return splitmix64(chunks + remaining * 0x9E3779B97F4A7C15)

    lengths = ends - starts
    hashes = hash_chunks(starts, lengths)
    long_idx = np.flatnonzero(lengths > 8)
    extra_chunks = (lengths[long_idx] - 1) // 8
    token_idx = np.repeat(long_idx, extra_chunks)
    offsets = 8 * concat_ranges(np.ones_like(long_idx), extra_chunks)
    np.add.at(
        hashes,
        token_idx,
        hash_chunks(starts[token_idx] + offsets, lengths[token_idx] - offsets),
    )

    hashes = (hashes | 1 << 63).view(np.int64)
    text_ends = np.searchsorted(starts, np.cumsum([len(text) + 3 for text in texts]))
    hashes[text_ends - 1] = -1
    return np.diff(text_ends, prepend=0), hashes


def _hash_bucket(hashes: np.ndarray) -> np.ndarray:
    """Map negative hashes to zero-based bucket indices using their leading bits."""
    return (hashes >> 63 - _INDEX_BITS) + (1 << _INDEX_BITS)


def _map_slices(
    batches: Iterator[pa.RecordBatch],
    func: Callable[[pa.RecordBatch], Sequence[np.ndarray]],
) -> Iterator[list[np.ndarray]]:
    for batch in slice_by_bytes(batches, "text", _BATCH_BYTES):
        slices = slice_by_bytes([batch], "text", _SLICE_BYTES)
        yield [np.concatenate(column) for column in zip(*map(func, slices))]


def _repeat_per_token(
    batch: pa.RecordBatch, column: str, token_counts: np.ndarray
) -> np.ndarray:
    return np.repeat(batch[column].to_numpy(zero_copy_only=False), token_counts)


def _search_sorted_keys(
    keys: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the ``queries`` found in sorted ``keys``, and their positions there."""
    positions = np.searchsorted(keys, queries)
    found = np.flatnonzero(positions < len(keys))
    found = found[keys[positions[found]] == queries[found]]
    return found, positions[found]


def _extend_context(context: np.ndarray | int, prev_word: np.ndarray) -> np.ndarray:
    """Return the key of ``context`` extended by one preceding word. The empty context has key 1."""
    return splitmix64((context + prev_word).view(np.uint64)).view(np.int64)


def _factorize_words(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Factorize words in byte-swapped form, since short codes differ only in their low bytes."""
    distinct, indices = factorize(words.byteswap())
    return distinct.byteswap(), indices


def _pack_words(words: np.ndarray, *columns: np.ndarray) -> bytes:
    """Serialize words and columns, storing the few hashes separately so short codes stay compact."""
    return pack(*columns, np.maximum(words, 0).ravel(), np.extract(words < 0, words))


def _unpack_words(inbox: Inbox, kind: str) -> list[np.ndarray]:
    *columns, words, hashes = inbox.columns(kind)
    words[np.flatnonzero(words == 0)] = hashes
    return [words.reshape(len(columns[0]), -1), *columns]


@dataclass(frozen=True)
class _CorpusLayout:
    """Corpus metadata that is broadcast to every task.

    Attributes:
        hashes, codes: Sorted hashes of the most frequent words and their 1-based frequency ranks,
            each terminated by a 0 sentinel.
        index: Start offset of each hash bucket in ``hashes``.
        counts: Training counts of the frequent words, indexed by code.
        shared: Sorted keys of the shared contexts, by context length. Shared restaurants are
            numbered in this order, starting with the root.
        parents: Parent of each shared restaurant.
    """

    hashes: np.ndarray
    codes: np.ndarray
    index: np.ndarray
    counts: np.ndarray
    shared: tuple[np.ndarray, ...]
    parents: np.ndarray
    train_tokens: int
    train_words: int
    shards: int

    @property
    def firsts(self) -> np.ndarray:
        """Index of the first shared restaurant for each context length."""
        return np.cumsum([0, *map(len, self.shared[:-1])])

    @property
    def uniform(self) -> float:
        """Uniform base probability of a word, with all unseen words counted as a single word."""
        return 1 / (self.train_words + 1)

    def grams(self, batch: pa.RecordBatch, order: int) -> tuple[np.ndarray, np.ndarray]:
        """Return token counts and encoded n-grams, latest word first and padded with end-of-text."""
        token_counts, hashes = _tokenize(batch)
        positions = self.index[_hash_bucket(hashes)].astype(np.int64)
        pending = np.flatnonzero(self.hashes[positions] < hashes)
        while len(pending):
            positions[pending] += 1
            pending = pending[self.hashes[positions[pending]] < hashes[pending]]
        ngrams = np.empty((len(hashes), order), np.int64)
        ngrams[:, 0] = np.where(
            self.hashes[positions] == hashes, self.codes[positions], hashes
        )
        for lag in range(1, order):
            ngrams[1:, lag] = ngrams[:-1, lag - 1]
            ngrams[np.cumsum(token_counts) - token_counts, lag] = ngrams[-1, 0]
        return token_counts, ngrams

    def is_crowded(self, words: np.ndarray) -> np.ndarray:
        """Flag hot words, i.e. shared one-word contexts. Longer shared contexts use only these."""
        return (words > 0) & (words <= len(self.shared[1]))

    def descend(
        self, ngrams: np.ndarray
    ) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
        """Return context keys by length, and each token's deepest shared restaurant and its depth."""
        keys = [np.ones(len(ngrams), np.int64)]
        for length in range(1, ngrams.shape[1]):
            keys.append(_extend_context(keys[-1], ngrams[:, length]))
        restaurant, depth = np.zeros((2, len(ngrams)), np.int64)
        active = np.flatnonzero(self.is_crowded(ngrams[:, 1]))
        for length in range(1, len(self.shared)):
            active = active.compress(self.is_crowded(ngrams[:, length][active]))
            found, positions = _search_sorted_keys(
                self.shared[length], keys[length][active]
            )
            active = active[found]
            restaurant[active], depth[active] = self.firsts[length] + positions, length
        return keys, restaurant, depth


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def split_by_train_flag(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        token_counts, hashes = _tokenize(batch)
        is_train = _repeat_per_token(batch, "learn", token_counts)
        return hashes[~is_train], hashes[is_train]

    for splits in _map_slices(batches, split_by_train_flag):
        for is_train, hashes in enumerate(splits):
            keys, counts = np.unique(hashes, return_counts=True)
            yield pa.record_batch(
                [keys, counts, counts * is_train], ["key", "tokens", "learnt"]
            )


def _count_contexts(
    layout_fields: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count the contexts formed by extending a shared context with a hot word."""
    layout = _CorpusLayout(**layout_fields.value)
    length = len(layout.shared)

    def extract_hot_ngrams(batch: pa.RecordBatch) -> list[np.ndarray]:
        ngrams = layout.grams(batch, length + 1)[1]
        for lag in range(1, length + 1):
            ngrams = ngrams.compress(layout.is_crowded(ngrams[:, lag]), axis=0)
        return [ngrams]

    for (ngrams,) in _map_slices(batches, extract_hot_ngrams):
        keys, parent, depth = layout.descend(ngrams)
        keys = keys[length][depth == length - 1]
        parent = parent[depth == length - 1]
        keys, first_idx, counts = np.unique(keys, return_index=True, return_counts=True)
        yield pa.record_batch(
            [keys, parent[first_idx], counts], ["key", "parent", "tokens"]
        )


def _build_layout(texts_df: DataFrame, sampling: Sampling) -> _CorpusLayout:
    """Count all words and find the hot contexts, which would fill over a quarter of a shard."""

    def collect_most_frequent(counts_df: DataFrame, *columns: str) -> list[np.ndarray]:
        top = counts_df.orderBy(desc("tokens"), "key").limit(_BROADCAST_LIMIT).toArrow()
        return [top[column].to_numpy() for column in columns]

    hot_threshold = sampling.shard_tokens // 4
    with Scratch(texts_df.sparkSession) as scratch:
        words_df = scratch.store(
            texts_df.mapInArrow(_count_words, "key long, tokens long, learnt long")
            .groupBy("key")
            .agg(F.sum("tokens").alias("tokens"), F.sum("learnt").alias("learnt"))
        )
        stats = words_df.agg(
            F.sum("tokens"), F.sum("learnt"), count_if(col("learnt") > 0)
        ).first()
        # At most 2 ** 25 words can exceed this threshold, regardless of corpus size.
        frequent_df = words_df.filter(col("tokens") > max(2, (stats[0] or 0) >> 25))
        hashes, word_counts, train_counts = collect_most_frequent(
            frequent_df, "key", "tokens", "learnt"
        )
    hash_order = np.argsort(hashes)
    hot_codes = np.flatnonzero(word_counts > hot_threshold) + 1
    root = np.ones(1, np.int64)
    layout = _CorpusLayout(
        hashes=np.append(hashes[hash_order], 0),
        codes=np.append(hash_order + 1, 0).astype(np.int32),
        index=np.searchsorted(
            _hash_bucket(hashes[hash_order]), np.arange(1 << _INDEX_BITS)
        ).astype(np.int32),
        counts=np.append(0, train_counts),
        shared=(root, np.sort(_extend_context(root, hot_codes))),
        parents=np.zeros(1 + len(hot_codes), np.int64),
        train_tokens=stats[1] or 0,
        train_words=stats[2],
        shards=math.ceil((stats[0] or 1) / sampling.shard_tokens),
    )
    for _ in sampling.priors[2:]:
        keys = parents = root[:0]
        if len(layout.shared[-1]):
            layout_broadcast = texts_df.sparkSession.sparkContext.broadcast(
                vars(layout)
            )
            count_fn = partial(_count_contexts, layout_broadcast)
            counts_df = texts_df.mapInArrow(
                count_fn, "key long, parent long, tokens long"
            )
            contexts_df = counts_df.groupBy("key", "parent").agg(
                F.sum("tokens").alias("tokens")
            )
            keys, parents = collect_most_frequent(
                contexts_df.filter(col("tokens") > hot_threshold), "key", "parent"
            )
        parents = np.append(layout.parents, parents[np.argsort(keys)])
        layout = replace(
            layout, shared=(*layout.shared, np.sort(keys)), parents=parents
        )
    return layout


@dataclass(frozen=True)
class _Turn:
    """Executor-side functions for one sampling round.

    ``totals`` holds each shared restaurant's customer and table counts for each of the latest samples.
    """

    layout_fields: Broadcast
    sampling: Sampling
    number: int = 0
    totals: np.ndarray | None = None

    @property
    def layout(self) -> _CorpusLayout:
        return _CorpusLayout(**self.layout_fields.value)

    def _rng(self, tier: int, inbox: Inbox) -> np.random.Generator:
        return np.random.default_rng(
            [self.sampling.seed, self.number, tier, inbox.part]
        )

    def _smaller_part(self, keys: np.ndarray) -> np.ndarray:
        """Hash keys into fewer partitions, for data with several times fewer records than tokens."""
        return splitmix64(keys.view(np.uint64)) % math.ceil(self.layout.shards / 3)

    def deal_tokens(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Partition tokens into local shards by their shortest non-shared context."""
        layout = self.layout

        def route_tokens(batch: pa.RecordBatch) -> list[np.ndarray]:
            token_counts, ngrams = layout.grams(batch, len(self.sampling.priors))
            (keys, _, depth), doc_ids = layout.descend(ngrams), _repeat_per_token(
                batch, "id", token_counts
            )
            # A token whose contexts are all shared can go to any shard, so partition it by document.
            partition_key = np.repeat(
                _extend_context(1, batch["id"].to_numpy()), token_counts
            )
            for length, key in enumerate(keys[1:]):
                partition_key = np.where(depth == length, key, partition_key)
            shard = (partition_key.view(np.uint64) >> 32) * layout.shards >> 32
            return [
                shard.astype(np.int32),
                ngrams,
                doc_ids,
                _repeat_per_token(batch, "learn", token_counts),
            ]

        def build_message_batch(
            shards: np.ndarray, *columns: np.ndarray
        ) -> pa.RecordBatch:
            return to_record_batch(
                Message(
                    shard,
                    "tokens",
                    _pack_words(*(c.take(idx, axis=0) for c in columns)),
                )
                for shard, idx in group_by_partition(shards)
            )

        return starmap(build_message_batch, _map_slices(batches, route_tokens))

    def _local_shard(
        self, inbox: Inbox, ngrams: np.ndarray, is_train: np.ndarray
    ) -> tuple[Franchise, np.ndarray, np.ndarray, np.ndarray]:
        """Build a local shard's franchise and run this round's burn-in sweeps.

        Returns the franchise and each base dish's probability, shared restaurant and word.
        """
        keys, restaurant, depth = self.layout.descend(ngrams)
        base_keys, base_dishes = factorize(
            _extend_context(restaurant << 32, ngrams[:, 0])
        )
        representative_idx = np.empty(len(base_keys), np.int64)
        representative_idx[base_dishes] = np.arange(len(base_dishes))
        restaurant = restaurant[representative_idx]
        word = ngrams[:, 0][representative_idx]
        levels = []
        for length, prior in enumerate(self.sampling.priors[1:], 1):
            local_idx = np.flatnonzero(depth < length)
            levels.append((prior, local_idx, keys.pop(1)[local_idx]))
        franchise = Franchise(base_dishes, levels, is_train, self._rng(0, inbox))

        # Initialize from the shard's own frequencies until the shared tier returns probabilities.
        base_counts = franchise.customers[: franchise.n_base]
        base_probs = (
            base_counts / np.bincount(restaurant, base_counts).clip(1)[restaurant]
        )
        if "offers" in inbox:
            request_order = np.concatenate(
                [idx for _, idx in group_by_partition(self._smaller_part(word))]
            )
            base_probs[request_order] = (
                inbox.columns("offers")[0].astype(np.int32).view(np.float32)
            )
            franchise.seat(inbox.columns("seating")[0])
        for _ in range(self.sampling.sweeps):
            franchise.sweep(base_probs)
        return franchise, base_probs, restaurant, word

    def seat_local(self, inbox: Inbox) -> Iterator[Message]:
        """Resample a local shard and send its customer counts to the shared restaurants."""
        ngrams, doc_ids, is_train = _unpack_words(inbox, "tokens")
        franchise, _, restaurant, word = self._local_shard(inbox, ngrams, is_train)
        yield Message(inbox.part, "seating", pack(franchise.tables))
        for partition, idx in group_by_partition(self._smaller_part(word)):
            payload = _pack_words(word[idx], restaurant[idx], franchise.customers[idx])
            yield Message(partition, "orders", payload)

    def _shared_shard(self, inbox: Inbox) -> Franchise:
        word, restaurant, customers = _unpack_words(inbox, "orders")
        levels = []
        for prior, level_start in reversed(
            list(zip(self.sampling.priors, self.layout.firsts))
        ):
            level_idx = np.flatnonzero(restaurant >= level_start)
            levels.insert(0, (prior, level_idx, restaurant[level_idx]))
            restaurant[level_idx] = self.layout.parents[restaurant[level_idx]]
        base_dishes = _factorize_words(word.ravel())[1]
        return Franchise(base_dishes, levels, customers, self._rng(1, inbox))

    def seat_shared(self, inbox: Inbox) -> Iterator[Message]:
        """Resample this partition's words in all shared restaurants and emit per-sample totals."""
        franchise, samples = self._shared_shard(inbox), []
        if "seating" in inbox:
            franchise.seat(inbox.columns("seating")[-1])
        totals = None if self.totals is None else self.totals[-1]
        for sample in range(-self.sampling.sweeps, self.sampling.samples):
            franchise.sweep(self.layout.uniform, totals)
            if sample >= 0:
                samples.append(franchise.tables.copy())
                yield Message(sample, "totals", pack(*franchise.own_totals()))
        yield Message(inbox.part, "seating", pack(*samples))

    def make_offers(self, inbox: Inbox) -> Iterator[Message]:
        """Reply to the local shards with predictive probabilities averaged over the samples."""
        franchise, probs = self._shared_shard(inbox), 0.0
        for tables, totals in zip(inbox.columns("seating"), self.totals):
            franchise.seat(tables)
            probs += franchise.predict(self.layout.uniform, totals) / len(self.totals)
        return inbox.answer("orders", "offers", probs.astype(np.float32).view(np.int32))

    def score_tokens(self, inbox: Inbox) -> Iterator[Message]:
        """Sum a local shard's surprisal by document, under the model and the unigram baseline."""
        layout, (ngrams, doc_ids, is_train) = self.layout, _unpack_words(
            inbox, "tokens"
        )
        (franchise, base_probs, _, _), probs = (
            self._local_shard(inbox, ngrams, is_train),
            0.0,
        )
        for _ in range(self.sampling.samples):
            franchise.sweep(base_probs)
            probs += franchise.predict(base_probs) / self.sampling.samples

        # Since end-of-text also pads the start, a text's tokens and their preceding words form the
        # same multiset. Score the unigram on the preceding word: either it has a short code and a
        # broadcast count, or all of its occurrences are in this shard.
        prev_words, word_idx = _factorize_words(ngrams[:, 1])
        train_counts = np.where(
            prev_words > 0,
            layout.counts[prev_words.clip(0)],
            np.bincount(word_idx, is_train),
        )
        unigram_surprisal = -np.log10(
            (train_counts + 1) / (layout.train_tokens + layout.train_words + 1)
        )
        doc_starts = run_starts(doc_ids)
        metrics = (
            np.ones(len(doc_ids)),
            (train_counts > 0).astype(float)[word_idx],
            unigram_surprisal[word_idx] / _BASE_UNIT,
            np.log10(probs) / -_SCORE_UNIT,
        )
        sums = (
            np.add.reduceat(metric, doc_starts).round().clip(0) for metric in metrics
        )
        return partition_records(
            self._smaller_part(doc_ids[doc_starts]), "sums", doc_ids[doc_starts], *sums
        )


def _sum_document_scores(inbox: Inbox) -> pa.Table:
    doc_ids, *metrics = inbox.columns("sums")
    doc_ids, doc_idx = factorize(doc_ids)
    n_tokens, n_known, unigram_surprisal, model_surprisal = (
        np.bincount(doc_idx, metric) for metric in metrics
    )
    return pa.table(
        {
            "id": doc_ids,
            "n_tokens": n_tokens.astype(np.int64),
            "n_known": n_known.astype(np.int64),
            "base_score": unigram_surprisal * -_BASE_UNIT,
            "score": model_surprisal * -_SCORE_UNIT,
        }
    )


def _collect_totals(
    messages_df: DataFrame, num_samples: int, num_restaurants: int
) -> np.ndarray:
    """Aggregate customer and table counts across shards, by sample and shared restaurant."""
    names = ["sample", "restaurant", "customers", "tables"]

    def unpack_totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            columns = unpack(row["content"])
            yield pa.record_batch(
                [np.full(len(columns[0]), row["part"]), *columns], names
            )

    counts_df = messages_df.mapInArrow(
        unpack_totals, ", ".join(f"{name} long" for name in names)
    )
    sums = counts_df.groupBy(*names[:2]).sum(*names[2:]).toArrow()
    sample, restaurant, customers, tables = (
        column.to_numpy() for column in sums.columns
    )
    totals = np.zeros((num_samples, 2, num_restaurants))
    totals[sample, 0, restaurant], totals[sample, 1, restaurant] = customers, tables
    return totals


def score_documents(
    docs_df: DataFrame,
    learn_from: Column | None = None,
    key: str = "doc_id",
    text_col: str = "text",
    sampling: Sampling = Sampling(),
) -> DataFrame:
    """Train on the documents matching ``learn_from`` (all by default) and score every document.

    Text is split on ASCII whitespace, A-Z is lowercased, and an end-of-text token is appended.
    Returns ``key``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (log10 probability under an add-one unigram model), ``score`` (log10 probability
    under this model) and ``perplexity``. Other input columns are ignored. The result depends on the
    seed but not on the input partitioning.

    A null or empty text contains only the end-of-text token, and long texts are not truncated.
    Unseen words share a single out-of-vocabulary entry; with no training data it is the only entry,
    and all scores are 0. A null ``learn_from`` is treated as false. Rows with a null key are
    dropped, and duplicate keys are deduplicated by keeping the greatest text. Empty input produces
    empty output.
    """
    spark = docs_df.sparkSession
    is_train = lit(True) if learn_from is None else coalesce(learn_from, lit(False))
    texts_df = texts_by_id(docs_df, key, text_col, learn=is_train)

    def filter_by_kind(messages_df: DataFrame, kind: str) -> DataFrame:
        return messages_df.filter(col("kind") == kind)

    with (
        Scratch(spark) as scratch,
        temporary_checkpoints(),
        eager_shuffle_cleanup(spark),
        small_arrow_batches(spark),
    ):
        layout = _build_layout(texts_df, sampling)
        current_round = _Turn(spark.sparkContext.broadcast(vars(layout)), sampling)
        tokens_df = shuffle_and_checkpoint(
            texts_df.mapInArrow(current_round.deal_tokens, MESSAGE_SCHEMA)
        )
        local_input_df, shared_state_df = None, tokens_df.limit(0)
        previous_dfs: list[DataFrame] = []
        for round_idx in range(sampling.exchanges):
            local_df = scratch.store(
                cogroup_with_checkpoint(
                    tokens_df, local_input_df, current_round.seat_local
                )
            )
            requests_df = filter_by_kind(local_df, "orders")
            shared_df = scratch.store(
                shuffle_to_messages(
                    requests_df.union(shared_state_df), current_round.seat_shared
                )
            )
            totals = _collect_totals(
                filter_by_kind(shared_df, "totals"),
                sampling.samples,
                len(layout.parents),
            )
            current_round = replace(current_round, number=round_idx + 1, totals=totals)
            shared_state_df = filter_by_kind(shared_df, "seating")
            responses_df = shuffle_to_messages(
                requests_df.union(shared_state_df), current_round.make_offers
            )
            local_input_df = scratch.store(
                responses_df.union(filter_by_kind(local_df, "seating"))
            )
            scratch.discard(local_df, *previous_dfs)
            previous_dfs = [shared_df, local_input_df]
        partial_scores_df = cogroup_with_checkpoint(
            tokens_df, local_input_df, current_round.score_tokens
        )
        schema = "id long, n_tokens long, n_known long, base_score double, score double"
        scores_df = store(
            shuffle_to_rows(partial_scores_df, _sum_document_scores, schema)
        )
    return scores_df.select(
        col("id").alias(key),
        "n_tokens",
        "n_known",
        lit(layout.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        F.pow(10.0, -col("score") / col("n_tokens")).alias("perplexity"),
    )
