"""Lexicon and regex labeling functions (LFs) for the toxicity model, and term matching for them."""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from palate.llm.batches import (
    run_start_mask,
    hash_words,
    splitmix64,
    concat_ranges,
    split_words,
)

STEM_LENGTHS = (3, 4, 5, 6, 7)

_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
_UNICODE_PUNCTUATION = "“”„‘’«»…¿¡—–"


@dataclass(frozen=True)
class LabelingFunction:
    """A rule that labels matching texts as ``toxic`` (or clean) and abstains on the rest.

    A regex LF has a ``pattern`` in RE2 syntax. A lexicon LF has ``terms``, which are lower-case
    words or stems (prefixes of three to seven letters followed by ``*``). It votes if the terms
    match at least ``min_hits`` words and at least a ``min_share`` fraction of the text's words.
    """

    name: str
    terms: Sequence[str] = ()
    pattern: str | None = None
    min_hits: int = 1
    min_share: float = 0.002
    toxic: bool = True


# General English heuristics. Other languages and local slang are learned from labeled documents.
DEFAULT_LABELING_FUNCTIONS = (
    LabelingFunction(
        "stupidity",
        ("idiot*", "moron*", "stupid*", "imbecil*", "dumb", "dumbass", "cretin*"),
    ),
    LabelingFunction(
        "name_calling",
        ("loser*", "clown", "clowns", "jerk", "fool", "creep", "freak", "scum*"),
    ),
    LabelingFunction(
        "contempt",
        ("pathetic", "worthless", "useless", "trash", "garbage", "vermin", "filth*"),
    ),
    LabelingFunction(
        "disgust",
        ("disgust*", "vile", "repulsive", "revolting", "ugly", "hate", "despise"),
    ),
    LabelingFunction(
        "profanity",
        ("fuck*", "shit*", "bitch*", "asshole*", "bastard*", "crap", "damn*"),
    ),
    LabelingFunction(
        "courtesy",
        ("please", "thanks", "thank", "sorry", "kindly", "grateful"),
        toxic=False,
    ),
    LabelingFunction(
        "accusation",
        pattern=r"(?i)\byou(?:'re| are) (?:such an?|nothing but|a total|a complete) ",
    ),
    LabelingFunction(
        "dismissal",
        pattern=r"(?i)\b(?:shut up|get lost|go to hell|drop dead|nobody likes you)\b",
    ),
    LabelingFunction(
        "threat",
        pattern=r"(?i)\b(?:kill|hurt|destroy|strangle) (?:you|yourself|your family)\b",
    ),
    LabelingFunction(
        "masked_word",
        pattern=r"(?i)\b(?:f[*#@]+c?k|sh[*!1]t|b[*!1]tch|a[$*]{2}hole|id[1!]ot)",
    ),
    LabelingFunction("shouting", pattern=r"[A-Z]{3} [A-Z]{3,}!"),
    LabelingFunction("exclamations", pattern=r"[!?]{4}"),
)


class TextBatch:
    """A tokenized batch of texts. Each word produces one term for itself and one per stem."""

    def __init__(self, texts: pa.Array) -> None:
        normalized = [
            text.lower().translate(_PUNCTUATION_TO_SPACE)
            for text in texts.cast("binary").to_pylist()
        ]
        rows, word_ids, vocabulary = split_words(
            pa.array(normalized, pa.binary()).view(pa.string())
        )
        self.texts = texts
        self.n_words = np.bincount(rows, minlength=len(texts))
        self._sequence = rows, word_ids
        self._distinct = pc.utf8_trim(pc.utf8_lower(vocabulary), _UNICODE_PUNCTUATION)
        pairs, self._counts = np.unique(rows << 32 | word_ids, return_counts=True)
        self._rows = pairs >> 32
        self._words = pairs & 0xFFFFFFFF

    def _terms(self) -> Iterator[pa.Array]:
        """Yield the vocabulary, then its stems for each length, with null for words too short."""
        yield self._distinct
        lengths = pc.utf8_length(self._distinct)
        for length in STEM_LENGTHS:
            stems = pc.utf8_replace_slice(self._distinct, length, 1 << 30, "*")
            yield pc.if_else(pc.greater_equal(lengths, length), stems, None)

    def tally_terms(self, weights: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Yield each ``term`` with its document frequency (``texts``) and summed text ``weight``."""
        for terms in self._terms():
            encoded = terms.dictionary_encode(null_encoding="encode")
            pairs = np.sort(self._rows << 32 | encoded.indices.to_numpy()[self._words])
            rows, term_ids = np.divmod(pairs[run_start_mask(pairs)], 1 << 32)
            doc_freqs = np.bincount(term_ids, minlength=len(encoded.dictionary))
            weight_sums = np.bincount(term_ids, weights[rows], len(doc_freqs)).astype(
                float
            )
            columns = {
                "term": encoded.dictionary,
                "texts": doc_freqs,
                "weight": weight_sums,
            }
            yield pa.record_batch(columns).filter(doc_freqs > 0).drop_null()

    def count(
        self, lexicons: Sequence[Sequence[str]]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Count the words in each text that match each lexicon.

        Returns a sparse COO matrix as text indices, lexicon indices and counts, sorted by text.
        """
        all_terms = pa.array(
            [term for terms in lexicons for term in terms], pa.string()
        )
        all_terms = all_terms.dictionary_encode()
        term_ids = all_terms.indices.to_numpy()
        postings = np.repeat(np.arange(len(lexicons)), list(map(len, lexicons)))[
            np.argsort(term_ids)
        ]
        n_postings = np.bincount(term_ids)

        matched_ids = pc.index_in(
            pa.chunked_array(self._terms()), all_terms.dictionary
        ).fill_null(-1)
        matched_ids = matched_ids.to_numpy().reshape(
            len(STEM_LENGTHS) + 1, len(self._distinct)
        )
        word_ids = np.nonzero(matched_ids >= 0)[1]
        term_ids = matched_ids[matched_ids >= 0]
        lexicon_ids = postings[
            concat_ranges(
                (np.cumsum(n_postings) - n_postings)[term_ids], n_postings[term_ids]
            )
        ]
        word_ids, lexicon_ids = np.divmod(
            np.unique(np.repeat(word_ids, n_postings[term_ids]) << 32 | lexicon_ids),
            1 << 32,
        )

        n_lexicons = np.bincount(word_ids, minlength=len(self._distinct))
        hit_idx = np.flatnonzero(n_lexicons[self._words])
        repeats = n_lexicons[self._words[hit_idx]]
        lexicon_ids = lexicon_ids[
            concat_ranges(
                (np.cumsum(n_lexicons) - n_lexicons)[self._words[hit_idx]], repeats
            )
        ]
        pairs, inverse = np.unique(
            np.repeat(self._rows[hit_idx], repeats) << 32 | lexicon_ids,
            return_inverse=True,
        )
        return *np.divmod(pairs, 1 << 32), np.bincount(
            inverse, np.repeat(self._counts[hit_idx], repeats)
        )

    def min_hashes(self, n_hashes: int = 3) -> Iterator[np.ndarray]:
        """Yield ``n_hashes`` independent MinHash values per text, over shingles of up to five words."""
        rows, word_ids = self._sequence
        hashes = hash_words(self._distinct)[word_ids]
        has_previous = ~run_start_mask(rows)
        shingles = hashes
        for _ in range(4):
            shingles = hashes + splitmix64(np.roll(shingles, 1)) * has_previous
        for _ in range(n_hashes):
            shingles = splitmix64(shingles)
            signature = np.full(len(self.texts), np.iinfo(np.int64).max)
            np.minimum.at(signature, rows, shingles.view(np.int64))
            yield signature

    def matches(self, pattern: str) -> np.ndarray:
        """Return a boolean mask of the texts that contain a match for ``pattern``."""
        return pc.match_substring_regex(self.texts, pattern).to_numpy(
            zero_copy_only=False
        )

    def ballots(self, lfs: Sequence[LabelingFunction]) -> np.ndarray:
        """Return a bitmask for each text, with bit ``i`` set if ``lfs[i]`` votes on it."""
        hits = np.zeros((len(lfs), len(self.texts)))
        rows, lexicon_ids, counts = self.count([lf.terms for lf in lfs])
        hits[lexicon_ids, rows] = counts
        vote_masks = np.zeros(len(self.texts), np.int64)
        for bit, lf in enumerate(lfs):
            if lf.pattern:
                votes = self.matches(lf.pattern)
            else:
                votes = hits[bit] >= np.maximum(
                    lf.min_hits, lf.min_share * self.n_words
                )
            vote_masks[votes] |= 1 << bit
        return vote_masks
