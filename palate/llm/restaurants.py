"""Gibbs sampling for one task's partition of a Chinese restaurant franchise.

In the standard terminology, a restaurant corresponds to a context and a dish to a word in that
context. Each table of a dish contributes one customer to the same dish in the parent restaurant,
whose context is one word shorter. Predictions depend on the seating arrangement only through the
table count of each dish, so the sampler draws those counts directly.

Given an auxiliary scale for each restaurant and a word distribution for each parent, all dishes in
a level are conditionally independent, so a sweep resamples a whole level at once.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from palate.llm.batches import run_start_mask, factorize

_STIRLING_TABLE_SIZE = 512
_NUM_CANDIDATES = 16

_stirling_cache: dict[float, np.ndarray] = {}


class Prior(NamedTuple):
    """Pitman-Yor parameters shared by all restaurants with the same context length."""

    discount: float
    strength: float


def _build_stirling_table(discount: float) -> np.ndarray:
    """Tabulate ``log S(customers, tables) - log S(customers, 1)`` from ratios of adjacent terms."""
    ratios = np.ones((_STIRLING_TABLE_SIZE + 1, _STIRLING_TABLE_SIZE + 1))
    total_discounts = discount * np.arange(1, _STIRLING_TABLE_SIZE)
    ratios[:, 1] = np.inf
    for n in range(1, _STIRLING_TABLE_SIZE):
        row = ratios[n, 1 : n + 1]
        growth = 1 / row + (n - total_discounts[:n])
        ratios[n + 1, 2 : n + 1] = row[1:] * growth[1:] / growth[:-1]
        ratios[n + 1, n + 1] = 1 / growth[-1]
    ratios[:, 1] = 1.0
    return np.log(ratios).cumsum(axis=1)


class TableSampler:
    """Samples a dish's table count ``t`` in proportion to ``S(customers, t) * weight ** t``.

    ``S`` is a generalised Stirling number, which sums over all seatings of the customers at ``t``
    tables. It is precomputed for up to 512 customers, with a saddle-point approximation above that.
    """

    def __init__(self, discount: float, rng: np.random.Generator) -> None:
        self.discount, self.rng = discount, rng
        if discount not in _stirling_cache:
            _stirling_cache[discount] = _build_stirling_table(discount)
        self._table = _stirling_cache[discount]
        self._logits = np.linspace(-16, min(30 / (1 - discount), 600), 8192)
        # With few tables, one holds nearly all customers and the saddle-point approximation is off
        # by a power of the table count. Shifting the count makes it exact in this limit too.
        self._power = (discount - 0.5) / (1 - discount)
        error_factor = math.sqrt(2 * math.pi * (1 - discount)) / math.gamma(
            1 - discount
        )
        self._shift = (
            error_factor ** (1 / self._power) / discount
            if abs(self._power) > 1e-6
            else 0.0
        )
        self._excesses = np.log(self._table_size(self._logits)[1] - 1)

    def _table_size(
        self, logit: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the generating function, mean and variance of table size at an exponential tilt."""
        d = self.discount
        log_complement = -np.logaddexp(0, logit)
        normalizer = -np.expm1(d * log_complement) / d
        mean = np.exp(logit + d * log_complement) / normalizer
        return normalizer, mean, mean * (1 + (1 - d) * np.exp(logit) - mean)

    def log_stirling(self, customers: np.ndarray, tables: np.ndarray) -> np.ndarray:
        """Return ``log S`` up to a per-dish constant. ``tables`` has one column per dish."""
        log_values = self._table.take(
            customers * (_STIRLING_TABLE_SIZE + 1) + tables, mode="clip"
        )
        large_idx = np.flatnonzero(customers > _STIRLING_TABLE_SIZE)
        c, t = customers[large_idx], tables[:, large_idx]
        logit = np.interp(np.log((c - t + 1 / 6) / t), self._excesses, self._logits)
        normalizer, _, variance = self._table_size(logit)
        exponent = t * (np.log(normalizer / t) + 1) + c * np.logaddexp(0, -logit)
        correction = self._power * np.log1p(self._shift * c**self.discount / t)
        log_values[:, large_idx] = exponent - np.log(t * np.sqrt(variance)) + correction
        return log_values

    def _choose(
        self, customers: np.ndarray, weight: np.ndarray, candidates: np.ndarray
    ) -> np.ndarray:
        is_valid = (candidates >= 1) & (candidates <= customers)
        candidates = candidates.clip(1, customers)
        log_mass = self.log_stirling(customers, candidates) + candidates * np.log(
            weight
        )
        mass = np.exp(log_mass - log_mass.max(axis=0)) * is_valid
        for prev_row, row in pairwise(mass):
            row += prev_row
        chosen = (mass < mass[-1] * self.rng.random(len(customers))).sum(axis=0)
        return candidates[chosen, np.arange(len(customers))]

    def draw(
        self, customers: np.ndarray, tables: np.ndarray, weight: np.ndarray
    ) -> np.ndarray:
        """Sample new table counts for dishes that have customers.

        Small dishes sample from all possible counts. Large dishes take Gibbs steps over randomly
        offset grids of counts, from coarse to fine, so the cost is logarithmic in the customer count.
        """
        tables = np.minimum(tables, customers)
        for width in (2, 4, 8, _NUM_CANDIDATES):
            idx = np.flatnonzero((customers > width // 2) & (customers <= width))
            candidates = np.arange(1, width + 1)[:, None]
            tables[idx] = self._choose(customers[idx], weight[idx], candidates)
        idx = np.flatnonzero(customers > _NUM_CANDIDATES)
        stride = -(-customers[idx] // _NUM_CANDIDATES)
        grid_offset = (tables[idx] - 1) // stride
        while len(idx):
            candidates = tables[idx] + stride * (
                np.arange(_NUM_CANDIDATES)[:, None] - grid_offset
            )
            tables[idx] = self._choose(customers[idx], weight[idx], candidates)
            idx = idx[stride > 1]
            stride = -(-stride[stride > 1] // 4)
            grid_offset = self.rng.integers(_NUM_CANDIDATES, size=len(idx))
        return tables


class _Level(NamedTuple):
    """All restaurants of one context length, with each dish's restaurant index and parent dish."""

    prior: Prior
    sampler: TableSampler
    contexts: np.ndarray
    dishes: slice
    restaurant: np.ndarray
    parent: np.ndarray


class _RepeatedDishes(NamedTuple):
    """The dishes in a level that occur more than once. Singletons always have exactly one table.

    ``restaurant`` indexes into ``contexts`` and ``settled``, which hold each restaurant's context
    and its number of singleton tables.
    """

    dishes: np.ndarray
    parent: np.ndarray
    restaurant: np.ndarray
    contexts: np.ndarray
    settled: np.ndarray

    @classmethod
    def of(cls, level: _Level, occurrences: np.ndarray) -> _RepeatedDishes:
        repeated_idx = np.flatnonzero(occurrences > 1)
        is_run_start = run_start_mask(level.restaurant[repeated_idx])
        restaurant_ids = level.restaurant[repeated_idx[is_run_start]]
        singleton_counts = np.bincount(level.restaurant, occurrences == 1)[
            restaurant_ids
        ]
        dishes = level.dishes.start + repeated_idx
        contexts = level.contexts[restaurant_ids]
        return cls(
            dishes,
            level.parent[repeated_idx],
            np.cumsum(is_run_start) - 1,
            contexts,
            singleton_counts,
        )


class Franchise:
    """Trees of restaurants rooted at base dishes whose probabilities are supplied by the caller.

    ``base_dishes`` holds each record's zero-based base dish index. Each entry in ``levels`` holds a
    prior, the indices of the records that reach that level, and their context keys. Each record adds
    ``record_counts`` customers at its deepest level; a count of 0 makes it prediction-only.
    ``tables`` is the Markov chain state, initialized to one table per observed dish.

    If a restaurant's dishes are split across tasks, pass the global customer and table counts as
    the two rows of ``totals``, indexed by context.
    """

    def __init__(
        self,
        base_dishes: np.ndarray,
        levels: Iterable[tuple[Prior, np.ndarray, np.ndarray]],
        record_counts: np.ndarray,
        rng: np.random.Generator,
    ) -> None:
        self.rng = rng
        self.levels = []
        self.dish = base_dishes.copy()
        self.n_base = num_dishes = int(base_dishes.max()) + 1
        for prior, record_idx, keys in levels:
            contexts, restaurant = factorize(keys)
            dish_keys, dish = factorize(restaurant * num_dishes + self.dish[record_idx])
            self.dish[record_idx] = num_dishes + dish
            dishes = slice(num_dishes, num_dishes + len(dish_keys))
            sampler = TableSampler(prior.discount, rng)
            restaurant = dish_keys // num_dishes
            parent = dish_keys - restaurant * num_dishes
            self.levels.append(
                _Level(prior, sampler, contexts, dishes, restaurant, parent)
            )
            num_dishes = dishes.stop

        self._guests = np.bincount(self.dish, record_counts, num_dishes).astype(
            np.int64
        )
        occurrences = self._guests.copy()
        for level in reversed(self.levels):
            np.add.at(occurrences, level.parent, occurrences[level.dishes].copy())
        self._unsettled = [
            _RepeatedDishes.of(level, occurrences[level.dishes])
            for level in self.levels
        ]
        self.seat(np.minimum(occurrences, 1))

    def seat(self, tables: np.ndarray) -> None:
        """Restore saved table counts, capping each at its dish's current customer count."""
        self.tables, self.customers = tables, self._guests.copy()
        for level in reversed(self.levels):
            tables[level.dishes] = np.minimum(
                tables[level.dishes], self.customers[level.dishes]
            )
            np.add.at(self.customers, level.parent, tables[level.dishes])

    def _totals(self, level: _Level, totals: np.ndarray | None) -> list[np.ndarray]:
        if totals is not None:
            return list(totals[:, level.contexts])
        counts = self.customers[level.dishes], self.tables[level.dishes]
        return [np.bincount(level.restaurant, count) for count in counts]

    def own_totals(self) -> np.ndarray:
        """Return this task's contexts, customer counts and table counts as three rows."""
        rows = [[level.contexts, *self._totals(level, None)] for level in self.levels]
        return np.hstack(rows).astype(np.int64)

    def sweep(
        self, base_probs: np.ndarray | float, totals: np.ndarray | None = None
    ) -> None:
        """Run one Gibbs sweep: sample word distributions top-down, then table counts bottom-up."""
        gamma = self.rng.standard_gamma
        probs = np.empty(len(self.tables))
        weights = []
        probs[: self.n_base] = base_probs
        for level, repeated in zip(self.levels, self._unsettled):
            dishes, parent, restaurant, contexts, singleton_counts = repeated
            (d, strength), counts = level.prior, (
                self.customers[dishes],
                self.tables[dishes],
            )
            if totals is None:
                customers, tables = (
                    singleton_counts + np.bincount(restaurant, count)
                    for count in counts
                )
            else:
                customers, tables = totals[:, contexts]
            scale = d * gamma(strength / d + tables)
            weight = np.maximum(scale[restaurant] * probs[parent], np.finfo(float).tiny)
            weights.append(weight)
            if level is not self.levels[-1]:
                # Sample the mass of unoccupied tables by moment matching (exact mean and variance).
                discounted_counts = counts[0] - d * counts[1]
                mass = (
                    gamma(discounted_counts)
                    + (1 - d) * gamma(weight / (1 - d))
                    + np.finfo(float).tiny
                )
                residual = (
                    customers
                    - d * tables
                    + scale
                    - np.bincount(restaurant, discounted_counts + weight)
                )
                total_mass = np.bincount(restaurant, mass) + gamma(residual.clip(0))
                probs[dishes] = mass / total_mass[restaurant]

        for level, repeated, weight in reversed(
            list(zip(self.levels, self._unsettled, weights))
        ):
            prev_tables = self.tables[repeated.dishes]
            self.tables[repeated.dishes] = level.sampler.draw(
                self.customers[repeated.dishes], prev_tables, weight
            )
            np.add.at(
                self.customers,
                repeated.parent,
                self.tables[repeated.dishes] - prev_tables,
            )

    def predict(
        self, base_probs: np.ndarray | float, totals: np.ndarray | None = None
    ) -> np.ndarray:
        """Return each record's predictive probability under the current seating arrangement."""
        probs = np.empty(len(self.tables))
        probs[: self.n_base] = base_probs
        for level in self.levels:
            (d, strength), (customers, tables) = level.prior, self._totals(
                level, totals
            )
            discounted_counts = (
                self.customers[level.dishes] - d * self.tables[level.dishes]
            )
            backoff_mass = (strength + d * tables)[level.restaurant] * probs[
                level.parent
            ]
            probs[level.dishes] = (discounted_counts + backoff_mass) / (
                strength + customers
            )[level.restaurant]
        return probs[self.dish]
