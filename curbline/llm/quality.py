"""An interpretable, rule-based text quality classifier.

Boosted trees are trained on text statistics of a labelled sample. The path to each tree node is a candidate rule. A
lasso logistic regression selects a small subset of them, which is compiled into a single Spark column expression.
"""

from __future__ import annotations

import operator
import string
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbline.llm import arrays, learning

STATISTICS = (
    "words",
    "word_length",
    "words_per_line",
    "capital_share",
    "digit_share",
    "symbol_share",
    "stops_per_word",
    "short_word_share",
    "distinct_word_share",
    "top_word_share",
    "doubled_word_share",
    "repeated_trigram_share",
    "repeated_line_share",
)

_CAPITALS = arrays.byte_mask(string.ascii_uppercase.encode())
_DIGITS = arrays.byte_mask(string.digits.encode())
_STOPS = arrays.byte_mask(b".?")
_SYMBOLS = arrays.byte_mask(string.punctuation.encode()) & ~arrays.byte_mask(
    b".,?'\"-():;"
)
_SHORT_WORD_BYTES = 3
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# (statistic name, above, threshold): tests value > threshold if above is true, otherwise value <= threshold.
Condition = tuple[str, bool, float]


def _distinct_and_max_counts(
    text_idx: np.ndarray, keys: np.ndarray, n_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return, per text, the number of distinct 40-bit keys and the count of the most frequent key."""
    pairs, counts = np.unique(text_idx << 40 | keys, return_counts=True)
    max_counts = np.zeros(n_texts, np.int64)
    np.maximum.at(max_counts, pairs >> 40, counts)
    return np.bincount(pairs >> 40, minlength=n_texts), max_counts


def _compute_statistics(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    n_texts = len(bounds) - 1
    words, word_bounds = arrays.split(data, bounds, ~arrays.WHITESPACE[data])
    lines, line_bounds = arrays.split(data, bounds, data != ord("\n"))
    ids = words.indices.to_numpy().astype(np.int64)
    text_idx = arrays.row_indices(word_bounds)
    lengths = np.diff(arrays.to_bytes(words.dictionary)[1])[ids]
    n_words = np.diff(word_bounds)
    n_lines = np.diff(line_bounds)
    n_bytes = np.bincount(text_idx, lengths, n_texts)
    distinct_words, top_word_count = _distinct_and_max_counts(text_idx, ids, n_texts)
    distinct_lines, _ = _distinct_and_max_counts(
        arrays.row_indices(line_bounds), lines.indices.to_numpy(), n_texts
    )

    ids_u64 = ids.view(np.uint64)
    same_text = text_idx[2:] == text_idx[:-2]
    trigrams = (
        (ids_u64[:-2] * _HASH_MULTIPLIER + ids_u64[1:-1]) * _HASH_MULTIPLIER
        + ids_u64[2:]
    ) * _HASH_MULTIPLIER >> np.uint64(24)
    distinct_trigrams, _ = _distinct_and_max_counts(
        text_idx[2:][same_text], trigrams[same_text].view(np.int64), n_texts
    )
    n_trigrams = np.maximum(n_words - 2, 0)
    n_doubled = np.bincount(
        text_idx[1:][(ids[1:] == ids[:-1]) & (text_idx[1:] == text_idx[:-1])],
        minlength=n_texts,
    )

    ratios = {
        "words": (n_words, 1),
        "word_length": (n_bytes, n_words),
        "words_per_line": (n_words, n_lines),
        "capital_share": (arrays.count_per_row(_CAPITALS[data], bounds), n_bytes),
        "digit_share": (arrays.count_per_row(_DIGITS[data], bounds), n_bytes),
        "symbol_share": (arrays.count_per_row(_SYMBOLS[data], bounds), n_bytes),
        "stops_per_word": (arrays.count_per_row(_STOPS[data], bounds), n_words),
        "short_word_share": (
            arrays.count_per_row(lengths <= _SHORT_WORD_BYTES, word_bounds),
            n_words,
        ),
        "distinct_word_share": (distinct_words, n_words),
        "top_word_share": (top_word_count, n_words),
        "doubled_word_share": (n_doubled, n_words),
        "repeated_trigram_share": (n_trigrams - distinct_trigrams, n_trigrams),
        "repeated_line_share": (n_lines - distinct_lines, n_lines),
    }
    return pa.StructArray.from_arrays(
        [ratios[n][0] / np.maximum(ratios[n][1], 1) for n in STATISTICS], STATISTICS
    )


def statistics() -> Column:
    """Compute :data:`STATISTICS` over the full ``text`` column as a struct. Ratios with a zero denominator are zero.

    Trigrams are compared by a 40-bit hash. Texts are not chunked, so a task needs about thirty times a text's size in
    memory.
    """
    return arrays.apply_text_udf(
        _compute_statistics,
        f"struct<{', '.join(f'{name}: double' for name in STATISTICS)}>",
    )


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions and the weight it adds to the log odds of good quality."""

    conditions: tuple[Condition, ...]
    weight: float

    def column(self, stats: Column) -> Column:
        """Return the rule's contribution to the log odds, given a struct of statistics."""
        checks = [
            stats[name] > cutoff if above else stats[name] <= cutoff
            for name, above, cutoff in self.conditions
        ]
        return F.when(reduce(operator.and_, checks), self.weight).otherwise(0.0)

    def __str__(self) -> str:
        checks = (
            f"{name} {'>' if above else '<='} {cutoff:.4g}"
            for name, above, cutoff in self.conditions
        )
        return f"{self.weight:+.2f} if {' and '.join(checks)}"


@dataclass(frozen=True)
class RuleEnsemble:
    """A fitted classifier. Print its ``rules`` to see why it rejects a text."""

    intercept: float
    rules: tuple[Rule, ...]

    def column(self, stats: Column) -> Column:
        """Return the probability of good quality, given a struct of statistics."""
        terms = [F.lit(self.intercept), *(rule.column(stats) for rule in self.rules)]
        while len(terms) > 1:
            terms = [
                reduce(operator.add, terms[i : i + 2]) for i in range(0, len(terms), 2)
            ]
        return learning.probability(terms[0])

    def score(self, docs: DataFrame) -> DataFrame:
        """Add or replace a ``score`` column from 0 to 1. All rows are kept, including duplicates and null ids."""
        return docs.withColumn("score", statistics()).withColumn(
            "score", self.column(F.col("score"))
        )

    def keep_good(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the rows that score at least ``threshold``, unchanged."""
        return docs.filter(self.column(statistics()) >= threshold)


def _evaluate_conditions(
    conditions: tuple[Condition, ...], features: np.ndarray
) -> np.ndarray:
    masks = [
        (features[:, STATISTICS.index(name)] > cutoff) == above
        for name, above, cutoff in conditions
    ]
    return np.logical_and.reduce(masks) if masks else np.ones(len(features), bool)


def _best_split(
    features: np.ndarray, residuals: np.ndarray, feature_idx: np.ndarray, min_leaf: int
) -> tuple[str, float] | None:
    """Find the statistic and threshold that most reduce squared error, splitting midway between adjacent values."""
    if len(features) < 2 * min_leaf:
        return None
    order = np.argsort(features[:, feature_idx], axis=0, kind="stable")
    values = np.take_along_axis(features[:, feature_idx], order, axis=0)
    n_left = np.arange(1, len(features))[:, None]
    n_right = len(features) - n_left
    gain = (
        np.cumsum((residuals - residuals.mean())[order], axis=0)[:-1] ** 2
        / (n_left * n_right)
        * len(features)
    )
    gain[(values[1:] == values[:-1]) | (np.minimum(n_left, n_right) < min_leaf)] = 0
    row, column = np.unravel_index(gain.argmax(), gain.shape)
    if gain[row, column] < 1e-2:
        return None
    return STATISTICS[feature_idx[column]], float(values[row : row + 2, column].mean())


def _tree_paths(
    features: np.ndarray,
    targets: np.ndarray,
    n_trees: int,
    max_depth: int,
    min_leaf: int,
    seed: int,
) -> list[tuple[Condition, ...]]:
    """Train boosted trees with row and feature subsampling, and return the paths to all their nodes."""
    rng = np.random.default_rng(seed)
    predictions = np.full(len(targets), targets.mean())
    paths = []
    for _ in range(n_trees):
        residuals = targets - predictions
        in_bag = rng.random(len(targets)) < 0.7
        feature_idx = rng.permutation(len(STATISTICS))[: len(STATISTICS) // 2]
        stack = [()]
        while stack:
            path = stack.pop()
            in_node = _evaluate_conditions(path, features)
            rows = in_node & in_bag
            split = (
                _best_split(features[rows], residuals[rows], feature_idx, min_leaf)
                if len(path) < max_depth
                else None
            )
            if split:
                children = [
                    (*path, (split[0], above, split[1])) for above in (False, True)
                ]
                stack += children
                paths += children
            elif rows.any():
                predictions[in_node] += 0.15 * residuals[rows].mean()
    return sorted(paths, key=len)


def fit(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_rows: int = 20_000,
    n_trees: int = 40,
    max_depth: int = 3,
    min_leaf: int = 3,
    lasso: float = 1.0,
    seed: int = 0,
) -> RuleEnsemble:
    """Fit a rule ensemble on up to ``max_rows`` documents labelled 1 (good) or 0, using only text features.

    ``lasso`` is the L1 penalty: a rule must reduce the total log loss by that much per unit of weight. If the labels
    contain a single class, every text gets that class. Without labels, every text scores 0.5 and is therefore kept.
    """
    table = learning.labelled_sample(
        docs,
        labels,
        [label],
        {"measured": statistics(), "good": F.col(label)},
        max_rows,
    )
    if not table.num_rows:
        return RuleEnsemble(0.0, ())
    features = np.column_stack(
        [column.to_numpy() for column in table["measured"].flatten()]
    )
    targets = (table["good"].to_numpy() > 0).astype(float)

    shortest_paths: dict[bytes, tuple[Condition, ...]] = {}
    for path in _tree_paths(features, targets, n_trees, max_depth, min_leaf, seed):
        covered = _evaluate_conditions(path, features)
        shortest_paths.setdefault(np.packbits(covered ^ covered[0]).tobytes(), path)
    paths = list(shortest_paths.values())

    # Aggregate documents that match the same rules into a single regression row.
    matches = np.column_stack(
        [_evaluate_conditions(path, features) for path in [(), *paths]]
    )
    _, first_idx, group_ids = np.unique(
        np.packbits(matches, axis=1), axis=0, return_index=True, return_inverse=True
    )
    group_ids = group_ids.ravel()
    support = matches[:, 1:].mean(axis=0)
    intercept, weights = learning.fit_logistic(
        matches[first_idx, 1:] - support,
        np.bincount(group_ids, targets),
        np.bincount(group_ids),
        lasso=lasso,
        steps=2000,
    )
    rules = [
        Rule(path, float(weight)) for path, weight in zip(paths, weights) if weight
    ]
    return RuleEnsemble(
        intercept - float(weights @ support),
        tuple(sorted(rules, key=lambda rule: -abs(rule.weight))),
    )
