"""Toxicity scoring with a chain of linear classifiers, one per category.

Each model takes a text's words and the probabilities from earlier models in the chain. Training uses out-of-fold
probabilities, so later models weight them by how well they generalise to unseen text.

Feature selection runs on the executors, and only the counts of the selected features are collected to the driver.
"""

from __future__ import annotations

import math
import string
import zlib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbline.llm import arrays, learning
from curbline.llm.runtime import Workspace

# Keywords that categorise a text already labelled toxic. They split a single label into categories for training,
# and are not used in scoring.
SEED_WORDS = {
    "insult": (
        "clown",
        "dumb",
        "fool",
        "idiot",
        "imbecile",
        "loser",
        "moron",
        "stupid",
    ),
    "contempt": (
        "disgusting",
        "filth",
        "pathetic",
        "scum",
        "trash",
        "vermin",
        "worthless",
    ),
    "threat": ("destroy", "hurt", "kill", "murder", "shoot"),
}

FEATURE_BITS = 22

# Word prefixes are also features, so that unseen inflections of a known stem are recognised.
_STEM_LENGTHS = (4, 5, 7)
_WORD_BYTES = arrays.byte_mask(
    (string.ascii_letters + string.digits).encode() + bytes(range(128, 256))
)
_MIN_EVIDENCE = 3.0


@dataclass(frozen=True)
class _TextFeatures:
    """Hashed words and stems for a batch of texts, as ragged arrays of distinct ``features`` and their raw ``counts``."""

    features: np.ndarray
    counts: np.ndarray
    bounds: np.ndarray
    n_words: np.ndarray

    @classmethod
    def of(
        cls, data: np.ndarray, bounds: np.ndarray, selected: np.ndarray | None = None
    ) -> _TextFeatures:
        """Extract features from a ragged array of texts, keeping only those in ``selected`` if it is given."""
        words, word_bounds = arrays.split(data, bounds, _WORD_BYTES[data])
        lowercased = pc.utf8_lower(words.dictionary.cast(pa.large_string()))
        word_ids = words.indices.to_numpy()
        doc_indices = arrays.row_indices(word_bounds)
        keys = []
        for length in (0, *_STEM_LENGTHS):
            terms = (
                pc.utf8_slice_codeunits(lowercased, 0, length) if length else lowercased
            ).dictionary_encode()
            term_bytes = terms.dictionary.cast(pa.large_binary()).to_numpy(
                zero_copy_only=False
            )
            hashes = np.fromiter(
                (zlib.crc32(term, length) for term in term_bytes),
                np.int64,
                len(term_bytes),
            )
            features = hashes[terms.indices.to_numpy()] % 2**FEATURE_BITS
            long_enough = pc.utf8_length(lowercased).to_numpy() > length
            mask = (
                long_enough
                if selected is None
                else long_enough & np.isin(features, selected, kind="table")
            )[word_ids]
            keys.append(doc_indices[mask] << FEATURE_BITS | features[word_ids[mask]])
        keys, counts = np.unique(np.concatenate(keys), return_counts=True)
        feature_bounds = np.searchsorted(keys >> FEATURE_BITS, np.arange(len(bounds)))
        return cls(
            (keys % 2**FEATURE_BITS).astype(np.int32),
            counts,
            feature_bounds,
            np.diff(word_bounds),
        )

    def inputs(
        self, selected: np.ndarray, earlier: np.ndarray
    ) -> learning.SparseMatrix:
        """Build the design matrix: the selected features, scaled down for long texts, then earlier models' probabilities."""
        mask = np.isin(self.features, selected, kind="table")
        doc_indices = arrays.row_indices(self.bounds)[mask]
        values = (
            np.sqrt(self.counts[mask]) * (1 + self.n_words[doc_indices] / 250) ** -0.25
        )
        rows, cols = np.indices(earlier.shape).reshape(2, -1)
        text_entries = (
            doc_indices,
            np.searchsorted(selected, self.features[mask]),
            values,
        )
        shape = len(self.n_words), len(selected) + earlier.shape[1]
        return learning.SparseMatrix(
            *map(np.append, text_entries, (rows, len(selected) + cols, earlier)), shape
        )


def _extract_features(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    texts = _TextFeatures.of(data, bounds)
    return arrays.to_lists(texts.features, texts.bounds)


def _select_features(
    sample: DataFrame, fold: np.ndarray, label_matrix: np.ndarray, folds: int
) -> list[list[np.ndarray]]:
    """Select each category's significantly overrepresented features, holding out each fold in turn and then none."""
    count_exprs, conditions = [], []
    for held_out in range(folds + 1):
        is_train = F.col("fold") != held_out
        count_exprs.append(F.count_if(is_train).alias(f"all_{held_out}"))
        for category, is_positive in enumerate(label_matrix[fold != held_out].T):
            count_exprs.append(
                F.count_if(is_train & F.col("marked")[category]).alias(
                    f"hits_{held_out}_{category}"
                )
            )
            n_pos = F.col(f"hits_{held_out}_{category}")
            n_neg = F.col(f"all_{held_out}") - n_pos
            prior = float((is_positive.sum() + 0.5) / (np.sum(~is_positive) + 0.5))
            log_lift = F.log((n_pos + 0.5) / (n_neg + 0.5) / prior)
            std_err = F.sqrt(1 / (n_pos + 0.5) + 1 / (n_neg + 2))
            conditions.append(
                (n_pos >= 2) & (log_lift - 2 * std_err > math.log(_MIN_EVIDENCE))
            )
    feature = F.explode_outer(
        arrays.apply_text_udf(_extract_features, "array<int>")
    ).alias("feature")
    counts_df = (
        sample.select("fold", "marked", feature)
        .dropna()
        .groupBy("feature")
        .agg(*count_exprs)
    )
    flagged_df = counts_df.select("feature", F.array(*conditions).alias("telling"))
    selected = (
        flagged_df.filter(F.array_contains("telling", True))
        .toArrow()
        .sort_by("feature")
    )
    masks = (
        pc.list_flatten(selected["telling"])
        .to_numpy()
        .astype(bool)
        .reshape(-1, folds + 1, label_matrix.shape[1])
    )
    return [
        [selected["feature"].to_numpy()[mask] for mask in fold_masks]
        for fold_masks in masks.T
    ]


def _collect_counts(sample: DataFrame, selected: np.ndarray) -> _TextFeatures:
    """Collect the counts of the ``selected`` features for the sampled texts, ordered by ``place``."""

    def count_features(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
        texts = _TextFeatures.of(data, bounds, selected)
        list_arrays = (
            arrays.to_lists(values, texts.bounds)
            for values in (texts.features, texts.counts)
        )
        return pa.StructArray.from_arrays(
            [*list_arrays, texts.n_words], ["features", "counts", "n_words"]
        )

    features_col = arrays.apply_text_udf(
        count_features,
        "struct<features: array<int>, counts: array<long>, n_words: long>",
    )
    features, counts, n_words = _collect_sorted(sample, features_col.alias("text"))[
        "text"
    ].flatten()
    bounds = arrays.lengths_to_offsets(pc.list_value_length(features).to_numpy())
    return _TextFeatures(
        pc.list_flatten(features).to_numpy(),
        pc.list_flatten(counts).to_numpy(),
        bounds,
        n_words.to_numpy(),
    )


def _collect_sorted(sample: DataFrame, *columns: Column | str) -> pa.Table:
    return sample.select("place", *columns).toArrow().sort_by("place")


@dataclass(frozen=True)
class CategoryModel:
    """The linear model for one category. ``weights`` covers its features, then the earlier models' probabilities."""

    features: np.ndarray
    weights: np.ndarray
    intercept: float

    def predict(self, texts: _TextFeatures, earlier: np.ndarray) -> np.ndarray:
        return learning.sigmoid(
            texts.inputs(self.features, earlier) @ self.weights + self.intercept
        )


def _fit_link(
    texts: _TextFeatures,
    earlier: np.ndarray,
    marked: np.ndarray,
    taught: np.ndarray,
    features: np.ndarray,
    ridge: float,
) -> CategoryModel:
    """Fit one category's logistic regression, with ``marked`` as the labels and ``taught`` as the training mask."""
    intercept, weights = learning.fit_logistic(
        texts.inputs(features, earlier),
        (taught & marked).astype(float),
        taught.astype(float),
        ridge=ridge,
        steps=300,
    )
    return CategoryModel(features, weights, intercept)


@dataclass(frozen=True)
class ClassifierChain:
    """A fitted classifier chain whose last category is the final prediction. ``unlearnt`` categories are not scored."""

    categories: tuple[str, ...]
    links: tuple[CategoryModel, ...]
    unlearnt: tuple[str, ...] = ()

    def _predict(self, data: np.ndarray, bounds: np.ndarray) -> pa.Array:
        texts = _TextFeatures.of(
            data, bounds, np.concatenate([model.features for model in self.links])
        )
        probs = np.empty((len(bounds) - 1, 0))
        for model in self.links:
            probs = np.column_stack([probs, model.predict(texts, probs)])
        return pa.StructArray.from_arrays(list(probs.T), self.categories)

    def column(self) -> Column:
        """Return a struct column with the probability of each category for the ``text`` column.

        Texts are scored in full, without truncation. Each needs about thirty times its size in task memory.
        """
        fields = ", ".join(f"`{name}`: double" for name in self.categories)
        return arrays.apply_text_udf(
            partial(ClassifierChain._predict, self), f"struct<{fields}>"
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Add or replace the ``toxicity`` struct column. All rows are kept, including duplicates and null ids."""
        return docs.withColumn("toxicity", self.column())

    def keep_clean(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return, unchanged, the rows whose probability for the last category is at most ``threshold``."""
        return docs.filter(self.column()[self.categories[-1]] <= threshold)


def fit(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str] = ("toxic",),
    seed_words: Mapping[str, Sequence[str]] | None = None,
    max_rows: int = 16_000,
    folds: int = 3,
    ridge: float = 0.02,
    min_examples: int = 5,
) -> ClassifierChain:
    """Fit a classifier chain on at most ``max_rows`` documents that have a 0/1 value for every category in ``labels``.

    The chain follows the order of ``categories``. Each ``seed_words`` entry prepends another category, whose positives
    are the documents that have the last label and contain one of its words. Duplicate texts share a fold.

    A non-final category with fewer than ``min_examples`` positives is skipped and listed in ``unlearnt``, since its low
    probabilities would wrongly suggest that a text is safe. Without any labels, every text scores 0.5 and is kept.
    """
    words = F.split(F.lower(arrays.clean_text()), r"[^\p{L}\p{N}]+")
    is_toxic = F.col(categories[-1]) > 0
    seeded = {
        name: is_toxic & F.arrays_overlap(words, F.lit(list(seeds)))
        for name, seeds in (seed_words or {}).items()
    }
    targets = seeded | {name: F.col(name) > 0 for name in categories}
    columns = {
        "text": F.col("text"),
        "fold": F.pmod(F.xxhash64("text"), folds),
        "marked": F.array(*targets.values()),
    }
    with Workspace() as workspace:
        labelled_df = workspace.store(
            learning.labelled_rows(docs, labels, list(categories), columns, max_rows)
        )
        sample_df = labelled_df.join(
            F.broadcast(labelled_df.select("place").orderBy("place").limit(max_rows)),
            "place",
        )
        label_table = _collect_sorted(sample_df, "fold", "marked")
        fold = label_table["fold"].to_numpy()
        label_matrix = (
            pc.list_flatten(label_table["marked"])
            .to_numpy()
            .astype(bool)
            .reshape(-1, len(targets))
        )
        selected = _select_features(sample_df, fold, label_matrix, folds)
        texts = _collect_counts(
            sample_df,
            np.concatenate([features for by_fold in selected for features in by_fold]),
        )

    models = {}
    earlier_probs = np.empty((len(fold), 0))
    for name, is_positive, (*by_fold, features) in zip(
        targets, label_matrix.T, selected
    ):
        is_final = name == categories[-1]
        if is_final or is_positive.sum() >= min_examples:
            models[name] = _fit_link(
                texts,
                earlier_probs,
                is_positive,
                np.ones(len(fold), bool),
                features,
                ridge,
            )
        if name in models and not is_final:
            out_of_fold_probs = np.zeros(len(fold))
            for held_out, features in enumerate(by_fold):
                fold_model = _fit_link(
                    texts, earlier_probs, is_positive, fold != held_out, features, ridge
                )
                out_of_fold_probs[fold == held_out] = fold_model.predict(
                    texts, earlier_probs
                )[fold == held_out]
            earlier_probs = np.column_stack([earlier_probs, out_of_fold_probs])
    return ClassifierChain(
        tuple(models),
        tuple(models.values()),
        tuple(name for name in targets if name not in models),
    )
