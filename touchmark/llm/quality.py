"""Document quality classifier using regularised quadratic discriminant analysis (Friedman, 1989).

Good and bad documents are each modelled as a Gaussian over 12 language-independent features. Spark aggregates the
moments of all labelled rows, so fitting needs no sampling, and the fitted model is two small matrices.
"""

from __future__ import annotations

import math
import string
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchmark.llm.corpus import MAX_BROADCAST_ROWS, map_texts

# ASCII character classes whose frequencies are features. In prose, "prose_marks" are common and "symbols" are rare.
_PROSE_PUNCTUATION = ".,;:?'\"()-"
_CHARACTER_CLASSES = {
    "upper_case": string.ascii_uppercase,
    "digits": string.digits,
    "prose_marks": _PROSE_PUNCTUATION,
    "symbols": "".join(
        char for char in string.punctuation if char not in _PROSE_PUNCTUATION
    ),
    "line_breaks": "\n",
}
_CHARACTER_CLASS_MASKS = np.array(
    [
        [chr(code) in chars for code in range(256)]
        for chars in _CHARACTER_CLASSES.values()
    ],
    float,
)

# In most languages, words up to this many bytes are the function words that lists and keyword spam lack.
_SHORT_WORD_LENGTH = 3

FEATURES = (
    "words",
    "word_length",
    *_CHARACTER_CLASSES,
    "short_words",
    "repeated_words",
    "commonest_word",
    "repeated_trigrams",
    "repeated_lines",
)

_MIN_VARIANCE = 1e-6


def _compute_features(text: str) -> list[float]:
    """Compute ``FEATURES`` for a text, applying log to sizes and arcsine square root to ratios to improve normality."""
    data = text.encode()
    words = data.lower().split()
    lines = [line for line in data.splitlines() if line]
    counts = Counter(words)
    n_words = max(len(words), 1)
    ratios = (
        *(
            _CHARACTER_CLASS_MASKS
            @ np.bincount(np.frombuffer(data, np.uint8), minlength=256)
            / max(len(data), 1)
        ),
        sum(count for word, count in counts.items() if len(word) <= _SHORT_WORD_LENGTH)
        / n_words,
        (len(words) - len(counts)) / n_words,
        (max(counts.values(), default=1) - 1) / n_words,
        (max(len(words) - 2, 0) - len(set(zip(words, words[1:], words[2:])))) / n_words,
        (len(lines) - len(set(lines))) / max(len(lines), 1),
    )
    return [
        math.log1p(len(words)),
        math.log1p(len(data) / n_words),
        *(math.asin(math.sqrt(x)) for x in ratios),
    ]


def text_features(text: Column | str = "text") -> Column:
    """Return the feature vector of the full text. Null text is treated as empty and yields all zeros."""
    return map_texts(_compute_features, text, "array<double>")


@dataclass(frozen=True)
class Gaussian:
    """A class-conditional density. ``whitening`` is the precomputed inverse of the covariance's Cholesky factor."""

    mean: np.ndarray
    whitening: np.ndarray

    @classmethod
    def of(cls, mean: np.ndarray, covariance: np.ndarray) -> Gaussian:
        return cls(mean, np.linalg.inv(np.linalg.cholesky(covariance)))

    def log_density(self, points: np.ndarray) -> np.ndarray:
        """Return the log-density of each row, up to a constant shared by all classes."""
        mahalanobis = np.square((points - self.mean) @ self.whitening.T).sum(axis=1)
        return np.log(np.diag(self.whitening)).sum() - mahalanobis / 2


@dataclass(frozen=True)
class QualityModel:
    """The fitted densities of both classes and the prior log-odds that a document is good."""

    bad: Gaussian
    good: Gaussian
    prior_log_odds: float

    def score(self, features: Column | str) -> Column:
        """Return the probability that a document is good, given its ``text_features``."""

        def predict_proba(batch: pa.Array) -> pa.Array:
            points = batch.flatten().to_numpy().reshape(len(batch), len(FEATURES))
            log_odds = (
                self.prior_log_odds
                + self.good.log_density(points)
                - self.bad.log_density(points)
            )
            return pa.array((1 + np.tanh(log_odds / 2)) / 2)

        return F.arrow_udf(predict_proba, "double")(features)


def _class_moments(examples: DataFrame) -> np.ndarray:
    """Sum the outer products of ``(1, *features)`` per class, giving the count, sums and cross-products in one pass."""
    terms = ["1D", *(f"features[{i}]" for i in range(len(FEATURES)))]
    rows, columns = np.triu_indices(len(terms))
    products = F.expr(
        f"array({', '.join(f'sum({terms[i]} * {terms[j]})' for i, j in zip(rows, columns))})"
    )
    moments = np.zeros((2, len(terms), len(terms)))
    for quality, sums in examples.groupBy("quality").agg(products).collect():
        moments[quality, rows, columns] = moments[quality, columns, rows] = sums
    return moments


def _mean_and_covariance(moments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    averages = moments / max(moments[0, 0], 1)
    return averages[0, 1:], averages[1:, 1:] - np.outer(
        averages[0, 1:], averages[0, 1:]
    )


def fit_quality_model(
    features: DataFrame, labels: DataFrame, pooling: float = 0.1, shrinkage: float = 0.1
) -> QualityModel:
    """Fit the classifier on all labelled documents.

    Rows with a null ``doc_id``, labels other than 0 and 1, and ids with conflicting labels are excluded. Labels and
    documents are deduplicated, and other columns are ignored. If either class has no examples, every text gets the
    same score: the Laplace-smoothed fraction of good examples, which is 0.5 for empty input.

    Args:
        features: DataFrame with ``doc_id`` and ``features``, as computed by ``text_features``.
        labels: DataFrame with ``doc_id`` and ``quality`` (1 for a good document, 0 for a bad one).
        pooling: Weight of the pooled covariance when blended with each class's covariance, in [0, 1].
        shrinkage: Shrinkage of the blended covariance towards the overall feature variances, in (0, 1].
    """
    if not (0 <= pooling <= 1 and 0 < shrinkage <= 1):
        raise ValueError("pooling must lie in [0, 1] and shrinkage in (0, 1]")
    valid_labels = (
        labels.filter(F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(
            F.min("quality").cast("int").alias("quality"),
            F.max("quality").alias("highest"),
        )
        .filter(F.col("quality") == F.col("highest"))
    )
    moments = _class_moments(
        features.select("doc_id", "features").distinct().join(valid_labels, "doc_id")
    )
    counts = moments[:, 0, 0]
    prior_log_odds = math.log((counts[1] + 1) / (counts[0] + 1))
    overall_mean, overall_cov = _mean_and_covariance(moments.sum(axis=0))
    variances = np.diag(np.maximum(np.diag(overall_cov), _MIN_VARIANCE))
    if not counts.all():
        fallback = Gaussian.of(overall_mean, variances)
        return QualityModel(fallback, fallback, prior_log_odds)

    means, covariances = zip(*map(_mean_and_covariance, moments))
    pooled_cov = np.average(covariances, axis=0, weights=counts)
    bad, good = (
        Gaussian.of(
            mean,
            (1 - shrinkage) * ((1 - pooling) * class_cov + pooling * pooled_cov)
            + shrinkage * variances,
        )
        for mean, class_cov in zip(means, covariances)
    )
    return QualityModel(bad, good, prior_log_odds)


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the deterministic one-third holdout set. Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)


def score_quality(docs: DataFrame, labels: DataFrame, name: str = "score") -> DataFrame:
    """Train on the labelled documents with ``fit_quality_model``, then score every document's ``text``.

    Texts are read twice, once to fit and once to score, to avoid shuffling them. If the labels are small enough to
    broadcast, the first pass skips unlabelled documents.

    Returns:
        All rows, including duplicates and null ids, with a score in [0, 1] that depends only on the full text. Null
        text is scored as empty, and identical texts get the same score. Other columns are preserved, except that an
        existing column matching ``name`` is overwritten. Empty input yields empty output.
    """
    labelled_ids = labels.select("doc_id")
    can_broadcast = labelled_ids.count() <= MAX_BROADCAST_ROWS
    examples = (
        docs.join(F.broadcast(labelled_ids), "doc_id", "left_semi")
        if can_broadcast
        else docs
    )
    model = fit_quality_model(
        examples.select("doc_id", text_features().alias("features")), labels
    )
    return docs.withColumn(name, model.score(text_features()))
