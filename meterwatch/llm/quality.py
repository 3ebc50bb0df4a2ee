"""Score document quality with a Bradley-Terry model and filter at a quantile threshold.

A document's *strength* is a weighted sum of its text features. The probability that one document is
preferred to another is the logistic function of their difference in strength, so the weights are
fitted by logistic regression on feature differences, using a bounded sample of the labels.
The threshold is a quantile of the strengths of all documents.

A score depends only on the full text. Null text is treated as empty, identical texts get identical
scores, and rows with a null or duplicate ``doc_id`` are scored normally. If there are no preference
pairs to train on, as with an empty table, every score is 0.5 and nothing is rejected.
"""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    avg,
    exp,
    floor,
    greatest,
    least,
    lit,
    xxhash64,
    zip_with,
)

from meterwatch.detectors.vectors import flatten_lists
from meterwatch.llm.quality_features import FEATURE_NAMES, text_features
from meterwatch.runtime import materialize

# The score of a document whose strength equals the model's threshold.
PASS_THRESHOLD = 0.3

_PASS_LOGIT = math.log(PASS_THRESHOLD / (1 - PASS_THRESHOLD))
_RIDGE_PENALTY = 1e-4
_NEWTON_STEPS = 50
_QUANTILE_LEVELS = 10_000
# Quantiles are computed from a histogram of all strengths. These values cap it at 32,769 bins.
_BINS_PER_UNIT, _FARTHEST = 256, 64


@dataclass(frozen=True)
class QualityModel:
    """Feature weights and the strength threshold that rejects ``reject_share`` of the corpus."""

    weights: tuple[float, ...] = (0.0,) * len(FEATURE_NAMES)
    threshold: float = _PASS_LOGIT
    reject_share: float = 0.0

    def strength(self, features: Column | str) -> Column:
        """Compute the Bradley-Terry strength of a feature array."""
        terms = zip_with(
            features, lit(list(self.weights)), lambda x, weight: x * weight
        )
        return aggregate(terms, lit(0.0), lambda acc, term: acc + term)

    def score(self, features: Column | str) -> Column:
        """Map strength to a score from 0 to 1, with the threshold at :data:`PASS_THRESHOLD`."""
        return 1 / (1 + exp(self.threshold - _PASS_LOGIT - self.strength(features)))

    def accepted(self, docs: DataFrame) -> DataFrame:
        """Filter ``docs`` to rows whose ``text`` scores at least :data:`PASS_THRESHOLD`."""
        return docs.filter(self.score(text_features("text")) >= PASS_THRESHOLD)


def extract_document_features(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``features``, materialized so that fitting does not rescan the text."""
    return materialize(docs.select("doc_id", text_features("text").alias("features")))


def fit_to_grades(
    doc_features: DataFrame,
    grades: DataFrame,
    reject_share: float | None = None,
    max_labelled: int = 50_000,
    num_pairs: int = 100_000,
    seed: int = 42,
) -> QualityModel:
    """Fit a model to ``doc_id`` and ``grade``, preferring the higher grade in each sampled pair.

    At most ``max_labelled`` graded documents are sampled by hash. Null grades are ignored and
    multiple grades for a document are averaged. ``reject_share`` defaults to the quantile level
    that best separates the lowest-graded documents from the rest.
    """
    sample = (
        grades.groupBy("doc_id")
        .agg(avg("grade").alias("grade"))
        .dropna()
        .join(doc_features, "doc_id")
        .orderBy(xxhash64("doc_id", lit(seed)), "features")
        .limit(max_labelled)
        .toArrow()
        .sort_by("grade")
    )
    labels = sample["grade"].to_numpy()
    features = _to_feature_matrix(sample["features"])
    num_lower = np.searchsorted(labels, labels)
    if not num_lower.any():
        return QualityModel()
    rng = np.random.default_rng(seed)
    winners = rng.choice(np.flatnonzero(num_lower), num_pairs)
    weights = _fit_bradley_terry(
        features[winners] - features[rng.integers(num_lower[winners])]
    )
    quantiles = _StrengthQuantiles(doc_features, weights)
    if reject_share is None:
        strength = features @ weights
        reject_share = quantiles.level_between(
            strength[num_lower == 0], strength[num_lower > 0]
        )
    return quantiles.model(reject_share)


def fit_to_preferences(
    doc_features: DataFrame,
    preferences: DataFrame,
    reject_share: float,
    max_pairs: int = 100_000,
) -> QualityModel:
    """Fit a model to at most ``max_pairs`` (``winner_id``, ``loser_id``) pairs, sampled by hash.

    Pairs with a null or unknown document id are ignored. Pairs are not deduplicated.
    """
    sample = (
        preferences.select("winner_id", "loser_id")
        .join(doc_features.toDF("winner_id", "winner"), "winner_id")
        .join(doc_features.toDF("loser_id", "loser"), "loser_id")
        .orderBy(xxhash64("winner_id", "loser_id"), "winner", "loser")
        .limit(max_pairs)
        .toArrow()
    )
    if not len(sample):
        return QualityModel()
    weights = _fit_bradley_terry(
        _to_feature_matrix(sample["winner"]) - _to_feature_matrix(sample["loser"])
    )
    return _StrengthQuantiles(doc_features, weights).model(reject_share)


def _to_feature_matrix(features) -> np.ndarray:
    return flatten_lists(features).reshape(-1, len(FEATURE_NAMES))


def _fit_bradley_terry(feature_diffs: np.ndarray) -> np.ndarray:
    """Fit weights that minimize L2-regularized logistic loss on winner-minus-loser features."""
    num_pairs, num_features = feature_diffs.shape
    weights = np.zeros(num_features)
    for _ in range(_NEWTON_STEPS):
        misrank_prob = np.exp(-np.logaddexp(0, feature_diffs @ weights))
        gradient = _RIDGE_PENALTY * weights - feature_diffs.T @ misrank_prob / num_pairs
        hessian = (
            (feature_diffs.T * misrank_prob * (1 - misrank_prob))
            @ feature_diffs
            / num_pairs
        )
        step = np.linalg.solve(
            hessian + _RIDGE_PENALTY * np.eye(num_features), gradient
        )
        weights -= step
        if np.abs(step).max() < 1e-8:
            break
    return weights


class _StrengthQuantiles:
    """Histogram-based quantiles of document strength over the whole corpus.

    Thresholds lie midway between two non-empty bins, so tied documents are never split.
    """

    def __init__(self, doc_features: DataFrame, weights: np.ndarray):
        self._weights = tuple(weights.tolist())
        strength = QualityModel(self._weights).strength("features")
        clamped = least(greatest(strength, lit(-_FARTHEST)), lit(_FARTHEST))
        histogram = doc_features.groupBy(floor(clamped * _BINS_PER_UNIT)).count()
        bins, counts = np.array(sorted(histogram.collect())).T
        self._at_most = np.cumsum(counts)
        self._gaps = np.concatenate([[0], np.diff(bins), [0]])
        midpoints = (bins[:-1] + 1 + bins[1:]) / 2
        self._cuts = (
            np.concatenate([[bins[0] - 1], midpoints, [bins[-1] + 2]]) / _BINS_PER_UNIT
        )

    def model(self, level: float) -> QualityModel:
        """Build a model that rejects the lowest-scoring fraction ``level`` of the corpus."""
        return QualityModel(
            self._weights, float(self._cuts[self._place(level)]), float(level)
        )

    def level_between(self, bad: np.ndarray, good: np.ndarray) -> float:
        """Return the quantile level with the fewest misclassifications; break ties by widest gap."""
        levels = np.linspace(0, 1, _QUANTILE_LEVELS + 1)
        cutoff_indices = self._place(levels)
        cutoffs = self._cuts[cutoff_indices]
        errors = np.searchsorted(np.sort(good), cutoffs) - np.searchsorted(
            np.sort(bad), cutoffs
        )
        return levels[np.lexsort((-self._gaps[cutoff_indices], errors))[0]]

    def _place(self, level: float | np.ndarray) -> np.ndarray:
        return np.searchsorted(
            self._at_most, np.rint(level * self._at_most[-1]), side="right"
        )
