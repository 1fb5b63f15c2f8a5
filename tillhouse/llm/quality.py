"""A document quality filter trained on pairwise preferences with the Bradley-Terry model.

Each document has a strength, a linear function of its text features, and is preferred to another with probability
sigmoid(difference of strengths). The weights minimise the logistic loss on the feature differences of preference
pairs. Strengths are only relative, so the filter sets its threshold at a quantile of the corpus-wide distribution.
"""

import math
import string
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, count_if, exp, floor

from tillhouse.llm.support.arrays import to_list_array, to_matrix
from tillhouse.llm.support.columns import collect_bounded_sample, named, text_bytes
from tillhouse.operators.partitioning import repartition_if_small
from tillhouse.sources.scratch import materialize

# Maximum number of training pairs. Training therefore uses at most twice this many documents.
MAX_PAIRS = 30_000

# Byte classes whose relative frequencies are signals. All other bytes, mainly markup and symbols, form one more class.
_BYTE_CLASSES = (
    string.ascii_lowercase.encode() + bytes(range(128, 256)),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b" \t\r",
    b"\n",
    b".,;:'\"-()",
    b"!?",
)
_BYTE_CLASS_LOOKUP = bytes(
    next(
        (class_id for class_id, members in enumerate(_BYTE_CLASSES) if byte in members),
        len(_BYTE_CLASSES),
    )
    for byte in range(256)
)
_RAMPS_PER_SIGNAL = 8
_PAIRS_PER_DOCUMENT = 8
_RIDGE_PENALTY = 0.01
_NEWTON_STEPS = 50
# Bin width of the strength histogram. Features lie in [0, 1], so the weights bound the number of bins.
_STRENGTH_STEP = 1 / 256


def _compute_signals(text: bytes) -> list[float]:
    words = text.split()
    lines = [line for line in map(bytes.strip, text.split(b"\n")) if line]
    byte_count = max(1, len(text))
    word_count = max(1, len(words))
    line_count = max(1, len(lines))
    class_counts = np.bincount(
        np.frombuffer(text.translate(_BYTE_CLASS_LOOKUP), np.uint8),
        minlength=len(_BYTE_CLASSES) + 1,
    )
    frequencies = Counter(words)
    distinct_lines = set(lines)
    return [
        *(class_counts / byte_count).tolist(),
        math.log1p(len(words)),
        math.log1p(len(text) / word_count),
        math.log1p(len(words) / line_count),
        len(frequencies) / word_count,
        max(frequencies.values(), default=0) / word_count,
        (len(set(zip(words, words[1:]))) + 1) / word_count,
        len(distinct_lines) / line_count,
        sum(map(len, distinct_lines)) / byte_count,
        sum(line.endswith((b".", b"!", b"?", b'"')) for line in lines) / line_count,
        sum(line.endswith(b"...") or line.startswith((b"-", b"*")) for line in lines)
        / line_count,
    ]


def text_signals(text: Column) -> Column:
    """Compute language-agnostic character, length and repetition signals on the full text. Null counts as empty."""

    @arrow_udf("array<float>")
    def signals(texts: pa.Array) -> pa.Array:
        return to_list_array(
            np.array([_compute_signals(text.as_py()) for text in texts], np.float32)
        )

    return signals(text_bytes(text))


@dataclass(frozen=True)
class Ramps:
    """Piecewise-linear features that each rise from 0 to 1 over a signal interval, allowing non-monotonic effects."""

    signal: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def spanning(cls, signals: np.ndarray) -> "Ramps":
        """Create ramps that split each signal's observed range into equal-width intervals."""
        knots = np.linspace(
            signals.min(axis=0), signals.max(axis=0), _RAMPS_PER_SIGNAL + 1
        )
        interval_idx, signal_idx = np.nonzero(knots[1:] > knots[:-1])
        return cls(
            signal_idx,
            knots[interval_idx, signal_idx],
            knots[interval_idx + 1, signal_idx],
        )

    def features(self, signals: np.ndarray) -> np.ndarray:
        """Return the feature matrix, with one row per document and one column per ramp."""
        return ((signals[:, self.signal] - self.low) / (self.high - self.low)).clip(
            0, 1
        )


@dataclass(frozen=True)
class BradleyTerryRanker:
    """A fitted Bradley-Terry model."""

    ramps: Ramps
    weights: np.ndarray

    def strength(self, signals: Column) -> Column:
        """Compute a document's strength from its `text_signals`."""

        @arrow_udf("double")
        def strengths(rows: pa.Array) -> pa.Array:
            # Unlike a matrix product, this gives the same floating-point rounding for any batch shape.
            terms = (self.ramps.features(to_matrix(rows)) * self.weights).T
            return pa.array(sum(terms, np.zeros(len(rows))))

        return strengths(signals)


def sample_preference_pairs(
    labels: DataFrame, max_pairs: int = MAX_PAIRS, seed: int = 1
) -> DataFrame:
    """Sample up to `max_pairs` pairs of a positive `winner` and a negative `loser` from (`id`, `good`) labels."""
    label_counts = dict(labels.groupBy("good").count().collect())
    class_ids = [
        collect_bounded_sample(
            labels.where(col("good") == label),
            label_counts.get(label, 0),
            max_pairs,
            "id",
        )["id"].to_numpy()
        for label in (True, False)
    ]
    num_pairs = (
        min(max_pairs, _PAIRS_PER_DOCUMENT * max(map(len, class_ids)))
        if all(map(len, class_ids))
        else 0
    )
    rng = np.random.default_rng(seed)
    winners, losers = (rng.permutation(np.resize(ids, num_pairs)) for ids in class_ids)
    return labels.sparkSession.createDataFrame(
        pa.table({"winner": winners, "loser": losers})
    )


def fit_ranker(
    signals: DataFrame, preferences: DataFrame, max_pairs: int = MAX_PAIRS
) -> BradleyTerryRanker:
    """Fit a ranker on up to `max_pairs` sampled (`winner`, `loser`) id pairs, using the `signals` of each `id`.

    Pairs that reference an unknown document are ignored. If no pairs remain, all documents get the same strength.
    """
    pairs = preferences.select(
        col("winner").cast("long"), col("loser").cast("long")
    ).dropna()
    pairs = np.column_stack(
        collect_bounded_sample(
            pairs, pairs.count(), max_pairs, "winner", "loser"
        ).columns
    )
    sampled_ids = signals.sparkSession.createDataFrame(
        pa.table({"id": np.unique(pairs)}), "id long"
    )
    training_data = (
        signals.join(broadcast(sampled_ids), "id")
        .groupBy("id")
        .agg(F.min("signals").alias("signals"))
    )
    training_data = training_data.toArrow().sort_by("id")
    ids = training_data["id"].to_numpy()
    winners, losers = np.searchsorted(ids, pairs[np.isin(pairs, ids).all(axis=1)]).T
    if not len(winners):
        return BradleyTerryRanker(
            Ramps(np.empty(0, int), np.empty(0), np.empty(0)), np.empty(0)
        )
    ramps = Ramps.spanning(to_matrix(training_data["signals"]))
    features = ramps.features(to_matrix(training_data["signals"]))
    return BradleyTerryRanker(
        ramps, _minimise_logistic_loss(features[winners] - features[losers])
    )


def _minimise_logistic_loss(differences: np.ndarray) -> np.ndarray:
    """Minimise the mean of log(1 + exp(-differences @ weights)) plus a ridge penalty, using Newton's method."""
    num_pairs, num_features = differences.shape
    weights = np.zeros(num_features)
    for _ in range(_NEWTON_STEPS):
        error_prob = np.exp(-np.logaddexp(0, differences @ weights))
        gradient = _RIDGE_PENALTY * weights - error_prob @ differences / num_pairs
        hessian = (
            _RIDGE_PENALTY * np.eye(num_features)
            + (differences.T * (error_prob * (1 - error_prob)))
            @ differences
            / num_pairs
        )
        step = np.linalg.solve(hessian, gradient)
        weights -= step
        if np.abs(step).sum() < 1e-8:
            break
    return weights


@dataclass(frozen=True)
class QualityFilter:
    """A ranker and the strength threshold below which documents are rejected."""

    ranker: BradleyTerryRanker
    # The fraction of the corpus to reject, and the strength threshold at that quantile.
    quantile: float
    cut: float
    # The score of a document exactly at the threshold.
    pass_score: float

    def score(self, signals: Column) -> Column:
        """Return a score in [0, 1] that increases with strength. Documents scoring at least `pass_score` pass."""
        odds_against = (1 - self.pass_score) / self.pass_score
        return 1 / (1 + odds_against * exp(self.cut - self.ranker.strength(signals)))

    def keep(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Return the accepted rows with all their columns. Each row is scored on its own text, without a shuffle."""
        return docs.where(
            self.score(text_signals(named(text_column))) >= self.pass_score
        )


def compute_corpus_signals(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Return `id` and `signals` for each row, materialized so that fitting and scoring read the texts only once."""
    texts = repartition_if_small(
        docs.select(
            named(id_column).cast("long").alias("id"), named(text_column).alias("text")
        )
    )
    return materialize(texts.select("id", text_signals(col("text")).alias("signals")))


def fit_quality_filter(
    signals: DataFrame,
    labels: DataFrame,
    quantile: float | None = None,
    pass_score: float = 0.3,
    max_pairs: int = MAX_PAIRS,
    id_column: str = "doc_id",
    label_column: str = "quality",
) -> QualityFilter:
    """Fit a filter on `compute_corpus_signals` output, ranking label 1 above 0 and thresholding at a strength quantile.

    By default, the quantile minimises the misclassification cost over all labels: a false positive costs `pass_score`
    and a false negative `1 - pass_score`. Ties are never split: documents at the quantile are accepted. Labels that
    are null, neither 0 nor 1, or have no matching document are ignored, and duplicate labels count each time. Unless
    both classes are present, every document is accepted; this includes an empty corpus. Null texts score as empty,
    documents with a null id are scored but not used for training, and other columns are ignored.
    """
    label = named(label_column).cast("double")
    valid_labels = labels.where(label.isin(0, 1) & named(id_column).isNotNull())
    valid_labels = valid_labels.select(
        named(id_column).cast("long").alias("id"), (label == 1).alias("good")
    )
    labelled = materialize(signals.join(valid_labels, "id"))
    ranker = fit_ranker(
        labelled,
        sample_preference_pairs(labelled.select("id", "good"), max_pairs),
        max_pairs,
    )

    strength_bin = floor(ranker.strength(col("signals")) / _STRENGTH_STEP).alias("step")
    histogram = (
        signals.unionByName(labelled, allowMissingColumns=True)
        .select(strength_bin, "good")
        .groupBy("step")
        .agg(count_if(col("good").isNull()), count_if("good"), count_if(~col("good")))
    )
    bins, doc_counts, positives, negatives = (
        column.to_numpy() for column in histogram.toArrow().sort_by("step").columns
    )
    # The fraction of the corpus rejected by a threshold just below each bin.
    rejection_rates = (np.cumsum(doc_counts) - doc_counts) / max(1, doc_counts.sum())
    if quantile is None:
        cost_deltas = (1 - pass_score) * positives - pass_score * negatives
        costs = np.cumsum(cost_deltas) - cost_deltas
        best_cutoffs = np.flatnonzero(np.isclose(costs, costs.min(initial=0), rtol=0))
        quantile = (
            float(rejection_rates[_select_max_margin_cutoff(bins, best_cutoffs)])
            if len(best_cutoffs)
            else 0.0
        )
    return QualityFilter(
        ranker,
        quantile,
        _threshold_at_quantile(quantile, bins, rejection_rates),
        pass_score,
    )


def _select_max_margin_cutoff(bins: np.ndarray, cutoffs: np.ndarray) -> int:
    """Break ties between equal-cost cutoff indices by choosing the widest margin."""
    return cutoffs[np.diff(bins, prepend=bins[0])[cutoffs].argmax()]


def _threshold_at_quantile(
    quantile: float, bins: np.ndarray, rejection_rates: np.ndarray
) -> float:
    """Return the strength midway between the highest rejected bin and the lowest accepted bin at `quantile`."""
    first_accepted = int(np.searchsorted(rejection_rates, quantile, "right")) - 1
    if first_accepted < 1:
        return float(bins.min(initial=0) - 1) * _STRENGTH_STEP
    return (
        float(bins[first_accepted - 1] + 1 + bins[first_accepted]) / 2 * _STRENGTH_STEP
    )
