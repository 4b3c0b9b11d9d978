"""Document quality scoring using kernel ridge regression on text statistics, with isotonic calibration.

Random Fourier features approximate a Gaussian kernel, so the model is linear in a fixed number of features. Each
partition computes partial sums of the normal equations, so training uses all labelled rows without collecting them.
"""

import math
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    floor,
    lit,
    pmod,
    stddev_pop,
    xxhash64,
)

from matchmill.llm import ragged
from matchmill.llm.batches import Batches, annotate, map_batches
from matchmill.llm.words import GOLDEN_GAMMA, Words, hash_windows, mix64, factorize
from matchmill.llm.workspace import workspace

# Character classes for the ratio statistics: uppercase, digits, punctuation, exclamation and question marks, markup.
_BYTE_CLASSES = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b".,;:",
    b"!?",
    b"#*$%&|<>{}[]\\^~=+_/@",
)
_CLASS_BY_BYTE = np.zeros(256, np.uint8)
for _number, _members in enumerate(_BYTE_CLASSES, 1):
    _CLASS_BY_BYTE[list(_members)] = _number

_NUM_STATISTICS = len(_BYTE_CLASSES) + 8
_MIN_STDDEV = 0.05
_EXAMPLES_PER_TASK = 20_000
_CALIBRATION_FOLDS = 4
_CALIBRATION_BINS = 500


@dataclass(frozen=True)
class QualityModel:
    """Kernel ridge model whose calibration curve (``knots``, ``levels``) maps a ridge score to a probability."""

    centre: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray
    base_rate: float
    coefficients: np.ndarray
    knots: tuple[float, ...] = (0.0, 1.0)
    levels: tuple[float, ...] = (0.0, 1.0)

    def features(self, statistics: np.ndarray) -> np.ndarray:
        """Map statistics to random Fourier features, whose inner products approximate the Gaussian kernel."""
        return math.sqrt(2 / len(self.phases)) * np.cos(
            (statistics - self.centre) @ self.frequencies + self.phases
        )

    def ridge_scores(self, statistics: np.ndarray) -> np.ndarray:
        return self.base_rate + self.features(statistics) @ self.coefficients

    def score(self, texts: pa.Array) -> dict:
        return {
            "score": np.interp(
                self.ridge_scores(text_statistics(texts)), self.knots, self.levels
            )
        }


def score_quality(
    docs: DataFrame, model: QualityModel, carry: tuple[str, ...] = ("doc_id",)
) -> DataFrame:
    """Return each row's ``carry`` columns and ``score``, the probability that its full ``text`` has quality 1.

    Null text is scored as an empty string. Rows are scored independently, so duplicates are preserved.
    """
    return annotate(docs, "text", model.score, "score double", carry)


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    n_features: int = 256,
    bandwidth: float = 4.0,
    alpha: float = 0.05,
    seed: int = 0,
) -> QualityModel:
    """Train a model on all documents whose ``quality`` label is 0 or 1.

    ``bandwidth`` is the kernel bandwidth in standard deviations, and ``alpha`` is the L2 regularization strength.
    Calibration is fitted on out-of-fold scores. Multiple labels for a document are averaged, and labels other than 0
    or 1 are ignored. With no training examples, every score is 0.5.
    """
    targets = (
        labels.filter("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(avg("quality").alias("target"))
    )
    doc_stats = annotate(
        docs, "text", _compute_statistics_column, "statistics array<double>", ["doc_id"]
    )
    fold = pmod(xxhash64("statistics"), lit(_CALIBRATION_FOLDS)).alias("fold")
    rng = np.random.default_rng(seed)
    frequencies = rng.normal(0, 1 / bandwidth, (_NUM_STATISTICS, n_features))
    phases = rng.uniform(0, 2 * np.pi, n_features)

    with workspace(docs.sparkSession) as ws:
        examples = ws.save(
            doc_stats.join(targets, "doc_id").select("statistics", "target", fold)
        )
        stat_cols = [col("statistics")[index] for index in range(_NUM_STATISTICS)]
        moments = (array(*map(agg_fn, stat_cols)) for agg_fn in (avg, stddev_pop))
        n_examples, base_rate, means, stddevs = examples.agg(
            count("*"), avg("target"), *moments
        ).first()
        if not n_examples:
            return QualityModel(
                np.zeros(_NUM_STATISTICS),
                frequencies,
                phases,
                0.5,
                np.zeros(n_features),
            )
        frequencies /= np.maximum(stddevs, _MIN_STDDEV)[:, None]
        model = QualityModel(
            np.array(means), frequencies, phases, base_rate, np.zeros(n_features)
        )

        examples = examples.coalesce(math.ceil(n_examples / _EXAMPLES_PER_TASK))
        equations = _build_normal_equations(examples, model)
        cv_models = [
            replace(
                model,
                coefficients=_solve_ridge(equations.sum(axis=0) - held_out, alpha),
            )
            for held_out in equations
        ]
        knots, levels = _fit_calibration(examples, cv_models)
        return replace(
            model,
            coefficients=_solve_ridge(equations.sum(axis=0), alpha),
            knots=knots,
            levels=levels,
        )


def text_statistics(texts: pa.Array) -> np.ndarray:
    """Compute one row per text: log word count, log mean word and line lengths, and character and word-level ratios."""
    words = Words(texts)
    word_counts = np.maximum(words.counts, 1)
    word_lengths = words.ends - words.starts
    byte_counts = np.maximum(ragged.segment_sums(word_lengths, words.offsets), 1)
    doc_indices = ragged.parent_indices(words.offsets)
    doc_word_hashes = mix64(words.hashes + doc_indices.astype(np.uint64) * GOLDEN_GAMMA)

    line_starts = np.searchsorted(words.starts, np.flatnonzero(words.data == ord("\n")))
    line_boundaries = np.unique(np.concatenate([line_starts, words.offsets]))
    line_offsets = np.searchsorted(line_boundaries, words.offsets)
    line_counts = np.maximum(np.diff(line_offsets), 1)

    def count_duplicates(hashes: np.ndarray, row_indices: np.ndarray) -> np.ndarray:
        distinct_counts = np.bincount(
            row_indices[factorize(hashes)[1]], minlength=len(texts)
        )
        return (
            np.bincount(row_indices[: len(hashes)], minlength=len(texts))
            - distinct_counts
        )

    classes = _CLASS_BY_BYTE[words.data]
    class_positions = np.flatnonzero(classes)
    classes, class_offsets = classes[class_positions], np.searchsorted(
        class_positions, words.byte_offsets
    )
    ratios = [
        *(
            ragged.segment_sums(classes == i + 1, class_offsets, np.int64) / byte_counts
            for i in range(len(_BYTE_CLASSES))
        ),
        *(
            count_duplicates(hash_windows(doc_word_hashes, n), doc_indices)
            / word_counts
            for n in (1, 2, 4)
        ),
        count_duplicates(
            ragged.segment_sums(doc_word_hashes, line_boundaries),
            ragged.parent_indices(line_offsets),
        )
        / line_counts,
        ragged.segment_sums(word_lengths <= 3, words.offsets, np.int64) / word_counts,
    ]
    return np.stack(
        [
            np.log(word_counts),
            np.log(byte_counts / word_counts),
            np.log(word_counts / line_counts),
            *ratios,
        ],
        axis=1,
    )


def _compute_statistics_column(texts: pa.Array) -> dict:
    return {
        "statistics": ragged.to_arrow(
            text_statistics(texts).ravel(), _NUM_STATISTICS * np.arange(len(texts) + 1)
        )
    }


def _select_fold(examples: pa.RecordBatch, fold: int) -> tuple[np.ndarray, np.ndarray]:
    fold_rows = examples.filter(pc.equal(examples["fold"], fold))
    return (
        fold_rows["statistics"].flatten().to_numpy().reshape(-1, _NUM_STATISTICS),
        fold_rows["target"].to_numpy(),
    )


def _accumulate_normal_equations(model: QualityModel, batches: Batches) -> Batches:
    n_features = len(model.phases)
    totals = np.zeros((_CALIBRATION_FOLDS, n_features, n_features + 1))
    for batch in batches:
        for fold, fold_total in enumerate(totals):
            statistics, targets = _select_fold(batch, fold)
            features = model.features(statistics)
            fold_total += features.T @ np.column_stack(
                [features, targets - model.base_rate]
            )
    row_ids = np.arange(_CALIBRATION_FOLDS * n_features + 1)
    yield pa.RecordBatch.from_pydict(
        {
            "line": row_ids[:-1],
            "terms": ragged.to_arrow(totals.ravel(), row_ids * (n_features + 1)),
        }
    )


def _build_normal_equations(examples: DataFrame, model: QualityModel) -> np.ndarray:
    """Return each fold's feature Gram matrix, augmented with the right-hand side as the last column."""
    partials = map_batches(
        examples,
        partial(_accumulate_normal_equations, model),
        "line bigint, terms array<double>",
    )
    totals = partials.groupBy("line").agg(
        vector_to_array(Summarizer.sum(array_to_vector(col("terms")))).alias("terms")
    )
    terms = pc.list_flatten(totals.toArrow().sort_by("line")["terms"]).to_numpy()
    return terms.reshape(_CALIBRATION_FOLDS, len(model.phases), -1)


def _solve_ridge(equations: np.ndarray, alpha: float) -> np.ndarray:
    return np.linalg.solve(
        equations[:, :-1] + alpha * np.eye(len(equations)), equations[:, -1]
    )


def _score_out_of_fold(models: list[QualityModel], batches: Batches) -> Batches:
    for batch in batches:
        for fold, model in enumerate(models):
            statistics, targets = _select_fold(batch, fold)
            yield pa.RecordBatch.from_pydict(
                {"score": model.ridge_scores(statistics).clip(-1, 2), "target": targets}
            )


def _fit_calibration(
    examples: DataFrame, models: list[QualityModel]
) -> tuple[tuple[float, ...], tuple[float, ...]]:
    predictions = map_batches(
        examples, partial(_score_out_of_fold, models), "score double, target double"
    )
    bins = predictions.groupBy(floor(col("score") * _CALIBRATION_BINS))
    bin_totals = bins.agg(count("*"), F.sum("score"), F.sum("target")).collect()
    return fit_isotonic([sums for _, *sums in sorted(bin_totals)])


def fit_isotonic(
    bins: list[list[float]],
) -> tuple[tuple[float, ...], tuple[float, ...]]:
    """Fit an isotonic regression using the pool adjacent violators algorithm.

    ``bins`` holds (row count, score sum, target sum) in ascending score order. Returns the mean score and the mean
    target of each pool.
    """
    pools: list[np.ndarray] = []
    for pool in map(np.array, bins):
        while pools and pools[-1][2] / pools[-1][0] >= pool[2] / pool[0]:
            pool = pool + pools.pop()
        pools.append(pool)
    row_counts, score_sums, target_sums = np.transpose(pools)
    return tuple(score_sums / row_counts), tuple(target_sums / row_counts)
