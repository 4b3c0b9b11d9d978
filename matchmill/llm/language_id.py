"""Language identification using averaged hashed subword embeddings, a softmax classifier and calibrated rejection."""

from dataclasses import dataclass, replace
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, desc, lit, pmod, xxhash64

from matchmill.llm import ragged
from matchmill.llm.batches import annotate
from matchmill.llm.words import GOLDEN_GAMMA, Words, load_bytes, mix64, factorize

UNDETERMINED = "und"

_LETTER = r"\p{L}"
_LETTER_BYTES = np.array([byte > 0x7F or chr(byte).isalpha() for byte in range(256)])
_SUBWORD_BYTES = (2, 3, 4)
_BUCKET_BITS = 18
_DIMENSIONS = 8
_SUBWORDS_PER_EXAMPLE = 256
_EXAMPLES_PER_STEP = 32
_MIN_EXAMPLES = 100
_TRAINING_STEPS = 3000
_LEARNING_RATE = 0.1
_CALIBRATION_FOLDS = 5
_THRESHOLDS = np.linspace(0.5, 0.9, 41)


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier. Calibration scales the logits for n subwords by ``sharpness * n / (n + half_length)``."""

    languages: tuple[str, ...]
    embeddings: np.ndarray
    weights: np.ndarray
    sharpness: float = 1.0
    half_length: float = 0.0
    threshold: float = _THRESHOLDS[0]

    def probabilities(self, means: np.ndarray, counts: np.ndarray) -> np.ndarray:
        logit_scale = self.sharpness * counts / np.maximum(counts + self.half_length, 1)
        return _softmax(means @ self.weights * logit_scale[:, None])

    def judge(self, texts: pa.Array) -> dict:
        words = _normalize_words(texts)
        word_ids, unique_indices = factorize(words.hashes)
        buckets, offsets = _hash_subwords(words, unique_indices)
        counts = ragged.segment_sums(np.diff(offsets)[word_ids], words.offsets)
        totals = [
            ragged.segment_sums(
                ragged.segment_sums(row[buckets], offsets)[word_ids], words.offsets
            )
            for row in self.embeddings
        ]
        probabilities = self.probabilities(
            np.stack(totals, axis=1) / np.maximum(counts, 1)[:, None], counts
        )

        can_classify = (
            pc.match_substring_regex(texts, _LETTER)
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        can_classify = can_classify & (self.languages != (UNDETERMINED,))
        scores = probabilities.max(axis=1) * can_classify
        predictions = np.where(
            can_classify,
            np.array(self.languages)[probabilities.argmax(axis=1)],
            UNDETERMINED,
        )
        return {
            "lang_pred": predictions,
            "score": scores,
            "rejected": scores <= self.threshold,
        }


def identify_languages(
    docs: DataFrame, model: LanguageModel, carry: tuple[str, ...] = ("doc_id",)
) -> DataFrame:
    """Predict the language of each row's full ``text``, returning ``lang_pred`` along with the ``carry`` columns.

    ``score`` is the prediction's calibrated probability, and ``rejected`` flags low-confidence predictions. A text that
    is null or has no letters gets ``und`` with a score of 0 and is rejected, as is every text if the model had no
    training data. Ties are broken by language name. Rows are scored independently, so duplicates are preserved.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    schema = "lang_pred string, score double, rejected boolean"
    return annotate(
        docs, "text", lambda texts: broadcast_model.value.judge(texts), schema, carry
    )


def train_language_model(
    docs: DataFrame, max_examples: int = 20_000, precision: float = 0.99, seed: int = 0
) -> LanguageModel:
    """Train on up to ``max_examples`` rows that have a ``lang`` label and at least one letter in their ``text``.

    The sample is balanced across languages as far as their row counts allow, so rare languages are learned regardless
    of corpus size. Each example is a fixed number of subwords sampled from the whole text, so its size is independent
    of the text length. One example in five is held out to calibrate the scores and to select the lowest threshold
    between 0.5 and 0.9 at which the accepted predictions reach the target ``precision``.
    """
    examples = _sample_examples(docs, max_examples, seed)
    languages, labels = np.unique(examples["lang"].to_pylist(), return_inverse=True)
    if not len(labels):
        return LanguageModel(
            (UNDETERMINED,),
            np.zeros((1, 1 << _BUCKET_BITS), np.float32),
            np.zeros((1, 1)),
        )
    bags = pc.list_flatten(examples["bag"]).to_numpy().reshape(len(labels), -1)
    counts, bags = bags[:, 0], bags[:, 1:]
    holdout = np.zeros(len(labels), bool)
    for label in range(len(languages)):
        holdout[
            np.flatnonzero(labels == label)[
                _CALIBRATION_FOLDS - 1 :: _CALIBRATION_FOLDS
            ]
        ] = True

    rng = np.random.default_rng(seed)
    embeddings, weights = _fit_sgd(
        bags[~holdout], labels[~holdout], len(languages), rng
    )
    model = LanguageModel(
        tuple(languages.tolist()), np.ascontiguousarray(embeddings.T), weights
    )
    return (
        _calibrate(
            model,
            embeddings[bags[holdout]],
            counts[holdout],
            labels[holdout],
            precision,
        )
        if holdout.any()
        else model
    )


def _sample_examples(docs: DataFrame, max_examples: int, seed: int) -> pa.Table:
    """Return ``lang`` and ``bag`` for a stratified sample that takes each language's first rows in hash order."""
    labelled = docs.select("text", "lang").filter("lang IS NOT NULL")
    lang_counts = (
        labelled.groupBy("lang")
        .count()
        .orderBy(desc("count"), "lang")
        .limit(max_examples)
    )
    quota = _compute_balanced_quota(
        lang_counts.toArrow()["count"].to_numpy(), max_examples
    )
    approx_rank = (
        pmod(xxhash64("text", "lang", lit(seed)), lit(2**52)) / 2**52 * col("count")
    )
    ranked = labelled.join(broadcast(lang_counts), "lang").withColumn(
        "place", approx_rank
    )
    sampled = ranked.filter((col("place") < 1.2 * quota) & col("text").rlike(_LETTER))
    bags = annotate(
        sampled, "text", _sample_subwords, "bag array<int>", ["place", "lang"]
    )
    return bags.distinct().orderBy("place").limit(max_examples).toArrow()


def _compute_balanced_quota(sizes: np.ndarray, total: int) -> float:
    """Return the per-group row quota that yields ``total`` rows, redistributing the unused share of small groups."""
    cumulative_sizes = ragged.lengths_to_offsets(np.sort(sizes))[:-1]
    return float(
        ((total - cumulative_sizes) / np.arange(len(sizes), 0, -1)).max(initial=0)
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _normalize_words(texts: pa.Array) -> Words:
    """Split into lowercase words, dropping ASCII digits and symbols so noise is not learned as a language feature."""
    return Words(pc.utf8_lower(texts), _LETTER_BYTES)


def _hash_subwords(words: Words, indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash the byte n-grams of the words at ``indices`` into ragged (buckets, offsets). Spaces mark word boundaries."""
    lengths = words.ends[indices] - words.starts[indices] + 2
    offsets = ragged.lengths_to_offsets(lengths)
    padded = words.data.take(
        ragged.concat_ranges(words.starts[indices] - 1, lengths), mode="clip"
    )
    padded[offsets[:-1]] = padded[offsets[1:] - 1] = ord(" ")
    starts = ragged.concat_ranges(offsets[:-1], lengths - 1)
    byte_windows = load_bytes(
        padded, starts, np.repeat(offsets[1:], lengths - 1) - starts
    )
    ngrams = byte_windows[:, None] & np.array(
        [(1 << 8 * size) - 1 for size in _SUBWORD_BYTES], np.uint64
    )
    buckets = (ngrams * GOLDEN_GAMMA >> np.uint64(64 - _BUCKET_BITS)).view(np.int64)
    return buckets.ravel(), len(_SUBWORD_BYTES) * ragged.lengths_to_offsets(lengths - 1)


def _sample_subwords(texts: pa.Array) -> dict:
    """Return each text's subword count followed by a sample of its subwords, seeded by a hash of the text."""
    words = _normalize_words(texts)
    buckets, offsets = _hash_subwords(words, np.arange(len(words.starts)))
    starts = offsets[words.offsets[:-1], None]
    counts = np.diff(offsets[words.offsets])[:, None]
    draws = mix64(
        ragged.segment_sums(words.hashes, words.offsets)[:, None]
        + np.arange(_SUBWORDS_PER_EXAMPLE, dtype=np.uint64)
    )
    bags = np.hstack([counts, buckets[starts + draws.view(np.int64) % counts]]).astype(
        np.int32
    )
    return {
        "bag": ragged.to_arrow(bags.ravel(), np.arange(0, bags.size + 1, bags.shape[1]))
    }


def _fit_sgd(
    bags: np.ndarray, labels: np.ndarray, n_languages: int, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the embeddings and weights with SGD on the cross-entropy loss. Unseen subwords keep a zero embedding.

    Languages are sampled uniformly to correct for class imbalance. A language with very few examples may be a
    labelling error, so it is sampled in proportion to its example count instead.
    """
    dimensions = max(_DIMENSIONS, 2 * n_languages.bit_length())
    embeddings = np.zeros((1 << _BUCKET_BITS, dimensions), np.float32)
    weights = rng.standard_normal((dimensions, n_languages)).astype(np.float32)
    sample_weights = 1 / np.maximum(np.bincount(labels), _MIN_EXAMPLES)[labels]
    batches = rng.choice(
        len(labels),
        (_TRAINING_STEPS, _EXAMPLES_PER_STEP),
        p=sample_weights / sample_weights.sum(),
    )
    for learning_rate, batch in zip(
        np.linspace(_LEARNING_RATE, 0, _TRAINING_STEPS, dtype=np.float32), batches
    ):
        subwords = bags[batch][:, rng.integers(0, bags.shape[1], bags.shape[1] // 8)]
        means = embeddings[subwords].mean(axis=1)
        errors = _softmax(means @ weights)
        errors[np.arange(len(batch)), labels[batch]] -= 1
        updates = np.repeat(
            errors @ weights.T * (learning_rate / subwords.shape[1]),
            subwords.shape[1],
            axis=0,
        )
        flat_indices = subwords.reshape(-1, 1) * dimensions + np.arange(dimensions)
        np.subtract.at(embeddings.ravel(), flat_indices.ravel(), updates.ravel())
        weights -= learning_rate * means.T @ errors / len(batch)
    return embeddings, weights


def _calibrate(
    model: LanguageModel,
    embeddings: np.ndarray,
    counts: np.ndarray,
    labels: np.ndarray,
    precision: float,
) -> LanguageModel:
    """Fit the logit scale on held-out examples and short subsamples of them, then select the rejection threshold."""
    sizes = (8, 32, embeddings.shape[1])
    means = [embeddings[:, :size].mean(axis=1, dtype=np.float64) for size in sizes]
    lengths = np.concatenate([np.minimum(counts, size) for size in sizes])
    loss = partial(
        _log_loss, np.concatenate(means), lengths, np.tile(labels, len(sizes))
    )
    grid = product(np.geomspace(0.125, 4, 11), (0, 4, 8, 16, 32, 64, 128))
    model = min(
        (
            replace(model, sharpness=sharpness, half_length=half_length)
            for sharpness, half_length in grid
        ),
        key=loss,
    )

    probabilities = model.probabilities(means[-1], counts)
    accepted = probabilities.max(axis=1) > _THRESHOLDS[:, None]
    correct = accepted & (probabilities.argmax(axis=1) == labels)
    valid_thresholds = _THRESHOLDS[
        correct.sum(axis=1) >= precision * accepted.sum(axis=1)
    ]
    return replace(model, threshold=valid_thresholds.min(initial=_THRESHOLDS[-1]))


def _log_loss(
    means: np.ndarray, counts: np.ndarray, labels: np.ndarray, model: LanguageModel
) -> float:
    return -np.log(
        model.probabilities(means, counts)[np.arange(len(labels)), labels] + 1e-12
    ).mean()
