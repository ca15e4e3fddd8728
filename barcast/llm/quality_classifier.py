"""A quality classifier based on an SVM with Naive Bayes features (NBSVM; Wang and Manning, ACL 2012).

Each text is represented by its set of hashed word n-grams and word-shape n-grams; the latter generalise
to low-quality text with unseen words. Each binary feature is scaled by its log-count ratio between the
classes, and a linear hinge-loss model is fitted by dual coordinate descent (Hsieh et al., ICML 2008).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, col

from barcast.functions.numeric import sigmoid
from barcast.llm.arrays import run_start_mask, sorted_distinct
from barcast.llm.labelled import labelled_sample
from barcast.llm.words import (
    HASH_MULTIPLIER,
    EncodedWords,
    to_utf8_buffers,
    row_chunks,
    split_words,
    text_chunks,
)

FEATURE_BITS = 20
WORD_ORDER = 2
SHAPE_ORDER = 3

# Maps margins of -1 and +1 to scores of 0.05 and 0.95.
LOG_ODDS_PER_MARGIN = 3.0


@dataclass(frozen=True)
class QualityTrainingConfig:
    """Training settings. The sample is capped at ``max_examples`` untruncated texts and ``max_bytes`` in total."""

    max_examples: int = 8_000
    max_bytes: int = 32 << 20
    min_documents: int = 3
    smoothing: float = 2.0
    cost: float = 4.0
    tolerance: float = 0.02
    max_epochs: int = 50


@dataclass(frozen=True)
class QualityModel:
    """A log-count ratio and a weight for each hashed n-gram. Takes 8 MB regardless of the training data."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a ``score`` in [0, 1] based only on each row's full ``text``; 0.5 or higher means good quality.

        No shuffle is needed. Null and empty texts are scored from the bias alone. Every row is kept, and
        identical texts get the same score. An existing ``score`` column is replaced, and empty input
        returns an empty result.
        """
        broadcast_params = docs.sparkSession.sparkContext.broadcast(
            (self.ratios, self.weights)
        )

        @arrow_udf("double")
        def margin_udf(texts: pa.Array) -> pa.Array:
            return pa.array(
                np.concatenate(
                    [
                        _compute_margins(texts[chunk], *broadcast_params.value)
                        for chunk in text_chunks(texts)
                    ]
                )
            )

        return docs.withColumn(
            "score", sigmoid(LOG_ODDS_PER_MARGIN * (margin_udf("text") + self.bias))
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    settings: QualityTrainingConfig = QualityTrainingConfig(),
) -> QualityModel:
    """Fit a model to ``labels`` (doc_id, quality) on a bounded sample of the labelled documents.

    Null labels are skipped, and duplicate rows and texts are counted once. If only one class is present,
    the model always predicts it; if there are no labelled texts, every score is 0.5.
    """
    sample = labelled_sample(docs, labels, "quality", settings.max_examples)
    sizes = sample.selectExpr("draw", "octet_length(text) AS size").filter(
        col("size") <= settings.max_bytes
    )
    sizes = sizes.toArrow().sort_by("draw")
    keys_within_budget = sizes.filter(
        np.cumsum(sizes["size"].to_numpy()) <= settings.max_bytes
    ).select(["draw"])
    training_docs = sample.join(
        broadcast(docs.sparkSession.createDataFrame(keys_within_budget)), "draw"
    )
    examples = (
        training_docs.mapInArrow(
            _featurize_batches, "draw long, label int, ngrams array<int>"
        )
        .toArrow()
        .sort_by("draw")
    )

    classes = examples["label"].to_numpy()
    doc_ngrams = list(examples["ngrams"].to_numpy())
    ratios = log_count_ratios(doc_ngrams, classes, settings)
    doc_ngrams = [ngrams[ratios[ngrams] != 0] for ngrams in doc_ngrams]
    vectors = [
        (ngrams, ratios[ngrams] / (np.linalg.norm(ratios[ngrams]) or 1))
        for ngrams in doc_ngrams
    ]
    weights, bias = dual_coordinate_descent(
        vectors, 2.0 * classes - 1, len(ratios), settings
    )
    return QualityModel(ratios, weights.astype(np.float32), bias)


def log_count_ratios(
    doc_ngrams: list[np.ndarray], classes: np.ndarray, settings: QualityTrainingConfig
) -> np.ndarray:
    """Return the log ratio of each n-gram's document frequency in good versus bad texts, or 0 for rare n-grams.

    Smoothing is proportional to class size, so an unseen n-gram favours neither class.
    """
    counts = np.zeros((2, 1 << FEATURE_BITS), np.float32)
    for ngrams, label in zip(doc_ngrams, classes, strict=True):
        counts[label, ngrams] += 1
    class_sizes = np.bincount(classes, minlength=2)
    if not class_sizes.all():
        return np.zeros_like(counts[0])
    bad_freq, good_freq = (
        counts / class_sizes[:, None] + settings.smoothing / class_sizes.sum()
    )
    return np.where(
        counts.sum(axis=0) >= settings.min_documents, np.log(good_freq / bad_freq), 0
    ).astype(np.float32)


def dual_coordinate_descent(
    vectors: list[tuple[np.ndarray, np.ndarray]],
    targets: np.ndarray,
    num_features: int,
    settings: QualityTrainingConfig,
) -> tuple[np.ndarray, float]:
    """Return the weights and bias that minimise half their squared norm plus ``cost`` times the total hinge loss.

    Each vector is a sparse (indices, values) pair. Dual variables are optimised one at a time until no
    projected gradient exceeds the tolerance.
    """
    weights = np.zeros(num_features)
    bias = 0.0
    duals = np.zeros(len(vectors))
    rng = np.random.default_rng(0)
    for _ in range(settings.max_epochs):
        max_gradient = 0.0
        for i in rng.permutation(len(vectors)):
            indices, values = vectors[i]
            curvature = float(values @ values) + 1
            gradient = targets[i] * (weights[indices] @ values + bias) - 1
            step = (
                min(max(duals[i] - gradient / curvature, 0.0), settings.cost) - duals[i]
            )
            if step:
                duals[i] += step
                weights[indices] += step * targets[i] * values
                bias += step * targets[i]
                max_gradient = max(max_gradient, abs(step) * curvature)
        if max_gradient <= settings.tolerance:
            break
    return weights, float(bias)


def _featurize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in row_chunks(batches):
        text_indices, ngrams = _hash_ngrams(batch["text"])
        doc_ngrams = pa.ListArray.from_arrays(
            text_indices.searchsorted(np.arange(len(batch) + 1)),
            ngrams.astype(np.int32),
        )
        yield pa.record_batch(
            {"draw": batch["draw"], "label": batch["label"], "ngrams": doc_ngrams}
        )


def _compute_margins(
    texts: pa.Array, ratios: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    text_indices, ngrams = _hash_ngrams(texts)
    values = ratios[ngrams]
    norms = np.sqrt(np.bincount(text_indices, values * values, len(texts)))
    return np.bincount(text_indices, values * weights[ngrams], len(texts)) / np.where(
        norms > 0, norms, 1
    )


def _hash_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (text index, n-gram hash) pairs as two parallel arrays."""
    words = split_words(texts)
    text_indices, pair_arrays = words.owners, []
    for tokens, max_order in (
        (words.hashes(), WORD_ORDER),
        (_encode_word_shapes(words), SHAPE_ORDER),
    ):
        hashes = np.zeros(len(tokens) + 1, np.uint64)
        for offset in range(max_order):
            hashes = (hashes[:-1] + tokens[offset:]) * HASH_MULTIPLIER
            hashes ^= hashes >> 29
            start_text_indices = text_indices[: len(hashes)]
            pairs = start_text_indices << FEATURE_BITS | (
                hashes >> 64 - FEATURE_BITS
            ).view(np.int64)
            pair_arrays.append(pairs[start_text_indices == text_indices[offset:]])
    pairs = sorted_distinct(np.concatenate(pair_arrays))
    return pairs >> FEATURE_BITS, pairs & (1 << FEATURE_BITS) - 1


def _encode_word_shapes(words: EncodedWords) -> np.ndarray:
    """Encode each word's shape as an integer: its case, trailing punctuation and whether it repeats the previous word."""
    data, offsets = to_utf8_buffers(words.distinct)
    punctuation_codes = np.array(
        [0 if byte > 127 or chr(byte).isalnum() else byte for byte in range(256)],
        np.uint64,
    )
    shapes = punctuation_codes[data[offsets[1:] - 1]]
    for predicate in (
        pc.utf8_is_lower,
        pc.utf8_is_title,
        pc.utf8_is_upper,
        pc.utf8_is_alpha,
        pc.utf8_is_digit,
    ):
        shapes = 2 * shapes + predicate(words.distinct).to_numpy(zero_copy_only=False)
    is_repeat = ~(run_start_mask(words.codes) | run_start_mask(words.owners))
    return 2 * shapes[words.codes] + is_repeat + 1
