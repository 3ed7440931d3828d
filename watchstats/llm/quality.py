"""Score text quality by comparing compressed sizes under two Zstandard dictionaries.

One dictionary is trained on texts labelled good and the other on texts labelled bad. A text's *margin* is its
compressed size with the bad dictionary minus its size with the good one, divided by its length. Logistic calibration
converts the margin into the probability of a good label. Highly repetitive text compresses well regardless of the
dictionary, so the calibration also uses the compression ratio as a feature.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from watchstats.llm.documents import document_key, chunked_arrow_udf, with_struct_fields
from watchstats.llm.texts import Texts

THRESHOLD = 0.3
MAX_TRAINING_ROWS = 20_000
MAX_TRAINING_BYTES = 24 * 2**20
DICTIONARY_BYTES = 110_000

# A dictionary mostly helps near the start of the input, so compress in blocks to weight all parts of a text equally.
_BLOCK_BYTES = 2048
_COMPRESSION_LEVEL = 3
_NUM_FOLDS = 3
_L2_PENALTY = 0.01


@dataclass(frozen=True)
class QualityModel:
    """Dictionaries for bad and good text, and weights for the intercept, margin and log compression ratio."""

    dictionaries: tuple[bytes, bytes]
    weights: tuple[float, float, float]


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_rows: int = MAX_TRAINING_ROWS,
    max_bytes: int = MAX_TRAINING_BYTES,
    dictionary_bytes: int = DICTIONARY_BYTES,
) -> QualityModel:
    """Fit a model on a uniform sample of whole labelled texts, capped at `max_rows` rows and `max_bytes` in total.

    `labels` has `doc_id` and a `quality` of 0 or 1. Other label values, conflicting labels and empty texts are ignored,
    and duplicate rows count once. Calibration uses out-of-fold features, so no text is scored with dictionaries trained
    on it. If either class is missing, the model scores every text as the smoothed proportion of good labels.
    """
    texts, is_good = _sample_training_data(docs, labels, max_rows, max_bytes)
    if is_good.all() or not is_good.any():
        return QualityModel(
            (b"", b""),
            (float(np.log((is_good.sum() + 1) / ((~is_good).sum() + 1))), 0.0, 0.0),
        )

    def train_dictionaries(train_mask: np.ndarray) -> tuple[bytes, bytes]:
        return tuple(
            _build_dictionary(texts[train_mask & class_mask], dictionary_bytes)
            for class_mask in (~is_good, is_good)
        )

    folds = np.arange(len(texts)) % _NUM_FOLDS
    features = np.zeros((len(texts), 3))
    for fold in range(_NUM_FOLDS):
        features[folds == fold] = _extract_features(
            train_dictionaries(folds != fold), texts[folds == fold]
        )
    return QualityModel(train_dictionaries(folds >= 0), _calibrate(features, is_good))


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add `score` (0 to 1), `predicted` (1 if the score is at least `threshold`) and the raw `margin`.

    Null and empty texts get a score and margin of 0.
    """
    score_udf = chunked_arrow_udf(
        partial(_score_texts, model, threshold),
        "score double, predicted int, margin double",
    )
    return with_struct_fields(docs, score_udf("text"))


def filter_by_quality(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score at least `threshold`, without adding columns."""
    return docs.filter(
        chunked_arrow_udf(
            lambda texts: _score_texts(model, threshold, texts)["predicted"], "int"
        )("text")
        == 1
    )


def _sample_training_data(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    quality = F.col("quality").cast("int")
    mean_labels = (
        labels.filter(quality.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg(quality).alias("good"))
    )
    sampled_labels = (
        mean_labels.filter("good IN (0, 1)")
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_rows)
    )

    # Both broadcasts and the unpartitioned window are limited to `max_rows` rows and exclude the text column.
    texts = docs.filter(F.col("text") != "").select(
        "doc_id", document_key().alias("key"), "text"
    )
    doc_sizes = texts.join(F.broadcast(sampled_labels), "doc_id").select(
        "key", "good", F.octet_length("text").alias("size")
    )
    doc_sizes = (
        doc_sizes.filter(F.col("size") <= max_bytes)
        .distinct()
        .orderBy(F.xxhash64("key"))
        .limit(max_rows)
    )
    cumulative_bytes = F.sum("size").over(Window.orderBy(F.xxhash64("key")))
    sampled_keys = doc_sizes.withColumn("so_far", cumulative_bytes).filter(
        F.col("so_far") <= max_bytes
    )
    sample = (
        texts.join(F.broadcast(sampled_keys), "key")
        .select("so_far", "good", F.col("text").cast("binary"))
        .distinct()
    )
    table = sample.toArrow().sort_by("so_far")
    return table["text"].to_numpy(), table["good"].to_numpy() == 1


def _split_into_blocks(text: bytes) -> list[bytes]:
    """Split the text into blocks of nearly equal size."""
    num_blocks = -(-len(text) // _BLOCK_BYTES)
    return [
        text[len(text) * i // num_blocks : len(text) * (i + 1) // num_blocks]
        for i in range(num_blocks)
    ]


def _build_dictionary(texts: np.ndarray, size: int) -> bytes:
    samples = [block for text in texts for block in _split_into_blocks(text)]
    try:
        return zstandard.train_dictionary(
            size, samples, k=200, d=8, level=_COMPRESSION_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        # Too little data to train on, so fall back to using the raw text as the dictionary.
        return b"".join(samples)[:size]


def _extract_features(
    dictionaries: tuple[bytes, bytes], texts: np.ndarray | Texts
) -> np.ndarray:
    compressors = [
        zstandard.ZstdCompressor(
            level=_COMPRESSION_LEVEL,
            dict_data=zstandard.ZstdCompressionDict(content),
            write_dict_id=False,
        )
        for content in dictionaries
    ]
    features = np.zeros((len(texts), 3))
    for row, text in enumerate(texts):
        if blocks := _split_into_blocks(text):
            bad_size, good_size = (
                sum(len(compressor.compress(block)) for block in blocks)
                for compressor in compressors
            )
            features[row] = (
                1,
                (bad_size - good_size) / len(text),
                np.log(min(bad_size, good_size, len(text)) / len(text)),
            )
    return features


def _calibrate(features: np.ndarray, is_good: np.ndarray) -> tuple[float, float, float]:
    """Fit Platt scaling with Newton's method. Smoothed targets keep the weights finite for separable classes."""
    targets = np.where(
        is_good, (is_good.sum() + 1) / (is_good.sum() + 2), 1 / ((~is_good).sum() + 2)
    )
    scales = np.sqrt((features**2).mean(axis=0)) + 1e-9
    features, weights = features / scales, np.zeros(features.shape[1])

    def loss(candidate: np.ndarray) -> float:
        logits = features @ candidate
        return (
            np.logaddexp(0, logits) - targets * logits
        ).sum() + _L2_PENALTY / 2 * candidate @ candidate

    while True:
        probs = _sigmoid(features @ weights)
        gradient = features.T @ (probs - targets) + _L2_PENALTY * weights
        hessian = features.T * (probs * (1 - probs)) @ features + _L2_PENALTY * np.eye(
            len(weights)
        )
        step = np.linalg.solve(hessian, gradient)
        best_weights = min(
            (weights - step / 2**halvings for halvings in range(12)), key=loss
        )
        if loss(best_weights) > loss(weights) - 1e-9:
            return tuple((weights / scales).tolist())
        weights = best_weights


def _score_texts(model: QualityModel, threshold: float, texts: pa.Array) -> dict:
    features = _extract_features(model.dictionaries, Texts.of(texts))
    scores = np.where(
        features[:, 0] > 0, _sigmoid((features * model.weights).sum(axis=1)), 0.0
    )
    return {
        "score": scores,
        "predicted": (scores >= threshold).astype(np.int32),
        "margin": features[:, 1],
    }


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
