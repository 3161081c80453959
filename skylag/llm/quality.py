"""A quality classifier: logistic regression on hashed word n-grams.

Training uses FTRL-Proximal, following McMahan et al. (2013), "Ad click prediction: a view from
the trenches". A model is trained independently on each shard of the examples, and Spark averages
the sparse weights. Scoring is one sparse dot product per text and needs no shuffle.
"""

import string
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from skylag.llm.batches import (
    to_binary_array,
    flatten_bytes,
    map_texts,
    iter_text_slices,
)
from skylag.llm.examples import sample_labelled_documents, sigmoid
from skylag.runtime import ship_package

_SPACE, _WORD, _SYMBOL = range(3)
_WORD_BYTES = (string.ascii_letters + string.digits).encode() + bytes(range(128, 256))
_BYTE_CLASSES = bytes(
    _WORD if byte in _WORD_BYTES else _SPACE if byte <= 32 else _SYMBOL
    for byte in range(256)
)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Reserved feature indices: the intercept, and all n-grams that consist of one repeated word.
_INTERCEPT, _ECHO = 0, 1


@dataclass(frozen=True)
class QualitySettings:
    """Hyperparameters for feature extraction and training.

    At most `max_rows` labelled documents are used, in shards of about `shard_bytes` of text.
    """

    longest_ngram: int = 2
    feature_bits: int = 20
    alpha: float = 2.0
    beta: float = 0.5
    l1: float = 0.05
    l2: float = 0.01
    epochs: int = 5
    max_rows: int = 20_000
    shard_bytes: int = 8 << 20


class SparseFeatures(NamedTuple):
    """A CSR matrix. Row `i` spans `offsets[i]:offsets[i + 1]` in `indices` and `values`."""

    offsets: np.ndarray
    indices: np.ndarray
    values: np.ndarray


@dataclass(frozen=True)
class QualityModel:
    """A trained logistic regression model with one weight per feature."""

    settings: QualitySettings
    weights: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each text."""
        offsets, indices, values = extract_ngram_features(texts, self.settings)
        return sigmoid(np.add.reduceat(self.weights[indices] * values, offsets[:-1]))


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    settings: QualitySettings = QualitySettings(),
    label_col: str = "quality",
    id_col: str = "doc_id",
    text_col: str = "text",
) -> QualityModel:
    """Train a quality classifier on the texts from `sample_labelled_documents`.

    The model is independent of row order and table layout. With no examples, every score is 0.5.
    """
    ship_package(docs.sparkSession)
    sample_df = sample_labelled_documents(
        docs, labels, label_col, settings.max_rows, id_col, text_col
    )
    num_rows, total_bytes = sample_df.agg(
        F.count("*"), F.sum(F.octet_length("text"))
    ).first()

    def train_shard(shard: pa.Table) -> pa.Table:
        weights = train_ftrl(shard.sort_by("id"), settings)
        nonzero = np.flatnonzero(weights)
        return pa.table(
            {"feature": nonzero, "weight": weights[nonzero] * len(shard) / num_rows}
        )

    num_shards = (total_bytes or 0) // settings.shard_bytes + 1
    shard_weights_df = (
        sample_df.withColumn("shard", F.pmod(F.hash("id"), F.lit(num_shards)))
        .repartitionById(num_shards, "shard")
        .groupBy("shard")
        .applyInArrow(train_shard, "feature long, weight double")
    )
    # Sum as decimals so that the result does not depend on the order of addition.
    weight = (
        F.sum(F.col("weight").cast("decimal(18, 12)")).cast("double").alias("weight")
    )
    averaged = shard_weights_df.groupBy("feature").agg(weight).toArrow()
    weights = np.zeros(1 << settings.feature_bits)
    weights[averaged["feature"].to_numpy()] = averaged["weight"].to_numpy()
    return QualityModel(settings, weights)


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    score_col: str = "score",
    text_col: str = "text",
) -> DataFrame:
    """Add `score_col`: the probability, from 0 to 1, that each full text is of good quality.

    Scores depend only on the text, so identical texts tie and null or duplicate ids have no effect.
    Null texts and texts without words get the intercept-only score. Empty input returns no rows.
    """
    ship_package(docs.sparkSession)
    model_bc = docs.sparkSession.sparkContext.broadcast(model)
    score = map_texts(
        text_col, lambda texts: pa.array(model_bc.value.scores(texts)), "double"
    )
    return docs.withColumn(score_col, score)


def extract_ngram_features(
    texts: pa.Array, settings: QualitySettings
) -> SparseFeatures:
    """Encode each text as an intercept plus the square roots of hashed n-gram relative frequencies.

    Case is preserved and a run of punctuation counts as a word, since both can signal low quality.
    """
    word_hashes, row_ids = _hash_words(texts)
    bits = settings.feature_bits
    cell_keys = [np.arange(len(texts)) << bits | _INTERCEPT]
    ngram_hashes = np.zeros_like(word_hashes)
    is_repeat = np.ones(len(word_hashes), bool)
    for lag in range(min(settings.longest_ngram, len(word_hashes))):
        starts = slice(len(word_hashes) - lag)
        ngram_hashes = (ngram_hashes[starts] ^ word_hashes[lag:]) * _HASH_MULTIPLIER
        is_repeat = is_repeat[starts] & (word_hashes[starts] == word_hashes[lag:])
        indices = np.maximum(
            (ngram_hashes >> np.uint64(64 - bits)).view(np.int64), _ECHO + 1
        )
        if lag:
            indices[is_repeat] = _ECHO
        cell_keys.append(
            (row_ids[starts] << bits | indices)[row_ids[starts] == row_ids[lag:]]
        )
    cell_keys, counts = np.unique(np.concatenate(cell_keys), return_counts=True)
    offsets = np.searchsorted(cell_keys, np.arange(len(texts) + 1) << bits)
    totals = np.maximum(np.add.reduceat(counts, offsets[:-1]) - 1, 1)
    values = np.sqrt(counts / np.repeat(totals, np.diff(offsets)))
    values[offsets[:-1]] = 1
    return SparseFeatures(
        offsets, (cell_keys & (1 << bits) - 1).astype(np.int32), values
    )


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every word in order, and the index of the text that contains it."""
    data, offsets = flatten_bytes(texts)
    classes = np.frombuffer(data.tobytes().translate(_BYTE_CLASSES), np.uint8)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = classes[1:] != classes[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    is_word = classes[boundaries[:-1]] != _SPACE
    dict_encoded = to_binary_array(data, boundaries).filter(is_word).dictionary_encode()
    distinct_words = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxh64_intdigest, distinct_words), np.uint64)
    word_counts = np.diff(np.searchsorted(boundaries[:-1][is_word], offsets))
    return hashes[dict_encoded.indices.to_numpy()], np.repeat(
        np.arange(len(texts)), word_counts
    )


def train_ftrl(examples: pa.Table, settings: QualitySettings) -> np.ndarray:
    """Fit weights with FTRL-Proximal, making one pass over `text` and `label` per epoch."""
    rows = []
    for texts in iter_text_slices(examples["text"].combine_chunks()):
        offsets, indices, values = extract_ngram_features(texts, settings)
        rows += zip(
            np.split(indices, offsets[1:-1]),
            np.split(values, offsets[1:-1]),
            strict=True,
        )
    labels = examples["label"].to_pylist()
    # Per-feature state: z is the adjusted gradient sum, and n is the sum of squared gradients.
    z_state, sqrt_n_state = np.zeros((2, 1 << settings.feature_bits))

    def compute_weights(z: np.ndarray, sqrt_n: np.ndarray) -> np.ndarray:
        soft_thresholded = np.clip(z, -settings.l1, settings.l1) - z
        return soft_thresholded / (
            (settings.beta + sqrt_n) / settings.alpha + settings.l2
        )

    rng = np.random.default_rng(0)
    for _ in range(settings.epochs):
        for row_index in rng.permutation(len(rows)):
            indices, values = rows[row_index]
            z, sqrt_n = z_state[indices], sqrt_n_state[indices]
            weights = compute_weights(z, sqrt_n)
            gradient = (sigmoid(weights @ values) - labels[row_index]) * values
            sqrt_n_state[indices] = new_sqrt_n = np.sqrt(sqrt_n**2 + gradient**2)
            z_state[indices] = (
                z + gradient - (new_sqrt_n - sqrt_n) / settings.alpha * weights
            )
    return compute_weights(z_state, sqrt_n_state)
