"""A text classifier: logistic regression on hashed word n-grams, trained with FTRL-Proximal.

See McMahan et al., "Ad click prediction: a view from the trenches" (KDD 2013). The examples are
split into shards, each shard trains a model in its own task, and the weights are averaged.
"""

import math
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, count, lit, pmod, xxhash64

from starmart.llm.ragged import RaggedArray, lengths_to_row_indices
from starmart.llm.rows import sanitize_text
from starmart.llm.tasks import add_computed_columns, blocks, ship_library
from starmart.llm.words import WordSpans, hash_ngrams, hash_words, mix64, split_words
from starmart.sources.scratch import ScratchSpace


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training the classifier.

    ``max_examples`` caps the number of labelled documents; above it, those with the lowest id
    hashes are sampled. The model has ``2 ** feature_bits`` weights. ``alpha`` and ``beta`` control
    the per-coordinate learning rate, and ``l1`` and ``l2`` are the regularization strengths.
    """

    max_examples: int = 50_000
    shard_examples: int = 2_000
    feature_bits: int = 20
    epochs: int = 4
    alpha: float = 1.0
    beta: float = 0.5
    l1: float = 0.01
    l2: float = 0.01


class Classifier(NamedTuple):
    """A trained model with one weight per hashed feature. Index 0 is the intercept."""

    weights: np.ndarray
    examples: int


def train_classifier(
    documents: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> Classifier:
    """Train a model on the ``text`` of the documents whose ``doc_id`` has a ``label`` of 0 or 1.

    Other labels, null ids and ids with conflicting labels are ignored. Examples are deduplicated
    on id and text, and null text is treated as empty. With no examples, every text scores 0.5.
    Training is deterministic, regardless of how the inputs are partitioned.
    """
    ship_library(documents.sparkSession)
    valid_labels = (
        labels.where("doc_id is not null and label in (0, 1)")
        .groupBy("doc_id")
        .agg(avg("label").alias("label"))
        .where("label in (0, 1)")
        .join(documents.select("doc_id"), "doc_id", "left_semi")
    )
    ranked_labels = valid_labels.withColumn("draw", xxhash64("doc_id")).orderBy(
        "draw", "doc_id"
    )
    with ScratchSpace(documents.sparkSession, "classifier") as scratch:
        sample, metrics = scratch.store_measured(
            ranked_labels.limit(config.max_examples), size=count("*")
        )
        num_shards = max(1, math.ceil(metrics["size"] / config.shard_examples))
        # Broadcast the sample (at most max_examples ids) to avoid shuffling the corpus.
        examples = documents.select("doc_id", "text").join(broadcast(sample), "doc_id")
        shard = pmod("draw", lit(num_shards)).cast("int").alias("shard")
        shard_weights = (
            examples.select(shard, "draw", "label", sanitize_text("text").alias("text"))
            .distinct()
            .groupBy("shard")
            .applyInArrow(
                lambda table: _fit_shard(table, config), "feature bigint, weight double"
            )
        )
        # Sum as decimals so that the result does not depend on the order of addition.
        weight_sum = F.sum(col("weight").cast("decimal(20,12)")).cast("double")
        avg_weights = (
            shard_weights.groupBy("feature")
            .agg((weight_sum / num_shards).alias("weight"))
            .toArrow()
        )
    weights = np.zeros(1 << config.feature_bits, np.float32)
    weights[avg_weights["feature"].to_numpy()] = avg_weights["weight"].to_numpy()
    return Classifier(weights, metrics["size"])


def score_texts(documents: DataFrame, classifier: Classifier) -> DataFrame:
    """Add a ``score`` column with the probability of label 1, predicted from ``text`` alone.

    Texts are never truncated. Null or blank text is scored with the intercept only. All rows,
    including duplicates, and all columns are preserved, except that an existing ``score`` is
    replaced. No shuffle is required.
    """
    weights = documents.sparkSession.sparkContext.broadcast(classifier.weights)
    return add_computed_columns(
        documents, sanitize_text("text"), partial(_score, weights), "score double"
    )


class _SparseFeatures(NamedTuple):
    """Sparse vectors in CSR format: row ``i`` spans ``offsets[i]:offsets[i + 1]``."""

    indices: np.ndarray
    values: np.ndarray
    offsets: np.ndarray


def _extract_features(texts: pa.Array, feature_bits: int) -> _SparseFeatures:
    """Build the intercept and the hashed unigram and bigram features of words and word shapes.

    Each value is the square root of the n-gram count divided by the word count, which normalizes
    for text length.
    """
    words = split_words(texts)
    word_hashes = hash_words(words)
    row_keys = np.arange(len(texts)) << feature_bits
    keys = [row_keys]
    for unigrams in (word_hashes, _hash_word_shapes(words, word_hashes)):
        for ngrams in (unigrams, hash_ngrams(unigrams, 2)):
            feature_ids = np.maximum(ngrams.values >> (64 - feature_bits), 1).view(
                np.int64
            )
            keys.append(np.repeat(row_keys, ngrams.lengths) | feature_ids)
    keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    offsets = np.append(np.searchsorted(keys, row_keys), len(keys))
    values = np.sqrt(counts / np.repeat(np.maximum(words.counts, 1), np.diff(offsets)))
    values[offsets[:-1]] = 1
    indices = (keys & ((1 << feature_bits) - 1)).astype(np.int32)
    return _SparseFeatures(indices, values.astype(np.float32), offsets)


def _hash_word_shapes(words: WordSpans, word_hashes: RaggedArray) -> RaggedArray:
    """Hash each word's first and last character class and whether it repeats the previous word.

    These shape features generalize to words and languages not seen in training.
    """
    char_classes = np.arange(256, dtype=np.uint64)
    for low, high in ("09", "AZ", "az"):
        char_classes[ord(low) : ord(high) + 1] = ord(low)
    char_classes[128:] = ord("a")
    is_repeat = np.zeros(len(word_hashes.values), np.uint64)
    is_repeat[1:] = (np.diff(word_hashes.values) == 0) & (
        np.diff(lengths_to_row_indices(words.counts)) == 0
    )
    first_class = char_classes[words.data[words.starts]]
    last_class = char_classes[words.data[words.ends - 1]]
    return RaggedArray(
        mix64(first_class << 16 | last_class << 8 | is_repeat), word_hashes.offsets
    )


def _fit_shard(examples: pa.Table, config: TrainingConfig) -> pa.Table:
    """Train on one shard with FTRL-Proximal and return the non-zero weights."""
    examples = examples.sort_by([("draw", "ascending"), ("text", "ascending")])
    texts = examples["text"].combine_chunks()
    vectors = []
    for block in blocks(texts):
        indices, values, offsets = _extract_features(texts[block], config.feature_bits)
        vectors += zip(
            np.split(indices, offsets[1:-1]), np.split(values, offsets[1:-1])
        )

    def compute_weights(z: np.ndarray, sqrt_n: np.ndarray) -> np.ndarray:
        soft_thresholded = z - np.clip(z, -config.l1, config.l1)
        return -soft_thresholded / ((config.beta + sqrt_n) / config.alpha + config.l2)

    # Per-weight state, as in the paper: z is the adjusted gradient sum, n the sum of squared gradients.
    z_state, sqrt_n_state = np.zeros((2, 1 << config.feature_bits))
    labelled_vectors = list(zip(vectors, examples["label"].to_pylist()))
    for (indices, values), label in labelled_vectors * config.epochs:
        z, sqrt_n = z_state[indices], sqrt_n_state[indices]
        weights = compute_weights(z, sqrt_n)
        gradient = (_sigmoid(weights @ values) - label) * values
        new_sqrt_n = np.sqrt(sqrt_n**2 + gradient**2)
        z_state[indices] = z + gradient - (new_sqrt_n - sqrt_n) / config.alpha * weights
        sqrt_n_state[indices] = new_sqrt_n
    weights = compute_weights(z_state, sqrt_n_state)
    return pa.table(
        {"feature": np.flatnonzero(weights), "weight": weights[weights != 0]}
    )


def _score(weights: Broadcast, texts: pa.Array) -> list[np.ndarray]:
    indices, values, offsets = _extract_features(
        texts, len(weights.value).bit_length() - 1
    )
    products = weights.value[indices] * values
    return [_sigmoid(np.add.reduceat(products, offsets[:-1], dtype=np.float64))]


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margin / 2)) / 2
