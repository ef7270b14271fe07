"""A quality classifier over random-indexing word vectors (Kanerva et al. 2000; Sahlgren 2005).

Each word has a sparse random index vector. Its context vector is the sum of its neighbours' index vectors across the
corpus, so it requires no labels. Document features are pooled from the word vectors. A network with one hidden layer
is trained on a bounded labelled sample, and temperature scaling calibrates its output probabilities.

Runs of punctuation and of digits count as words, and case is preserved. Words are hashed into a fixed number of slots,
so the embedding table takes 8 MB regardless of corpus size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit

from riskloom.llm.corpus import sample_labelled_documents, text_or_empty
from riskloom.llm.learning import Adam, Parameters, fit_temperature, sigmoid
from riskloom.llm.words import Words, split_batches, segment_sums, steps
from riskloom.session import ship_task_code

SLOT_BITS = 16
EMBEDDING_DIM = 32
INDEX_ENTRIES = 3
CONTEXT_WORDS = 2
HIDDEN_UNITS = 32

# Document features: mean and standard deviation per dimension, cosine similarity per word distance, and log length.
_POOLED_DIM = 2 * EMBEDDING_DIM + CONTEXT_WORDS + 1
_STEPS = 1_500
_ROWS_PER_STEP = 128
_RATE = 0.01
_DECAY = 0.1
_CALIBRATION_FOLDS = 4


@dataclass(frozen=True)
class QualityModel:
    """A fitted quality classifier.

    ``vectors`` has one unit-norm column per word slot, and ``network`` maps pooled features to the logit of label 1.
    """

    vectors: np.ndarray
    network: Parameters
    temperature: float

    def score(self, spark: SparkSession) -> Column:
        """Return the probability of label 1, using only each row's ``text``. Null text is treated as empty."""
        ship_task_code(spark)
        broadcast_model = spark.sparkContext.broadcast(self)

        @arrow_udf("double")
        def probability(texts: pa.Array) -> pa.Array:
            model = broadcast_model.value
            return pa.array(
                sigmoid(
                    _forward(model.network, pool_word_vectors(texts, model.vectors))[-1]
                    / model.temperature
                )
            )

        return probability(text_or_empty())


def fit_quality_model(
    docs: DataFrame, labels_df: DataFrame, max_rows: int = 20_000, seed: int = 0
) -> QualityModel:
    """Fit word vectors on all ``docs`` and a classifier for the 0/1 ``label`` on at most ``max_rows`` labelled documents.

    Null labels and labels with no matching document are ignored, and ids are deduplicated. With no labels, every
    score is 0.5; with only one class, every score is biased towards that class.
    """
    vectors = fit_word_vectors(docs)
    broadcast_vectors = docs.sparkSession.sparkContext.broadcast(vectors)

    @arrow_udf("array<double>")
    def extract_features(texts: pa.Array) -> pa.Array:
        offsets = np.arange(len(texts) + 1, dtype=np.int32) * _POOLED_DIM
        return pa.ListArray.from_arrays(
            offsets, pool_word_vectors(texts, broadcast_vectors.value).ravel()
        )

    labels_df = labels_df.select(
        col("doc_id").cast("bigint"), col("label").cast("int")
    ).filter("label IN (0, 1)")
    labels_df = labels_df.join(docs.select("doc_id"), "doc_id", "left_semi").distinct()
    sample_df = sample_labelled_documents(
        docs, labels_df, max_rows, seed, lit(labels_df.count())
    )
    train_table = (
        sample_df.select("doc_id", "label", extract_features("text").alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    inputs = (
        train_table["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, _POOLED_DIM)
    )
    targets = train_table["label"].to_numpy()
    rng = np.random.default_rng(seed)

    # Fit the temperature on out-of-fold predictions.
    folds = rng.permutation(len(targets)) % _CALIBRATION_FOLDS
    oof_logits = np.zeros((len(targets), 2))
    for held_out in (folds == fold for fold in range(_CALIBRATION_FOLDS)):
        oof_logits[held_out, 1] = _forward(
            _train(inputs[~held_out], targets[~held_out], rng), inputs[held_out]
        )[-1]
    return QualityModel(
        vectors, _train(inputs, targets, rng), fit_temperature(oof_logits, targets)
    )


def fit_word_vectors(docs: DataFrame) -> np.ndarray:
    """Compute a mean-centred, L2-normalised context vector for each word slot over the whole corpus."""
    ship_task_code(docs.sparkSession)
    value_cols = ["uses", *(f"sum_{dimension}" for dimension in range(EMBEDDING_DIM))]
    schema = ", ".join(f"{name} bigint" for name in ["slot", *value_cols])
    partial_sums_df = docs.select(text_or_empty().alias("text")).mapInArrow(
        _sum_context_batches, schema
    )
    totals = (
        partial_sums_df.groupBy("slot")
        .agg(*[F.sum(name).alias(name) for name in value_cols])
        .toArrow()
    )
    table = np.zeros((len(value_cols), 1 << SLOT_BITS))
    table[:, totals["slot"].to_numpy()] = [
        totals[name].to_numpy() for name in value_cols
    ]
    counts, sums = table[0], table[1:]
    sums -= sums.sum(axis=1, keepdims=True) / max(counts.sum(), 1) * counts
    return (sums / np.maximum(np.linalg.norm(sums, axis=0), 1e-9)).astype(np.float32)


def pool_word_vectors(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Pool word vectors into one feature row per text. Texts with no words get all zeros."""
    features = np.zeros((len(texts), _POOLED_DIM))
    for batch_slice in steps(texts):
        words = Words.of(texts[batch_slice], signs_apart=True)
        slots, doc_indices, counts = (
            _hashes_to_slots(words.hashes()),
            words.owners,
            np.maximum(words.counts, 1),
        )
        cosines = np.zeros((CONTEXT_WORDS, len(words)), np.float32)
        for dimension, values in enumerate(vectors):
            values = values[slots]
            mean, mean_sq = (
                segment_sums(power, words.bounds) / counts
                for power in (values, values * values)
            )
            (
                features[batch_slice, dimension],
                features[batch_slice, EMBEDDING_DIM + dimension],
            ) = mean, np.sqrt(np.maximum(mean_sq - mean**2, 0))
            for distance, cosine in enumerate(cosines, 1):
                cosine[distance:] += values[distance:] * values[:-distance]
        for distance, cosine in enumerate(cosines, 1):
            cosine[distance:] *= doc_indices[distance:] == doc_indices[:-distance]
            features[batch_slice, 2 * EMBEDDING_DIM + distance - 1] = (
                segment_sums(cosine, words.bounds) / counts
            )
        features[batch_slice, -1] = np.log(counts)
    return features


def _hashes_to_slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> (64 - SLOT_BITS)).astype(np.intp)


def _sum_context_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial sums for the slots seen in one partition. Integer sums are independent of aggregation order."""
    counts = np.zeros(1 << SLOT_BITS, np.int64)
    sums = np.zeros((1 << SLOT_BITS) * EMBEDDING_DIM, np.int64)
    for batch in split_batches(batches):
        words = Words.of(batch["text"], signs_apart=True)
        hashes, doc_indices = words.hashes(), words.owners
        counts += np.bincount(_hashes_to_slots(hashes), minlength=len(counts))
        slot_offsets = _hashes_to_slots(hashes) * EMBEDDING_DIM
        same_doc_masks = {
            distance: doc_indices[distance:] == doc_indices[:-distance]
            for distance in range(1, CONTEXT_WORDS + 1)
        }
        for entry in range(INDEX_ENTRIES):
            # Derive the position and sign of each index vector entry from one byte of the word's hash.
            byte = (hashes >> (8 * entry) & 0xFF).astype(np.intp)
            positions = (byte >> 1) % EMBEDDING_DIM
            signs = 2 * (byte & 1) - 1
            for distance, same_doc in same_doc_masks.items():
                np.add.at(
                    sums,
                    slot_offsets[distance:] + positions[:-distance],
                    signs[:-distance] * same_doc,
                )
                np.add.at(
                    sums,
                    slot_offsets[:-distance] + positions[distance:],
                    signs[distance:] * same_doc,
                )
    seen_slots = np.flatnonzero(counts)
    columns = {
        f"sum_{dimension}": sums[seen_slots * EMBEDDING_DIM + dimension]
        for dimension in range(EMBEDDING_DIM)
    }
    yield pa.record_batch({"slot": seen_slots, "uses": counts[seen_slots], **columns})


def _forward(
    network: Parameters, inputs: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Run a forward pass and return the standardised inputs, hidden activations and logits."""
    scaled = (inputs - network["centre"]) / network["scale"]
    hidden = np.maximum(scaled @ network["hidden_weights"] + network["hidden_bias"], 0)
    return scaled, hidden, hidden @ network["output_weights"] + network["output_bias"]


def _train(
    inputs: np.ndarray, targets: np.ndarray, rng: np.random.Generator
) -> Parameters:
    network = {
        "centre": np.zeros(_POOLED_DIM),
        "scale": np.ones(_POOLED_DIM),
        "hidden_weights": rng.normal(0, _POOLED_DIM**-0.5, (_POOLED_DIM, HIDDEN_UNITS)),
        "hidden_bias": np.zeros(HIDDEN_UNITS),
        "output_weights": np.zeros(HIDDEN_UNITS),
        "output_bias": np.log(
            [(targets.sum() + 1) / (len(targets) - targets.sum() + 1)]
        ),
    }
    if len(set(targets)) < 2:
        return network
    network |= {
        "centre": inputs.mean(axis=0),
        "scale": np.maximum(inputs.std(axis=0), 1e-3),
    }
    optimizer = Adam(network, _RATE, _STEPS, _DECAY)
    for batch_indices in rng.integers(len(targets), size=(_STEPS, _ROWS_PER_STEP)):
        scaled, hidden, logits = _forward(network, inputs[batch_indices])
        output_grad = (sigmoid(logits) - targets[batch_indices]) / len(batch_indices)
        hidden_grad = np.outer(output_grad, network["output_weights"]) * (hidden > 0)
        optimizer.step(
            {
                "hidden_weights": scaled.T @ hidden_grad,
                "hidden_bias": hidden_grad.sum(axis=0),
                "output_weights": output_grad @ hidden,
                "output_bias": output_grad.sum(keepdims=True),
            }
        )
    return network
