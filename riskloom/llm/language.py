"""Language identification using averaged hashed subword embeddings and a linear softmax (Joulin et al. 2017).

Executors extract variable-length passages from a bounded sample of labelled documents. The model is trained on them
with stochastic gradient descent and calibrated on passages from held-out documents. Prediction uses the full text.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, col, lit, make_valid_utf8, when

from riskloom.llm.corpus import sample_labelled_documents, text_or_empty
from riskloom.llm.learning import fit_temperature, log_softmax
from riskloom.llm.words import (
    Words,
    split_batches,
    lengths_to_offsets,
    mix64,
    segment_sums,
    steps,
)
from riskloom.session import ship_task_code, create_local_df

UNDETERMINED = "und"
MAX_LANGUAGES = 1_000

BUCKET_BITS = 17
EMBEDDING_DIM = 16
MAX_SUBWORD_LENGTH = 4

_PASSAGE_WORDS, _PASSAGE_BYTES = 48, 512
_PASSAGES_PER_STEP = 32
_LEARNING_RATE = 0.5
_CALIBRATION_FRACTION = 0.15


@dataclass(frozen=True)
class LanguageModel:
    """A classifier of about 8 MB. ``embeddings`` has one column per subword bucket, ``weights`` one per language."""

    languages: tuple[str, ...]
    embeddings: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0
    min_score: float = 0.5

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred``, its calibrated probability ``score``, and ``accepted`` (``score >= min_score``).

        Texts that are null or contain no letters get ``und`` with score 0 and are not accepted, as do all texts if the
        training set was empty. Predictions depend only on each row's text. Existing columns of these names are replaced.
        """
        ship_task_code(docs.sparkSession)
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)

        @arrow_udf("language string, score double")
        def predict_language(texts: pa.Array) -> pa.Array:
            model = broadcast_model.value
            probs = np.exp(log_softmax(model.logits(texts) / model.temperature))
            predictions = pa.array(model.languages or [UNDETERMINED]).take(
                probs.argmax(axis=1)
            )
            return pa.StructArray.from_arrays(
                [predictions, pa.array(probs.max(axis=1))], ["language", "score"]
            )

        prediction = predict_language(make_valid_utf8(text_or_empty()))
        can_predict = _has_letter() & lit(bool(self.languages))
        return docs.withColumns(
            {
                "lang_pred": when(can_predict, prediction["language"]).otherwise(
                    UNDETERMINED
                ),
                "score": when(can_predict, prediction["score"]).otherwise(0.0),
                "accepted": can_predict & (prediction["score"] >= self.min_score),
            }
        )

    def logits(self, texts: pa.Array) -> np.ndarray:
        """Return one row of logits per text. Subword embeddings are summed once per distinct word, then per text."""
        mean_embeddings = np.zeros((len(texts), EMBEDDING_DIM))
        for batch_slice in steps(texts):
            words = Words.of(texts[batch_slice])
            distinct_words, word_indices = words.vocabulary()
            buckets, offsets = _hash_subwords(b"".join(distinct_words))
            subword_counts = np.maximum(
                segment_sums(np.diff(offsets)[word_indices], words.bounds), 1
            )
            for dimension, values in enumerate(self.embeddings):
                word_sums = segment_sums(values[buckets], offsets)
                mean_embeddings[batch_slice, dimension] = (
                    segment_sums(word_sums[word_indices], words.bounds) / subword_counts
                )
        return mean_embeddings @ self.weights


def fit_language_model(
    docs: DataFrame,
    max_rows: int = 8_000,
    passages: int = 80_000,
    min_precision: float = 0.99,
    seed: int = 0,
) -> LanguageModel:
    """Train a model to predict ``lang`` from ``text`` on at most ``max_rows`` documents, balanced across languages.

    Collects roughly ``passages`` passages of at most 512 bytes each. The acceptance threshold is the score at which
    held-out passages reach ``min_precision``. Rows with no id, no language or no letters are skipped.
    """
    spark = docs.sparkSession
    ship_task_code(spark)
    docs = docs.select(
        col("doc_id").cast("bigint"), "text", col("lang").cast("string").alias("label")
    )
    docs = docs.dropna(subset=["doc_id", "label"]).where(_has_letter())
    label_counts = dict(
        docs.groupBy("label").count().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(label_counts) > MAX_LANGUAGES:
        raise ValueError(
            f"The column lang has over {MAX_LANGUAGES} values, which cannot all be languages"
        )
    languages = tuple(sorted(label_counts))
    rng = np.random.default_rng(seed)
    weights = rng.normal(size=(EMBEDDING_DIM, max(1, len(languages))))
    model = LanguageModel(
        languages, np.zeros((EMBEDDING_DIM, 1 << BUCKET_BITS), np.float32), weights
    )
    if not label_counts:
        return model

    docs_with_counts = docs.join(
        broadcast(
            create_local_df(
                spark, list(label_counts.items()), "label string, rows bigint"
            )
        ),
        "label",
    )
    sample_df = sample_labelled_documents(
        docs, docs_with_counts, max_rows, seed, col("rows")
    )
    sample_passages = partial(
        _sample_passage_batches,
        per_text=math.ceil(passages / min(max_rows, sum(label_counts.values()))),
        seed=seed,
    )
    examples = sample_df.mapInArrow(
        sample_passages, "label string, passage binary, draw double, calibrates boolean"
    ).toArrow()
    examples = examples.sort_by("draw").to_pandas()
    examples["class_no"] = examples["label"].map(
        {language: i for i, language in enumerate(languages)}
    )
    # If all of a rare language's documents fall in the calibration split, use them for training instead.
    examples["calibrates"] &= ~examples.groupby("class_no")["calibrates"].transform(
        "all"
    )
    train_pdf = examples[~examples["calibrates"]]
    calibration_pdf = examples[examples["calibrates"]]
    _descend(model, train_pdf["passage"].tolist(), train_pdf["class_no"].to_numpy())
    calibration_passages = pa.array(calibration_pdf["passage"], pa.binary())
    return _calibrate_model(
        model,
        calibration_passages,
        calibration_pdf["class_no"].to_numpy(),
        min_precision,
    )


def _has_letter() -> Column:
    return text_or_empty().rlike(r"\p{L}")


def _hash_subwords(word_bytes: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return hash buckets for the lowercase character n-grams of space-terminated words, and each word's offset.

    ASCII digits and punctuation are treated as spaces. An n-gram may begin or end with a space, but has none inside.
    """
    text = " " + word_bytes.decode(errors="replace").lower() + " " * MAX_SUBWORD_LENGTH
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    size = len(code_points) - MAX_SUBWORD_LENGTH - 1
    is_separator = (code_points < 128) & (code_points - ord("a") >= 26)
    word_starts = np.flatnonzero(code_points[: size + 1] == ord(" "))
    code_points = np.where(is_separator, ord(" "), code_points)
    buckets = np.empty((size, MAX_SUBWORD_LENGTH), np.int32)
    is_valid = np.empty((size, MAX_SUBWORD_LENGTH), bool)
    hashes = np.zeros(size, np.uint64)
    within_word = np.ones(size, bool)
    has_letter = np.zeros(size, bool)
    for offset in range(MAX_SUBWORD_LENGTH):
        hashes = mix64(hashes + code_points[offset : size + offset])
        has_letter |= ~is_separator[offset : size + offset]
        if offset >= 2:
            within_word &= ~is_separator[offset - 1 : size + offset - 1]
        buckets[:, offset], is_valid[:, offset] = (
            hashes >> (64 - BUCKET_BITS),
            within_word & has_letter,
        )
    return (
        buckets[is_valid].astype(np.intp),
        lengths_to_offsets(is_valid.sum(axis=1))[word_starts],
    )


def _sample_passage_batches(
    batches: Iterator[pa.RecordBatch], per_text: int, seed: int
) -> Iterator[pa.RecordBatch]:
    """Sample passages at random offsets, favouring short ones. Randomness depends only on the seed and document id."""
    for batch in split_batches(batches):
        words, doc_indices = Words.of(batch["text"]), np.repeat(
            np.arange(len(batch)), per_text
        )
        doc_seeds = mix64(
            batch["doc_id"].to_numpy().view(np.uint64) + np.uint64(seed + 1)
        )[doc_indices]
        passage_seeds = doc_seeds + np.tile(
            np.arange(per_text, dtype=np.uint64), len(batch)
        ) * np.uint64(3)
        length_rand, start_rand, sort_keys = (
            mix64(passage_seeds + np.uint64(salt)) / 2.0**64 for salt in (1, 2, 3)
        )
        lengths = np.minimum(
            (_PASSAGE_WORDS**length_rand).astype(np.int64), words.counts[doc_indices]
        )
        starts = words.bounds[doc_indices] + np.rint(
            start_rand * (words.counts[doc_indices] - lengths)
        ).astype(np.int64)
        passages = [
            passage[:_PASSAGE_BYTES].rstrip() + b" "
            for passage in words.passages(starts, starts + lengths)
        ]
        columns = [
            batch["label"].take(doc_indices),
            passages,
            sort_keys,
            mix64(doc_seeds) / 2.0**64 < _CALIBRATION_FRACTION,
        ]
        yield pa.record_batch(columns, ["label", "passage", "draw", "calibrates"])


def _descend(model: LanguageModel, passages: list[bytes], labels: np.ndarray) -> None:
    """Train in place for one epoch of SGD on the cross-entropy loss, with the learning rate decaying linearly to 0."""
    embeddings = model.embeddings
    weights = model.weights
    for start in range(0, len(passages), _PASSAGES_PER_STEP):
        batch_slice = slice(start, start + _PASSAGES_PER_STEP)
        buckets, word_offsets = _hash_subwords(b"".join(passages[batch_slice]))
        offsets = word_offsets[
            lengths_to_offsets(
                [passage.count(b" ") for passage in passages[batch_slice]]
            )
        ]
        subword_counts = np.diff(offsets)
        inverse_counts = 1 / np.maximum(subword_counts, 1)
        mean_embeddings = np.transpose(
            [
                segment_sums(values[buckets], offsets) * inverse_counts
                for values in embeddings
            ]
        )
        errors = np.exp(log_softmax(mean_embeddings @ weights))
        errors[np.arange(len(subword_counts)), labels[batch_slice]] -= 1
        errors *= _LEARNING_RATE * (1 - start / len(passages))
        for values, update in zip(
            embeddings, (weights @ errors.T * inverse_counts).astype(np.float32)
        ):
            np.subtract.at(values, buckets, np.repeat(update, subword_counts))
        weights -= mean_embeddings.T @ errors / len(subword_counts)


def _calibrate_model(
    model: LanguageModel, passages: pa.Array, labels: np.ndarray, min_precision: float
) -> LanguageModel:
    """Return the model with a fitted temperature and the lowest threshold (at least 0.5) meeting ``min_precision``."""
    if not len(labels):
        return model
    logits = model.logits(passages)
    temperature = fit_temperature(logits, labels)
    scores = np.exp(log_softmax(logits / temperature)).max(axis=1)
    descending_order = np.argsort(-scores, kind="stable")
    precision = np.cumsum(
        (logits.argmax(axis=1) == labels)[descending_order]
    ) / np.arange(1, len(labels) + 1)
    min_score = scores[descending_order][precision >= min_precision].min(initial=1.0)
    return replace(
        model, temperature=temperature, min_score=max(model.min_score, float(min_score))
    )
