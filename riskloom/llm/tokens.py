"""Tokenize documents and split the token ids into chunks that each fit a training sequence."""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8
from tokenizers import Tokenizer

from riskloom.llm.corpus import text_or_empty
from riskloom.llm.words import (
    Words,
    split_batches,
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
)
from riskloom.session import ship_task_code

TOKEN_ID_DTYPE = np.dtype("<u4")

# Each worker caches token ids for up to this many words, which uses about 100 MB.
MAX_CACHED_WORDS = 690_000
_MAX_CACHED_WORD_LENGTH = 32
_WORDS_PER_CALL = 256
_SEPARATOR = "~"
_BYTES_PER_BATCH = 1 << 21


@dataclass(frozen=True)
class Vocabulary:
    """The path to a ``tokenizers`` file and the end-of-document token id.

    Set ``drops_white_space`` only if a text's token ids equal the concatenated ids of its words. Each distinct word is
    then tokenized once, which is several times faster. Only the machine that submits the job needs the file.
    """

    path: str
    end_id: int
    drops_white_space: bool = False

    @classmethod
    def word_level(cls, tokenizer_dir: str | None = None) -> Vocabulary:
        """Return the lowercase BPE with end-of-word markers in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
        return cls(
            os.path.join(
                tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"
            ),
            2,
            drops_white_space=True,
        )


def tokenize_into_chunks(
    docs: DataFrame, vocabulary: Vocabulary, max_length: int
) -> DataFrame:
    """Tokenize each row, append the end-of-document token, and split into chunks of at most ``max_length`` tokens.

    Returns ``doc_id``, the chunk's ``start`` and ``length``, ``doc_tokens``, and ``ids`` as little-endian uint32 values.
    Null or empty text produces only the end-of-document token. Duplicate rows and rows with a null id are retained.
    """
    spark = docs.sparkSession
    ship_task_code(spark)
    definition = spark.sparkContext.broadcast(
        Path(vocabulary.path).read_text(encoding="utf-8")
    )
    texts = docs.select(
        col("doc_id").cast("bigint"), make_valid_utf8(text_or_empty()).alias("text")
    )
    tokenize = partial(
        _tokenize_batches,
        definition=definition,
        vocabulary=vocabulary,
        max_length=max_length,
    )
    return texts.mapInArrow(
        tokenize,
        "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary",
    )


class _Encoder:
    """Tokenizer wrapper. Both public methods return the concatenated token ids and the token count per text."""

    def __init__(self, definition: str):
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.separator_ids = self._encode(_SEPARATOR)
        self.remembered: dict[bytes, bytes] = {}

    def whole_texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return _flatten_token_ids(
            [self._encode(text).tobytes() for text in texts.to_pylist()]
        )

    def word_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = Words.of(texts)
        unique_words, inverse_indices = words.vocabulary()
        encoded = list(map(self.remembered.get, unique_words))
        cache_misses = [idx for idx, ids in enumerate(encoded) if ids is None]
        for start in range(0, len(cache_misses), _WORDS_PER_CALL):
            batch_indices = cache_misses[start : start + _WORDS_PER_CALL]
            for idx, ids in zip(
                batch_indices,
                self._encode_words([unique_words[idx] for idx in batch_indices]),
            ):
                encoded[idx] = ids
                if (
                    len(self.remembered) < MAX_CACHED_WORDS
                    and len(unique_words[idx]) <= _MAX_CACHED_WORD_LENGTH
                ):
                    self.remembered[unique_words[idx]] = ids
        ids, lengths = _flatten_token_ids(encoded)
        gather_indices = concat_ranges(
            lengths_to_offsets(lengths)[inverse_indices], lengths[inverse_indices]
        )
        return ids[gather_indices], segment_sums(lengths[inverse_indices], words.bounds)

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        """Encode words as one delimited string for speed, falling back to one call per word if any contains the separator."""
        ids = self._encode(f"{_SEPARATOR} ".encode().join([*words, b""]).decode())
        ends = np.flatnonzero(np.isin(ids, self.separator_ids)).tolist()
        if len(ends) != len(words):
            return [self._encode(word.decode()).tobytes() for word in words]
        packed = ids.tobytes()
        itemsize = TOKEN_ID_DTYPE.itemsize
        return [
            packed[(prev_end + 1) * itemsize : end * itemsize]
            for prev_end, end in pairwise([-1, *ends])
        ]

    def _encode(self, text: str) -> np.ndarray:
        return np.array(
            self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            TOKEN_ID_DTYPE,
        )


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> _Encoder:
    return _Encoder(definition)


def _flatten_token_ids(encoded: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    lengths = (
        np.fromiter(map(len, encoded), np.int64, len(encoded))
        // TOKEN_ID_DTYPE.itemsize
    )
    return np.frombuffer(b"".join(encoded), TOKEN_ID_DTYPE), lengths


def _tokenize_batches(
    batches: Iterator[pa.RecordBatch],
    definition: Broadcast,
    vocabulary: Vocabulary,
    max_length: int,
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, _BYTES_PER_BATCH):
        encoder = _get_encoder(definition.value)
        ids, token_counts = (
            encoder.word_by_word
            if vocabulary.drops_white_space
            else encoder.whole_texts
        )(batch["text"])
        ids = np.insert(ids, np.cumsum(token_counts), vocabulary.end_id)
        token_counts = token_counts + 1
        chunk_counts = -(-token_counts // max_length)
        doc_indices = np.repeat(np.arange(len(batch)), chunk_counts)
        starts = concat_ranges(np.zeros_like(chunk_counts), chunk_counts) * max_length
        lengths = np.minimum(token_counts[doc_indices] - starts, max_length)
        offsets = (lengths_to_offsets(lengths) * TOKEN_ID_DTYPE.itemsize).astype(
            np.int32
        )
        packed = pa.Array.from_buffers(
            pa.binary(),
            len(doc_indices),
            [None, pa.py_buffer(offsets), pa.py_buffer(ids)],
        )
        columns = [
            batch["doc_id"].take(doc_indices),
            starts,
            lengths,
            token_counts[doc_indices],
            packed,
        ]
        yield pa.record_batch(
            columns, ["doc_id", "start", "length", "doc_tokens", "ids"]
        )
