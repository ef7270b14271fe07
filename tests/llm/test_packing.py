"""Tests for sequence packing: comparison with a greedy per-chunk reference, and token ID round trips."""

import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from riskloom.llm.jobs import sequence_packing
from riskloom.llm.packing import pack, assemble_sequences, shortest_pack_first
from riskloom.llm.tokens import TOKEN_ID_DTYPE, Vocabulary, tokenize_into_chunks
from tests.helpers import read_rows
from tests.llm.texts import ODD_TEXTS, documents, prose

EDGE_CASE_TEXTS = [
    "It's ΟΔΟΣ, isn't it? 's",
    "é ́e İ ﬁ",
    "a~b ~ ~~ x~",
    "<|endoftext|> x<|endoftext|>y",
    "w" * 5000,
]


def expected_token_ids(vocabulary: Vocabulary, texts) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(vocabulary.path)
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, vocabulary.end_id]
        for text in texts
    ]


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(st.dictionaries(st.integers(1, 24), st.integers(1, 12)))
def test_plan_matches_naive_shortest_pack_first(histogram):
    expected_lengths = []
    for length in sorted(Counter(histogram).elements(), reverse=True):
        expected_lengths = sorted(
            [expected_lengths[0] + length, *expected_lengths[1:]]
            if expected_lengths and expected_lengths[0] + length <= 24
            else [length, *expected_lengths]
        )
    planned_lengths, packed_histogram = [], Counter()
    for pattern in shortest_pack_first(histogram, 24):
        planned_lengths += [
            sum(length * repeats for length, repeats in pattern.runs)
        ] * pattern.packs
        packed_histogram.update(
            {length: repeats * pattern.packs for length, repeats in pattern.runs}
        )
    assert sorted(planned_lengths) == expected_lengths and packed_histogram == histogram


def test_plan_stays_compact_for_a_trillion_chunks():
    patterns = shortest_pack_first(
        {length: 10**12 // (length + 300) for length in range(1, 4097)}, 4096
    )
    assert sum(len(pattern.runs) for pattern in patterns) < 100_000


def test_packs_every_token_once_with_high_efficiency(spark, medium_data):
    docs = read_rows(medium_data, "documents")
    chunks = sequence_packing(spark, medium_data).collect()
    tokens_by_doc = dict(
        zip(
            (doc["doc_id"] for doc in docs),
            expected_token_ids(Vocabulary.word_level(), [doc["text"] for doc in docs]),
        )
    )
    doc_offsets = Counter()
    sequence_lengths = Counter()
    for doc_id, start, length, checksum, doc_tokens, _, _ in sorted(chunks):
        assert (start, doc_tokens) == (doc_offsets[doc_id], len(tokens_by_doc[doc_id]))
        assert checksum == zlib.crc32(
            np.array(tokens_by_doc[doc_id][start : start + length], TOKEN_ID_DTYPE)
        )
        doc_offsets[doc_id] += length
    for chunk in sorted(chunks, key=lambda chunk: chunk["offset"]):
        assert chunk["offset"] == sequence_lengths[chunk["sequence_id"]]
        sequence_lengths[chunk["sequence_id"]] += chunk["length"]
    assert doc_offsets == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }
    assert (
        set(sequence_lengths) == set(range(len(sequence_lengths)))
        and max(sequence_lengths.values()) <= 4096
    )
    assert sequence_lengths.total() > 0.99 * 4096 * len(sequence_lengths)


@pytest.mark.parametrize("by_word", [True, False])
def test_token_ids_round_trip_for_edge_case_and_duplicate_rows(spark, by_word):
    byte_level = Vocabulary(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), 50_256
    )
    vocabulary = Vocabulary.word_level() if by_word else byte_level
    rows = [
        *enumerate([*ODD_TEXTS, *EDGE_CASE_TEXTS, prose(1, 20_000)]),
        *[(50, "same text")] * 40,
        (None, "no id"),
    ]
    actual = defaultdict(list)
    for sequence in assemble_sequences(
        pack(tokenize_into_chunks(documents(spark, rows), vocabulary, 64), 64)
    ).collect():
        token_ids = np.frombuffer(sequence["ids"], TOKEN_ID_DTYPE).tolist()
        assert len(token_ids) == sequence["length"] <= 64
        for offset, length, doc_id, start in sequence["pieces"]:
            actual[doc_id, start].append(token_ids[offset : offset + length])
    expected = defaultdict(list)
    for (doc_id, _), token_ids in zip(
        rows, expected_token_ids(vocabulary, [text for _, text in rows])
    ):
        for start in range(0, len(token_ids), 64):
            expected[doc_id, start].append(token_ids[start : start + 64])
    assert actual == expected


def test_slot_assignment_is_independent_of_partitioning(spark):
    chunks_df = spark.range(3000).selectExpr(
        "id AS doc_id", "0 AS start", "if(id % 3 = 0, 7, id % 50 + 1) AS length"
    )
    assert sorted(pack(chunks_df, 64).collect()) == sorted(
        pack(chunks_df.repartition(5), 64).collect()
    )


def test_handles_empty_input_and_rejects_oversized_chunks(spark):
    assert (
        pack(
            tokenize_into_chunks(documents(spark, []), Vocabulary.word_level(), 64), 64
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="from 1 to 64"):
        shortest_pack_first({65: 1}, 64)
