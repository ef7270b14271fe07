"""End-to-end tests that each stage consumes the previous stage's output, using synthetic junk and duplicates."""

from collections import Counter

import pytest

import corpus_pipeline
from riskloom.llm.__main__ import main
from riskloom.session import materialize
from tests.llm.texts import documents, prose, words_of, write_corpus


def test_pipeline_filters_deduplicates_mixes_and_packs(spark, tmp_path):
    clean_rows = [
        (i, prose(i, 60 + i), None, ["a", "b", None][i % 3]) for i in range(150)
    ]
    junk_rows = [
        (200 + i, " $$$ ".join(prose(i, 50).split()), None, "a") for i in range(30)
    ]
    exact_duplicates = [
        (300, clean_rows[0][1], None, "b"),
        (301, clean_rows[1][1].replace(" ", "", 1), None, "a"),
        clean_rows[2],
    ]
    near_duplicates = [(400, clean_rows[3][1].capitalize(), None, "b")]
    edge_cases = [(None, prose(999, 80)), (500, None), (501, "")]
    labels = [(doc_id, 1) for doc_id in range(0, 150, 2)] + [
        (doc_id, 0) for doc_id in (*range(200, 230, 2), 500, 501)
    ]
    data_dir = write_corpus(tmp_path, [], labels)
    docs_df = documents(
        spark, clean_rows + junk_rows + exact_duplicates + near_duplicates + edge_cases
    )

    stage_outputs = []
    input_rows = set(docs_df.collect())
    for _, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, data_dir))
        stage_outputs.append(docs_df.collect())
    filtered, exact_deduped, near_deduped, mixed, packed = (
        Counter(row["doc_id"] for row in rows) for rows in stage_outputs
    )
    assert all(set(rows) <= input_rows for rows in stage_outputs[:-1])
    assert filtered == Counter([*range(150), 300, 301, 2, 400, None])
    assert exact_deduped == Counter([*range(150), 400]) and near_deduped == Counter(
        range(150)
    )
    assert (
        packed == mixed
        and set(mixed) < set(near_deduped)
        and 1 < max(mixed.values()) <= 3
    )
    word_counts = Counter(
        row["source"] for row in stage_outputs[3] for _ in words_of(row["text"])
    )
    assert [
        word_counts[source] / word_counts.total() for source in ("a", "b", None)
    ] == pytest.approx([5 / 8, 2 / 8, 1 / 8], abs=0.01)


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    packed_df = corpus_pipeline.run(spark, write_corpus(tmp_path, []))
    assert packed_df.collect() == [] and {"doc_id", "sequence_id", "offset"} < set(
        packed_df.columns
    )


def test_cli_writes_job_output(spark, tmp_path):
    main(
        [
            "substring_dedup",
            write_corpus(tmp_path, [(1, "two words")]),
            str(tmp_path / "result"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "result")).first()["n_words"] == 2
