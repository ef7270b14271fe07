"""Tests for source mixing: capped targets, exponentially tilted sampling rates and copy counts."""

import random
from collections import Counter

import numpy as np
import pytest

from riskloom.llm.jobs import cycled_weights, source_mix
from riskloom.llm.mixing import compute_capped_targets, plan_mix
from tests.llm.texts import ODD_TEXTS, documents, words_of, write_corpus


def skewed_rows() -> list[tuple]:
    rng = random.Random(1)
    doc_counts = {"Z": 20, "a": 900, "b": 150, "c": 220, "é": 200, None: 160}
    docs = [
        ("w " * int(rng.lognormvariate(3, 1)), source)
        for source, count in doc_counts.items()
        for _ in range(count)
    ]
    docs += [(text, "b") for text in ODD_TEXTS] + [
        (None, "d"),
        (" ", "d"),
        ("w " * 5_000, "a"),
    ]
    return [(doc_id, text, None, source) for doc_id, (text, source) in enumerate(docs)]


def test_redistributes_excess_from_capped_sources():
    sizes = {"tiny": 10, "small": 200, "large": 790, "unweighted": 0}
    weights = {"tiny": 5, "small": 2, "large": 1}
    assert compute_capped_targets(sizes, weights, 1.0, 3) == {
        "tiny": 30,
        "small": 600,
        "large": 370,
        "unweighted": 0,
    }


def test_rates_satisfy_constraints_and_sampled_sizes_approximate_targets(
    spark, tmp_path
):
    rows = skewed_rows()
    mix_pdf = (
        source_mix(spark, write_corpus(tmp_path, rows)).toPandas().sort_values("doc_id")
    )
    assert mix_pdf["size"].tolist() == [len(words_of(row[1])) for row in rows]
    assert (
        mix_pdf["copies"]
        .between(np.floor(mix_pdf["rate"]), np.ceil(mix_pdf["rate"]))
        .all()
        and mix_pdf["rate"].max() == 3
    )
    sizes = Counter()
    for _, text, _, source in rows:
        sizes[source] += len(words_of(text))
    targets = compute_capped_targets(
        sizes, {"Z": 5, "a": 2, "b": 1, "c": 5, "d": 2, "é": 1, None: 5}, 1.0, 3
    )
    for source, source_pdf in mix_pdf.fillna({"source": ""}).groupby("source"):
        target = targets[source or None]
        assert set(source_pdf["target"]) == {target} and set(
            source_pdf["source_size"]
        ) == {sizes[source or None]}
        assert (source_pdf["rate"] * source_pdf["size"]).sum() == pytest.approx(
            target, rel=1e-6
        )
        assert source_pdf["taken"].sum() == pytest.approx(target, rel=0.005)
        uncapped_pdf = source_pdf.query("rate < 3 and size > 0")
        assert (
            uncapped_pdf.empty
            or np.ptp(np.log(uncapped_pdf["rate"]) / uncapped_pdf["size"]) < 1e-12
        )


def test_apply_replicates_whole_rows_deterministically(spark):
    docs_df = documents(
        spark, skewed_rows() + [(0, "w w w", None, "c")] * 3 + [(None, "w", None, "Z")]
    )
    mix = plan_mix(docs_df, {"Z": 1, "a": 1, "c": 2}, budget=0.5)
    copies = Counter()
    for row in (
        plan_mix(docs_df.repartition(7), {"Z": 1, "a": 1, "c": 2}, budget=0.5)
        .decisions(docs_df)
        .collect()
    ):
        copies[row["doc_id"]] += row["copies"]
    mixed_df = mix.apply(docs_df)
    assert mixed_df.columns == docs_df.columns and set(mixed_df.collect()) <= set(
        docs_df.collect()
    )
    assert (
        Counter(row["doc_id"] for row in mixed_df.collect()) == copies
        and copies[None] == 3
    )
    assert {row["source"] for row in mixed_df.collect()} == {"Z", "a", "c", "d"}


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, "only one", None, "s")]])
def test_empty_or_single_document_corpus_is_unchanged(spark, rows):
    docs_df = documents(spark, rows)
    assert (
        plan_mix(docs_df, cycled_weights).apply(docs_df).collect() == docs_df.collect()
    )
