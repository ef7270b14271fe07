"""Test I-Match fingerprints against reference term sets computed in Python."""

import math
import re
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import pytest
import xxhash
from pyspark.sql.functions import col, lit, xxhash64

from riskloom.llm import fingerprints
from riskloom.llm.fingerprints import fit_lexicon, fingerprint_similarity
from riskloom.session import create_local_df
from tests.helpers import physical_plan
from tests.llm.texts import ODD_TEXTS, documents, prose

TEXTS = [prose(seed, 300) for seed in range(60)]


@pytest.fixture(scope="module")
def lexicon(spark):
    return fit_lexicon(documents(spark, enumerate(TEXTS)), min_idf=1.5, max_idf=3.5)


def extract_terms(text: str | None) -> set[str]:
    return set(re.findall(r"[^\W_]+", (text or "").lower()))


def terms_in_idf_band() -> set[str]:
    doc_freqs = Counter(term for text in TEXTS for term in extract_terms(text))
    return {
        term
        for term, count in doc_freqs.items()
        if 1.5 <= math.log(len(TEXTS) / count) <= 3.5
    }


def collect_fingerprints(spark, lexicon, texts) -> list[str]:
    return [
        value
        for _, value in sorted(
            lexicon.fingerprints(documents(spark, enumerate(texts))).collect()
        )
    ]


def spark_hash(*values: bytes | int) -> int:
    digest = 42
    for value in values:
        encoded = (
            value
            if isinstance(value, bytes)
            else value.to_bytes(8, "little", signed=True)
        )
        digest = xxhash.xxh64_intdigest(encoded, digest)
    return (digest + 2**63) % 2**64 - 2**63


def expected_fingerprint(text: str | None, band_terms: set[str]) -> str:
    terms = extract_terms(text)
    subsets = defaultdict(list)
    if not terms:
        return f"ff{spark_hash((text or '').encode()) % 2**64:016x}"
    coverage = len(terms & band_terms) / len(terms)
    for term in terms:
        term_hash = spark_hash(term.encode())
        uniform_draw = (spark_hash(term_hash, bytes(4)) % 2**64 >> 11) / 2**53
        subset = math.floor(-6 * math.log2(1 - uniform_draw * (1 - 2 ** (-64 / 6))))
        if term in band_terms or coverage < (0.5, 0.45, 0.4, 0.35, 0.3)[subset % 5]:
            subsets[subset].append(term_hash)
    return "-".join(
        f"{subset:02x}{spark_hash(*sorted(subsets[subset])) % 2**32:08x}"
        for subset in sorted(subsets)
    )


def count_aggregate_input_rows(df) -> int:
    """Execute the query and return the input row count of the first aggregate in its final stage."""
    df.collect()
    node = df._jdf.queryExecution().executedPlan().executedPlan().plan()
    while "Aggregate" in node.toString() or not node.metrics().contains(
        "numOutputRows"
    ):
        node = node.children().head()
    return node.metrics().apply("numOutputRows").value()


def test_lexicon_matches_terms_in_idf_band(spark, lexicon):
    expected_df = create_local_df(
        spark, [(term,) for term in terms_in_idf_band()], "term string"
    ).select(xxhash64("term"))
    assert sorted(lexicon.terms.collect()) == sorted(expected_df.collect())


def test_fingerprints_match_iff_idf_band_terms_match(spark, lexicon):
    band_terms = terms_in_idf_band()
    reordered = ", ".join(sorted(TEXTS[0].upper().split()))
    texts = [
        *TEXTS[:5],
        reordered,
        TEXTS[0] + " ka unheardof",
        f"{TEXTS[0]} " * 300,
        *ODD_TEXTS,
    ]
    texts.append(f"{TEXTS[0]} {min(band_terms - extract_terms(TEXTS[0]))}")
    keys = [extract_terms(text) & band_terms or text or "" for text in texts]
    for (key_a, fingerprint_a), (key_b, fingerprint_b) in combinations(
        zip(keys, collect_fingerprints(spark, lexicon, texts)), 2
    ):
        assert (fingerprint_a == fingerprint_b) == (key_a == key_b)


def test_similarity_decreases_as_more_text_is_replaced(spark, lexicon):
    edits = [
        (text, text[:offset] + other[offset:])
        for offset in (2000, 1400, 800, 0)
        for text, other in pairwise(TEXTS)
    ]
    actual = collect_fingerprints(
        spark, lexicon, [text for pair in edits for text in pair]
    )
    pairs_df = create_local_df(
        spark, list(zip(actual[::2], actual[1::2])), "one string, other string"
    )
    means = (
        pairs_df.select(fingerprint_similarity(col("one"), col("other")))
        .toPandas()
        .to_numpy()
        .reshape(4, -1)
        .mean(axis=1)
    )
    assert means[0] == 1 and means[1] > 0.35 > means[2] > 0.1 and means[3] < 0.03


@pytest.mark.parametrize("max_broadcast", [0, 1_000])
def test_duplicate_texts_do_not_change_lexicon(
    spark, lexicon, monkeypatch, max_broadcast
):
    monkeypatch.setattr(fingerprints, "MAX_BROADCAST_TERMS", max_broadcast)
    skewed_lexicon = fit_lexicon(
        documents(spark, enumerate(TEXTS + TEXTS[:1] * 30)), min_idf=1.5, max_idf=3.5
    )
    assert sorted(skewed_lexicon.terms.collect()) == sorted(lexicon.terms.collect())


def test_near_duplicates_remain_similar_in_skewed_corpus(spark):
    base = TEXTS[0]
    variants = [
        base.upper(),
        base.replace(" ", "\n "),
        *(f"{base} word{i}" for i in range(28)),
    ]
    edits = [
        base[: len(base) * 3 // 4] + other[: len(base) // 4] for other in TEXTS[1:31]
    ]
    skewed_lexicon = fit_lexicon(documents(spark, enumerate(TEXTS + variants)))
    reference, *candidates = collect_fingerprints(
        spark, skewed_lexicon, [base, *variants, *edits, *TEXTS[1:31]]
    )
    scores_df = create_local_df(
        spark, [(fp,) for fp in candidates], "one string"
    ).select(fingerprint_similarity(col("one"), lit(reference)))
    variant_scores, edit_scores, unrelated_scores = (
        scores_df.toPandas().to_numpy().reshape(3, -1)
    )
    assert (
        variant_scores.min() > 0.9
        and edit_scores.min() > 0.15
        and unrelated_scores.mean() < 0.03
    )


def test_shuffle_join_for_large_lexicon_matches_broadcast_join(
    spark, lexicon, monkeypatch
):
    broadcast_result = collect_fingerprints(spark, lexicon, TEXTS)
    monkeypatch.setattr(fingerprints, "MAX_BROADCAST_TERMS", 0)
    assert collect_fingerprints(spark, lexicon, TEXTS) == broadcast_result


def test_handles_duplicate_rows_and_null_keys_without_python_udfs(spark, lexicon):
    docs_df = documents(
        spark, [(1, TEXTS[0]), (1, TEXTS[0]), (1, TEXTS[1]), (None, TEXTS[1])]
    )
    result_df = lexicon.fingerprints(docs_df, keep=["term", "row"])
    assert Counter(row[:3] for row in result_df.collect()) == {
        (1, "extra", "extra"): 2,
        (None, "extra", "extra"): 1,
    }
    assert not re.search("Python|Arrow|Pandas", physical_plan(result_df))


@pytest.mark.parametrize("max_broadcast", [0, 10_000])
def test_fingerprints_match_reference_across_lexicon_coverage_and_edge_cases(
    spark, lexicon, monkeypatch, max_broadcast
):
    monkeypatch.setattr(fingerprints, "MAX_BROADCAST_TERMS", max_broadcast)
    band_terms = terms_in_idf_band()
    # Synthetic terms outside the IDF band: three are too common and the rest are absent from the corpus.
    out_of_band = ["ka", "lo", "mi", *(f"unseen{i}" for i in range(97))]
    mixed = [
        " ".join(sorted(band_terms)[:num_in_band] + out_of_band[: 100 - num_in_band])
        for num_in_band in range(101)
    ]
    rows = [
        *enumerate([*TEXTS[:5], *mixed, *ODD_TEXTS, "ka lo", min(band_terms)]),
        (0, "x"),
        (None, TEXTS[1]),
        (None, None),
    ]
    actual = lexicon.fingerprints(documents(spark, rows + rows[::2])).collect()
    assert Counter(map(tuple, actual)) == Counter(
        (doc_id, expected_fingerprint(text, band_terms)) for doc_id, text in rows
    )


def test_lexicon_terms_add_no_aggregate_input_rows(spark, lexicon):
    docs_df = documents(spark, enumerate(TEXTS)).repartition("doc_id")
    band_terms = terms_in_idf_band()
    assert count_aggregate_input_rows(lexicon.fingerprints(docs_df)) <= sum(
        1 + len(extract_terms(text) - band_terms) for text in TEXTS
    )


def test_common_terms_add_no_aggregate_input_rows(spark, lexicon):
    doc_freqs = Counter(term for text in TEXTS for term in extract_terms(text))
    rare_occurrences = sum(
        count for count in doc_freqs.values() if math.log(len(TEXTS) / count) > 3.5
    )
    docs_df = documents(spark, enumerate(TEXTS)).repartition("doc_id")
    assert (
        count_aggregate_input_rows(lexicon.fingerprints(docs_df))
        <= len(TEXTS) + rare_occurrences
    )


@pytest.mark.parametrize("max_listed", [0, 5])
def test_truncating_common_term_list_does_not_change_fingerprints(
    spark, monkeypatch, max_listed
):
    monkeypatch.setattr(fingerprints, "MAX_LISTED_TERMS", max_listed)
    fitted_lexicon = fit_lexicon(
        documents(spark, enumerate(TEXTS)), min_idf=1.5, max_idf=3.5
    )
    texts = [*TEXTS, *ODD_TEXTS, "ka lo"]
    band_terms = terms_in_idf_band()
    assert len(fitted_lexicon.common) == max_listed
    assert collect_fingerprints(spark, fitted_lexicon, texts) == [
        expected_fingerprint(text, band_terms) for text in texts
    ]


def test_long_text_is_not_copied_per_rare_term(spark, lexicon):
    text = " ".join(f"unseen{i}" for i in range(20_000))
    result_df = lexicon.fingerprints(documents(spark, [(1, text), (1, text)]))
    assert result_df.collect() == [(1, expected_fingerprint(text, terms_in_idf_band()))]
    assert not re.search(
        r"first\((text|terms)#\d+(\.terms)?,", physical_plan(result_df)
    )


def test_empty_input_returns_no_rows(spark):
    docs_df = documents(spark, [])
    assert fit_lexicon(docs_df).fingerprints(docs_df).collect() == []
