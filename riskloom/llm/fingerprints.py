"""I-Match fingerprints (Chowdhury et al. 2002) with lexicon randomisation (Kołcz et al. 2004), all in the JVM.

The lexicon contains the terms that are neither too common nor too rare in the corpus. A seeded hash assigns terms to
subsets, and a text's signature for a subset is the hash of its sorted distinct terms in that subset. An edit changes
only the signatures of the affected subsets. Subset sizes decrease geometrically, so a text of any length has some
subsets with just a few terms, whose signatures survive even a large edit.

Lexicon coverage can be low, for example when a text has so many near duplicates that their shared terms are too common.
Only the terms that differ between the duplicates remain, so such a text falls back to all terms, in the same subsets.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_if,
    desc,
    explode,
    first,
    floor,
    get,
    inline,
    lit,
    log2,
    lower,
    lpad,
    regexp_extract_all,
    reverse,
    rint,
    shiftrightunsigned,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from riskloom.functions.values import collection_literal
from riskloom.llm.corpus import text_or_empty
from riskloom.session import materialize

NUM_SUBSETS = 64
SUBSETS_PER_HALVING = 6
COMPARED_SUBSETS = 20
# A subset's signature falls back to all terms if the text's lexicon coverage is below its threshold. Thresholds are
# assigned round-robin, so a small edit cannot trigger the fallback for every subset at once.
MIN_LEXICON_FRACTIONS = (0.5, 0.45, 0.4, 0.35, 0.3)
# Above this many terms or duplicated texts, use a shuffle join instead of a broadcast join.
MAX_BROADCAST_TERMS = 4_000_000
# Maximum number of too-common terms inlined in the query plan. The join handles the rest, with the same result.
MAX_LISTED_TERMS = 2_000

_EMPTY_SIGNATURE = "ff"


@dataclass(frozen=True)
class Lexicon:
    """A set of ``size`` hashed ``terms`` whose inverse document frequency (IDF) is within the configured range.

    ``common`` lists hashed terms that are too frequent for that range, so their lookup can be skipped.
    """

    terms: DataFrame
    size: int
    seed: int = 0
    common: tuple[int, ...] = ()

    def fingerprints(
        self,
        docs: DataFrame,
        keys: Sequence[str] = ("doc_id",),
        keep: Sequence[str] = (),
    ) -> DataFrame:
        """Return the ``keys``, the ``keep`` columns and a ``fingerprint`` for each text. Null is treated as empty.

        For each subset in which the text has terms, the fingerprint has two hex digits for the subset and eight for the
        signature. A text with no letters or digits is hashed whole, so it matches only exact duplicates. Rows with the
        same keys and text are deduplicated. No shuffle is needed if ``docs`` is partitioned by some of the keys.
        """
        key_aliases = [f"key_{i}" for i in range(len(keys))]
        tokenized_df = docs.select(
            *[col(key).alias(alias) for key, alias in zip(keys, key_aliases)],
            xxhash64(text_or_empty()).alias("text_key"),
            struct(*keep).alias("row"),
            transform(_distinct_terms(), lambda term: xxhash64(term)).alias("terms"),
        )
        lookup_df = self._look_up(tokenized_df, [*key_aliases, "text_key"])
        assigned_terms = sort_array(
            concat(
                self._dealt("known", known=True), self._dealt("unknown", known=False)
            )
        )
        coverage = try_divide(F.size("known"), F.size("known") + F.size("unknown"))
        subsets_df = lookup_df.withColumns(
            {"dealt": assigned_terms, "share": coverage}
        ).withColumn("ends", _subset_end_positions(col("dealt")))
        subset_signatures = array_join(
            transform(_split_array(col("dealt"), col("ends")), _select_signature), "-"
        )
        fallback_signature = concat(lit(_EMPTY_SIGNATURE), _hex(col("text_key"), 16))
        fingerprint = (
            when(col("share").isNull(), fallback_signature)
            .otherwise(subset_signatures)
            .alias("fingerprint")
        )
        key_cols = [col(alias).alias(key) for key, alias in zip(keys, key_aliases)]
        return subsets_df.select(*key_cols, "row.*", fingerprint)

    def _look_up(self, tokenized_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return each key's ``row``, with its ``terms`` split into ``known`` (in the lexicon) and ``unknown``.

        Spark sorts all of a task's rows to collect them. To keep the row count low, one row carries a text's full term
        array, and only rare terms (neither ``common`` nor in the lexicon) keep their own row after the join.
        """
        common_terms = collection_literal(self.common, "array<bigint>")
        lookup_terms = array_except("terms", common_terms)
        # The zip pads with nulls, so only the last term carries the payload. First terms are too skewed as join keys.
        zipped = arrays_zip(
            reverse(lookup_terms).alias("term"),
            array(struct("row", "terms")).alias("text"),
        )
        terms_df = tokenized_df.select(*keys, inline(zipped))
        joined_df = terms_df.join(
            _broadcast_if_small(self.terms.withColumn("known", lit(True)), self.size),
            "term",
            "left",
        )
        is_rare = col("known").isNull()
        filtered_df = joined_df.filter(is_rare | col("text").isNotNull())
        aggregated_df = filtered_df.groupBy(*keys).agg(
            first("text.row", ignorenulls=True).alias("row"),
            # ``first`` would copy the full term array once per rare term.
            collect_set("text.terms")[0].alias("terms"),
            collect_set(when(is_rare, col("term"))).alias("rare"),
        )
        aggregated_df = aggregated_df.withColumn(
            "unknown", concat("rare", array_intersect("terms", common_terms))
        )
        return aggregated_df.select(
            *keys, "row", array_except("terms", "unknown").alias("known"), "unknown"
        )

    def _dealt(self, terms_col: str, known: bool) -> Column:
        def with_subset(term: Column) -> Column:
            return struct(
                self._subset(term).alias("subset"),
                term.alias("term"),
                lit(known).alias("known"),
            )

        return transform(terms_col, with_subset)

    def _subset(self, term: Column) -> Column:
        uniform_hash = shiftrightunsigned(xxhash64(term, lit(self.seed)), 11) / float(
            1 << 53
        )
        total_mass = 1 - 2 ** (-NUM_SUBSETS / SUBSETS_PER_HALVING)
        return floor(-SUBSETS_PER_HALVING * log2(1 - uniform_hash * total_mass)).cast(
            "int"
        )


def fit_lexicon(
    docs: DataFrame, min_idf: float = 2.0, max_idf: float = 10.0, seed: int = 0
) -> Lexicon:
    """Build a lexicon of the terms whose IDF over distinct texts, ``ln(texts / count)``, is within the given range.

    A term is a lowercase run of letters and digits. The defaults keep terms found in 1 in 7 to 1 in 22,000 texts.
    """
    keyed_df = docs.select("text", xxhash64(text_or_empty()).alias("text_key"))
    text_counts_df = materialize(
        keyed_df.groupBy("text_key").agg(count("*").alias("copies"))
    )
    num_texts, num_duplicated = text_counts_df.agg(
        count("*"), count_if(col("copies") > 1)
    ).first()
    # Weight duplicates by 1 / copies so each distinct text counts once, without a shuffle to deduplicate the texts.
    keyed_df = keyed_df.join(
        _broadcast_if_small(text_counts_df.filter("copies > 1"), num_duplicated),
        "text_key",
        "left",
    )
    weight = (1 / coalesce("copies", lit(1))).alias("weight")
    terms_df = keyed_df.select(weight, explode(_distinct_terms()).alias("spelling"))
    doc_freq_df = terms_df.groupBy(xxhash64("spelling").alias("term")).agg(
        rint(F.sum("weight")).alias("count")
    )
    frequent_df = materialize(
        doc_freq_df.filter(col("count") >= num_texts * math.exp(-max_idf))
    )
    is_too_common = col("count") > num_texts * math.exp(-min_idf)
    lexicon_df = frequent_df.filter(~is_too_common).select("term")
    most_common_df = (
        frequent_df.filter(is_too_common)
        .orderBy(desc("count"), "term")
        .limit(MAX_LISTED_TERMS)
    )
    return Lexicon(
        lexicon_df,
        lexicon_df.count(),
        seed,
        tuple(row["term"] for row in most_common_df.collect()),
    )


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the fraction (0 to 1) of matching signatures among the smallest subsets present in either fingerprint.

    These subsets contain only one or two terms per text, so the score tracks term overlap regardless of text length.
    """
    left_signatures = split(left, "-")
    right_signatures = split(right, "-")
    subsets = array_distinct(
        transform(
            concat(left_signatures, right_signatures),
            lambda signature: F.left(signature, lit(2)),
        )
    )
    compared_subsets = F.slice(sort_array(subsets, asc=False), 1, COMPARED_SUBSETS)
    matching_subsets = transform(
        array_intersect(left_signatures, right_signatures),
        lambda signature: F.left(signature, lit(2)),
    )
    return F.size(array_intersect(compared_subsets, matching_subsets)) / F.size(
        compared_subsets
    )


def _subset_end_positions(dealt: Column) -> Column:
    """Return the 1-based position of each subset's last term in an array sorted by subset."""

    def end_position(term: Column, index: Column) -> Column:
        return when(
            ~term["subset"].eqNullSafe(get(dealt, index + 1)["subset"]), index + 1
        )

    return array_compact(transform(dealt, end_position))


def _split_array(values: Column, end_positions: Column) -> Column:
    def slice_segment(end: Column, index: Column) -> Column:
        prev_end = coalesce(get(end_positions, index - 1), lit(0))
        return F.slice(values, prev_end + 1, end - prev_end)

    return transform(end_positions, slice_segment)


def _signature(subset: Column, sorted_terms: Column) -> Column:
    return when(
        F.size(sorted_terms) > 0,
        concat(_hex(subset, 2), _hex(xxhash64(sorted_terms), 8)),
    )


def _select_signature(in_subset: Column) -> Column:
    subset = in_subset[0]["subset"]
    min_coverage = lit(list(MIN_LEXICON_FRACTIONS))[subset % len(MIN_LEXICON_FRACTIONS)]
    known_terms = F.filter(in_subset, lambda term: term["known"])
    return _signature(
        subset,
        when(col("share") < min_coverage, in_subset).otherwise(known_terms)["term"],
    )


def _broadcast_if_small(df: DataFrame, rows: int) -> DataFrame:
    return broadcast(df) if rows <= MAX_BROADCAST_TERMS else df


def _distinct_terms() -> Column:
    return array_distinct(
        regexp_extract_all(lower(text_or_empty()), lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    )


def _hex(value: Column, num_digits: int) -> Column:
    return lower(F.right(lpad(F.hex(value), 16, "0"), lit(num_digits)))
