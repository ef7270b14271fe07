"""Jobs that run each operator with production settings on a data directory's tables and return per-document results."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import cycle

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, length, lower, lpad, sha2

from riskloom.llm.corpus import DOCUMENT_KEY, in_fold, select_keyed_texts, read
from riskloom.llm.exact_dedup import find_exact_duplicates, remove_whitespace
from riskloom.llm.extraction import generate_synthetic_examples, fit_block_labeller
from riskloom.llm.language import fit_language_model
from riskloom.llm.mixing import Source, plan_mix
from riskloom.llm.packing import pack
from riskloom.llm.quality import fit_quality_model
from riskloom.llm.simhash import find_near_duplicates
from riskloom.llm.substring_dedup import remove_duplicate_substrings
from riskloom.llm.tokens import Vocabulary, tokenize_into_chunks

SEQUENCE_LENGTH = 4096
SOURCE_WEIGHTS = (5, 2, 1)
MIN_QUALITY = 0.5


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text with a labeller trained on synthetic layouts filled with the pages' own words."""
    pages = read(spark, data_dir, "pages")
    main_text = fit_block_labeller(generate_synthetic_examples(pages)).main_text(spark)
    return pages.select("page_id", "url", main_text.alias("text")).withColumn(
        "n_chars", length("text").cast("bigint")
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. The quarter marked ``held_out`` is excluded from training."""
    docs = read(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", in_fold(2, 4).alias("held_out")
    )
    predictions_df = fit_language_model(docs.filter(~col("held_out"))).predict(docs)
    return predictions_df.select("doc_id", "held_out", "lang_pred", "score", "accepted")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality. Labels for the third marked ``held_out`` are excluded from training."""
    docs = read(spark, data_dir, "documents")
    is_held_out = in_fold(1, 3)
    model = fit_quality_model(
        docs, read_quality_labels(spark, data_dir).filter(~is_held_out)
    )
    scored_df = docs.select(
        "doc_id", is_held_out.alias("held_out"), model.score(spark).alias("score")
    )
    return scored_df.withColumn("predicted", (col("score") >= MIN_QUALITY).cast("int"))


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among its exact duplicates, ignoring whitespace."""
    docs = read(spark, data_dir, "documents")
    digest = sha2(remove_whitespace(col("text")), 256).alias("text_sha256")
    digests_df = (
        select_keyed_texts(docs)
        .select(*DOCUMENT_KEY, digest)
        .dropDuplicates(DOCUMENT_KEY)
    )
    return find_exact_duplicates(docs).join(digests_df, DOCUMENT_KEY).drop("text_key")


def simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash over three-word shingles and its connected component at Hamming distance <= 3."""
    components_df = find_near_duplicates(
        read(spark, data_dir, "documents"), shingle_words=3, max_distance=3
    )
    return components_df.select(
        "doc_id",
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeats of earlier 20-word spans and return per-document word counts and a hash of the remaining text."""
    deduplicated_df = remove_duplicate_substrings(
        read(spark, data_dir, "documents"), window=20
    )
    return deduplicated_df.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled per document after reweighting sources, repeating each at most three times."""
    docs = read(spark, data_dir, "documents")
    decisions_df = (
        plan_mix(docs, cycled_weights)
        .decisions(docs)
        .withColumn("taken", col("size") * col("copies"))
    )
    return decisions_df.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "rate", "copies"
    )


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    return build_packing_manifest(
        read(spark, data_dir, "documents"), Vocabulary.word_level()
    )


def read_quality_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read(spark, data_dir, "labels").select(
        "doc_id", col("quality").alias("label")
    )


def cycled_weights(sources: Sequence[Source]) -> dict[Source, float]:
    return dict(zip(sources, cycle(SOURCE_WEIGHTS)))


def build_packing_manifest(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Pack document chunks, replacing their token ids with a checksum to avoid storing or shuffling tokens."""
    chunks_df = tokenize_into_chunks(docs, vocabulary, SEQUENCE_LENGTH)
    checksums_df = chunks_df.select(
        "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return pack(checksums_df, SEQUENCE_LENGTH)
