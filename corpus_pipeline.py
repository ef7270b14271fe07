"""Build packed training sequences from raw documents: quality filter, exact and near dedup, source mixing and packing.

Each stage consumes the previous stage's output, and all but the last preserve the input schema. Null text is treated
as an empty string, and an empty input produces an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.llm.corpus import filter_by_document_keys, read
from riskloom.llm.exact_dedup import find_exact_duplicates
from riskloom.llm.jobs import (
    MIN_QUALITY,
    cycled_weights,
    build_packing_manifest,
    read_quality_labels,
)
from riskloom.llm.mixing import plan_mix
from riskloom.llm.quality import fit_quality_model
from riskloom.llm.simhash import find_near_duplicates
from riskloom.llm.tokens import Vocabulary
from riskloom.session import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labels in ``sf_dir``. Keep all if there are no labels."""
    return docs.filter(
        fit_quality_model(docs, read_quality_labels(spark, sf_dir)).score(spark)
        >= MIN_QUALITY
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring whitespace. Duplicate rows and rows with a null id are dropped."""
    return filter_by_document_keys(docs, find_exact_duplicates(docs).filter("kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each SimHash cluster. Duplicate rows and rows with a null id are dropped."""
    return filter_by_document_keys(
        docs,
        find_near_duplicates(docs, shingle_words=3, max_distance=3).filter(
            "doc_id = component_id"
        ),
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents to match the source weights. Upsampled copies keep the original id."""
    return plan_mix(docs, cycled_weights).apply(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each chunk of every row, including upsampled copies, a position in a training sequence."""
    return build_packing_manifest(docs, Vocabulary.word_level())


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result in the shared directory."""
    docs = read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
