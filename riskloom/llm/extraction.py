"""Main-text extraction from web pages by sequence labelling of HTML blocks (Leonhardt et al. 2020).

A bidirectional LSTM classifies each leaf block of a page as main content or boilerplate, using tag-path and
hashed-word features. It is trained on labelled pages, which can be generated synthetically from the corpus itself.
"""

from __future__ import annotations

import math
import pickle
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import compress, islice
from random import Random

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    col,
    lit,
    make_valid_utf8,
    sequence,
    transform,
    xxhash64,
)

from riskloom.llm import recurrent
from riskloom.llm.corpus import (
    sample_labelled_documents,
    text_or_empty,
    hash_to_uniform,
)
from riskloom.llm.html_blocks import NUM_FEATURES, Page, extract_block_features
from riskloom.llm.layouts import SyntheticLayout
from riskloom.llm.learning import Parameters
from riskloom.llm.words import split_batches, steps
from riskloom.session import ship_task_code

ENSEMBLE_SIZE = 3
_MAX_SYNTHETIC_WORD_LENGTH = 40


@dataclass(frozen=True)
class BlockLabeller:
    """Ensemble of ``networks`` trained with different seeds. Summing their log-odds reduces variance on unusual layouts."""

    networks: tuple[Parameters, ...]

    def main_text(self, spark: SparkSession, column: str = "html") -> Column:
        """Extract the blocks classified as main content, joined by single spaces in page order.

        Character references are decoded, and whitespace within a block is collapsed to one space. Pages that are null,
        empty or have no main content yield an empty string. Each page is processed in full and classified independently.
        """
        ship_task_code(spark)

        @arrow_udf("string")
        def extract_main_text(htmls: pa.Array) -> pa.Array:
            texts = [
                text
                for batch_slice in steps(htmls)
                for text in self.texts(htmls[batch_slice].to_pylist())
            ]
            return pa.array(texts, pa.string())

        return extract_main_text(make_valid_utf8(text_or_empty(column)))

    def texts(self, htmls: list[str]) -> list[str]:
        pages = [Page(html) for html in htmls]
        features = extract_block_features(pages)
        lengths = np.array([len(page.blocks) for page in pages])
        predictions = iter(
            sum(
                recurrent.log_odds(network, features, lengths)
                for network in self.networks
            )
            > 0
        )
        main_blocks_by_page = (
            compress(page.blocks, list(islice(predictions, len(page.blocks))))
            for page in pages
        )
        return [
            " ".join(block.text for block in blocks) for blocks in main_blocks_by_page
        ]


def fit_block_labeller(
    examples: DataFrame, max_rows: int = 5000, updates: int = 1500, seed: int = 0
) -> BlockLabeller:
    """Train on up to ``max_rows`` pages, each with ``html`` and ``main_blocks`` (the texts of its main-content blocks)."""
    spark = examples.sparkSession
    ship_task_code(spark)
    sampled_df = examples.select(
        hash_to_uniform(seed, "html").alias("draw"),
        col("html").alias("text"),
        "main_blocks",
    )
    sampled_df = (
        sampled_df.orderBy("draw")
        .limit(max_rows)
        .repartition(spark.sparkContext.defaultParallelism)
    )
    feature_table = (
        sampled_df.mapInArrow(
            _featurize_example_batches, "draw double, vectors binary, labels binary"
        )
        .toArrow()
        .sort_by("draw")
    )
    sample = spark.sparkContext.broadcast(
        (feature_table["vectors"].to_pylist(), feature_table["labels"].to_pylist())
    )
    seeds = spark.range(
        seed * ENSEMBLE_SIZE, (seed + 1) * ENSEMBLE_SIZE, numPartitions=ENSEMBLE_SIZE
    )
    network_rows = seeds.mapInArrow(
        partial(_train_network_batches, sample=sample, updates=updates),
        "network binary",
    ).collect()
    sample.unpersist()
    return BlockLabeller(tuple(pickle.loads(network) for (network,) in network_rows))


def generate_synthetic_examples(
    pages: DataFrame, num_examples: int = 5000, max_pages: int = 500, seed: int = 0
) -> DataFrame:
    """Generate about ``num_examples`` labelled pages with random layouts, using words from up to ``max_pages`` pages."""
    spark = pages.sparkSession
    ship_task_code(spark)
    source_pages = pages.select(
        xxhash64("page_id").alias("doc_id"),
        col("html").alias("text"),
        lit(0).alias("label"),
    )
    num_pages = pages.count()
    source_pages = sample_labelled_documents(
        source_pages, source_pages, max_pages, seed, lit(num_pages)
    )
    layouts_per_page = math.ceil(num_examples / max(1, min(num_pages, max_pages)))
    seeds = transform(
        sequence(lit(1), lit(layouts_per_page)),
        lambda index: xxhash64("doc_id", index, lit(seed)),
    )
    source_pages = source_pages.select(
        make_valid_utf8("text").alias("text"), seeds.alias("seeds")
    )
    source_pages = source_pages.repartition(spark.sparkContext.defaultParallelism)
    return source_pages.mapInArrow(
        _generate_layout_batches, "html string, main_blocks array<string>"
    )


def _generate_layout_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for source_page in (
        row for batch in split_batches(batches) for row in batch.to_pylist()
    ):
        words = [
            word
            for block in Page(source_page["text"]).blocks
            for word in block.text.split()
        ]
        words = [word for word in words if len(word) <= _MAX_SYNTHETIC_WORD_LENGTH]
        layouts = [
            SyntheticLayout(words, Random(seed)) for seed in source_page["seeds"]
        ]
        yield pa.RecordBatch.from_pylist(
            [{"html": page.html, "main_blocks": page.main_blocks} for page in layouts]
        )


def _featurize_example_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        pages = [Page(html) for html in batch["text"].to_pylist()]
        articles = [set(texts or ()) for texts in batch["main_blocks"].to_pylist()]
        page_end_offsets = np.cumsum([len(page.blocks) for page in pages])
        # The feature vectors are sparse, so compress them for transfer.
        features_by_page = np.split(
            extract_block_features(pages).astype(np.float16), page_end_offsets[:-1]
        )
        compressed_features = [
            zlib.compress(features.tobytes()) for features in features_by_page
        ]
        labels = [
            bytes(block.text in article for block in page.blocks)
            for page, article in zip(pages, articles)
        ]
        yield pa.record_batch(
            {"draw": batch["draw"], "vectors": compressed_features, "labels": labels}
        )


def _train_network_batches(
    batches: Iterator[pa.RecordBatch], sample: Broadcast, updates: int
) -> Iterator[pa.RecordBatch]:
    for seed in (seed for batch in batches for seed in batch["id"].to_pylist()):
        compressed_features, labels = sample.value
        features = np.frombuffer(
            b"".join(map(zlib.decompress, compressed_features)), np.float16
        ).reshape(-1, NUM_FEATURES)
        lengths = np.array([len(page_labels) for page_labels in labels], np.int64)
        network = recurrent.train(
            features, lengths, np.frombuffer(b"".join(labels), bool), updates, seed
        )
        yield pa.record_batch({"network": [pickle.dumps(network)]})
