"""Synthetic test documents: randomly generated words and edge-case rows."""

import random
import re
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from riskloom.session import create_local_df

COLUMNS = {
    "doc_id": pa.int64(),
    "text": pa.string(),
    "lang": pa.string(),
    "source": pa.string(),
    "n_chars": pa.int64(),
}
# Column names that the operators use internally.
CONFLICTING_COLUMNS = "text_key row label size rate copies score name rank content length start term fingerprint count".split()
ODD_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "12 ... 3",
    "a\x00b",
    "É é 　 \U0001f600",
    "a\vb\fc\rd",
    "a\x1cb\x85c",
]


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(
    seed: int,
    num_words: int,
    syllables=("ka", "lo", "mi", "ne", "tu", "ré", "so", "vi"),
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def documents(spark, rows):
    """Create a DataFrame from (doc_id, text) pairs or longer tuples in COLUMNS order, adding CONFLICTING_COLUMNS."""
    padded_rows = [(*row, *[None] * (len(COLUMNS) - len(row))) for row in rows]
    df = create_local_df(
        spark,
        padded_rows,
        "doc_id bigint, text string, lang string, source string, n_chars bigint",
    )
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("extra"))).repartition(
        3
    )


def write_corpus(data_dir, rows, labels=()) -> str:
    table = pa.Table.from_pylist(
        [dict(zip(COLUMNS, row)) for row in rows], pa.schema(COLUMNS)
    )
    pq.write_table(table, Path(data_dir, "documents.parquet"))
    schema = pa.schema({"doc_id": pa.int64(), "quality": pa.int32()})
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in labels], schema
    )
    pq.write_table(table, Path(data_dir, "labels.parquet"))
    return str(data_dir)
