"""Read web archives (WARC, ISO 28500) into a DataFrame of records with parsed HTTP responses."""

from __future__ import annotations

import gzip
import io
import re
import zlib
from codecs import BOM_UTF8
from collections.abc import Callable, Iterator, Sequence
from functools import partial, reduce
from itertools import groupby
from operator import itemgetter
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    startswith,
    substr,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from riskloom.session import ship_task_code
from riskloom.sources import files

# Maps each output column to its WARC header field.
_WARC_HEADER_BY_COLUMN = {
    "record_id": "warc-record-id",
    "warc_type": "warc-type",
    "target_uri": "warc-target-uri",
    "date": "warc-date",
    "profile": "warc-profile",
    "truncated": "warc-truncated",
}
_RECORD_SCHEMA = pa.schema(
    {
        **dict.fromkeys(_WARC_HEADER_BY_COLUMN, pa.string()),
        "http_status": pa.int32(),
        "http_headers": pa.list_(
            pa.struct({"name": pa.string(), "value": pa.string()})
        ),
        "payload": pa.binary(),
        "error": pa.string(),
    }
)
_STATUS_LINE_PATTERN = re.compile(rb"HTTP/[\d.]+ +(\d{3})[^\n]*")
_BLANK_LINE_PATTERN = re.compile(rb"\n\r?\n")
_HEADER_FOLD_PATTERN = re.compile(r"\r?\n[ \t]+")
_BYTES_PER_BATCH = 1 << 23
_RECORDS_PER_BATCH = 4_096
# Spark splits a large file into chunks at every possible record start. The chunks are reassembled before parsing.
_RECORD_DELIMITER = b"\nWARC/1."
# A two-byte delimiter also occurs by chance in compressed data, so it keeps chunks small for any file.
_SHORT_DELIMITER = b"\nW"
# Spark decompresses files with these extensions regardless of their content.
_CODEC_EXTENSIONS = {
    ".gz",
    ".gzip",
    ".bz2",
    ".deflate",
    ".lz4",
    ".snappy",
    ".zst",
    ".zstd",
}

_RecordReader = Callable[[Iterator[pa.RecordBatch]], Iterator[dict]]


def read_warc(
    spark: SparkSession, path: str, whole_file_bytes: int = 1 << 26
) -> DataFrame:
    """Read the plain or gzipped WARC files at ``path``, returning records in the format of :func:`parse_records`.

    Files larger than ``whole_file_bytes`` are streamed, so task memory scales with the largest record rather than the
    largest file. The output is the same either way, regardless of file name. A large plain file is split across tasks
    if a first pass over the content lengths shows that no record can cross a split boundary. Any other file, such as
    a compressed file or one whose records embed an archive, is read by a single task.
    """
    files_df = spark.read.format("binaryFile").load(path)
    content = col("content")
    # Spark's text reader skips a byte-order mark, so strip it from small files too.
    without_bom = when(
        startswith(content, lit(BOM_UTF8)), substr(content, lit(4))
    ).otherwise(content)
    record_dfs = [
        parse_records(
            files_df.where(col("length") <= whole_file_bytes).select(
                without_bom.alias("content")
            )
        )
    ]
    large_files = (
        files_df.where(col("length") > whole_file_bytes)
        .select("path", "_metadata.file_path")
        .collect()
    )
    if splittable_paths := _find_splittable_files(spark, path, large_files):
        record_dfs.append(
            _parse_with_reader(
                _pieces(spark, path, sorted(splittable_paths), _RECORD_DELIMITER),
                _read_chunk_records,
            )
        )
    unsplittable_files = sorted(
        (file for file in large_files if file.file_path not in splittable_paths),
        key=_get_extension,
    )
    for extension, group in groupby(unsplittable_files, _get_extension):
        record_dfs.append(
            _parse_with_reader(
                _read_unsplit_files(
                    spark, path, [file.file_path for file in group], extension
                ),
                _read_file_records,
            )
        )
    return reduce(DataFrame.unionByName, record_dfs)


def parse_records(archives_df: DataFrame) -> DataFrame:
    """Parse the binary ``content`` column into one row per record; null or empty content yields no rows.

    ``payload`` is the raw HTTP body, or the whole block if it is not an HTTP response. Corrupt data yields a row with
    an ``error``, and parsing resumes at the next record. Unparseable dates become null.
    """
    return _parse_with_reader(archives_df.select("content"), _read_archive_records)


def _get_extension(file: Row) -> str:
    _, dot, extension = file.path.rpartition("/")[2].rpartition(".")
    return dot and dot + extension.lower()


def _pieces(
    spark: SparkSession,
    path: str,
    file_paths: Sequence[str],
    delimiter: bytes,
    **options: str,
) -> DataFrame:
    chunks_df = spark.read.options(**options).text(path, lineSep=delimiter.decode())
    metadata_columns = [
        "_metadata.file_path",
        "_metadata.file_size",
        "_metadata.file_block_start",
    ]
    return chunks_df.where(col("_metadata.file_path").isin(file_paths)).select(
        *metadata_columns, col("value").cast("binary")
    )


def _find_splittable_files(
    spark: SparkSession, path: str, large_files: Sequence[Row]
) -> set[str]:
    """Return the uncompressed files whose chunks contain only complete records and can be split across tasks."""
    candidates = (
        file for file in large_files if _get_extension(file) not in _CODEC_EXTENSIONS
    )
    if not (
        uncompressed_paths := [
            file.file_path
            for file in candidates
            if files.file_starts_with(spark, file.path, b"WARC/")
        ]
    ):
        return set()
    ship_task_code(spark)
    splits_df = _pieces(spark, path, uncompressed_paths, _RECORD_DELIMITER).mapInArrow(
        _count_complete_record_bytes, "file_path string, size bigint, whole bigint"
    )
    totals_df = splits_df.groupBy("file_path", "size").agg(
        F.sum("whole").alias("whole")
    )
    return {file.file_path for file in totals_df.where("whole = size").collect()}


def _read_unsplit_files(
    spark: SparkSession, path: str, file_paths: Sequence[str], extension: str
) -> DataFrame:
    """Read files with this extension as raw chunks, keeping each file's chunks in order in a single partition."""
    if extension:
        return _pieces(
            spark,
            path,
            file_paths,
            _SHORT_DELIMITER,
            **files.raw_read_options(spark, extension),
        )
    # Only a codec stops Spark from splitting a file, and codecs are selected by extension.
    chunks_df = _pieces(spark, path, file_paths, _SHORT_DELIMITER).withColumn(
        "number", monotonically_increasing_id()
    )
    return chunks_df.repartition("file_path").sortWithinPartitions(
        "file_path", "file_block_start", "number"
    )


def _parse_with_reader(df: DataFrame, read: _RecordReader) -> DataFrame:
    ship_task_code(df.sparkSession)
    records_df = df.mapInArrow(
        partial(_build_record_batches, read=read), from_arrow_schema(_RECORD_SCHEMA)
    )
    return records_df.withColumn("date", col("date").try_cast("timestamp"))


def _build_record_batches(
    batches: Iterator[pa.RecordBatch], read: _RecordReader
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for record in read(batches):
        buffer.append(record)
        buffered_bytes += len(record.get("payload", b""))
        if buffered_bytes >= _BYTES_PER_BATCH or len(buffer) >= _RECORDS_PER_BATCH:
            yield pa.RecordBatch.from_pylist(buffer, _RECORD_SCHEMA)
            buffer, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, _RECORD_SCHEMA)


def _read_archive_records(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for content in (
        cell.as_py() or b"" for batch in batches for cell in batch["content"]
    ):
        stream = io.BytesIO(content)
        yield from _iter_records(
            gzip.GzipFile(fileobj=stream) if content.startswith(b"\x1f\x8b") else stream
        )


def _read_chunk_records(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for _, _, chunks in _parts(batches):
        yield from _iter_records(io.BufferedReader(_ChunkStream(chunks)))


def _parts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, int, Iterator[bytes]]]:
    """Group already ordered chunks by file split, restoring the delimiter before all but the file's first chunk."""
    rows = (row for batch in batches for row in batch.to_pylist())
    for (file_path, file_size, split_start), split_rows in groupby(
        rows, itemgetter("file_path", "file_size", "file_block_start")
    ):
        chunks = (
            _RECORD_DELIMITER + row["value"] if split_start or index else row["value"]
            for index, row in enumerate(split_rows)
        )
        yield file_path, file_size, chunks


def _count_complete_record_bytes(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for file_path, file_size, chunks in _parts(batches):
        complete_bytes = sum(
            len(chunk) for chunk in chunks if not _ends_inside_record(chunk)
        )
        yield pa.record_batch(
            {"file_path": [file_path], "size": [file_size], "whole": [complete_bytes]}
        )


def _ends_inside_record(chunk: bytes) -> bool:
    stream = io.BytesIO(chunk + b"\n")
    for line in stream:
        if line.startswith(b"WARC/"):
            _read_record(stream)
            if stream.tell() > len(chunk):
                return True
    return False


def _read_file_records(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    rows = (row for batch in batches for row in batch.to_pylist())
    for (_, file_size), file_rows in groupby(
        rows, itemgetter("file_path", "file_size")
    ):
        stream = io.BufferedReader(
            _ChunkStream(_restore_delimiters(file_rows, file_size))
        )
        yield from _iter_records(
            gzip.GzipFile(fileobj=stream)
            if stream.peek(2).startswith(b"\x1f\x8b")
            else stream
        )


def _restore_delimiters(rows: Iterator[dict], remaining_bytes: int) -> Iterator[bytes]:
    """Yield a file's chunks with delimiters restored. A trailing delimiter can only be inferred from the file size."""
    for index, row in enumerate(rows):
        chunk = _SHORT_DELIMITER + row["value"] if index else row["value"]
        remaining_bytes -= len(chunk)
        yield chunk
    if remaining_bytes - len(_SHORT_DELIMITER) in (0, len(BOM_UTF8)):
        yield _SHORT_DELIMITER


class _ChunkStream(io.RawIOBase):
    """A readable stream over byte chunks that keeps one chunk in memory at a time."""

    def __init__(self, chunks: Iterator[bytes]):
        self._pieces, self._current = chunks, io.BytesIO()

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        while not (bytes_read := self._current.readinto(buffer)):
            if (chunk := next(self._pieces, None)) is None:
                break
            self._current = io.BytesIO(chunk)
        return bytes_read


def _iter_records(stream: BinaryIO) -> Iterator[dict]:
    error_reported = False
    try:
        for line in stream:
            if line.startswith(b"WARC/"):
                record = _read_record(stream)
                error_reported = "error" in record
                yield record
            elif line.strip() and not error_reported:
                error_reported = True
                yield {"error": "bytes outside a record"}
    except (EOFError, gzip.BadGzipFile, zlib.error):
        yield {"error": "damaged compression"}


def _read_record(stream: BinaryIO) -> dict:
    header_lines = []
    while (line := stream.readline()).strip(b"\r\n"):
        header_lines.append(line)
    warc_headers = {
        name.lower(): value
        for name, value in _parse_headers(
            b"".join(header_lines).decode(errors="replace")
        )
    }
    record = {
        column: warc_headers.get(name)
        for column, name in _WARC_HEADER_BY_COLUMN.items()
    }
    if not re.fullmatch(
        "[0-9]{1,10}", length := warc_headers.get("content-length", "")
    ):
        return record | {"error": "no content length"}
    block = stream.read(int(length))
    if len(block) < int(length):
        return record | {"error": "block cut short"}
    if not (status := _STATUS_LINE_PATTERN.match(block)):
        return record | {"payload": block}
    blank_line = _BLANK_LINE_PATTERN.search(block)
    header_end, body_start = (
        blank_line.span() if blank_line else (len(block), len(block))
    )
    http_headers = _parse_headers(block[status.end() : header_end].decode("latin-1"))
    return record | {
        "http_status": int(status[1]),
        "http_headers": http_headers,
        "payload": block[body_start:],
    }


def _parse_headers(header_text: str) -> list[tuple[str, str]]:
    lines = (
        line.partition(":")
        for line in _HEADER_FOLD_PATTERN.sub(" ", header_text).split("\n")
    )
    return [(name.strip(), value.strip()) for name, colon, value in lines if colon]
