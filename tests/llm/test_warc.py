"""Tests for reading WARC archives and resolving revisits. All records, including the corrupt ones, are synthetic."""

import gzip
import random
from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id

from riskloom.llm.revisits import canonicalize_url, resolve_revisits
from riskloom.llm.warc import parse_records, read_warc
from riskloom.operators import lookup
from riskloom.session import create_local_df

REVISIT_PROFILE_PREFIX = "http://netpreserve.org/warc/1.1/revisit/"


def make_warc_record(
    record_id, url, hour, status=200, headers=(), body=b"", **warc_headers
) -> bytes:
    block = "\r\n".join([f"HTTP/1.1 {status} Text", *headers, "", ""]).encode() + body
    date = (
        "never"
        if hour is None
        else f"{(datetime(2026, 1, 1) + timedelta(hours=hour)).isoformat()}Z"
    )
    type_headers = (
        {"Type": "revisit", "Profile": f"{REVISIT_PROFILE_PREFIX}server-not-modified"}
        if status == 304
        else {"Type": "response"}
    )
    warc_headers = (
        type_headers
        | {"Record-ID": record_id, "Target-URI": url, "Date": date}
        | warc_headers
    )
    lines = [
        "WARC/1.1",
        *(f"WARC-{key}: {value}" for key, value in warc_headers.items() if value),
    ]
    return (
        "\r\n".join([*lines, f"Content-Length: {len(block)}", "", ""]).encode()
        + block
        + b"\r\n\r\n"
    )


def parse_archives(spark, *archives):
    return parse_records(
        create_local_df(spark, [(archive,) for archive in archives], "content binary")
    )


@pytest.mark.parametrize("whole_file_bytes", [0, 1_000_000, 100_000_000])
def test_reads_payloads_from_plain_and_gzipped_files(spark, tmp_path, whole_file_bytes):
    bodies = [b"", bytes(range(256)), b"\r\n\r\nWARC/1.1\r\n\r\n", b"x" * 9_000_000]
    headers = ["Set-Cookie: a", "set-cookie: b:c", "Long: one\r\n\ttwo"]
    records = [
        make_warc_record(f"r{i}", "http://a/", i, 200, headers, body)
        for i, body in enumerate(bodies)
    ]
    (tmp_path / "plain.warc").write_bytes(b"".join(records))
    (tmp_path / "packed.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    actual = (
        read_warc(spark, str(tmp_path), whole_file_bytes)
        .withColumn("hour", F.hour("date"))
        .collect()
    )
    assert sorted((row["hour"], row["payload"]) for row in actual) == sorted(
        [*enumerate(bodies)] * 2
    )
    assert actual[0]["http_headers"] == [
        ("Set-Cookie", "a"),
        ("set-cookie", "b:c"),
        ("Long", "one two"),
    ]


def test_reads_each_record_once_when_file_is_split_across_tasks(spark, tmp_path):
    rng = random.Random(0)
    bodies = {
        f"r{i}": rng.randbytes(rng.choice([0, 30, 900, 12_000])) for i in range(120)
    }
    content = b"".join(
        make_warc_record(record_id, "http://a/", 1, body=body)
        for record_id, body in bodies.items()
    )
    (tmp_path / "large.warc").write_bytes(content)
    (tmp_path / "small.warc.gz").write_bytes(gzip.compress(content)[:12])
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    records_df = read_warc(session, str(tmp_path), whole_file_bytes=1_000)
    actual = records_df.withColumn("task", spark_partition_id()).collect()
    assert sorted(
        (row["record_id"], row["payload"]) for row in actual if not row["error"]
    ) == sorted(bodies.items())
    assert [row["error"] for row in actual if row["error"]] == ["damaged compression"]
    assert len({row["task"] for row in actual}) > 10


@pytest.mark.parametrize("case", ["misnamed", "quoting", "damaged"])
def test_whole_file_and_streamed_reads_return_same_rows(spark, tmp_path, case):
    rng = random.Random(0)
    embedded_records = make_warc_record("quoted", "http://b/", 1) * 200
    bodies = [
        embedded_records if case == "quoting" else rng.randbytes(30_000)
        for _ in range(10)
    ]
    records = [
        make_warc_record(f"r{i}", "http://a/", 1, body=body)
        for i, body in enumerate(bodies)
    ]
    plain = b"".join(records)
    gzipped = b"".join(map(gzip.compress, records))
    truncated_archives = {
        f"cut{size}.warc": plain + plain[:size] for size in (1, 7, 999)
    }
    archives = {
        "misnamed": {
            "a b%.warc": gzipped,
            "bare": gzipped,
            "c.GZ": gzipped,
            "d.gzip": gzipped,
            "plain.gz": plain,
        },
        "quoting": {
            "a.warc": plain,
            "b.WARC": plain,
            "bare": plain,
            "marked.warc": b"\xef\xbb\xbf" + plain,
        },
        "damaged": {"cut.gz": gzipped + gzipped[:99], "junk.gz": gzipped + b"junk"}
        | truncated_archives,
    }[case]
    for file_name, content in archives.items():
        (tmp_path / file_name).write_bytes(content)
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "50000")
    whole_file_rows, streamed_rows = (
        read_warc(session, str(tmp_path), threshold).collect()
        for threshold in (1 << 26, 0)
    )
    assert Counter(map(repr, streamed_rows)) == Counter(map(repr, whole_file_rows))
    assert Counter(
        row["payload"] for row in streamed_rows if not row["error"]
    ) == Counter(bodies * len(archives))


def test_reports_corrupt_records_and_continues_parsing(spark):
    valid_record = make_warc_record("good", "http://a/", 1, body=b"body")
    archives = [
        None,
        b"",
        b"junk\nmore\n" + valid_record,
        valid_record.replace(b"Content-Length", b"X") + valid_record,
        valid_record[:-7],
    ]
    errors = [
        row["error"]
        for row in parse_archives(
            spark, *archives, gzip.compress(valid_record)[:20]
        ).collect()
    ]
    assert errors[:4] == ["bytes outside a record", None, "no content length", None]
    assert errors[4:] == ["block cut short", "damaged compression"]


def test_canonicalizes_urls(spark):
    expected = {
        "HTTP://Example.COM:80": "http://example.com/",
        "<https://a.org:443/Path?b=2&utm_source=x&a=1#top>": "https://a.org/Path?a=1&b=2",
        "http://a.org:443/?gclid=1&": "http://a.org:443/",
        "http://a.org?q": "http://a.org/?q",
        "/relative": None,
        None: None,
    }
    urls_df = create_local_df(spark, [(url,) for url in expected], "url string")
    assert (
        dict(urls_df.select("url", canonicalize_url(col("url"))).collect()) == expected
    )


def test_checks_cache_validators_and_merges_allowed_headers(spark):
    strong_etag = 'ETag: "1"'
    weak_etag = 'etag: W/"1"'
    other_etag = 'ETag: "2"'
    last_modified = "Last-Modified: Monday"
    cases = [
        ([strong_etag], [strong_etag], "resolved"),
        ([strong_etag], [weak_etag], "resolved"),
        ([weak_etag], [strong_etag], "validator_mismatch"),
        (
            [strong_etag, last_modified],
            [other_etag, last_modified],
            "validator_mismatch",
        ),
        ([strong_etag, last_modified], [last_modified], "resolved"),
        ([last_modified], ["Last-Modified: Friday"], "validator_mismatch"),
        ([strong_etag], [last_modified], "unverified"),
        ([], [], "resolved"),
    ]
    stored_headers = [
        "Content-Length: 4",
        "Link: a",
        "Link: b",
        "Server: kept",
        "Keep-Alive: 5",
    ]
    revisit_headers = [
        "Content-Length: 0",
        "Content-Encoding: br",
        "LINK: c",
        "Connection: close, X-Hop",
        "X-Hop: 1",
        "Age: 2",
    ]
    records = [
        make_warc_record(
            f"r{i}", f"http://a/{i}", 1, 200, stored_headers + case[0], b"body"
        )
        for i, case in enumerate(cases)
    ]
    records += [
        make_warc_record(
            f"v{i}", f"HTTP://A:80/{i}#x", 2, 304, revisit_headers + case[1]
        )
        for i, case in enumerate(cases)
    ]
    actual = (
        resolve_revisits(parse_archives(spark, *records).withColumn("url", lit(1)))
        .orderBy("record_id")
        .collect()
    )
    assert [row["status"] for row in actual] == [status for _, _, status in cases]
    assert [row["payload"] for row in actual] == [
        b"body" if status == "resolved" else None for _, _, status in cases
    ]
    assert actual[-1]["headers"] == [
        ("Content-Length", "4"),
        ("Server", "kept"),
        ("LINK", "c"),
        ("Age", "2"),
    ]


def test_resolves_to_latest_prior_full_response_with_skewed_urls(spark, monkeypatch):
    monkeypatch.setattr(lookup, "ROWS_PER_PIECE", 5)
    rng = random.Random(0)
    captures = [
        (
            f"r{i:03d}",
            f"http://a/{i % 3 and rng.randrange(40)}",
            rng.randrange(200),
            status,
        )
        for i, status in enumerate(
            rng.choices([200, 206, 404, 304], [2, 1, 1, 6], k=600)
        )
    ]
    captures += captures[:60]
    expected = []
    for record_id, url, hour, _ in (
        capture for capture in captures if capture[3] == 304
    ):
        prior_responses = [
            (other_hour, other_id)
            for other_id, other_url, other_hour, status in captures
            if (other_url, status) == (url, 200) and other_hour < hour
        ]
        expected.append(
            (record_id, max(prior_responses)[1].encode() if prior_responses else None)
        )
    resolved_df = resolve_revisits(
        parse_archives(
            spark,
            *(
                make_warc_record(*capture, body=capture[0].encode())
                for capture in captures
            ),
        )
    )
    assert sorted(resolved_df.select("record_id", "payload").collect()) == sorted(
        expected
    )


@pytest.mark.parametrize("empty", [False, True])
def test_resolve_revisits_handles_incomplete_records_and_empty_input(spark, empty):
    records = [
        make_warc_record(None, "http://a/", 1, body=b"nameless"),
        make_warc_record("cut", "http://a/", 2, body=b"half", Truncated="length"),
        make_warc_record("v1", "http://a/", 3, 304),
        make_warc_record("v2", "http://a/", None, 304),
        make_warc_record("v3", None, 3, 304),
        make_warc_record(
            "v4",
            "http://a/",
            3,
            304,
            Profile=f"{REVISIT_PROFILE_PREFIX}identical-payload-digest",
        ),
    ]
    expected = [
        ("resolved", b"nameless"),
        *[("no_earlier_response", None)] * 2,
        ("other_profile", None),
    ]
    resolved_df = resolve_revisits(
        parse_archives(spark, *([] if empty else records))
    ).orderBy("record_id")
    assert resolved_df.select("status", "payload").collect() == (
        [] if empty else expected
    )
