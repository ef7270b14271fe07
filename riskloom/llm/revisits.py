"""Resolve a crawl's "not modified" revisit records to the content they refer to.

A crawler stores no body for a 304 response. If the validators match, the body comes from the latest prior full response
for the same URL, and the 304's headers update the stored ones (RFC 9111, sections 3.2 and 4.3.4).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_join,
    coalesce,
    col,
    concat,
    date_trunc,
    get,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
)

from riskloom.llm.corpus import materialize_compact
from riskloom.operators.lookup import salted_join
from riskloom.session import materialize

# Connection-specific headers. These are dropped, along with any listed in the Connection header.
HOP_BY_HOP_HEADERS = (
    "connection",
    "keep-alive",
    "proxy-authenticate",
    "proxy-authentication-info",
    "proxy-authorization",
    "proxy-connection",
    "te",
    "upgrade",
)
# Headers that describe the stored payload, which a 304 must not overwrite.
PAYLOAD_HEADERS = (
    "content-encoding",
    "content-length",
    "content-md5",
    "content-range",
    "content-type",
    "transfer-encoding",
)
# Query parameters used only for visitor tracking.
TRACKING_PARAMETER_PATTERN = r"(?i)^(utm_\w+|fbclid|gclid|msclkid)(=|$)"

_URL_PATTERN = r"^\s*<?([A-Za-z][A-Za-z0-9+.-]*://[^/?#>\s]+)([^?#>\s]*)\??([^#>\s]*)"
_RESPONSE_KEY = ["url", "response_date", "response_id"]


def canonicalize_url(url: Column) -> Column:
    """Return the canonical form of a URL, or null if it is not absolute.

    Lowercases the scheme and host, strips the default port, fragment and tracking parameters, and sorts the query.
    """
    origin, path, query = (
        regexp_extract(url, _URL_PATTERN, group) for group in (1, 2, 3)
    )
    origin = regexp_replace(
        lower(origin), r"^(http://.*):80$|^(https://.*):443$", "$1$2"
    )
    parameters = F.filter(
        split(query, "&"),
        lambda pair: (pair != "") & ~pair.rlike(TRACKING_PARAMETER_PATTERN),
    )
    base_url = concat(nullif(origin, lit("")), lit("/"), substr(path, lit(2)))
    return regexp_replace(
        concat(base_url, lit("?"), array_join(sort_array(parameters), "&")), r"\?$", ""
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return one row per revisit in ``records``, which has the schema of :func:`riskloom.llm.warc.read_warc`.

    Each revisit is matched to the latest prior full response (status 200, not truncated), with ties broken by highest
    id. Duplicate responses count once, while duplicate revisits each produce a row. ``status`` is one of:

    - ``resolved``, the only status for which ``headers`` and ``payload`` are populated;
    - ``validator_mismatch`` if the ETags differ or, when one is missing, the Last-Modified dates differ;
    - ``unverified`` if validators exist but none is present on both sides;
    - ``no_earlier_response``, which includes revisits with a null or unparseable URL or date;
    - ``other_profile`` if the revisit does not record a 304.
    """
    is_full_response = (
        (col("warc_type") == "response")
        & (col("http_status") == 200)
        & col("truncated").isNull()
    )
    is_revisit = col("warc_type") == "revisit"
    is_not_modified = coalesce(
        col("profile").contains("server-not-modified"),
        col("http_status").eqNullSafe(304),
    )
    captures = records.filter(is_full_response | is_revisit).select(
        "record_id",
        "target_uri",
        canonicalize_url(col("target_uri")).alias("url"),
        "date",
        when(is_full_response, coalesce("record_id", lit(""))).alias("response_id"),
        when(is_revisit, is_not_modified).alias("not_modified"),
        coalesce("http_headers", array()).alias("headers"),
        "payload",
    )

    # Run the lookup on an index without payloads, then join only the matched payloads to the revisits.
    index = materialize(captures.drop("payload"))
    revisits = index.filter("not_modified IS NOT NULL").drop("response_id")
    matched = materialize_compact(
        salted_join(revisits, _find_latest_prior_responses(index), ["url", "date"]),
        index.count(),
    )
    responses = captures.withColumnRenamed("date", "response_date").join(
        matched, _RESPONSE_KEY, "left_semi"
    )
    responses = responses.groupBy(*_RESPONSE_KEY).agg(
        F.max(struct("headers", "payload")).alias("stored")
    )

    validators_match = _validators_match(col("headers"), col("stored.headers"))
    status = when(~col("not_modified"), "other_profile").when(
        col("stored").isNull(), "no_earlier_response"
    )
    status = (
        status.when(validators_match, "resolved")
        .when(~validators_match, "validator_mismatch")
        .otherwise("unverified")
    )
    classified = salted_join(matched, responses, _RESPONSE_KEY).withColumn(
        "status", status
    )
    is_resolved = col("status") == "resolved"
    return classified.select(
        *[
            "record_id",
            "target_uri",
            "url",
            "date",
            "status",
            "response_id",
            "response_date",
        ],
        when(is_resolved, _merge_headers(col("headers"), col("stored.headers"))).alias(
            "headers"
        ),
        when(is_resolved, col("stored.payload")).alias("payload"),
    )


def _find_latest_prior_responses(index: DataFrame) -> DataFrame:
    """Return the latest strictly earlier response for each URL and timestamp.

    Captures are first aggregated by timestamp. One window then runs over a URL's timestamps within each week and another
    across its weeks, so a frequently fetched URL does not end up in a single skewed task.
    """
    response = when(
        col("response_id").isNotNull(),
        struct(col("date").alias("response_date"), "response_id"),
    )
    by_timestamp = (
        index.dropna(subset=["url", "date"])
        .groupBy("url", "date")
        .agg(F.max(response).alias("response"))
    )
    by_timestamp = by_timestamp.withColumn("week", date_trunc("week", "date"))

    def get_prior_response(window: Window) -> Column:
        return F.max("response").over(window.rowsBetween(Window.unboundedPreceding, -1))

    by_week = by_timestamp.groupBy("url", "week").agg(
        F.max("response").alias("response")
    )
    by_week = by_week.select(
        "url",
        "week",
        get_prior_response(Window.partitionBy("url").orderBy("week")).alias(
            "before_this_week"
        ),
    )
    by_timestamp = by_timestamp.withColumn(
        "this_week",
        get_prior_response(Window.partitionBy("url", "week").orderBy("date")),
    )
    prior_responses = by_timestamp.join(by_week, ["url", "week"]).withColumn(
        "found", coalesce("this_week", "before_this_week")
    )
    return prior_responses.select("url", "date", "found.*")


def _values(headers: Column, name: str) -> Column:
    return F.filter(headers, lambda header: lower(header["name"]) == name)["value"]


def _validators_match(revisit_headers: Column, stored_headers: Column) -> Column:
    """Return whether the validators match, or null if undetermined.

    A weak ETag on the revisit matches a weak or strong stored ETag; a strong one requires an exact match.
    """
    etags, dates = (
        [
            get(_values(headers, name), 0)
            for headers in (revisit_headers, stored_headers)
        ]
        for name in ("etag", "last-modified")
    )
    etags_match = (etags[0] == etags[1]) | (etags[0] == concat(lit("W/"), etags[1]))
    return coalesce(
        etags_match, dates[0] == dates[1], when(coalesce(*etags, *dates).isNull(), True)
    )


def _drop_headers(headers: Column, names: Column) -> Column:
    return F.filter(
        headers, lambda header: ~array_contains(names, lower(header["name"]))
    )


def _drop_hop_by_hop_headers(headers: Column) -> Column:
    connection_options = split(
        lower(array_join(_values(headers, "connection"), ",")), r"\s*,\s*"
    )
    return _drop_headers(
        headers, concat(lit(list(HOP_BY_HOP_HEADERS)), connection_options)
    )


def _merge_headers(revisit_headers: Column, stored_headers: Column) -> Column:
    """Return the stored headers that the 304 does not replace, in order, followed by the 304's allowed headers."""
    allowed_updates = _drop_headers(
        _drop_hop_by_hop_headers(revisit_headers), lit(list(PAYLOAD_HEADERS))
    )

    def upsert_headers(acc: Column, updates: Column) -> Column:
        return concat(_drop_headers(acc, transform(updates["name"], lower)), updates)

    # Aggregating over one element binds both arrays to lambda variables, so each is evaluated once, not per header.
    return aggregate(
        array(allowed_updates), _drop_hop_by_hop_headers(stored_headers), upsert_headers
    )
