"""Tests that the skew-handling operators for large groups and hot keys match their naive equivalents."""

import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, isnotnull, lead, spark_partition_id, when

from riskloom.operators import lookup, order_statistics, ordered
from riskloom.operators.order_statistics import summarize_groups, find_values_at_ranks
from riskloom.operators.ordered import Ordering, with_rank
from riskloom.operators.preprocessing import with_ordinal_code
from riskloom.session import materialize, create_local_df
from tests.helpers import assert_same_rows, rows_of


@pytest.mark.parametrize("descending", [False, True])
@pytest.mark.parametrize(
    "cuts", [(), (5.0,), (-9.0, 0.0, 0.5, 7.0, 8.0, 30.0, 99.0), tuple(range(40))]
)
def test_running_totals_are_independent_of_range_boundaries(spark, descending, cuts):
    rng = random.Random(1)
    rows = [
        (key, float(value), rng.randrange(4))
        for key in ("a", "b", None)
        for value in rng.sample(range(40), 25)
    ]
    df = create_local_df(
        spark, [*rows, ("alone", 5.0, 2)], "key string, value double, n bigint"
    )
    window = Window.partitionBy("key").orderBy(desc("value") if descending else "value")
    expected_df = df.withColumns(
        {
            "n_so_far": F.sum("n").over(window),
            "n_total": F.sum("n").over(Window.partitionBy("key")),
            "next_n": lead("n").over(window),
        }
    )
    actual_df = Ordering("value", descending, cuts).running_totals(
        df, ["key"], ["n"], ["n"]
    )
    assert_same_rows(rows_of(actual_df), rows_of(expected_df))


def test_range_boundaries_balance_skewed_data(spark):
    df = spark.range(1_000_000).selectExpr("pow(id / 1e6, 9) AS value")
    boundaries = Ordering.over(df, "value").cuts
    sizes = np.diff([0, *(np.array(boundaries) ** (1 / 9) * 1e6), 1e6])
    assert sizes.max() < 2.5 * ordered.ROWS_PER_RANGE


def test_rank_matches_window_rank_with_many_ties(spark, monkeypatch):
    monkeypatch.setattr(ordered, "ROWS_PER_RANGE", 50)
    monkeypatch.setattr(lookup, "ROWS_PER_PIECE", 50)
    df = spark.range(900).selectExpr(
        "id", "id % 2 AS key", "nullif(if(id % 3 = 0, 40, id % 101), 7) * 1D AS value"
    )
    rank = when(
        isnotnull("value"),
        F.rank().over(Window.partitionBy("key").orderBy(desc("value"))),
    )
    assert_same_rows(
        rows_of(with_rank(df, ["key"], "value", "rank")),
        rows_of(df.withColumn("rank", rank)),
    )


@pytest.mark.parametrize("fetch_limit", [0, 50, 5_000])
def test_values_at_ranks_are_exact_regardless_of_pass_count(
    spark, monkeypatch, fetch_limit
):
    monkeypatch.setattr(order_statistics, "FETCH_LIMIT", fetch_limit)
    rng = np.random.default_rng(0)
    heavy_tailed = rng.standard_cauchy(30_000)
    low_cardinality = rng.integers(0, 3, 30_000) * 1.0
    groups = [
        heavy_tailed,
        low_cardinality,
        np.repeat([0.0, 1.0], 9_000),
        np.array([4.0]),
    ]
    rows = [
        (i, value)
        for i, values in enumerate(groups)
        for value in [*values.tolist(), None]
    ]
    df = create_local_df(spark, rows, "group int, value double").repartition(5)
    target_ranks = {
        (i, rank)
        for i, v in enumerate(groups)
        for rank in (1, (len(v) + 1) // 2, len(v) // 2 + 1, len(v))
    }
    expected = {(i, rank): np.sort(groups[i])[rank - 1] for i, rank in target_ranks}
    assert find_values_at_ranks(df, summarize_groups(df), target_ranks) == expected


def test_values_at_ranks_preserve_bigint_precision(spark):
    df = spark.range(2**62, 2**62 + 3000).selectExpr("0 AS group", "id AS value")
    assert find_values_at_ranks(df, summarize_groups(df), [(0, 1234)]) == {
        (0, 1234): 2**62 + 1233
    }


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_join_distributes_hot_key_and_matches_plain_join(
    spark, monkeypatch, how
):
    monkeypatch.setattr(lookup, "ROWS_PER_PIECE", 100)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    skewed_key_expr = "CASE id % 3 WHEN 0 THEN 8 WHEN 1 THEN id END AS key"
    skewed_df = session.range(0, 9000, numPartitions=24).selectExpr(
        "id", skewed_key_expr
    )
    lookup_df = session.range(0, 9000, 2).selectExpr("id AS key", "-id AS found")
    joined_df = lookup.salted_join(skewed_df, lookup_df, ["key"], how)
    assert_same_rows(rows_of(joined_df), rows_of(skewed_df.join(lookup_df, "key", how)))
    assert (
        joined_df.filter("key = 8")
        .groupBy(spark_partition_id())
        .count()
        .agg(F.max("count"))
        .first()[0]
        <= 1000
    )


@pytest.mark.parametrize("most_pushed", [1, 1_000])
@pytest.mark.parametrize("wanted", [[], [None], [3, 3, None, 8, 77]])
def test_filter_by_keys_returns_same_rows_with_pushdown_or_join(
    spark, monkeypatch, most_pushed, wanted
):
    monkeypatch.setattr(lookup, "MAX_PUSHED_KEYS", most_pushed)
    df = spark.range(30).selectExpr("id", "nullif(id % 10, 0) AS key")
    actual_df = lookup.filter_by_keys(
        df, create_local_df(spark, [(key,) for key in wanted], "key bigint"), "key"
    )
    assert sorted(actual_df.collect()) == [
        (i, i % 10) for i in range(30) if i % 10 in wanted
    ]


@pytest.mark.parametrize("count", [40, lookup.MAX_PUSHED_KEYS])
def test_filter_by_keys_avoids_full_scan_for_small_key_sets(spark, count):
    df = materialize(spark.range(0, 2_000_000, numPartitions=4))
    keys_df = spark.range(count).selectExpr("id + id % 2 * 1900000 AS id")
    actual_df = lookup.filter_by_keys(df, keys_df, "id")
    assert sorted(actual_df.collect()) == sorted(keys_df.collect())
    scan = actual_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert count <= scan.metrics().apply("numOutputRows").value() <= 50_000


def test_ordinal_encoding_handles_high_cardinality(spark):
    train_df = spark.range(250_000).selectExpr("nullif(id, 0) / 2 AS heads")
    df = create_local_df(
        spark,
        [(1, None), (2, -0.0), (3, 0.25), (4, 10.0), (5, 124_999.5)],
        "id int, heads double",
    )
    encoded_df = with_ordinal_code(df, train_df, "heads").select("id", "heads_code")
    assert dict(encoded_df.collect()) == {1: 0, 2: 0, 3: -1, 4: 20, 5: 249_999}
