"""Connected components by alternating large-star and small-star steps (Kiveris et al. 2014).

Each step runs one per-node min aggregation, with map-side combine, and one join that salts hot nodes. The edge count
never increases, each step is materialized in the shared directory, and the number of steps is logarithmic in the
component size.
"""

from __future__ import annotations

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from riskloom.llm.corpus import materialize_compact
from riskloom.operators.lookup import salted_join
from riskloom.session import materialize


def find_connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each non-root ``node`` in a two-column undirected edge list to ``root``, its component's smallest node."""
    oriented_edges = edge_list.select(
        greatest(*edge_list.columns).alias("high"),
        least(*edge_list.columns).alias("low"),
    )
    edges = materialize(oriented_edges.filter("high != low").distinct())
    num_edges = edges.count()
    star_steps = cycle([_large_star, _small_star])
    unchanged_steps = 0
    while num_edges and unchanged_steps < 2:
        updated_edges = next(star_steps)(edges.select("high", "low"))
        edges = materialize_compact(
            updated_edges.groupBy("high", "low").agg(F.max("moved").alias("moved")),
            num_edges,
        )
        unchanged_steps = 0 if edges.filter("moved").count() else unchanged_steps + 1
    return edges.select(col("high").alias("node"), col("low").alias("root"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours = (
        edges.groupBy("high")
        .agg(F.min("low").alias("least"))
        .withColumnRenamed("high", "low")
    )
    changed = col("least").isNotNull().alias("moved")
    return salted_join(edges, min_neighbours, ["low"]).select(
        "high", coalesce("least", "low").alias("low"), changed
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("least"))
    changed = col("low") != col("least")
    high = when(changed, col("low")).otherwise(col("high"))
    return salted_join(edges, min_neighbours, ["high"]).select(
        high.alias("high"), col("least").alias("low"), changed.alias("moved")
    )
