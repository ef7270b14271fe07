"""Running totals and ranks within groups of any size.

A window over a whole group sorts that group in one task. This module range-partitions the ordering column into
ranges of similar size, runs windows per group and range, and adds offsets from a small table of range totals.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    count,
    desc_nulls_first,
    first,
    get,
    lead,
    lit,
    max_by,
    min_by,
    when,
)

from riskloom.functions.values import collection_literal
from riskloom.operators.lookup import salted_join

ROWS_PER_RANGE = 100_000
MAX_RANGES = 1 << 14
_SAMPLES_PER_RANGE = 20


@dataclass(frozen=True)
class Ordering:
    """A sort order on a non-null ``column``, with range partition boundaries in ``cuts``.

    The boundaries affect only how work is distributed, not the results.
    """

    column: str
    descending: bool
    cuts: tuple = ()

    @classmethod
    def over(cls, rows: DataFrame, column: str, descending: bool = False) -> Ordering:
        """Choose boundaries from a bounded sample. ``rows`` is counted and sampled, so it should be cheap to scan."""
        row_count = rows.count()
        num_ranges = min(MAX_RANGES, row_count // ROWS_PER_RANGE)
        if num_ranges < 2:
            return cls(column, descending)
        sample_df = rows.select(column).sample(
            min(1.0, num_ranges * _SAMPLES_PER_RANGE / row_count), seed=0
        )
        values = sorted(sample_df.dropna().toArrow()[column].to_pylist())
        return cls(
            column,
            descending,
            tuple(sorted(set(values[_SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE]))),
        )

    def running_totals(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        counts: Sequence[str],
        lead_cols: Sequence[str] = (),
    ) -> DataFrame:
        """Add the inclusive running total ``<count>_so_far`` and the total ``<count>_total`` per group of ``keys``.

        For each column in ``lead_cols``, also add ``next_<column>``, its value in the group's next row. Ordering
        values in ``rows`` must be unique within each group, so aggregate ties first.
        """
        if not self.cuts:
            return self._in_one_range(rows, keys, counts, lead_cols)

        # To avoid a join, prepend an offset row to each range with the totals of all preceding ranges.
        ranged_df = self._with_range(rows)
        combined_df = ranged_df.unionByName(
            self._leading_rows(ranged_df, keys, counts, lead_cols),
            allowMissingColumns=True,
        )
        range_window = Window.partitionBy(*keys, "range_no").orderBy(
            self._directed(self.column)
        )
        running_window = range_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        new_cols = {
            f"{name}_so_far": F.sum(name).over(running_window) for name in counts
        }
        new_cols |= {
            f"{name}_total": first(f"{name}_total").over(running_window)
            for name in counts
        }
        for name in lead_cols:
            new_cols[f"next_{name}"] = coalesce(
                lead(name).over(range_window),
                first(f"next_{name}").over(running_window),
            )
        return (
            combined_df.withColumns(new_cols)
            .filter(col(self.column).isNotNull())
            .drop("range_no")
        )

    def _in_one_range(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        counts: Sequence[str],
        lead_cols: Sequence[str],
    ) -> DataFrame:
        """Compute running totals with a plain window, for groups known to be no larger than one or two ranges."""
        group_window = Window.partitionBy(*keys).orderBy(self._directed(self.column))
        running_window = group_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        full_window = group_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        new_cols = {
            f"{name}_so_far": F.sum(name).over(running_window) for name in counts
        }
        new_cols |= {f"{name}_total": F.sum(name).over(full_window) for name in counts}
        return rows.withColumns(
            new_cols
            | {f"next_{name}": lead(name).over(group_window) for name in lead_cols}
        )

    def _leading_rows(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        counts: Sequence[str],
        lead_cols: Sequence[str],
    ) -> DataFrame:
        """Build a row of offsets, group totals and lead values for each range (at most ``MAX_RANGES`` per group)."""
        first_by = max_by if self.descending else min_by
        range_totals_df = rows.groupBy(*keys, "range_no").agg(
            *[F.sum(name).alias(name) for name in counts],
            *[first_by(name, self.column).alias(f"first_{name}") for name in lead_cols],
        )
        group_window = Window.partitionBy(*keys).orderBy(self._directed("range_no"))
        full_window = group_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return range_totals_df.select(
            *keys,
            "range_no",
            *[
                (F.sum(name).over(group_window) - col(name)).alias(name)
                for name in counts
            ],
            *[F.sum(name).over(full_window).alias(f"{name}_total") for name in counts],
            *[
                lead(f"first_{name}").over(group_window).alias(f"next_{name}")
                for name in lead_cols
            ],
        )

    def _with_range(self, rows: DataFrame) -> DataFrame:
        """Assign ``range_no`` by binary search over the range boundaries, using one projection per step."""
        boundaries = collection_literal(
            self.cuts, f"array<{dict(rows.dtypes)[self.column]}>"
        )
        rows = rows.withColumn("range_no", lit(0))
        range_no = col("range_no")
        for bit in reversed(range(len(self.cuts).bit_length())):
            candidate = range_no + (1 << bit)
            exceeds_boundary = get(boundaries, candidate - 1) < col(self.column)
            rows = rows.withColumn(
                "range_no", when(exceeds_boundary, candidate).otherwise(range_no)
            )
        return rows

    def _directed(self, column: str) -> Column:
        return desc_nulls_first(column) if self.descending else asc_nulls_first(column)


def with_rank(rows: DataFrame, keys: Sequence[str], value: str, name: str) -> DataFrame:
    """Add column ``name`` with the SQL ``RANK`` by descending ``value`` per group. Null values get a null rank.

    Ties are aggregated before sorting, so neither a large group nor a frequent value ends up in a single task.
    ``rows`` is scanned several times and should be materialized.
    """
    counts_df = (
        rows.filter(col(value).isNotNull())
        .groupBy(*keys, value)
        .agg(count("*").alias("tied"))
    )
    counts_df = Ordering.over(rows, value, descending=True).running_totals(
        counts_df, keys, ["tied"]
    )
    ranks_df = counts_df.select(
        *keys, value, (col("tied_so_far") - col("tied") + 1).cast("int").alias(name)
    )
    return salted_join(rows, ranks_df, [*keys, value]).select(*rows.columns, name)
