"""Mix sources to target weights by entropy balancing (Hainmueller 2012).

Each document gets a sampling rate, its expected number of copies. Subject to per-source word targets and a cap, the
rates closest to 1 in relative entropy are ``min(cap, exp(tilt * size))``, with one tilt per source. Long documents are
therefore more likely to be dropped when a source is downsampled, and repeated when it is upsampled.
Newton's method finds the tilts from the convex dual, with one Spark aggregation per step. Order sampling then rounds
the rates to copy counts, which keeps each source's word count on target where independent sampling would not.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    col,
    exists,
    exp,
    explode,
    floor,
    least,
    lit,
    log,
    log1p,
    nullif,
    percentile_approx,
    regexp_count,
    struct,
    when,
)

from riskloom.functions.values import collection_literal
from riskloom.llm.corpus import materialize_compact, text_or_empty, hash_to_uniform
from riskloom.llm.words import WORD_PATTERN
from riskloom.operators.ordered import ROWS_PER_RANGE, Ordering
from riskloom.session import materialize, create_local_df

Source = str | None

# Limit the number of sources, since each needs its own weight and a row in a broadcast table.
MAX_SOURCES = 1_000_000
# Rounding continues while a source's word deficit exceeds this fraction of its target.
ROUNDING_TOLERANCE = 0.002
_ROUNDING_PASSES = 4
_MAX_NEWTON_STEPS = 100
_TOLERANCE = 1e-7
_MIN_RANGES, _MAX_RANGES = 64, 4_096


@dataclass
class SourcePlan:
    """Sampling plan for one source: its current and target word counts, tilt and rounding thresholds.

    Each entry of ``rounded_up`` is (max size, max priority). Documents within both limits are rounded up.
    """

    size: int
    target: float
    tilt: float = 0.0
    rounded_up: list[tuple[float, float]] = field(default_factory=list)


@dataclass(frozen=True)
class Mix:
    """A fitted source mix. A document's copy count depends only on its own row, so applying the mix needs no shuffle.

    Null text has size 0. A document of size 0 keeps one copy, unless its source has words and a target of 0. Null is
    a valid source. Duplicate rows and rows with a null id are all counted, and identical rows get the same copy count.
    """

    plans: Mapping[Source, SourcePlan]
    max_copies: int

    def decisions(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``source``, ``size``, ``source_size``, ``target``, ``rate`` and ``copies`` per row."""
        return _with_copy_counts(self, _compute_document_sizes(docs)).select(
            "doc_id", "source", "size", "source_size", "target", "rate", "copies"
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Resample ``docs`` by emitting each row, unchanged, according to its copy count."""
        copies_df = _with_copy_counts(
            self, _compute_document_sizes(docs, struct("*").alias("row"))
        )
        return copies_df.select(
            "row", explode(array_repeat(lit(0), col("copies")))
        ).select("row.*")


def plan_mix(
    docs: DataFrame,
    weights: (
        Mapping[Source, float] | Callable[[Sequence[Source]], Mapping[Source, float]]
    ),
    budget: float = 1.0,
    max_copies: int = 3,
) -> Mix:
    """Fit a mix that allocates ``budget`` times the total word count across sources by weight.

    ``weights`` may be a callable that receives the distinct sources in code point order, with null last. Sources
    without a weight are excluded. No document is sampled more than ``max_copies`` times.
    """
    sizes_df = materialize(_compute_document_sizes(docs))
    source_sizes = dict(
        sizes_df.groupBy("source").agg(F.sum("size")).limit(MAX_SOURCES + 1).collect()
    )
    if len(source_sizes) > MAX_SOURCES:
        raise ValueError(
            f"There are over {MAX_SOURCES} sources; group them into the classes that are to be weighted"
        )
    if callable(weights):
        weights = weights(
            sorted(source_sizes, key=lambda source: (source is None, source))
        )
    targets = compute_capped_targets(source_sizes, weights, budget, max_copies)
    mix = Mix(
        {
            source: SourcePlan(source_sizes[source], targets[source])
            for source in source_sizes
        },
        max_copies,
    )
    _solve_tilts(
        mix,
        materialize_compact(
            sizes_df.filter("size > 0").groupBy("source", "size").count(),
            len(source_sizes),
        ),
    )
    _round_up(mix, sizes_df.filter("size > 0"))
    return mix


def compute_capped_targets(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    budget: float,
    max_copies: int,
) -> dict[Source, float]:
    """Allocate word targets by weight, capping each at ``max_copies`` times the source size and redistributing the excess."""
    positive_weights = {
        source: Fraction(weights[source])
        for source in sizes
        if weights.get(source, 0) > 0
    }
    remaining_words = Fraction(budget) * sum(sizes.values())
    remaining_weight = sum(positive_weights.values())
    targets = dict.fromkeys(sizes, 0.0)
    for source in sorted(
        positive_weights, key=lambda name: sizes[name] / positive_weights[name]
    ):
        target = min(
            max_copies * sizes[source],
            remaining_words * positive_weights[source] / remaining_weight,
        )
        targets[source], remaining_words, remaining_weight = (
            float(target),
            remaining_words - target,
            remaining_weight - positive_weights[source],
        )
    return targets


def _compute_document_sizes(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    size = regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("bigint").alias("size")
    return docs.select(
        col("doc_id").cast("bigint"), col("source").cast("string"), size, *extra_cols
    )


def _with_copy_counts(mix: Mix, sizes_df: DataFrame) -> DataFrame:
    """Add the source plan columns, ``rate``, the round-up ``priority`` (lowest first) and ``copies``."""
    rates_df = _with_sampling_rates(mix, sizes_df).withColumn(
        "fraction", col("rate") - floor("rate")
    )
    priority = _log_odds(hash_to_uniform(0, "doc_id", "size")) - _log_odds(
        nullif("fraction", lit(0.0))
    )
    rates_df = rates_df.withColumn("priority", priority)
    is_rounded_up = exists(
        "rounded_up",
        lambda limits: (col("size") <= limits[0]) & (col("priority") <= limits[1]),
    )
    return rates_df.withColumn(
        "copies", (floor("rate") + when(is_rounded_up, 1).otherwise(0)).cast("int")
    )


def _with_sampling_rates(mix: Mix, sizes_df: DataFrame) -> DataFrame:
    rows = [
        (name, plan.size, plan.target, plan.tilt, plan.rounded_up)
        for name, plan in mix.plans.items()
    ]
    schema = "planned string, source_size bigint, target double, tilt double, rounded_up array<array<double>>"
    plans_df = broadcast(create_local_df(sizes_df.sparkSession, rows, schema))
    capped_rate = least(exp(col("tilt") * col("size")), lit(float(mix.max_copies)))
    rate = when((col("target") > 0) | (col("source_size") == 0), capped_rate).otherwise(
        0.0
    )
    return sizes_df.join(
        plans_df, col("source").eqNullSafe(col("planned")), "left"
    ).withColumn("rate", rate)


def _log_odds(probability: Column) -> Column:
    return log(probability) - log1p(-probability)


def _solve_tilts(mix: Mix, histogram_df: DataFrame) -> None:
    """Set each source's tilt so that the dual gradient (expected word count minus target) is zero.

    Applies Newton's method to the log word count, falling back to bisection when a step leaves the bracket.
    """
    max_tilt = math.log(mix.max_copies) + 1
    brackets = {}
    for source, plan in mix.plans.items():
        if plan.target >= mix.max_copies * plan.size:
            plan.tilt = max_tilt
        elif plan.target > 0:
            brackets[source] = (
                min(0.0, math.log(plan.target / plan.size)) - 1,
                max_tilt,
            )
    expected_words = col("count") * col("size") * col("rate")
    curvature = when(
        (col("rate") < mix.max_copies) | (col("tilt") <= 0),
        col("size") * expected_words,
    )
    for _ in range(_MAX_NEWTON_STEPS):
        if not brackets:
            return
        totals_df = (
            _with_sampling_rates(mix, histogram_df)
            .groupBy("source")
            .agg(F.sum(expected_words), F.sum(curvature))
        )
        for source, total, slope in totals_df.collect():
            plan = mix.plans[source]
            if (
                source not in brackets
                or abs(total - plan.target) <= _TOLERANCE * plan.target
            ):
                brackets.pop(source, None)
                continue
            low, high = brackets[source]
            low, high = brackets[source] = (
                (plan.tilt, high) if total < plan.target else (low, plan.tilt)
            )
            next_tilt = (
                plan.tilt + math.log(plan.target / total) * total / slope
                if slope and total
                else low
            )
            # Round to ten significant digits so results are reproducible regardless of task summation order.
            plan.tilt = float(
                f"{next_tilt if low < next_tilt < high else (low + high) / 2:.9e}"
            )
    if brackets:
        raise ArithmeticError(
            f"The tilts of {len(brackets)} sources did not settle in {_MAX_NEWTON_STEPS} steps"
        )


def _round_up(mix: Mix, sizes_df: DataFrame) -> None:
    """Round copy counts up in priority order until each source's word deficit is filled (Rosén 1997).

    Each pass stops at the first document that does not fit, and the next continues with smaller documents. The last
    pass may overshoot by up to half a document, so each source ends within the tolerance or half a document of its target.
    """
    num_ranges = min(max(sizes_df.count() // ROWS_PER_RANGE, _MIN_RANGES), _MAX_RANGES)
    quantiles = collection_literal(
        [i / num_ranges for i in range(1, num_ranges)], "array<double>"
    )
    (boundaries,) = (
        _with_copy_counts(mix, sizes_df)
        .agg(percentile_approx("priority", quantiles, 4 * num_ranges))
        .first()
    )
    ordering = Ordering("priority", False, tuple(sorted(set(boundaries or ()))))
    totals_df = (
        _with_copy_counts(mix, sizes_df)
        .groupBy("source")
        .agg(F.sum(col("size") * col("copies")))
    )
    deficits = {
        source: mix.plans[source].target - word_count
        for source, word_count in totals_df.collect()
    }
    for passes_left in reversed(range(_ROUNDING_PASSES)):
        deficits = {
            name: gap
            for name, gap in deficits.items()
            if gap > ROUNDING_TOLERANCE * mix.plans[name].target
        }
        if deficits and not (
            passes_left
            and _run_rounding_pass(mix, sizes_df, ordering, deficits, slack=0.0)
        ):
            _run_rounding_pass(mix, sizes_df, ordering, deficits, slack=0.5)
            return


def _run_rounding_pass(
    mix: Mix,
    sizes_df: DataFrame,
    ordering: Ordering,
    deficits: dict[Source, float],
    slack: float,
) -> bool:
    """Run one pass, updating ``mix`` and ``deficits`` in place, and return whether any document was rounded up.

    ``slack`` is the fraction of the last document that may overshoot the target.
    """
    deficits_df = create_local_df(
        sizes_df.sparkSession, list(deficits.items()), "short string, gap double"
    )
    candidates_df = _with_copy_counts(mix, sizes_df).join(
        broadcast(deficits_df), col("source").eqNullSafe(col("short"))
    )
    candidates_df = candidates_df.filter(
        (col("copies") < col("rate")) & (col("size") <= col("gap") / (1 - slack))
    )
    priority_totals_df = candidates_df.groupBy("source", "gap", "priority").agg(
        F.sum("size").alias("words")
    )
    running_totals_df = ordering.running_totals(
        priority_totals_df, ["source", "gap"], ["words"]
    )
    selected_df = running_totals_df.filter(
        col("words_so_far") - slack * col("words") <= col("gap")
    )
    cutoffs = (
        selected_df.groupBy("source").agg(F.max("priority"), F.sum("words")).collect()
    )
    for source, max_priority, word_count in cutoffs:
        mix.plans[source].rounded_up.append(
            (deficits[source] / (1 - slack), max_priority)
        )
        deficits[source] -= word_count
    return bool(cutoffs)
