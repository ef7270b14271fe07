"""Feature preprocessing that is fitted on training data and applied as plain column expressions."""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    get,
    lit,
    posexplode,
    var_pop,
    when,
)

from riskloom.config import FeatureGroups
from riskloom.functions.values import (
    category,
    category_codes,
    collection_literal,
    null_if_nan,
    one_hot,
    position_in,
)
from riskloom.operators.lookup import salted_join
from riskloom.operators.order_statistics import summarize_groups, find_values_at_ranks
from riskloom.operators.ordered import Ordering
from riskloom.session import materialize
from riskloom.sources.tables import require_columns

# Fill values for missing data, by feature group.
MISSING_CATEGORY = "missing"
MISSING_FLAG = "UNK"
MISSING_ORDINAL = 0.0

# Cardinality limit: fitted categories are sent to every task with the model, and most widen the feature vector.
MAX_LEVELS = 100_000


class Scaling(NamedTuple):
    """A numeric feature's median fill value, and its mean and population standard deviation after imputation."""

    median: float
    mean: float
    scale: float
    missing_count: int = 0


@dataclass(frozen=True)
class Preprocessing:
    """Fitted parameters by feature group. Numeric features that were entirely missing in training are omitted."""

    numeric: Mapping[str, Scaling] = field(default_factory=dict)
    categorical: Mapping[str, list[str]] = field(default_factory=dict)
    ordinal: Mapping[str, list[float]] = field(default_factory=dict)
    flag: Mapping[str, list[str]] = field(default_factory=dict)

    @classmethod
    def from_json(cls, text: str) -> Preprocessing:
        groups = json.loads(text)
        return cls(
            **groups
            | {
                "numeric": {
                    name: Scaling(*params) for name, params in groups["numeric"].items()
                }
            }
        )

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    @property
    def features(self) -> FeatureGroups:
        return FeatureGroups(
            tuple(self.numeric),
            tuple(self.categorical),
            tuple(self.ordinal),
            tuple(self.flag),
        )

    @property
    def positions(self) -> list[tuple[str, str]]:
        """Name and source feature of every element of :meth:`vector`."""
        return [
            *((name, name) for name in self.numeric),
            *(
                (f"{name}={level}", name)
                for name, levels in self.categorical.items()
                for level in levels
            ),
            *((name, name) for name in self.ordinal),
            *(
                (f"{name}={level}", name)
                for name, levels in self.flag.items()
                for level in levels
            ),
        ]

    @property
    def one_hot_sizes(self) -> list[int | None]:
        """The one-hot width of each feature, or None for scalar features."""
        levels = {**self.categorical, **self.flag}
        return [
            len(levels[name]) if name in levels else None
            for name in self.features.names
        ]

    def only(self, features: FeatureGroups) -> Preprocessing:
        """Return a copy restricted to ``features``, equivalent to fitting on those features alone."""
        return Preprocessing(
            **{
                group: {
                    name: getattr(self, group)[name]
                    for name in names
                    if name in getattr(self, group)
                }
                for group, names in features.by_group.items()
            }
        )

    def standardized(self, name: str) -> Column:
        if name not in self.numeric:
            return lit(None).cast("double")
        scaling = self.numeric[name]
        return (
            coalesce(_number(name), lit(scaling.median)) - scaling.mean
        ) / scaling.scale

    def ordinal_code(self, name: str) -> Column:
        """Return the value's 0-based index among the levels seen in training, or -1 if unseen."""
        return position_in(
            collection_literal(self.ordinal[name], "array<double>"),
            _imputed_ordinal_value(name),
        )

    def vector(self) -> Column:
        """Assemble an imputed ``array<double>`` feature vector in the order numeric, categorical, ordinal, flag."""
        return self._assemble(one_hot)

    def codes(self) -> Column:
        """Assemble a compact :meth:`vector` for shuffles and transfers, replacing one-hot blocks with indices."""
        return self._assemble(category_codes)

    def _assemble(
        self, encode: Callable[[list[Column], list[list[str]]], Column]
    ) -> Column:
        def encode_categories(
            levels: Mapping[str, list[str]], fill_value: str
        ) -> Column:
            return (
                encode(
                    [category(name, fill_value) for name in levels],
                    list(levels.values()),
                )
                if levels
                else array()
            )

        return concat(
            array(*map(self.standardized, self.numeric)).cast("array<double>"),
            encode_categories(self.categorical, MISSING_CATEGORY),
            array(*map(self.ordinal_code, self.ordinal)),
            encode_categories(self.flag, MISSING_FLAG),
        )


def fit_preprocessing(
    rows: DataFrame, features: FeatureGroups, exact_medians: bool = True
) -> Preprocessing:
    """Fit preprocessing on all of ``rows``, scanning it up to three times. Approximate medians save one pass."""
    return fit_on_subsets(rows, features, [lit(True)], exact_medians)[0]


def fit_on_subsets(
    rows: DataFrame,
    features: FeatureGroups,
    subset_filters: Sequence[Column],
    exact_medians: bool = True,
) -> list[Preprocessing]:
    """Fit preprocessing separately for each filter, such as each fold's training split, using shared scans."""
    require_columns(rows.columns, features.names, "the feature table")
    subset_ids = array(
        [when(condition, idx) for idx, condition in enumerate(subset_filters)]
    )
    rows = rows.select(*features.names, explode(subset_ids).alias("subset")).filter(
        col("subset").isNotNull()
    )
    scalings = (
        _fit_scalings(rows, features.numeric, exact_medians) if features.numeric else {}
    )
    levels = _fit_category_levels(rows, features)
    return [
        Preprocessing(
            numeric={
                name: scalings[idx, name]
                for name in features.numeric
                if (idx, name) in scalings
            },
            categorical={
                name: sorted(levels.get((idx, name), []))
                for name in features.categorical
            },
            ordinal={
                name: sorted(map(float, levels.get((idx, name), [])))
                for name in features.ordinal
            },
            flag={name: sorted(levels.get((idx, name), [])) for name in features.flag},
        )
        for idx in range(len(subset_filters))
    ]


def build_category_vocabulary(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """Build a DataFrame of each feature's categories, row counts and one-hot slots, with no cardinality limit."""
    categories = array([category(name, MISSING_CATEGORY) for name in features])
    counts_df = (
        rows.select(posexplode(categories).alias("feature_no", "category"))
        .groupBy("feature_no", "category")
        .count()
    )
    counts_df = materialize(counts_df.withColumn("slots", lit(1)))
    sizes = dict(counts_df.groupBy("feature_no").sum("slots").collect())
    slot_offsets = collection_literal(
        list(accumulate((sizes[idx] for idx in sorted(sizes)), initial=0)), "array<int>"
    )
    numbered_df = Ordering.over(counts_df, "category").running_totals(
        counts_df, ["feature_no"], ["slots"]
    )
    return numbered_df.select(
        get(collection_literal(features, "array<string>"), col("feature_no")).alias(
            "feature"
        ),
        "category",
        (get(slot_offsets, col("feature_no")) + col("slots_so_far") - 1)
        .cast("int")
        .alias("slot"),
        col("count").alias("applicants"),
    )


def with_ordinal_code(rows: DataFrame, train_df: DataFrame, name: str) -> DataFrame:
    """Add ``<name>_code``, matching :meth:`Preprocessing.ordinal_code` but using a join to support any cardinality."""
    levels_df = materialize(
        train_df.select(_imputed_ordinal_value(name).alias(name))
        .distinct()
        .withColumn("values", lit(1))
    )
    numbered_df = Ordering.over(levels_df, name).running_totals(
        levels_df, [], ["values"]
    )
    codes_df = materialize(
        numbered_df.select(
            name, (col("values_so_far") - 1).cast("int").alias(f"{name}_code")
        )
    )
    return salted_join(
        rows.withColumn(name, _imputed_ordinal_value(name)), codes_df, [name]
    ).fillna(-1, f"{name}_code")


def preprocessing_from_vocabulary(vocabulary: DataFrame) -> Preprocessing:
    """Build a one-hot encoding from the output of :func:`build_category_vocabulary`."""
    categories = {}
    for _, feature, level in sorted(
        _collect_levels(vocabulary.select("slot", "feature", "category"))
    ):
        categories.setdefault(feature, []).append(level)
    return Preprocessing(categorical=categories)


def _fit_scalings(
    rows: DataFrame, names: Sequence[str], exact_medians: bool
) -> dict[tuple[int, str], Scaling]:
    values_df = rows.select(
        "subset", posexplode(array(*map(_number, names))).alias("feature_no", "value")
    )
    values_df = values_df.select(
        (col("subset") * len(names) + col("feature_no")).alias("group"), "value"
    )
    moments = (
        count("*").alias("size"),
        avg("value").alias("mean"),
        var_pop("value").alias("variance"),
    )
    summaries = {
        group: row
        for group, row in summarize_groups(values_df, *moments).items()
        if row["present"]
    }
    if exact_medians:
        median_ranks = {
            g: [(g, (row["present"] + 1) // 2), (g, row["present"] // 2 + 1)]
            for g, row in summaries.items()
        }
        rank_values = find_values_at_ranks(
            values_df,
            summaries,
            [target for pair in median_ranks.values() for target in pair],
        )
        medians = {
            group: rank_values[lower] / 2 + rank_values[upper] / 2
            for group, (lower, upper) in median_ranks.items()
        }
    else:
        medians = {
            group: row["sketch"][len(row["sketch"]) // 2]
            for group, row in summaries.items()
        }
    return {
        (g // len(names), names[g % len(names)]): _scaling_after_imputation(
            row, medians[g]
        )
        for g, row in summaries.items()
    }


def _scaling_after_imputation(summary: Row, median: float) -> Scaling:
    """Compute scaling by pooling the moments of the observed and imputed values, which avoids an extra pass."""
    missing_count = summary["size"] - summary["present"]
    if summary["low"] == summary["high"]:
        return Scaling(median, median, 1.0, missing_count)
    missing_rate = missing_count / summary["size"]
    delta = median - summary["mean"]
    variance = (1 - missing_rate) * (summary["variance"] + missing_rate * delta * delta)
    return Scaling(
        median,
        summary["mean"] + missing_rate * delta,
        math.sqrt(variance) or 1.0,
        missing_count,
    )


def _fit_category_levels(
    rows: DataFrame, features: FeatureGroups
) -> dict[tuple[int, str], list[str]]:
    """Collect the distinct values of each non-numeric feature as strings, keyed by (subset, feature)."""
    string_cols = {
        name: category(name, MISSING_CATEGORY) for name in features.categorical
    }
    string_cols |= {
        name: _imputed_ordinal_value(name).cast("string") for name in features.ordinal
    }
    string_cols |= {name: category(name, MISSING_FLAG) for name in features.flag}
    if not string_cols:
        return {}
    values_df = rows.select(
        "subset", posexplode(array(*string_cols.values())).alias("feature_no", "text")
    )
    levels_df = (
        values_df.distinct().groupBy("feature_no", "text").agg(collect_list("subset"))
    )
    names, levels = list(string_cols), {}
    for feature_no, level, subsets in _collect_levels(levels_df):
        for subset in subsets:
            levels.setdefault((subset, names[feature_no]), []).append(level)
    return levels


def _collect_levels(levels_df: DataFrame) -> list[Row]:
    """Collect ``levels_df`` to the driver, raising ``ValueError`` if it has more than ``MAX_LEVELS`` rows."""
    levels = levels_df.take(MAX_LEVELS + 1)
    if len(levels) > MAX_LEVELS:
        raise ValueError(
            f"Over {MAX_LEVELS} distinct values to encode; is an amount or an id listed as a category?"
        )
    return levels


def _number(name: str) -> Column:
    return null_if_nan(col(name).cast("double"))


def _imputed_ordinal_value(name: str) -> Column:
    """Impute a missing ordinal value. Adding zero normalizes -0.0 to 0.0 so that both map to the same level."""
    return coalesce(_number(name), lit(MISSING_ORDINAL)) + 0.0
