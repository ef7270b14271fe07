"""Compute ten card history features per cardholder from monthly statements in a single aggregation.

The aggregation uses only sums and maxima, which support map-side partial aggregation, so even a heavily skewed
account shuffles just one row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, try_divide

from riskloom.functions.values import indicator, safe_divide, replace_nan_with_null
from riskloom.sources.schemas import KEY, STATEMENT_SCHEMA
from riskloom.sources.tables import require_columns

UTILIZATION_FEATURES = ("utilization", "max_utilization")
TENURE_FEATURES = ("mob", "max_install")
PAST_DUE_FEATURES = ("max_dpd_ind", "max_dpd_l6m_ind", "max_dpd_l1m_ind")
PAYMENT_FEATURES = ("min_pay_ind", "min_pay_2p5_ind", "amt_prin_bal_pay_avg")
CARD_FEATURES = (
    *UTILIZATION_FEATURES,
    *TENURE_FEATURES,
    *PAST_DUE_FEATURES,
    *PAYMENT_FEATURES,
)

# Months are negative offsets from the current month.
LAST_MONTH = -1
SIX_MONTHS_AGO = -6


def with_indicators(statements_df: DataFrame) -> DataFrame:
    """Add the ratios and payment indicators of each statement.

    Despite its name, ``min_pay_2p5_ind`` involves no percentage: it flags statements where a payment was due and the
    amount paid did not exceed the balance.
    """
    require_columns(
        statements_df.columns,
        (name for name in STATEMENT_SCHEMA if name != "sk_id_prev"),
        "the card statements",
    )
    due = col("amt_inst_min_regularity")
    paid = col("amt_payment_total_current")
    balance = col("amt_balance")
    return replace_nan_with_null(statements_df).withColumns(
        {
            "utilization": try_divide(balance, "amt_credit_limit_actual"),
            "principal_ratio": try_divide("amt_receivable_principal", balance),
            "min_pay_ind": indicator((due > 0) & (paid == due)),
            "min_pay_2p5_ind": indicator((due > 0) & (paid <= balance)),
            "past_due_ind": indicator(col("sk_dpd") > 0),
        }
    )


def aggregate_by_cardholder(
    statements_df: DataFrame, *extra_aggregates: Column
) -> DataFrame:
    """Aggregate statements per cardholder, including any ``extra_aggregates``. Supports batch and streaming input."""
    month = col("months_balance")
    past_due = col("past_due_ind") == 1
    aggregates = {
        "statements": count("*"),
        "balance_sum": F.sum("amt_balance"),
        "limit_sum": F.sum("amt_credit_limit_actual"),
        "max_utilization": F.max("utilization"),
        "first_month": F.min(month),
        "most_instalments": F.max("cnt_instalment_mature_cum"),
        "max_dpd_ind": F.max("past_due_ind"),
        "max_dpd_l6m_ind": F.max(indicator(past_due & (month >= SIX_MONTHS_AGO))),
        "max_dpd_l1m_ind": F.max(indicator(past_due & (month == LAST_MONTH))),
        "min_pay_ind": F.max("min_pay_ind"),
        "min_pay_2p5_ind": F.max("min_pay_2p5_ind"),
        "principal_ratio_sum": F.sum("principal_ratio"),
        "principal_ratios": count("principal_ratio"),
    }
    by_cardholder = (
        with_indicators(statements_df).filter(col(KEY).isNotNull()).groupBy(KEY)
    )
    return by_cardholder.agg(
        *[expr.alias(name) for name, expr in aggregates.items()], *extra_aggregates
    )


def with_derived_card_features(aggregates_df: DataFrame) -> DataFrame:
    """Add the card features derived from the per-cardholder aggregates."""
    return aggregates_df.withColumns(
        {
            "utilization": try_divide(coalesce("balance_sum", lit(0.0)), "limit_sum"),
            "mob": F.abs("first_month"),
            "max_install": F.abs("most_instalments"),
            "amt_prin_bal_pay_avg": safe_divide(
                "principal_ratio_sum", "principal_ratios", 1.0
            ),
        }
    )


def card_features(statements_df: DataFrame) -> DataFrame:
    """Compute the ten features for each cardholder. Selecting a subset prunes the aggregation and the scan."""
    return with_derived_card_features(aggregate_by_cardholder(statements_df)).select(
        KEY, *CARD_FEATURES
    )
