"""Build one model-ready row per application from application columns and cardholder features."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, ln, when

from riskloom.functions.values import UNKNOWN, bucket, replace_nan_with_null
from riskloom.operators.cards import card_features
from riskloom.operators.lookup import salted_join
from riskloom.sources.schemas import KEY

# Bucket labels keyed by lower bound.
FAMILY_SIZE_BUCKETS = {0: "0", 1: "1", 2: "2", 3: "3", 4: "4 or more"}
EMPLOYMENT_YEAR_BUCKETS = {0: "0-5 years", 5: "5-10 years", 10: "10+ years"}
BINARY_COUNT_BUCKETS = {0: "0", 1: "1 or more"}

BINARY_BUCKET_COLUMNS = (
    "obs_30_cnt_social_circle",
    "def_30_cnt_social_circle",
    "obs_60_cnt_social_circle",
    "def_60_cnt_social_circle",
    "amt_req_credit_bureau_year",
)
DERIVED_FEATURES = (
    "cnt_fam_members_bkt",
    "years_employed",
    "employment_bkt",
    *(f"{name}_bkt" for name in BINARY_BUCKET_COLUMNS),
)


def clean_application_value(name: str, value: Column) -> Column:
    """Clean an application column for model input. Shared by training, batch scoring and request scoring."""
    if name == "occupation_type":
        return coalesce(value, lit(UNKNOWN))
    if name == "amt_goods_price":
        return when(value > 0, ln(value))
    return value


def with_application_features(applications_df: DataFrame) -> DataFrame:
    """Clean the application columns and add years employed and the bucketed features."""
    years_employed = F.abs("days_employed") / 365
    return replace_nan_with_null(applications_df).withColumns(
        {
            **{
                name: clean_application_value(name, col(name))
                for name in ("occupation_type", "amt_goods_price")
            },
            "cnt_fam_members_bkt": bucket(col("cnt_fam_members"), FAMILY_SIZE_BUCKETS),
            "years_employed": years_employed,
            "employment_bkt": bucket(years_employed, EMPLOYMENT_YEAR_BUCKETS),
            **{
                f"{name}_bkt": bucket(col(name), BINARY_COUNT_BUCKETS)
                for name in BINARY_BUCKET_COLUMNS
            },
        }
    )


def with_all_features(
    applications_df: DataFrame, cardholders_df: DataFrame, distinct_ids: bool = False
) -> DataFrame:
    """Add application and card features. Applicants without statements get null card features, not 0.

    Unless ``distinct_ids`` is set, the join is salted to handle skew from frequently repeated applicant IDs.
    """
    joined_df = (
        applications_df.join(cardholders_df, KEY, "left")
        if distinct_ids
        else salted_join(applications_df, cardholders_df, [KEY])
    )
    return with_application_features(joined_df).select(
        *applications_df.columns, *DERIVED_FEATURES, *cardholders_df.drop(KEY).columns
    )


def build_feature_table(
    applications_df: DataFrame, statements_df: DataFrame, distinct_ids: bool = False
) -> DataFrame:
    """Build features for every application row using one aggregation of the statements and one join."""
    return with_all_features(
        applications_df, card_features(statements_df), distinct_ids
    )
