"""DuckDB SQL reference implementations of the feature jobs, used by tests to verify their results."""

from riskloom.sources.schemas import TABLE_SCHEMAS


def nan_to_null_sql(table: str, schema_name: str | None = None) -> str:
    double_cols = [
        name
        for name, dtype in TABLE_SCHEMAS[schema_name or table].items()
        if dtype == "double"
    ]
    return f"(SELECT * REPLACE ({', '.join(f'if(isnan({c}), NULL, {c}) AS {c}' for c in double_cols)}) FROM {table})"


def cardholder_features_sql(statements: str = nan_to_null_sql("card_balances")) -> str:
    return f"""(
    SELECT sk_id_curr,
           coalesce(sum(amt_balance), 0) / nullif(sum(amt_credit_limit_actual), 0) AS utilization,
           max(amt_balance / nullif(amt_credit_limit_actual, 0)) AS max_utilization,
           abs(min(months_balance)) AS mob,
           abs(max(cnt_instalment_mature_cum)) AS max_install,
           max(if(sk_dpd > 0, 1, 0)) AS max_dpd_ind,
           max(if(sk_dpd > 0 AND months_balance >= -6, 1, 0)) AS max_dpd_l6m_ind,
           max(if(sk_dpd > 0 AND months_balance = -1, 1, 0)) AS max_dpd_l1m_ind,
           max(if(amt_inst_min_regularity > 0 AND amt_payment_total_current = amt_inst_min_regularity, 1, 0))
               AS min_pay_ind,
           max(if(amt_inst_min_regularity > 0 AND amt_payment_total_current <= amt_balance, 1, 0)) AS min_pay_2p5_ind,
           coalesce(avg(amt_receivable_principal / nullif(amt_balance, 0)), 1) AS amt_prin_bal_pay_avg
    FROM {statements} WHERE sk_id_curr IS NOT NULL GROUP BY sk_id_curr)"""


def _binary_bucket_sql(column: str) -> str:
    return f"CASE WHEN {column} >= 1 THEN '1 or more' WHEN {column} >= 0 THEN '0' ELSE 'Unknown' END AS {column}_bkt"


def application_features_sql(table: str) -> str:
    return f"""(
    SELECT * REPLACE (coalesce(occupation_type, 'Unknown') AS occupation_type,
                      ln(if(amt_goods_price > 0, amt_goods_price, NULL)) AS amt_goods_price),
           CASE WHEN cnt_fam_members >= 4 THEN '4 or more'
                WHEN cnt_fam_members >= 0 THEN floor(cnt_fam_members)::INT::VARCHAR
                ELSE 'Unknown' END AS cnt_fam_members_bkt,
           abs(days_employed) / 365 AS years_employed,
           CASE WHEN years_employed < 5 THEN '0-5 years' WHEN years_employed < 10 THEN '5-10 years'
                WHEN years_employed >= 10 THEN '10+ years' ELSE 'Unknown' END AS employment_bkt,
           {_binary_bucket_sql("obs_30_cnt_social_circle")},
           {_binary_bucket_sql("def_30_cnt_social_circle")},
           {_binary_bucket_sql("obs_60_cnt_social_circle")},
           {_binary_bucket_sql("def_60_cnt_social_circle")},
           {_binary_bucket_sql("amt_req_credit_bureau_year")}
    FROM {nan_to_null_sql(table, "applications")})"""


def all_features(table: str, card_features: str = cardholder_features_sql()) -> str:
    return f"(SELECT * FROM {application_features_sql(table)} LEFT JOIN {card_features} USING (sk_id_curr))"


BUILD_FEATURES = f"SELECT * FROM {all_features('applications')}"

APPLICANT_FEATURES = f"""
SELECT sk_id_curr, occupation_type, amt_goods_price, COLUMNS('_bkt$|^years_employed$')
FROM {application_features_sql("applications")}"""

CARD_UTILIZATION = (
    f"SELECT sk_id_curr, utilization, max_utilization FROM {cardholder_features_sql()}"
)

CARD_MONTHS_ON_BOOK = (
    f"SELECT sk_id_curr, mob, max_install FROM {cardholder_features_sql()}"
)

CARD_DPD_FLAGS = f"SELECT sk_id_curr, max_dpd_ind, max_dpd_l6m_ind, max_dpd_l1m_ind FROM {cardholder_features_sql()}"

CARD_PAYMENT_BEHAVIOUR = f"""
SELECT sk_id_curr, min_pay_ind, min_pay_2p5_ind, amt_prin_bal_pay_avg FROM {cardholder_features_sql()}"""

CARD_STATEMENT_INDICATORS = f"""
SELECT sk_id_prev, sk_id_curr, months_balance,
       amt_balance / nullif(amt_credit_limit_actual, 0) AS utilization,
       amt_receivable_principal / nullif(amt_balance, 0) AS principal_ratio,
       if(amt_inst_min_regularity > 0 AND amt_payment_total_current = amt_inst_min_regularity, 1, 0) AS min_pay_ind,
       if(amt_inst_min_regularity > 0 AND amt_payment_total_current <= amt_balance, 1, 0) AS min_pay_2p5_ind,
       if(sk_dpd > 0, 1, 0) AS past_due_ind
FROM {nan_to_null_sql("card_balances")}"""

UPSERT_CARD_FEATURES = f"""
SELECT sk_id_curr, statements, features.* EXCLUDE (sk_id_curr), merge_action
FROM {cardholder_features_sql()} AS features JOIN (
    SELECT sk_id_curr, count(*) AS statements,
           CASE WHEN min(loaded_at) >= TIMESTAMP '2026-01-01' THEN 'inserted'
                WHEN max(loaded_at) >= TIMESTAMP '2026-01-01' THEN 'updated' ELSE 'kept' END AS merge_action
    FROM card_balances GROUP BY sk_id_curr) USING (sk_id_curr)"""
