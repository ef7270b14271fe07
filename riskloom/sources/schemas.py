"""Schema definitions for the input tables."""

from collections.abc import Mapping

KEY = "sk_id_curr"
TARGET = "target"

# Input features of a registered model, in the order the model expects.
MODEL_INPUTS = (
    "amt_annuity",
    "amt_income_total",
    "amt_credit",
    "amt_goods_price",
    "ext_source_1",
    "ext_source_2",
    "ext_source_3",
)

# Binary (0/1) indicator columns of an application.
INDICATOR_COLUMNS = (
    "flag_mobil",
    "flag_emp_phone",
    "flag_work_phone",
    "flag_cont_mobile",
    "flag_phone",
    "flag_email",
    "reg_region_not_live_region",
    "reg_region_not_work_region",
    "live_region_not_work_region",
    "reg_city_not_live_city",
    "reg_city_not_work_city",
    "live_city_not_work_city",
)

APPLICATION_SCHEMA = {
    KEY: "bigint",
    TARGET: "int",
    "occupation_type": "string",
    "name_education_type": "string",
    "cnt_children": "double",
    "cnt_fam_members": "double",
    "days_employed": "double",
    **dict.fromkeys(MODEL_INPUTS, "double"),
    "obs_30_cnt_social_circle": "double",
    "def_30_cnt_social_circle": "double",
    "obs_60_cnt_social_circle": "double",
    "def_60_cnt_social_circle": "double",
    "amt_req_credit_bureau_year": "double",
    "flag_own_car": "string",
    "flag_own_realty": "string",
    **dict.fromkeys(INDICATOR_COLUMNS, "int"),
}

STATEMENT_SCHEMA = {
    "sk_id_prev": "bigint",
    KEY: "bigint",
    "months_balance": "int",
    "amt_balance": "double",
    "amt_credit_limit_actual": "double",
    "sk_dpd": "double",
    "cnt_instalment_mature_cum": "double",
    "amt_inst_min_regularity": "double",
    "amt_payment_total_current": "double",
    "amt_receivable_principal": "double",
}

TREE_TYPE = "array<struct<input_no:int,threshold:double,left_node:int,right_node:int,leaf_value:double,cover:bigint>>"

TABLE_SCHEMAS = {
    "applications": APPLICATION_SCHEMA,
    "new_applications": {
        name: dtype for name, dtype in APPLICATION_SCHEMA.items() if name != TARGET
    },
    "card_balances": {**STATEMENT_SCHEMA, "loaded_at": "timestamp_ntz"},
    "csv_files": {
        "file_id": "bigint",
        "dataset": "string",
        "file_name": "string",
        "arrived_at": "timestamp_ntz",
        "content": "string",
    },
    "score_requests": {
        "request_id": "bigint",
        "received_at": "timestamp_ntz",
        "body": "string",
    },
    "saved_models": {
        "model_id": "bigint",
        "saved_at": "timestamp_ntz",
        "base_margin": "double",
        "inputs": "array<struct<name:string,median:double,mean:double,scale:double>>",
        "trees": f"array<{TREE_TYPE}>",
    },
    "model_scores": {
        "run_id": "bigint",
        "dataset": "string",
        "fold": "int",
        KEY: "bigint",
        "label": "int",
        "score": "double",
    },
    "run_records": {
        "run_id": "bigint",
        "experiment": "string",
        "kind": "string",
        "entry_name": "string",
        "text_value": "string",
        "metric_value": "double",
        "logged_at": "timestamp_ntz",
    },
    "search_trials": {
        "trial_id": "bigint",
        "search_id": "bigint",
        "model_type": "string",
        "params": "array<struct<name:string,setting:string>>",
        "folds": "array<struct<fit_seconds:double,score_seconds:double,train_score:double,test_score:double>>",
    },
}


def to_ddl(columns: Mapping[str, str]) -> str:
    return ", ".join(f"`{name}` {dtype}" for name, dtype in columns.items())
