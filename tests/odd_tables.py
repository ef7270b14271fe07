"""Small edge-case versions of all input tables. All values, including the corrupted text, are synthetic."""

import math
import random
from datetime import datetime, timedelta

from riskloom.sources.schemas import APPLICATION_SCHEMA, MODEL_INPUTS, STATEMENT_SCHEMA
from tests.helpers import write_table

NAN = math.nan
TEXTS = [None, "", " ", "missing", "Unknown", "UNK", "Cook", "cook"]
TEXTS += ["Café", "Café", "～", "\U0001f600", 'a,"b"']
NUMBERS = [
    None,
    NAN,
    0.0,
    -0.0,
    -1.0,
    0.5,
    1.0,
    2.0,
    3.9,
    4.0,
    10.0,
    1825.0,
    -3650.0,
    365243.0,
]
CSV_NUMBERS = [
    "",
    "NA",
    "nan",
    "1",
    " 2 ",
    "+3",
    "-4",
    "0.25",
    ".5",
    "7.",
    "1e2",
    '"8"',
]
CSV_NUMBERS += ["1e999", "inf", "1d", "0x10", "\t1"]
CSV_TEXTS = [
    "",
    "None",
    '"NULL"',
    "none",
    " NA",
    "Cook",
    '"a, b"',
    '"say ""hi"", go"',
    '""',
    '""""',
    "\U0001f600",
]
JSON_VALUES = ["null", "true", "false", "0", "-1", "0.5", "2e3", '" 1.5 "', '"-2"']
BAD_JSON_VALUES = [
    '"true"',
    '"null"',
    '""',
    '"1,5"',
    '"NaN"',
    "[1]",
    '{"a":1}',
    '"1e999"',
]


def write_all_tables(data_dir) -> str:
    rng = random.Random(7)
    tables = {
        "applications": [
            generate_applicant_row(rng, key) | {"target": int(rng.random() < 0.3)}
            for key in range(-5, 115)
        ],
        "new_applications": with_duplicates(
            rng,
            [
                generate_applicant_row(rng, skewed_key(rng, 200), ["new"])
                for _ in range(60)
            ],
        ),
        "card_balances": with_duplicates(
            rng, [generate_statement_row(rng) for _ in range(400)]
        ),
        "csv_files": [generate_csv_file_row(rng, file_id) for file_id in range(40)],
        "score_requests": with_duplicates(
            rng, [generate_request_row(rng, request_id) for request_id in range(120)]
        ),
        "saved_models": [
            model(rng, 4, 3, 2),
            model(rng, 9, 55, 4),
            model(rng, 7, 2, 9),
        ],
        "model_scores": with_duplicates(rng, [score(rng) for _ in range(700)]),
        "run_records": with_duplicates(
            rng, [generate_run_record(rng) for _ in range(500)]
        ),
        "search_trials": [generate_trial_row(rng, trial_id) for trial_id in range(90)],
    }
    for name, rows in tables.items():
        write_table(data_dir, name, rows)
    return str(data_dir)


def skewed_key(rng, num_keys: int) -> int:
    return 1 if rng.random() < 1 / 3 else rng.randrange(num_keys)


def with_duplicates(rng, rows: list[dict]) -> list[dict]:
    rows = rows + rng.sample(rows, len(rows) // 5) + rows[:1] * (len(rows) // 4)
    return rng.sample(rows, len(rows))


def random_timestamp(rng) -> datetime:
    return datetime(2026, 1, 1) + timedelta(
        days=rng.randrange(-2, 2), microseconds=rng.choice([-1, 0])
    )


def generate_applicant_row(rng, applicant_id: int, extra_categories=()) -> dict:
    values_by_type = {
        "string": TEXTS + list(extra_categories),
        "double": NUMBERS + [rng.random()],
        "int": [None, 0, 1, 1],
    }
    row = {
        name: rng.choice(values_by_type.get(dtype, [applicant_id]))
        for name, dtype in APPLICATION_SCHEMA.items()
    }
    degenerate_columns = {"ext_source_1": [None, NAN], "amt_annuity": [None, 0.1]}
    return (
        row
        if extra_categories
        else row
        | {name: rng.choice(values) for name, values in degenerate_columns.items()}
    )


def generate_statement_row(rng) -> dict:
    return {
        name: rng.choice([None, NAN, 0.0, -8.0, 1.0, 8.0, 64.0])
        for name in STATEMENT_SCHEMA
    } | {
        "sk_id_prev": rng.randrange(9),
        "sk_id_curr": None if rng.random() < 0.05 else skewed_key(rng, 150),
        "months_balance": rng.choice([None, 0, -1, -2, -6, -7, -96]),
        "loaded_at": random_timestamp(rng),
    }


def generate_csv_file_row(rng, file_id: int) -> dict:
    dataset = rng.choice(["application", "application", "card", "card", "other"])
    schema = (STATEMENT_SCHEMA if dataset == "card" else APPLICATION_SCHEMA) | {
        "note": "string"
    }
    columns = rng.sample(list(schema), len(schema) - (rng.random() < 0.2))
    columns = [name for name in columns if name != "target" or rng.random() < 0.5]
    keys = [
        "1",
        "2",
        " 3",
        "+4",
        "5.0",
        "",
        "9223372036854775807",
        "9223372036854775808",
    ]
    values_by_type = {
        "string": CSV_TEXTS,
        "double": CSV_NUMBERS,
        "int": CSV_NUMBERS + ["2147483648"],
        "bigint": keys,
    }
    lines = [
        ",".join(rng.choice(["{}", '"{}"']).format(name.upper()) for name in columns)
    ]
    for _ in range(rng.choice([0, 12, 12])):
        fields = [rng.choice(values_by_type[schema[name]]) for name in columns] + [""]
        lines.append(
            ",".join(
                fields[
                    : rng.choice(
                        [0, 5, len(columns), len(columns), len(columns), len(fields)]
                    )
                ]
            )
        )
    line_end = rng.choice(["\n", "\r\n"])
    content = (
        rng.choice(["", "\ufeff"]) + line_end.join(lines) + rng.choice(["", line_end])
    )
    content = {0: None, 1: "", 2: "\ufeff", 3: content.lower()}.get(file_id, content)
    metadata = {
        "file_id": file_id,
        "dataset": dataset,
        "file_name": "f.csv",
        "arrived_at": random_timestamp(rng),
    }
    return metadata | {"content": content}


def generate_request_row(rng, request_id: int) -> dict:
    fields = [
        (name.upper(), rng.choice(JSON_VALUES))
        for name in MODEL_INPUTS
        if rng.random() < 0.98
    ]
    for _ in range(rng.randrange(3)):
        key = rng.choice(
            [
                "AMT_CREDIT",
                "AMT_CRED\\u0049T",
                "amt_credit",
                "",
                "caf\\u00e9",
                "end",
                "'",
            ]
        )
        fields.append((key, rng.choice(JSON_VALUES + BAD_JSON_VALUES)))
    body = (
        "{"
        + " ,\n".join(
            f'"{key}": {value}' for key, value in rng.sample(fields, len(fields))
        )
        + "}"
    )
    invalid_bodies = [None, "", "{}", "[]", "3", "null"]
    invalid_bodies += [
        f"[{body}]",
        body[:-1],
        body + "}",
        body + body,
        body.replace('"', "'"),
    ]
    return {
        "request_id": request_id,
        "received_at": random_timestamp(rng),
        "body": rng.choice(invalid_bodies + [body] * 45),
    }


def generate_random_tree(
    rng, max_depth: int, inputs: int = len(MODEL_INPUTS) - 1, stop: float = 0.1
) -> list[dict]:
    """Generate a random tree with the root first and the other nodes shuffled. Some leaves are unreachable."""
    nodes = []

    def build_subtree(remaining_depth: int) -> dict:
        nodes.append(node := {})
        if not remaining_depth or rng.random() < stop:
            node.update(leaf_value=rng.gauss(0, 0.3), cover=rng.randrange(1, 50))
        else:
            left = build_subtree(remaining_depth - 1)
            right = build_subtree(remaining_depth - 1)
            node.update(
                input_no=rng.randrange(inputs),
                threshold=rng.choice([0.0, 0.25, rng.gauss(0, 1)]),
            )
            node.update(
                left_node=id(left),
                right_node=id(right),
                cover=left["cover"] + right["cover"],
            )
        return node

    build_subtree(max_depth)
    nodes[1:] = rng.sample(nodes[1:], len(nodes) - 1)
    index_by_id = {id(node): index for index, node in enumerate(nodes)}
    return [
        node
        | {
            side: index_by_id.get(node.get(side))
            for side in ("left_node", "right_node")
        }
        for node in nodes
    ]


def model(rng, model_id: int, num_trees: int, max_depth: int) -> dict:
    return {
        "model_id": model_id,
        "saved_at": random_timestamp(rng),
        "base_margin": rng.gauss(0, 0.5),
        "inputs": [
            {"name": name, "median": rng.random(), "mean": 0.5, "scale": 2.0}
            for name in MODEL_INPUTS
        ],
        "trees": [generate_random_tree(rng, 0)]
        + [generate_random_tree(rng, max_depth) for _ in range(num_trees)],
    }


def score(rng) -> dict:
    return {
        "run_id": skewed_key(rng, 25),
        "dataset": rng.choice(["train", "test", "cv_train", "cv_test"]),
        "fold": rng.choice([None, 0, 1]),
        "sk_id_curr": skewed_key(rng, 130),
        "label": rng.choice([None, 0, 0, 0, 1, 1]),
        "score": rng.choice(
            [
                None,
                NAN,
                0.0,
                0.42,
                0.5,
                1.0,
                round(rng.random(), 1),
                rng.random(),
                rng.random(),
            ]
        ),
    }


def generate_run_record(rng) -> dict:
    return {
        "run_id": skewed_key(rng, 14),
        "experiment": rng.choice(["a", "a", "a", "A", "", "ü"] * 20 + ["rare"]),
        "kind": rng.choice(["param", "param", "metric", "metric", "tag"]),
        "entry_name": rng.choice(
            ["test_auc"] * 2
            + ["train_auc", "test_f1", "numeric_features", "flag_features"]
        ),
        "text_value": rng.choice([None, "", "A,B", " A , a,,A", "\tB,C", "1", "1.0"]),
        "metric_value": rng.choice([None, NAN, 0.0, 0.5, 0.75, 0.75, rng.random() / 2]),
        "logged_at": random_timestamp(rng),
    }


def generate_trial_row(rng, trial_id: int) -> dict:
    fields = ["fit_seconds", "score_seconds", "train_score", "test_score"]
    values = [None, NAN] + [0.1, 0.5, 0.7] * 8
    param_grid = {
        "max_depth": [None, "-1", "3"],
        "reg_alpha": ["1", "1.0"],
        "n_estimators": ["5", "8"],
    }
    param_names = rng.sample(list(param_grid), rng.randrange(4))
    return {
        "trial_id": trial_id,
        "search_id": skewed_key(rng, 20),
        "model_type": rng.choice(["leafwise_boosting", "random_forest"]),
        "params": [
            {"name": f"classifier__{name}", "setting": rng.choice(param_grid[name])}
            for name in param_names
        ],
        "folds": [
            {field: rng.choice(values) for field in fields}
            for _ in range(rng.choice([0, 1, 3, 3, 5]))
        ],
    }
