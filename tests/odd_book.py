"""Generate a small edge-case dataset covering all of the lender's tables.

All data is synthetic, including the deliberately malformed CSV lines and request bodies.
"""

import json
import random
from datetime import timedelta
from math import inf, nan
from pathlib import Path

from tests.building import SIMPLE_TREE, at, leaf, to_money, split, write_tables
from walletscore.sources.deliveries import HEADER
from walletscore.vocabulary import PREDICTORS

SKEWED_ACCOUNT_ID = 7
CATEGORIES = [
    "food",
    "Food",
    " food",
    "caf\u00e9",
    "cafe\u0301",
    "",
    "null",
    'a,"b"',
    None,
]
CATEGORIES += [
    "\uff5e",
    "\U0001f600",
    "memo " * 2000,
    *(f"shop {i}" for i in range(15)),
]


def generate_random_tree(rng: random.Random, depth: int) -> list[dict]:
    """Generate an unbalanced tree with few distinct thresholds, so some branches are unreachable."""
    if depth == 0 or rng.random() < 0.15:
        return leaf(
            *rng.choice([(0, 3), (5, 0), (rng.uniform(0.1, 9), rng.uniform(0.1, 9))])
        )
    children = generate_random_tree(rng, depth - 1), generate_random_tree(
        rng, depth - 1
    )
    return split(
        rng.choice(PREDICTORS), rng.choice([-5, 0, 1, 2, 3, 10, 40.5, 100]), *children
    )


def _log(rng: random.Random) -> list[dict]:
    rows = []
    for transaction_id in range(500):
        jitter = timedelta(
            microseconds=rng.choice([0, 0, 0, 1, -1, rng.randrange(10**11)])
        )
        ts = at("2024-07-02") + timedelta(days=5 * rng.randrange(75)) + jitter
        amount = rng.choice(
            [None, 0.1, 0.2, -0.3, 50, -50, 100, rng.randrange(-999, 99999) / 100]
        )
        rows.append(
            {
                "transaction_id": rng.choice([None, 1, *[transaction_id] * 10]),
                "account_id": rng.choice(
                    [None, *[SKEWED_ACCOUNT_ID] * 12, *range(-2, 22)]
                ),
                "customer_id": rng.choice([None, 1, 2, 3]),
                "amount": to_money(amount),
                "value": rng.choice([None, nan, inf, -inf, -0.0, 1e7, *range(5, 30)]),
                "ts": rng.choice([None, at("2025-03-01"), *[ts] * 20]),
                "channel_id": rng.choices(
                    [None, "app", "App", "kiosk"], [9, 200, 1, 1]
                )[0],
                "product_category": rng.choice(CATEGORIES),
                "country_code": rng.choice([None, 256, 256]),
                "provider_id": rng.choice([None, "p1", "p2"]),
                "fraud_result": rng.choice([None, 1, 2, *[0] * 12]),
                "loaded_at": ts + timedelta(days=rng.choice([-3, 0, 0, 0, 20, 200])),
            }
        )
    rows += [row | {"loaded_at": at("2025-06-16")} for row in rng.sample(rows, 40)]
    rows += [row | {"amount": to_money(7)} for row in rng.sample(rows, 15)]
    base_row = {"loaded_at": at("2025-06-01")}
    null_amount_rows = [
        base_row | {"account_id": 90, "transaction_id": 900, "ts": at("2025-01-05")}
    ]
    null_ts_rows = [
        base_row | {"account_id": 91, "amount": to_money(5), "fraud_result": 1}
    ]
    zero_sum_rows = [
        base_row
        | {"account_id": 92, "ts": at("2025-07-01 12:00"), "amount": to_money(amount)}
        for amount in (0.1, 0.2, -0.3)
    ]
    return rows + null_amount_rows + null_ts_rows + zero_sum_rows


def _generate_feed(rng: random.Random) -> list[tuple]:
    base_fields = ",7,3,12.5,12.50,2025-06-20T10:00:00Z,app,food,X,1,p,2,0".split(",")
    numbers = [
        "",
        "NA",
        '"NaN"',
        "null",
        "-0",
        '"8"',
        "007",
        "+1",
        " 1",
        "1.",
        ".5",
        "1.234",
    ]
    numbers += [
        "1e3",
        "ten",
        "\u0663",
        "#1",
        "1\0",
        "2147483648",
        "9223372036854775808",
    ]
    numbers += ["9" * 16, "9" * 17, "9" * 400, "0" * 60 + "1"]
    timestamps = [
        "2025-02-29 10:00:00",
        "2024-02-29 10:00:00",
        "2025-06-20T24:00:00",
        "2025-06-20",
        "",
    ]
    timestamps += [
        f"2025-03-09 02:30:00{suffix}"
        for suffix in ("", "+18:00", "-18:01", "+05:60", ".5-03:30")
    ]
    timestamps += [
        "2025-06-20 10:00:00.123456",
        "2025-06-20 10:00:00.1234567",
        "2025-06-20 10:00:60",
    ]
    timestamps += ["0000-01-01 00:00:00", "1500-03-01 00:00:00", "9999-12-31 23:59:59"]
    strings = [
        '"a,b"',
        '"say ""hi"""',
        '""',
        '""""',
        'a"b',
        '"a"b',
        '"open',
        " padded ",
        "back\\",
    ]
    strings += [
        '"back\\"',
        "#hash",
        "a\rb",
        '"a\rb"',
        "\\N",
        "Null",
        "\0",
        '""",x"',
        '"a"" ,""b"',
    ]
    strings += ["\t", '" "', '"' + "long, memo " * 3000 + '"']
    lines = [
        "",
        "1;2;3",
        "1,2,3",
        ",".join(base_fields) + ",",
        ",".join(HEADER),
        "TransactionId",
        " ",
    ]
    lines += ["," * 12]
    for col_idx in range(13):
        for value in (
            timestamps
            if col_idx == 5
            else strings if col_idx in (6, 7, 8, 10) else numbers
        ):
            fields = [str(rng.choice([1, 2, 3, rng.randrange(2000)])), *base_fields[1:]]
            lines.append(",".join([*fields[:col_idx], value, *fields[col_idx + 1 :]]))
    rng.shuffle(lines)
    files = {
        "001": "2025-06-25",
        "d\u00e9j\u00e0 vu=1%.csv": "2025-06-21",
        "c/d.csv": "2025-06-25",
    }
    files["last.csv"] = "2025-06-30"
    rows = []
    for offset, (file_name, delivery_date) in enumerate(files.items()):
        for line_no, line in enumerate(
            [",".join(HEADER), *lines[offset :: len(files)]], start=1
        ):
            rows.append((len(rows), file_name, line_no, at(delivery_date), line))
    return rows


def generate_request_bodies(rng: random.Random) -> list[str | None]:
    valid_body = '{"amount_mean": 500, "max_velocity": 2, "avg_momentum": -0.7}'
    bodies = [
        None,
        "",
        "null",
        "{}",
        "[]",
        "7",
        '"x"',
        f"[{valid_body}]",
        f" \n{valid_body}\t\r\n",
    ]
    bodies += [
        valid_body + suffix
        for suffix in (
            " x",
            "}",
            "]",
            ",",
            f",{valid_body}",
            valid_body,
            ', "a": 1',
            "\0",
        )
    ]
    bodies += [
        valid_body[:-1],
        valid_body.replace('"', "'"),
        valid_body.upper(),
        "\ufeff" + valid_body,
        "\f" + valid_body,
    ]
    values = "0 1 0.8 -0.0 1.01 -0.01 1E-1 2e2 1e999 1e-999 NaN -Infinity 01 1. .5 +1".split()
    values += [
        f'"{text}"'
        for text in ("0.1", " 1 ", r"\t1", r"1\n", r"\u0031", "", "NaN", "1d")
    ]
    values += ['"01"', '"+1"', "9" * 1500, "null", "true", "[1]", '{"threshold": 1}']
    for name in (*PREDICTORS, "threshold", "Threshold", "thr\\u0065shold"):
        for value in values:
            bodies.append(f'{valid_body[:-1]}, "{name}": {value}}}')
            bodies.append(f'{{"{name}": {value}, {valid_body[1:]}')
    bodies.append(f'{valid_body[:-1]}, "note": {json.dumps(chr(34) + "}] " * 7000)}}}')
    for _ in range(300):
        offset = rng.randrange(len(valid_body))
        bodies.append(
            valid_body[:offset]
            + rng.choice('{}[]",:\\ 0e-\n')
            + valid_body[offset + rng.randrange(2) :]
        )
    return bodies


def _generate_requests(rng: random.Random) -> list[tuple]:
    rows = [
        (
            request_id,
            at("2025-06-22") + timedelta(minutes=450 * rng.randrange(24)),
            body,
        )
        for request_id, body in enumerate(generate_request_bodies(rng))
    ]
    return rows + rng.sample(rows, 30) + [rows[8]] * 300


def _generate_predictors(rng: random.Random) -> dict:
    finite_values = [
        -5,
        0,
        1,
        2,
        3,
        10,
        40.5,
        100,
        500,
        1e300,
        rng.uniform(-9, 120),
        rng.uniform(-9, 120),
    ]
    return {
        name: rng.choice([None, nan, inf, *finite_values * 4]) for name in PREDICTORS
    }


def _generate_applicants(rng: random.Random) -> list[dict]:
    timestamps = [
        None,
        at("2025-03-01"),
        at("2020-01-01"),
        at("2025-02-28 23:59:59.999999"),
    ]
    timestamps += [at("2024-07-02") + timedelta(days=25 * step) for step in range(15)]
    return [
        _generate_predictors(rng)
        | {
            "applicant_id": applicant_id,
            "account_id": rng.choice(
                [None, 90, 91, 404, *[SKEWED_ACCOUNT_ID] * 6, *range(8)]
            ),
            "applied_at": rng.choice(timestamps),
            "threshold": rng.choice(
                [None, None, nan, -0.1, 1.5, 0, 0.1, 0.35, 0.5, 0.8, 1]
            ),
        }
        for applicant_id in range(150)
    ]


def _generate_training_rows(rng: random.Random) -> list[dict]:
    rows = [
        _generate_predictors(rng) | {"account_id": account_id}
        for account_id in range(123)
    ]
    for row in rows:
        row["max_velocity"] = rng.randrange(6)
        row["is_high_risk"] = int(
            rng.random() < (0.8 if row["max_velocity"] < 2 else 0.1)
        )
    return rows


def _audit(rng: random.Random) -> list[dict]:
    timestamps = [
        "2024-12-31 23:59:59.999999",
        "2025-01-01",
        "2025-02-01",
        "2025-03-09 01:02:03.000004",
    ]
    rows = [
        _generate_predictors(rng)
        | {
            "logged_at": at(rng.choice(timestamps)),
            "threshold": rng.choice([None, 0.1, *[0.5] * 5, 0.8]),
            "is_high_risk": rng.choice([None, *[0, 1] * 5]),
            "probability": rng.choice(
                [None, nan, 0.1001, 0.1002, *[0.1, 0.5, 0.8] * 4]
            ),
        }
        for _ in range(150)
    ]
    return rows + rows[:10] + [{"logged_at": at("2025-05-05")}]


def generate_registry_tables(rng: random.Random) -> dict[str, list[tuple]]:
    """Generate model versions 1, 2 (champion after an earlier rollback to 1) and 5 (staging)."""
    forests = {1: [SIMPLE_TREE], 2: [leaf(1, 2)], 5: []}
    for version in (2, 5):
        forests[version] += [generate_random_tree(rng, 6) for _ in range(6)]
    trees = [
        (version, nodes) for version, forest in forests.items() for nodes in forest
    ]
    centroids = [[1, -0.5, 0], [-0.5, 0, 0], [-0.5, 3, 2]]
    return {
        "model_versions": [
            (version, at("2025-01-01"), len(forest), 6, 1)
            for version, forest in forests.items()
        ],
        "forest_trees": [(100 - i, *tree) for i, tree in enumerate(trees)],
        "model_aliases": [
            (1, "champion", 1, at("2025-01-01")),
            (9, "Champion", 5, at("2025-01-02")),
            (2, "champion", 2, at("2025-02-01")),
            (4, "champion", 1, at("2025-03-01")),
            (7, "champion", 2, at("2025-06-01")),
            (8, "staging", 5, at("2025-06-02")),
        ],
        "labelers": [
            (8, at("2025-01-01"), [30, 14, 900], [25, 20, 2000], centroids, 0),
            (3, at("2025-02-01"), [20, 10, 500], [30, 10, 1000], centroids[::-1], 2),
            (
                1,
                at("2025-03-01"),
                [20, 10, 500],
                [30, 10, 1000],
                [centroids[1], *centroids[:2]],
                1,
            ),
        ],
    }


def write_edge_case_tables(output_dir: Path, seed: int = 1) -> str:
    rng = random.Random(seed)
    return write_tables(
        output_dir,
        txn_log=_log(rng),
        txn_feed=_generate_feed(rng),
        score_requests=_generate_requests(rng),
        applicants=_generate_applicants(rng),
        training_rows=_generate_training_rows(rng),
        audit_log=_audit(rng),
        **generate_registry_tables(rng),
    )
