from random import Random

import pyarrow.parquet as pq

from tests import brute_force
from tests.building import at, collect_by_key, make_df, to_money, collect_rows
from tests.comparing import assert_same_rows
from walletscore.jobs.ingest import (
    export_in_time_order,
    ingest_deliveries,
    merge_deliveries,
)
from walletscore.plans.book import read_log
from walletscore.plans.ingest import validate_requests
from walletscore.sources.deliveries import HEADER, parse_lines
from walletscore.sources.requests import validate_bodies
from walletscore.sources.tables import TRANSACTION_COLUMNS, table_path

# The CSV lines and request bodies in this file are synthetic; some are deliberately malformed.
VALID_LINE = "1,2,3,-4.5,4.50,2025-06-20T10:00:00Z,app,food,XTS,999,p1,2,0"


def make_csv_line(**overrides: str) -> str:
    return ",".join(
        (dict(zip(TRANSACTION_COLUMNS, VALID_LINE.split(","))) | overrides).values()
    )


def parse_and_collect(spark, lines):
    return collect_by_key(
        parse_lines(make_df(spark, "line string", [(line,) for line in lines])), "line"
    )


def test_parsing_casts_fields_and_converts_timestamps_to_utc(spark):
    cases = [
        ("ts", "2025-06-20 10:00:00", at("2025-06-20 10:00")),
        ("ts", "2025-06-20T01:00:00.25+03:00", at("2025-06-19 22:00:00.25")),
        ("amount", '"-0012.3"', to_money("-12.3")),
        ("account_id", '"NULL"', None),
        ("product_category", '"5"" nail, bent\\"', '5" nail, bent\\'),
        ("channel_id", " App ", " App "),
    ]
    rows = parse_and_collect(
        spark, [make_csv_line(**{name: text}) for name, text, _ in cases]
    )
    for name, text, expected in cases:
        row = rows[make_csv_line(**{name: text})]
        assert (row["reason"], row[name]) == (None, expected)


def test_rejection_reason_is_the_first_error_in_the_line(spark):
    expected_reasons = {
        VALID_LINE + ",": "shape",
        make_csv_line(channel_id='"open'): "shape",
        make_csv_line(channel_id='a"b', amount="x"): "shape",
        make_csv_line(transaction_id="NA", amount="x"): "transaction_id",
        make_csv_line(amount="1.005", ts=""): "amount",
        make_csv_line(value="9" * 400): "value",
        make_csv_line(ts="2025-02-30 00:00:00"): "ts",
        make_csv_line(fraud_result="2147483648"): "fraud_result",
    }
    rows = parse_and_collect(spark, [*expected_reasons, "", ",".join(HEADER)])
    assert {line: row["reason"] for line, row in rows.items()} == expected_reasons


def test_delivered_files_are_loaded_and_bad_lines_quarantined(spark, tmp_path):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    (inbox / "unix day+1%.csv").write_text(
        "\n".join([",".join(HEADER), VALID_LINE, "", "cut,short"])
    )
    windows_lines = [",".join(HEADER), make_csv_line(transaction_id="2"), ""]
    (inbox / "windows.csv").write_bytes("\r\n".join(windows_lines).encode("utf-8-sig"))
    loaded_df = ingest_deliveries(spark, str(inbox), str(tmp_path / "out"))
    source_files = {
        txn_id: row["file_name"]
        for txn_id, row in collect_by_key(loaded_df, "transaction_id").items()
    }
    assert source_files == {1: "unix day+1%.csv", 2: "windows.csv"}
    assert collect_rows(
        spark.read.parquet(str(tmp_path / "out" / "rejected_lines"))
    ) == [{"file_name": "unix day+1%.csv", "line": "cut,short", "reason": "shape"}]


def test_merge_is_idempotent_after_an_interrupted_write(spark, odd_book, tmp_path):
    paths = (
        table_path(odd_book, "txn_log"),
        table_path(odd_book, "txn_feed"),
        str(tmp_path),
    )
    first_df = merge_deliveries(spark, *paths)
    first_df.limit(3).write.parquet(
        str(tmp_path / "log" / "batch-2" / "attempt-that-was-stopped")
    )
    rerun_df = merge_deliveries(spark, *paths)
    assert_same_rows(
        rerun_df.drop("origin").toArrow(), first_df.drop("origin").toArrow()
    )
    assert {row.origin for row in first_df.collect()} == {"kept", "updated", "inserted"}
    assert {row.origin for row in rerun_df.collect()} == {"kept", "updated"}


def test_export_writes_all_rows_in_order_across_files(spark, odd_book, tmp_path):
    log_df = read_log(spark, odd_book)
    export_in_time_order(log_df, str(tmp_path / "export"))
    tables = [
        pq.read_table(file) for file in sorted((tmp_path / "export").glob("*.parquet"))
    ]
    assert len(tables) > 1
    assert tables[0].column_names == [*log_df.columns, "row_no"]
    row_numbers = [row_no for table in tables for row_no in table["row_no"].to_pylist()]
    assert row_numbers == list(range(1, log_df.count() + 1))


def test_request_validation_matches_known_results(spark):
    other_fields = '"max_velocity": 1000, "avg_momentum": -0.5'
    expected = {
        f'{{"amount_mean": "1.5", {other_fields}, "note": 1}}': (None, 1.5, 0.5),
        f'{{"amount_mean": 1, {other_fields}, "threshold": 1, "amount_mean": 2}}': (
            None,
            2,
            1,
        ),
        f'{{"amount_mean": "plenty", {other_fields}}}': ("amount_mean", None, None),
        f'{{"amount_mean": true, {other_fields}, "threshold": null}}': (
            "amount_mean,threshold",
            None,
            None,
        ),
        f'{{"amount_mean": 1, {other_fields}, "threshold": 1.01}}': (
            "threshold",
            None,
            None,
        ),
        f'{{"amount_mean": 1, {other_fields}}} again': ("body", None, None),
    }
    requests_df = make_df(spark, "body string, sent string", zip(expected, expected))
    rows = validate_bodies(requests_df).collect()
    assert {
        row.sent: (row.errors, row.amount_mean, row.threshold) for row in rows
    } == expected


def test_validation_ignores_large_unknown_fields_and_rejects_malformed_json(spark):
    fields = '"amount_mean":1,"max_velocity":2,"avg_momentum":3'
    long_key = '"' + 'k\\"' * 30_000
    expected_errors = {
        f'null,"members":{{{fields}}}': "body",
        f'{{{fields}}},"members":{{{fields}}}': "body",
        f'{{{long_key}":1,"note":{{{long_key}" : []}},{fields}}}': None,
        f'{{{long_key}\\x":1,{fields}}}': "body",
        f'{{"note":{"[" * 5000}{"]" * 5000},{fields}}}': None,
        f'{{"note":"{"x" * 21_000_000}",{fields}}}': None,
    }
    validated_df = validate_bodies(
        make_df(spark, "no int, body string", enumerate(expected_errors))
    )
    assert sorted(validated_df.select("no", "errors").collect()) == list(
        enumerate(expected_errors.values())
    )


def test_validation_of_fuzzed_bodies_matches_reference_parser(spark):
    rng = Random(0)
    fuzz_tokens = [
        *"{}[]\",: \n\\'0-e.",
        "null",
        "NaN",
        '"members":',
        '"threshold":',
        '"a":{}',
        "\x0b",
    ]
    bodies = ["{}", " { } ", "[]", "{,}", '{"corrupt":1}']
    for _ in range(6000):
        tokens = '{ "amount_mean" : 1 , "max_velocity" : "2" , "avg_momentum" : 3e1 }'.split()
        for _ in range(rng.randint(1, 3)):
            pos = rng.randrange(len(tokens) + 1)
            tokens[pos : pos + rng.randrange(2)] = rng.choices(
                fuzz_tokens, k=rng.randrange(3)
            )
        bodies.append("".join(tokens))
    actual = collect_by_key(
        validate_bodies(make_df(spark, "no int, body string", enumerate(bodies))), "no"
    )
    assert sum(row["accepted"] for row in actual.values()) > 300
    for i, body in enumerate(bodies):
        expected = brute_force.validate_request(body)
        assert {name: actual[i][name] for name in expected} == expected, body


def test_validation_matches_reference_parser(spark, any_book):
    expected = brute_force.load_validated_requests(any_book)
    actual = collect_by_key(validate_requests(spark, any_book), "request_id")
    assert actual.keys() == expected.keys()
    for request_id, row in actual.items():
        assert row == {name: expected[request_id][name] for name in row}, expected[
            request_id
        ]["body"]
