import pytest

from tests.building import (
    at,
    collect_by_key,
    make_df,
    to_money,
    collect_rows,
    read_rows,
)
from walletscore.jobs.score import score_accounts
from walletscore.operators.windows import with_trailing_windows
from walletscore.plans.book import AS_OF
from walletscore.sources.logs import conform_log
from walletscore.sources.tables import table_path


def test_offsets_are_converted_and_naive_timestamps_are_utc(spark):
    expected = {
        "2025-03-09T02:30:00Z": at("2025-03-09 02:30"),
        "2025-03-09 02:30:00": at("2025-03-09 02:30"),
        "2025-03-09 02:30:00.5-05:00": at("2025-03-09 07:30:00.5"),
        "2025-03-09 02:30:00 +0300": at("2025-03-08 23:30"),
        "2025-03-09 02:30:00 Europe/Paris": at("2025-03-09 01:30"),
        "2025-03-09": at("2025-03-09"),
        "yesterday": None,
    }
    log_df = conform_log(
        make_df(spark, "ts string, text string", zip(expected, expected))
    )
    assert {row["text"]: row["ts"] for row in collect_rows(log_df)} == expected


def test_timestamp_ntz_is_read_as_utc_and_nan_becomes_null(spark):
    log_df = spark.range(2).selectExpr(
        "TIMESTAMP_NTZ '2025-03-09 02:30:00' AS TransactionStartTime",
        "if(id = 0, 0.1D, double('nan')) AS Amount",
    )
    assert collect_rows(conform_log(log_df)) == [
        {"ts": at("2025-03-09 02:30"), "amount": amount}
        for amount in (to_money(0.1), None)
    ]


def test_trailing_windows_reject_floating_point_amounts(spark):
    log_df = make_df(
        spark, "transaction_id int, account_id int, ts timestamp, amount double", []
    )
    with pytest.raises(TypeError, match="conform_log"):
        with_trailing_windows(log_df)


@pytest.mark.usefixtures("as_if_huge")
def test_csv_export_with_string_ids_produces_the_same_decisions(
    spark, odd_book, tmp_path
):
    def format_field(value, template="{}"):
        return "" if value is None else template.format(value)

    lines = [
        f"{format_field(row['amount'])},other,{format_field(row['account_id'], 'wallet_{}')},"
        f"{format_field(row['ts'])},{format_field(row['transaction_id'], 'txn_{:04}')}"
        for row in read_rows(odd_book, "txn_log")
    ]
    export_path = tmp_path / "export.csv"
    export_path.write_text(
        "\n".join(["Amount,Note,AccountId,TransactionStartTime,TransactionId", *lines])
    )

    def score_and_collect(log_path, run_name):
        output_dir = str(tmp_path / run_name)
        scored_df = score_accounts(
            spark, str(log_path), odd_book, output_dir, f"{output_dir}/audit", AS_OF
        )
        return collect_by_key(scored_df, "account_id")

    expected = score_and_collect(table_path(odd_book, "txn_log"), "stored")
    assert score_and_collect(export_path, "exported") == {
        f"wallet_{account_id}": row | {"account_id": f"wallet_{account_id}"}
        for account_id, row in expected.items()
    }
