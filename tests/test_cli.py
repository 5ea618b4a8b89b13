import json
import shutil

import pytest

from walletscore.cli import build_parser, main
from walletscore.plans.ingest import restore_deliveries
from walletscore.sources.audit import read_audit
from walletscore.sources.deliveries import HEADER
from walletscore.sources.registry import Registry
from walletscore.sources.tables import table_path


def run(command: str, *flags: str, **options: object) -> None:
    option_args = (
        f"--{name.replace('_', '-')}={value}" for name, value in options.items()
    )
    main([command, *flags, *option_args])


def test_end_to_end_from_csv_files_to_audit_replay(spark, book, tmp_path):
    registry_dir = tmp_path / "registry"
    audit_dir = tmp_path / "audit"
    deliveries_path = restore_deliveries(spark, book)
    run(
        "train",
        deliveries=deliveries_path,
        registry=registry_dir,
        output=tmp_path / "train",
        as_of="2025-07-01",
        window_days=7,
        clusters=4,
    )
    (record,) = Registry(spark, str(registry_dir)).table("runs").collect()
    assert (record.job, record.model_version, record.labeler_id) == ("train", 1, 1)
    assert (record.n_estimators, record.window_days, record.n_clusters) == (100, 7, 4)
    assert 0 <= record.roc_auc <= 1
    assert not Registry(spark, str(registry_dir)).alias_history()

    run("challenge", holdout=table_path(book, "training_rows"), registry=registry_dir)
    applicants_path = table_path(book, "applicants")
    run(
        "score-applicants",
        applicants=applicants_path,
        registry=registry_dir,
        output=tmp_path / "a",
        audit=audit_dir,
    )
    log_path = table_path(book, "txn_log")
    run(
        "score-accounts",
        log=log_path,
        registry=registry_dir,
        output=tmp_path / "b",
        audit=audit_dir,
        threshold=0.3,
    )
    paths = {"registry": registry_dir, "output": tmp_path / "c", "audit": audit_dir}
    run("score-requests", requests=table_path(book, "score_requests"), **paths)
    run(
        "replay-audit",
        audit=audit_dir,
        registry=registry_dir,
        output=tmp_path / "findings",
    )
    assert read_audit(spark, str(audit_dir)).count() > 200
    assert spark.read.parquet(str(tmp_path / "findings")).isEmpty()


def test_stream_drains_inbox_using_champion_after_rollback(
    spark, odd_book, tmp_path, capsys
):
    registry = Registry(spark, odd_book).copy_to(str(tmp_path / "registry"))
    run("promote", registry=registry.path, version=1)
    (tmp_path / "inbox").mkdir()
    shutil.copy(table_path(odd_book, "score_requests"), tmp_path / "inbox")
    run(
        "stream",
        "--drain",
        job="score",
        inbox=tmp_path / "inbox",
        registry=registry.path,
        output=tmp_path / "out",
    )
    responses_df = spark.read.json(f"{tmp_path}/out/responses/*/*")
    assert responses_df.select("model_version").dropna().distinct().collect() == [(1,)]
    assert "logged_at" in capsys.readouterr().out


def test_jsonl_stream_writes_audit_log_and_replay_detects_tampering(
    spark, odd_book, tmp_path
):
    # Synthetic requests: one with an envelope, one without, and one truncated.
    body = json.dumps(
        {"amount_mean": 7, "max_velocity": 2, "avg_momentum": 3, "threshold": 0}
    )
    envelope = json.dumps(
        {"request_id": 1, "received_at": "2020-01-01T00:00:00Z", "body": body}
    )
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / "calls.json").write_text(
        f"{envelope}\n{envelope}\n\n{body}\n{envelope[:9]}\n"
    )
    paths = {"registry": odd_book, "audit": tmp_path / "audit"}
    source_options = {"inbox": tmp_path / "inbox", "format": "json"}
    run(
        "stream",
        "--drain",
        job="score",
        output=tmp_path / "out",
        **source_options,
        **paths,
    )
    responses = spark.read.json(f"{tmp_path}/out/responses/*/*").collect()
    assert sorted(response.outcome for response in responses) == [
        "denied",
        "denied",
        "invalid",
    ]
    assert read_audit(spark, str(paths["audit"])).count() == 2

    header, row, *_ = max(
        (f.read_text() for f in paths["audit"].glob("*.csv")), key=len
    ).split()
    (paths["audit"] / "altered.csv").write_text(
        f"{header}\n{row.replace(',1,', ',0,')}\n"
    )
    run("replay-audit", output=tmp_path / "findings", **paths)
    assert [
        x.finding for x in spark.read.parquet(f"{tmp_path}/findings").collect()
    ] == ["decision"]


def test_stream_loads_raw_csv_and_keeps_latest_record(spark, tmp_path, capsys):
    lines = [
        f"1,2,3,{amount},,2025-06-01T00:00:00Z,,,,,,," for amount in ("11.11", "22.22")
    ]
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / "day 1.csv").write_text(
        "\r\n".join([",".join(HEADER), *lines, ""])
    )
    source_options = {"inbox": tmp_path / "inbox", "format": "csv"}
    run("stream", "--drain", job="load", output=tmp_path / "out", **source_options)
    stdout = capsys.readouterr().out
    assert "22.22" in stdout and "day 1.csv" in stdout and "11.11" not in stdout


def test_reports_missing_path_argument(capsys):
    with pytest.raises(SystemExit):
        build_parser().parse_args(["ingest", "--output=somewhere"])
    assert "--deliveries" in capsys.readouterr().err
