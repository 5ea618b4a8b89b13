from datetime import date
from functools import partial
from types import SimpleNamespace

import pytest

from tests.building import SIMPLE_TREE, at, make_df, write_tables
from walletscore.models.forest import FittedForest, ForestParams, collect_nodes
from walletscore.models.labeler import Labeler
from walletscore.session import run_concurrently, run_pipelined
from walletscore.sources.audit import read_audit
from walletscore.sources.batches import BatchTable
from walletscore.sources.registry import MissingModelError, Registry
from walletscore.sources.snapshots import SNAPSHOT_SCHEMA, SnapshotTable
from walletscore.sources.storage import (
    FileSystem,
    append_table,
    materialize,
    scratch_scope,
    get_shared_folder,
    write_table,
)
from walletscore.sources.tables import table_path
from walletscore.sources.upserts import UpsertTable


def test_materialize_writes_to_shared_folder(spark):
    (file,) = materialize(spark.range(0, 3, 1, 1)).inputFiles()
    assert get_shared_folder(spark).removeprefix("file:") in file


def test_scratch_scope_deletes_only_its_own_files(spark):
    unscoped_df = materialize(spark.range(3))
    with scratch_scope():
        (scoped_df,) = run_concurrently(spark, [lambda: materialize(spark.range(3))])
        files = scoped_df.inputFiles()
    assert not any(FileSystem(spark, file).exists(file) for file in files)
    assert unscoped_df.count() == 3


def make_stub_session(master: str, conf: dict) -> SimpleNamespace:
    """Return a stub SparkSession for a cluster with fake addresses."""
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    configured_session = make_stub_session(
        "yarn", {"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert get_shared_folder(configured_session) == "hdfs:///shared/walletscore"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_stub_session("yarn", {}))


def test_write_table_does_not_overwrite_existing_table(spark, tmp_path):
    stored_df = write_table(spark.range(3), str(tmp_path / "table"))
    with pytest.raises(Exception, match="already exists"):
        write_table(spark.range(5), str(tmp_path / "table"))
    assert stored_df.count() == 3


def test_batch_writes_are_idempotent_and_atomic(spark, tmp_path):
    folder = tmp_path / "odd name"
    table = BatchTable(spark, str(folder), "id bigint")
    assert table.read().count() == 0
    spark.range(90, 99).write.parquet(str(folder / "batch-0" / "attempt-that-crashed"))
    assert not table.has(0)
    for batch_no, batch_df in [
        (0, spark.range(2)),
        (0, spark.range(50)),
        (10, spark.range(2, 3)),
    ]:
        table.write(batch_no, batch_df)
    assert table.batch_numbers() == [0, 10]
    assert sorted(row.id for row in table.read().collect()) == [0, 1, 2]


def test_pipelined_steps_complete_in_order_and_stop_on_failure(spark):
    completed = []

    def run_step(step_no: int, await_turn) -> None:
        if step_no == 5:
            raise ConnectionError
        await_turn()
        completed.append(step_no)

    with pytest.raises(ConnectionError):
        run_pipelined(
            spark, (partial(run_step, step_no) for step_no in range(9)), at_once=3
        )
    assert completed == [0, 1, 2, 3, 4]


def test_upsert_keeps_latest_row_and_compacts_batches(spark, tmp_path):
    schema = "key int, text string"
    table = UpsertTable(spark, str(tmp_path), schema, "key", max_folders=3)
    batches = {
        0: [(1, "a"), (2, "a")],
        1: [(2, None), (3, "b")],
        4: [(3, "c")],
        5: [],
        6: [(4, "d")],
    }
    expected = {}
    for batch_no, rows in batches.items():
        table.upsert(batch_no, make_df(spark, schema, rows))
        table.upsert(batch_no, make_df(spark, schema, [(1, "repeated")]))
        expected |= {key: (key, text, batch_no) for key, text in rows}
        assert sorted(table.read().collect()) == sorted(expected.values())
    assert all("/batch-6/" in file for file in table.read().inputFiles())
    assert table.changes(6).collect() == [(4, "d", 6)]
    assert table.read(make_df(spark, "key int", [(3,), (9,)])).collect() == [
        (3, "c", 4)
    ]
    with pytest.raises(ValueError, match="after batch 6"):
        table.upsert(2, make_df(spark, schema, []))


def test_keyed_read_prunes_partitions_and_partitioning_is_immutable(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), "id bigint", "id", part="id % 3")
    table.upsert(0, spark.range(9))
    matched_df = table.read(spark.range(4, 5))
    assert matched_df.collect() == [(4, 0)] and all(
        "/part=1/" in file for file in matched_df.inputFiles()
    )
    with pytest.raises(ValueError, match="is laid out by"):
        UpsertTable(spark, str(tmp_path), "id bigint", "id", part="id % 4").read()


def test_read_audit_raises_when_trail_is_missing(spark, tmp_path):
    for folder in (tmp_path, tmp_path / "absent"):
        with pytest.raises(FileNotFoundError, match="no audit trail"):
            read_audit(spark, str(folder))


def test_snapshot_overwrite_preserves_other_cutoff_partitions(spark, tmp_path):
    may, june = date(2025, 5, 1), date(2025, 6, 1)
    table = SnapshotTable(spark, str(tmp_path))
    table.write(
        make_df(spark, SNAPSHOT_SCHEMA, [(1, may, 1), (1, june, 2), (2, june, 1)])
    )
    may_mtimes = {
        file: file.stat().st_mtime_ns
        for file in (tmp_path / "cutoff=2025-05-01").rglob("*")
    }
    table.write(make_df(spark, SNAPSHOT_SCHEMA, [(1, june, 5)]))
    assert may_mtimes == {
        file: file.stat().st_mtime_ns
        for file in (tmp_path / "cutoff=2025-05-01").rglob("*")
    }
    spark.range(1).write.parquet(str(tmp_path / "cutoff=2025-05-01" / "revision=3"))
    assert sorted(row[:3] for row in table.read().collect()) == [
        (1, may, 1),
        (1, june, 5),
    ]
    assert table.cutoffs() == [may, june]


def test_truncated_audit_row_is_padded_with_nulls(spark, tmp_path):
    # Synthetic audit trail whose last row is intentionally truncated.
    (tmp_path / "trail.csv").write_text(
        "logged_at,amount_mean,max_velocity,avg_momentum,threshold,is_high_risk,probability\n"
        "2025-01-01T00:00:00.000001Z,1.5,2.0"
    )
    assert read_audit(spark, str(tmp_path)).first()[1:] == (
        1.5,
        2,
        None,
        None,
        None,
        None,
    )


@pytest.fixture
def registry(spark, odd_book, tmp_path):
    return Registry(spark, odd_book).copy_to(str(tmp_path))


def test_resolve_returns_latest_assignment_of_exact_alias(registry):
    assert registry.resolve()[:2] == (7, 2)
    registry.set_alias(1)
    assert registry.resolve()[:2] == (10, 1)
    assert registry.resolve("staging")[:2] == (8, 5)
    assert registry.table("model_aliases").count() == 7
    with pytest.raises(MissingModelError, match="version 3"):
        registry.set_alias(3)


def test_orphaned_trees_are_not_served_or_included_in_new_version(spark, registry):
    orphan_df = make_df(spark, "forest_trees", [(500, 6, SIMPLE_TREE)])
    append_table(orphan_df, table_path(registry.path, "forest_trees"))
    with pytest.raises(MissingModelError, match="version 6"):
        registry.set_alias(6)
    forest = registry.load_forest(5)
    nodes = collect_nodes(registry.trees_of(5))
    assert registry.register(FittedForest(ForestParams(6, 6, 1), nodes, forest)) == 7
    assert registry.load_forest(7).scores_like(forest)
    registered = registry.table("model_versions").collect()
    assert sorted(row.model_version for row in registered) == [1, 2, 5, 7]


def test_load_champion_raises_when_aliased_model_is_missing(spark, tmp_path):
    path = write_tables(tmp_path, model_aliases=[(1, "champion", 4, at("2025-01-01"))])
    with pytest.raises(MissingModelError, match="version 4"):
        Registry(spark, path).load_champion()


def test_labeler_round_trip_is_lossless(spark, tmp_path):
    registry = Registry(spark, str(tmp_path))
    with pytest.raises(MissingModelError):
        registry.current_labeler()
    labeler = Labeler(
        [1 / 3, 2e-300, -0.1], [1.0, 7e22, 0.3], [[0.1 + 0.2, 1.0, 2.0]] * 2, 1
    )
    saved = [registry.save_labeler(labeler) for _ in range(2)]
    assert registry.labelers() == saved
    assert registry.current_labeler().labeler_id == 2
