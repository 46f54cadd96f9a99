"""Tests for publishing, isolation, recovery and maintenance of warehouse tables."""

import time
from pathlib import Path

import pytest

from starforge.operators import merge
from starforge.runtime.frames import ddl, literal_rows
from starforge.runtime.parallel import run_parallel
from starforge.runtime.scratch import materialize, scratch_scope
from starforge.warehouse import runs
from starforge.warehouse.compaction import compact
from starforge.warehouse.fixed import build_calendar
from starforge.warehouse.store import Run, RunSupersededError, Warehouse
from starforge.warehouse.table import Table
from tests.support.compare import rows_of

COLOURS = Table("colours", {"id": "int", "colour": "string"}, key=("id",))


def sync_colours(run, *rows):
    source_df = literal_rows(run.spark, rows, ddl(COLOURS.columns))
    return run.write(
        COLOURS, merge.synchronize(source_df, run.read(COLOURS), ["id"], ["colour"])
    )


def publish(warehouse, *rows):
    with warehouse.start() as run:
        return sync_colours(run, *rows)


def test_reads_return_latest_row_per_key_across_deletes_and_compaction(warehouse):
    versions = [
        [(1, "red"), (2, "red"), (3, "red")],
        [(1, "blue"), (3, "red"), (4, "red")],
        [(1, None), (2, "green"), (4, "red")],
    ]
    snapshots = []
    for rows in versions:
        publish(warehouse, *rows)
        snapshots.append(warehouse.snapshot())
    assert compact(warehouse, [COLOURS]) == [COLOURS]
    snapshots.append(warehouse.snapshot())

    assert [rows_of(snapshot.read(COLOURS)) for snapshot in snapshots] == [
        *versions,
        versions[-1],
    ]
    assert [snapshot.row_count(COLOURS) for snapshot in snapshots] == [3] * 4
    assert len(snapshots[-1].parts[COLOURS.name]) == 1
    assert rows_of(snapshots[2].changes(COLOURS, after_run=2), "id", "action") == [
        (1, "updated"),
        (2, "inserted"),
        (3, "deleted"),
    ]


def test_compaction_skips_large_part_and_preserves_data_and_change_feed(
    warehouse, monkeypatch
):
    base_rows = [(row_id, "grey") for row_id in range(10, 200)]
    publish(warehouse, *base_rows, (1, "red"), (2, "red"))
    publish(warehouse, *base_rows, (2, "blue"), (3, "red"), (4, "red"))
    publish(warehouse, *base_rows, (1, "green"), (2, "blue"), (3, "blue"))
    before = warehouse.snapshot()
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Run, "written", lambda *_: 1 / 0)
        compact(warehouse, [COLOURS])
    assert warehouse.snapshot().parts == before.parts
    with warehouse.start(), pytest.raises(runs.RunInProgressError):
        compact(warehouse, [COLOURS])

    compact(warehouse, [COLOURS])
    after = warehouse.snapshot()
    assert after.parts[COLOURS.name][:-1] == before.parts[COLOURS.name][:1]
    assert rows_of(after.read(COLOURS)) == rows_of(before.read(COLOURS))
    assert after.row_count(COLOURS) == 193
    assert after.file_count(COLOURS) < before.file_count(COLOURS)
    assert not after.changed_since(COLOURS, before.run_id)
    for run_id in (1, 2, 3):
        changes = [
            rows_of(snapshot.changes(COLOURS, run_id), "id", "run")
            for snapshot in (before, after)
        ]
        assert changes[0] == changes[1]


def test_unchanged_rows_are_not_rewritten(warehouse):
    publish(warehouse, (1, "red"), (2, None))
    counts = publish(warehouse, (1, "red"), (2, None))
    assert (counts["unchanged"], len(warehouse.snapshot().parts[COLOURS.name])) == (
        2,
        1,
    )


def test_failed_run_publishes_neither_rows_nor_state(warehouse):
    publish(warehouse, (1, "red"))
    with pytest.raises(ZeroDivisionError), warehouse.start() as run:
        sync_colours(run, (1, "blue"))
        run.state["position"] = "7"
        assert rows_of(run.read(COLOURS)) == [(1, "blue")]
        assert rows_of(warehouse.runs.entries(), "status") == [
            ("Running",),
            ("Success",),
        ]
        raise ZeroDivisionError("halfway")
    assert rows_of(warehouse.read(COLOURS)) == [(1, "red")]
    assert warehouse.snapshot().state == {}
    assert rows_of(warehouse.runs.entries(), "run_id", "status", "error_message") == [
        (1, "Success", None),
        (2, "Failed", "ZeroDivisionError: halfway"),
    ]


def test_only_one_concurrent_start_succeeds(spark, warehouse):
    def try_start_run():
        try:
            return warehouse.start()
        except runs.RunInProgressError:
            return None

    (active_run,) = filter(None, run_parallel(spark, *[try_start_run] * 8))
    active_run.stop_heartbeat()
    assert rows_of(warehouse.runs.entries(), "run_id") == [(1,)]


def test_heartbeats_renew_lease_and_superseded_run_cannot_publish(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(runs, "HEARTBEAT_SECONDS", 0.1)
    concurrent_writer = Warehouse(spark, warehouse.location, lease_seconds=2)
    slow_run = warehouse.start()
    sync_colours(slow_run, (1, "red"))
    time.sleep(2.1)
    with pytest.raises(runs.RunInProgressError):
        concurrent_writer.start()

    slow_run.stop_heartbeat()
    time.sleep(2.5)
    publish(concurrent_writer, (1, "blue"))
    with pytest.raises(RunSupersededError):
        slow_run.publish()
    assert rows_of(warehouse.read(COLOURS)) == [(1, "blue")]


def test_run_ids_are_sequential(warehouse):
    for expected_run_id in range(1, 12):
        with warehouse.start() as run:
            assert run.run_id == expected_run_id
    with pytest.raises(ValueError, match="trigger"):
        warehouse.start("Whim")


def test_intermediate_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    with scratch_scope(spark):
        materialized_dfs = run_parallel(
            spark, *[lambda: materialize(spark.range(3))] * 2
        )
        files = [
            Path(df.inputFiles()[0].removeprefix("file://")) for df in materialized_dfs
        ]
        assert all(file.exists() for file in files)
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", "/")
    assert all(
        file.is_relative_to(checkpoint_dir) and not file.exists() for file in files
    )


def test_calendar(spark):
    calendar_df = build_calendar(spark)
    summary = rows_of(calendar_df, "count(*)", "min(date_key)", "max(date_key)")
    assert summary == [(4018, 20200101, 20301231)]
    leap_day_df = calendar_df.filter("date_key = 20200229").drop(
        "date_key", "full_date"
    )
    assert rows_of(leap_day_df) == [(29, 2, "February", 1, 2020, "Saturday", True)]
    weekend_df = calendar_df.filter("is_weekend").select("weekday_name").distinct()
    assert rows_of(weekend_df) == [("Saturday",), ("Sunday",)]
