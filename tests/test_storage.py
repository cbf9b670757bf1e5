"""Tests for workspaces, snapshots and versioned tables."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from metaferry import Workspace, files, runtime
from metaferry.errors import (
    ConcurrentWriteError,
    MigrationError,
    MissingSnapshotError,
    MissingTablesError,
)
from metaferry.sources import snapshots, versioned
from metaferry.sources.tables import BIGINT, STRING, Table, struct
from tests.support import (
    GROUPS,
    TODAY,
    YESTERDAY,
    append_parquet_file,
    expected_rows,
    crash_in,
    create_df,
    group_row,
    collect_rows,
)

COUNTS_TABLE = Table(
    "counts", struct(name=STRING, total=BIGINT), required=("total",), key=("name",)
)
FUTURE_DATE = date(2052, 3, 28)


def create_counts_df(lake, *rows):
    return create_df(lake.spark, rows, COUNTS_TABLE.schema)


def write_groups_snapshot(lake, snapshot_date, *group_ids, **options):
    groups_df = create_df(lake.spark, map(group_row, group_ids), GROUPS.schema)
    return snapshots.write_snapshot(
        lake.workspace, GROUPS, groups_df, snapshot_date, **options
    )


def read_latest_group_ids(lake, run_date=TODAY):
    return collect_rows(
        snapshots.read_latest(lake.workspace, GROUPS, run_date), "entry_group_id"
    )


def test_output_shadows_input_and_is_readable_as_input(lake):
    lake.add(COUNTS_TABLE, ("a", 1), ("a", 1))
    assert collect_rows(lake.workspace.read(COUNTS_TABLE)) == expected_rows(
        ("a", 1), ("a", 1)
    )
    lake.workspace.adopt(COUNTS_TABLE).append(create_counts_df(lake, ("b", 2)))
    for workspace in (
        lake.workspace,
        Workspace(lake.spark, [str(lake.output), str(lake.input)]),
    ):
        assert collect_rows(workspace.read(COUNTS_TABLE)) == expected_rows(
            ("a", 1), ("b", 2)
        )


def test_missing_table_error_includes_table_name(lake):
    with pytest.raises(MissingTablesError, match="counts"):
        lake.workspace.read(COUNTS_TABLE)


def test_workspace_rejects_same_input_and_output_path(lake):
    with pytest.raises(ValueError, match="must differ"):
        Workspace(lake.spark, str(lake.input), f"file://{lake.input}/")


def test_write_fails_on_null_in_required_column(lake):
    table = lake.workspace.versioned(COUNTS_TABLE)
    with pytest.raises(Exception, match="counts.total is required"):
        table.append(create_counts_df(lake, ("a", None)))
    assert table.last_number() == 0


def test_snapshot_overwrites_only_its_date_partition(lake):
    write_groups_snapshot(lake, YESTERDAY, "old")
    write_groups_snapshot(lake, TODAY, "first try")
    write_groups_snapshot(lake, TODAY, "new")
    for _ in range(2):
        write_groups_snapshot(lake, TODAY, "extra", append="second-run")
    write_groups_snapshot(lake, FUTURE_DATE, "misdated")
    assert read_latest_group_ids(lake) == expected_rows("new", "extra")
    assert read_latest_group_ids(lake, YESTERDAY) == expected_rows("old")
    assert collect_rows(
        snapshots.read_newest(lake.workspace, GROUPS), "entry_group_id"
    ) == expected_rows("misdated")
    latest_files = snapshots.read_latest(lake.workspace, GROUPS, TODAY).inputFiles()
    assert all(f"created_at={TODAY}" in path for path in latest_files)


def test_empty_snapshot_clears_partition_and_is_skipped_by_read_latest(lake):
    lake.add(GROUPS, group_row("given", day=TODAY))
    write_groups_snapshot(lake, TODAY, "gone")
    assert collect_rows(write_groups_snapshot(lake, TODAY)) == expected_rows()
    with pytest.raises(MissingSnapshotError, match="entry_group_snapshots"):
        read_latest_group_ids(lake)
    write_groups_snapshot(lake, YESTERDAY, "old")
    assert read_latest_group_ids(lake) == expected_rows("old")


def test_pinned_workspace_reads_run_date_snapshot_even_if_empty(lake):
    write_groups_snapshot(lake, YESTERDAY, "old")
    write_groups_snapshot(lake, TODAY)
    assert (
        collect_rows(
            snapshots.read_latest(lake.workspace.pinned(GROUPS), GROUPS, TODAY)
        )
        == expected_rows()
    )


def test_new_snapshots_extend_input_history(lake):
    lake.add(
        GROUPS,
        group_row("old"),
        group_row("replaced", day=TODAY),
        group_row("kept", day=FUTURE_DATE),
    )
    write_groups_snapshot(lake, TODAY, "new")
    write_groups_snapshot(lake, FUTURE_DATE, "added", append="rerun")
    for workspace in (lake.workspace, lake.workspace.dry_run()):
        assert collect_rows(workspace.read(GROUPS), "entry_group_id") == expected_rows(
            "old", "new", "kept", "added"
        )
    assert read_latest_group_ids(lake) == expected_rows("new")
    assert read_latest_group_ids(lake, YESTERDAY) == expected_rows("old")


def test_input_table_shadows_later_input_directories(lake, tmp_path):
    lake.add(GROUPS, group_row("original"))
    append_parquet_file(
        tmp_path / "repaired", GROUPS, [group_row("repaired", day=TODAY)]
    )
    workspace = Workspace(lake.spark, [str(tmp_path / "repaired"), str(lake.input)])
    assert collect_rows(workspace.read(GROUPS), "entry_group_id") == expected_rows(
        "repaired"
    )


def test_prepared_table_is_cached_until_files_change(lake):
    calls = []

    def read_names():
        return collect_rows(
            lake.workspace.prepared(
                "names", COUNTS_TABLE, lambda df: calls.append(df) or df
            ),
            "name",
        )

    lake.add(COUNTS_TABLE, ("a", 1))
    assert read_names() == read_names() == expected_rows("a") and len(calls) == 1
    lake.add(COUNTS_TABLE, ("b", 1))
    assert read_names() == expected_rows("a", "b") and len(calls) == 2


def test_read_newest_and_read_latest_differ_on_unpartitioned_table(lake):
    lake.add(GROUPS, group_row("placeholder", day=date(1990, 1, 1)))
    assert (
        collect_rows(snapshots.read_newest(lake.workspace, GROUPS)) == expected_rows()
    )
    lake.add(GROUPS, group_row("misdated", day=FUTURE_DATE))
    assert read_latest_group_ids(lake) == expected_rows("placeholder")
    with pytest.raises(MissingSnapshotError, match="entry_group_snapshots"):
        read_latest_group_ids(lake, date(1989, 1, 1))


def test_append_does_not_commit_temporary_files_from_killed_write(lake):
    stale_task_dir = lake.output / "log" / "_temporary" / "0" / "task_1_0001_m_000000"
    stale_task_dir.mkdir(parents=True)
    pq.write_table(
        pa.table({"name": ["half"], "total": [1]}), stale_task_dir / "part-0.parquet"
    )
    lake.workspace.append("log", create_counts_df(lake, ("whole", 1)))
    assert collect_rows(
        lake.workspace.read_output("log", COUNTS_TABLE.schema)
    ) == expected_rows(("whole", 1))


def test_changes_apply_in_order_and_by_key(lake):
    table = lake.workspace.versioned(COUNTS_TABLE)
    table.replace(create_counts_df(lake, ("a", 1), ("b", 1), (None, 1)))
    initial_df = table.read()
    table.upsert(create_counts_df(lake, ("a", 2), (None, 2), ("c", 2)))
    table.delete(create_counts_df(lake, ("b",), ("c",)))
    table.append(create_counts_df(lake, ("a", 3), ("c", 3)))
    assert collect_rows(table.read()) == expected_rows(
        ("a", 2), ("a", 3), (None, 2), ("c", 3)
    )
    assert collect_rows(initial_df) == expected_rows(("a", 1), ("b", 1), (None, 1))


def test_append_is_idempotent_per_label(lake):
    table = lake.workspace.versioned(COUNTS_TABLE)
    table.append(create_counts_df(lake, ("a", 1)), "batch-1")
    assert collect_rows(
        table.append(create_counts_df(lake, ("again", 1)), "batch-1")
    ) == expected_rows(("a", 1))
    assert collect_rows(table.read()) == expected_rows(("a", 1))


def test_rejects_path_traversal_in_label(lake):
    with pytest.raises(ValueError, match="letters, digits"):
        lake.workspace.versioned(COUNTS_TABLE).append(
            create_counts_df(lake, ("a", 1)), "../elsewhere"
        )


def test_uncommitted_write_is_not_visible(lake):
    table = lake.workspace.versioned(COUNTS_TABLE)
    table.replace(create_counts_df(lake, ("old", 1)))
    with crash_in(files, "create"):
        table.replace(create_counts_df(lake, ("lost", 1)))
    assert collect_rows(table.read()) == expected_rows(("old", 1))
    (lake.output / "counts" / "_commits" / "00000002").touch()
    table.append(create_counts_df(lake, ("new", 1)))
    assert collect_rows(table.read()) == expected_rows(("old", 1), ("new", 1))


def test_concurrent_write_is_rejected_without_changing_table(lake, monkeypatch):
    first_writer, stale_writer = (
        lake.workspace.versioned(COUNTS_TABLE) for _ in range(2)
    )
    monkeypatch.setattr(stale_writer, "last_number", lambda: 0)
    first_writer.append(create_counts_df(lake, ("theirs", 1)))
    with pytest.raises(ConcurrentWriteError):
        stale_writer.append(create_counts_df(lake, ("mine", 1)))
    assert collect_rows(first_writer.read()) == expected_rows(("theirs", 1))


def test_commit_avoids_full_scan_of_commit_markers(lake, monkeypatch):
    table = lake.workspace.versioned(COUNTS_TABLE)
    table.replace(create_counts_df(lake, ("a", 1)))
    commits_dir = lake.output / "counts" / "_commits"
    for version in range(2, 3001):
        (commits_dir / f"{version:08d}").write_text(
            (commits_dir / "00000001").read_text()
        )
    accessed_paths, resolve = [], files._resolve
    monkeypatch.setattr(
        files,
        "_resolve",
        lambda spark, path: accessed_paths.append(path) or resolve(spark, path),
    )
    table.append(create_counts_df(lake, ("b", 1)), "batch-1")
    assert len(accessed_paths) < 40 and str(commits_dir) not in accessed_paths
    assert table.last_number() == 3001 and collect_rows(
        table.read(), "name"
    ) == expected_rows("a", "b")


def test_table_is_compacted_when_max_live_versions_is_exceeded(lake, monkeypatch):
    monkeypatch.setattr(versioned, "MAX_LIVE_VERSIONS", 2)
    table = lake.workspace.versioned(COUNTS_TABLE)
    for total in range(3):
        table.upsert(create_counts_df(lake, ("a", total)), f"batch-{total}")
    assert collect_rows(table.read()) == expected_rows(("a", 2))
    assert len({Path(path).parent for path in table.read().inputFiles()}) == 1
    assert len(table.superseded_folders()) == 3
    assert table.has("batch-0")


def test_materialize_writes_to_shared_folder(spark):
    shared_folder = files.qualify_path(spark, runtime.get_shared_folder(spark))
    for path in runtime.materialize(spark.range(3)).inputFiles():
        assert files.qualify_path(spark, path).startswith(shared_folder)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(MigrationError, match="spark.checkpoint.dir"):
        runtime.get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
