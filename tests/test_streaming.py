"""Tests that streaming output is independent of micro-batch boundaries and crash timing."""

import os
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta

import pytest

from metaferry import ENTRY_GROUP, TARGET, Inputs, Workspace
from metaferry.functions.audit import AuditFilter
from metaferry.jobs import views
from metaferry.operators import hierarchy
from metaferry.sources import snapshots, tables
from metaferry.sources.versioned import VersionedTable
from metaferry.streaming import audit, consumers, inventory, usage
from metaferry.streaming.journal import Journal
from metaferry.streaming.runner import Schedule
from tests.support import (
    GROUPS,
    NOON,
    TEMPLATES,
    TODAY,
    YESTERDAY,
    task_body,
    aspect_name,
    expected_rows,
    bindings,
    audit_log_row,
    crash_in,
    create_df,
    group_name,
    group_row,
    project_row,
    collect_rows,
    task_row,
    template_name,
    template_row,
)

LOG = tables.AUDIT_LOG
QUEUE = tables.TASK_MESSAGES
ONE_FILE_PER_BATCH = Schedule(max_files_per_batch=1)
OLD_TIMESTAMP = NOON - timedelta(days=20)


def dead_letters(lake):
    return lake.stored("dead_letters", "task_id", "reason")


@pytest.mark.parametrize("job", [audit.export_audit_log, audit.refresh_interactions])
def test_append_streams_process_each_file_once(lake, job):
    duplicate_row = audit_log_row()
    lake.add(LOG, duplicate_row, audit_log_row("StarEntry"))
    assert job(lake.workspace).count() == 1
    lake.add(LOG, duplicate_row, audit_log_row(at=OLD_TIMESTAMP))
    result_df = job(lake.workspace)
    assert collect_rows(result_df, "log_date") == expected_rows(
        NOON.date(), NOON.date(), OLD_TIMESTAMP.date()
    )
    assert all("log_date=" in path for path in result_df.inputFiles())
    assert sorted(job(lake.workspace).inputFiles()) == sorted(result_df.inputFiles())


def test_scheduled_stream_processes_new_files_until_stopped(lake):
    def wait_for_active_query():
        while not lake.spark.streams.active:
            assert not future.done(), future.exception()
            time.sleep(0.1)
        return lake.spark.streams.active[0]

    lake.add(LOG, audit_log_row())
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            audit.stream_access_summary, lake.workspace, Schedule("0.2 seconds")
        )
        query = wait_for_active_query()
        try:
            query.processAllAvailable()
            lake.add(LOG, audit_log_row(), audit_log_row())
            # Wait twice: the first call may return after a trigger that ran before the file arrived.
            query.processAllAvailable()
            query.processAllAvailable()
        finally:
            query.stop()
    assert collect_rows(future.result(), "total_calls") == expected_rows(3)


def test_backfilled_file_is_processed_regardless_of_modification_time(lake):
    lake.add(LOG, audit_log_row())
    audit.export_audit_log(lake.workspace)
    existing_files = set(lake.input.rglob("part-*"))
    lake.add(LOG, audit_log_row(at=OLD_TIMESTAMP))
    (backfilled_file,) = set(lake.input.rglob("part-*")) - existing_files
    os.utime(backfilled_file, (OLD_TIMESTAMP.timestamp(), OLD_TIMESTAMP.timestamp()))
    assert audit.export_audit_log(lake.workspace).count() == 2


def test_log_without_tracked_entries_exports_empty_table(lake, tmp_path):
    lake.add(LOG, audit_log_row("StarEntry"))
    assert (
        collect_rows(audit.export_audit_log(lake.workspace, str(tmp_path / "own")))
        == expected_rows()
    )
    assert (tmp_path / "own" / "commits").exists()


def test_stored_calls_are_read_instead_of_raw_log(lake):
    duplicate_row = audit_log_row(resource=group_name("g") + "/entries/e")
    lake.add(
        LOG,
        duplicate_row,
        audit_log_row("StarEntry"),
        audit_log_row(at=OLD_TIMESTAMP, principal=None),
    )
    lake.add(LOG, duplicate_row)
    calls_from_log = collect_rows(lake.inputs.calls)
    audit.store_calls(lake.workspace, ONE_FILE_PER_BATCH)
    assert (
        collect_rows(lake.inputs.calls) == calls_from_log
        and calls_from_log.total() == 2
    )
    assert all(
        "/calls.parquet/log_date=" in path for path in lake.inputs.calls.inputFiles()
    )
    assert Inputs(lake.workspace, since=NOON.date()).calls.count() == 1


def test_calls_include_log_files_added_since_last_store(lake):
    duplicate_row = audit_log_row(principal="user:early")
    lake.add(LOG, duplicate_row)
    audit.store_calls(lake.workspace)
    lake.add(LOG, duplicate_row, audit_log_row(principal="user:late"))
    assert collect_rows(lake.inputs.calls, "principal") == expected_rows(
        "user:early", "user:late"
    )
    assert (
        sum("/audit_log.parquet/" in path for path in lake.inputs.calls.inputFiles())
        == 1
    )


def test_daily_usage_recomputes_only_partitions_with_new_rows(lake):
    def refresh_usage():
        read_filter = AuditFilter(methods=("GetEntry", "Ping"))
        return usage.daily_usage_from_export(lake.workspace, audit_filter=read_filter)

    duplicate_row = audit_log_row(
        at=OLD_TIMESTAMP, resource=group_name("g"), status=7, permissions=["DATA_WRITE"]
    )
    lake.add(LOG, duplicate_row, audit_log_row("Ping"), audit_log_row("ListTags"))
    (unchanged_file,) = [
        path for path in refresh_usage().inputFiles() if str(NOON.date()) in path
    ]
    lake.add(LOG, duplicate_row, audit_log_row(at=OLD_TIMESTAMP, principal=None))
    with crash_in(Workspace, "write_partitions", after=True):
        refresh_usage()
    report_df = refresh_usage()
    assert collect_rows(report_df) == expected_rows(
        (OLD_TIMESTAMP.date(), "p1", "ENTRY", 2, 1, 1, 1, 1),
        (NOON.date(), "p1", "", 1, 0, 0, 1, 0),
    )
    assert unchanged_file in report_df.inputFiles()
    assert sorted(refresh_usage().inputFiles()) == sorted(report_df.inputFiles())


def test_access_summary_counts_replayed_batch_once(lake):
    lake.add(
        LOG,
        audit_log_row(),
        audit_log_row(principal=None),
        audit_log_row(principal="user:bob"),
    )
    with crash_in(VersionedTable, "upsert", after=True):
        audit.stream_access_summary(lake.workspace)
    lake.add(LOG, audit_log_row(at=OLD_TIMESTAMP), audit_log_row(principal=None))
    summary_df = audit.stream_access_summary(lake.workspace)
    assert collect_rows(
        summary_df, "principal", "total_calls", "data_read_calls"
    ) == expected_rows(("user:ann", 2, 2), (None, 0, 2), ("user:bob", 1, 1))


def test_hourly_calls_drop_late_duplicates_and_update_past_hours(lake):
    old_row = audit_log_row(at=OLD_TIMESTAMP, insert_id="reused")
    lake.add(LOG, old_row, old_row, audit_log_row(insert_id="reused"))
    audit.stream_hourly_calls(lake.workspace)
    late_row = audit_log_row(
        at=OLD_TIMESTAMP + timedelta(minutes=59), permissions=["DATA_WRITE"], status=9
    )
    lake.add(LOG, old_row, late_row)
    with crash_in(Journal, "add", after=True):
        audit.stream_hourly_calls(lake.workspace)
    with crash_in(VersionedTable, "replace", after=True):
        audit.stream_hourly_calls(lake.workspace)
    assert collect_rows(audit.stream_hourly_calls(lake.workspace)) == expected_rows(
        (OLD_TIMESTAMP, "ENTRY", 2, 1, 1), (NOON, "ENTRY", 1, 0, 0)
    )


def test_write_after_transfer_date_alerts_once(lake):
    def make_write_event(timestamp, insert_id):
        entry_name = group_name("g") + "/entries/e"
        return audit_log_row(
            resource=entry_name,
            at=timestamp,
            permissions=["ADMIN_WRITE"],
            insert_id=insert_id,
        )

    lake.add(GROUPS, group_row("g", TARGET, OLD_TIMESTAMP.date()), group_row("g"))
    lake.add(TEMPLATES)
    lake.add(
        LOG,
        make_write_event(NOON, "late"),
        make_write_event(OLD_TIMESTAMP, "same day"),
        audit_log_row(resource=group_name("g")),
    )
    with crash_in(Journal, "add", after=True):
        audit.stream_transferred_write_alerts(lake.workspace, TODAY)
    lake.add(LOG, make_write_event(NOON, "late"))
    alerts_df = audit.stream_transferred_write_alerts(lake.workspace, TODAY)
    assert collect_rows(alerts_df, "insert_id", "transferred_on") == expected_rows(
        ("late", OLD_TIMESTAMP.date())
    )


def test_late_arriving_snapshot_does_not_overwrite_newer_state(lake):
    lake.add(GROUPS)
    lake.add(TEMPLATES, template_row("t", public=False, day=TODAY))
    inventory.stream_resource_inventory(lake.workspace, TODAY)
    lake.add(TEMPLATES, template_row("t", TARGET, day=YESTERDAY))
    inventory_df = inventory.stream_resource_inventory(lake.workspace, TODAY)
    assert collect_rows(inventory_df) == expected_rows(
        ("TAG_TEMPLATE", template_name("t"), YESTERDAY, TODAY, YESTERDAY, False, False)
    )


def test_latest_enqueued_project_task_takes_precedence(lake):
    def make_project_task(task_id, project_number, minute, project_id="p1", day=TODAY):
        body = {
            "project_id": project_id,
            "project_number": project_number,
            "created_at": str(day),
        }
        return task_row(task_id, "projects", body, minute)

    lake.add(tables.HIERARCHY_NODES, ("1", "organization"), ("p1", "project", "1"))
    lake.add(
        QUEUE,
        make_project_task(1, 11, minute=9),
        make_project_task(2, 5, 0, "adrift"),
        make_project_task(3, "x", 0),
    )
    lake.add(
        QUEUE,
        make_project_task(4, 44, minute=1),
        make_project_task(5, 55, minute=1, day=YESTERDAY),
    )
    result_df = consumers.consume_project_tasks(lake.workspace, ONE_FILE_PER_BATCH)
    assert collect_rows(result_df, "created_at", "project_number") == expected_rows(
        (TODAY, 11), (YESTERDAY, 55)
    )
    assert collect_rows(lake.inputs.latest_projects, "ancestry") == expected_rows(
        ((("ORGANIZATION", "1"),),)
    )
    assert dead_letters(lake) == expected_rows((2, "missing_node"), (3, "bad_value"))


def test_project_batches_traverse_hierarchy_once_and_preserve_existing_files(
    lake, monkeypatch
):
    walk_up_calls, walk_up = [], hierarchy.walk_up
    monkeypatch.setattr(
        hierarchy,
        "walk_up",
        lambda nodes: walk_up_calls.append(nodes) or walk_up(nodes),
    )
    lake.add(tables.HIERARCHY_NODES, ("p1", "project"), ("p2", "project"))
    existing_files = set()
    for number in (1, 2):
        body = {
            "project_id": f"p{number}",
            "project_number": number,
            "created_at": str(TODAY),
        }
        lake.add(QUEUE, task_row(number, "projects", body))
        result_df = consumers.consume_project_tasks(lake.workspace)
        assert result_df.count() == number and existing_files < set(
            result_df.inputFiles()
        )
        existing_files = set(result_df.inputFiles())
    assert len(walk_up_calls) == 1


def test_project_upsert_preserves_other_projects_in_partition(lake):
    table = tables.PROJECT_SNAPSHOTS
    projects_df = create_df(
        lake.spark, [project_row("p1", 1), project_row("p2", 2)], table.schema
    )
    snapshots.write_snapshot(lake.workspace, table, projects_df, TODAY)
    body = {"project_id": "p1", "project_number": 11, "created_at": str(TODAY)}
    lake.add(tables.HIERARCHY_NODES, ("p1", "project"))
    lake.add(QUEUE, task_row(1, "projects", body))
    result_df = consumers.consume_project_tasks(lake.workspace)
    assert collect_rows(result_df, "project_id", "project_number") == expected_rows(
        ("p1", 11), ("p2", 2)
    )


def test_overlapping_search_results_are_deduplicated(lake):
    def make_search_task(task_id, day):
        body = {"scope": "p1", "resource_type": "entry_group", "created_at": str(day)}
        return task_row(task_id, "resources", body)

    lake.add(
        tables.SOURCE_CATALOG, (group_name("g"), 3), (group_name("moved"), 3, True)
    )
    lake.add(QUEUE, make_search_task(1, YESTERDAY))
    with crash_in(Workspace, "append", after=True):
        consumers.consume_resource_tasks(lake.workspace)
    lake.add(QUEUE, make_search_task(2, YESTERDAY), make_search_task(3, TODAY))
    result_df = consumers.consume_resource_tasks(lake.workspace)
    assert collect_rows(result_df, "resource_id", "created_at") == expected_rows(
        ("g", YESTERDAY), ("g", TODAY)
    )

    inventory_df = inventory.stream_resource_inventory(lake.workspace, TODAY)
    assert collect_rows(inventory_df, "first_seen", "last_seen") == expected_rows(
        (YESTERDAY, TODAY)
    )


def test_name_is_mapped_once_target_resource_exists(lake):
    first_task = task_row(1, "names", task_body("t", "TagTemplate"))
    lake.add(tables.TARGET_CATALOG)
    lake.add(QUEUE, first_task)
    assert collect_rows(
        consumers.consume_name_tasks(lake.workspace), "outcome"
    ) == expected_rows("not_found")
    lake.add(tables.TARGET_CATALOG, (aspect_name("t_us"), "MIGRATED"))
    lake.add(QUEUE, first_task, task_row(2, "names", task_body("t", "TagTemplate")))
    outcomes_df = consumers.consume_name_tasks(lake.workspace)
    assert collect_rows(outcomes_df, "outcome", "task_count") == expected_rows(
        ("processed", 2)
    )
    assert collect_rows(lake.inputs.mappings) == expected_rows(
        ("TAG_TEMPLATE", template_name("t"), aspect_name("t_us"))
    )


def test_registered_view_reflects_name_consumer_upserts(lake):
    lake.add(GROUPS, group_row("g"), group_row("given"))
    lake.add(tables.MAPPINGS[ENTRY_GROUP], (group_name("given"), "x"))
    views.register_resource_view(lake.workspace, ENTRY_GROUP)
    for task_id, target_name in enumerate([group_name("g_us"), group_name("g")]):
        lake.add(tables.TARGET_CATALOG, (target_name, "MIGRATED"))
        lake.add(QUEUE, task_row(task_id, "names", task_body("g")))
        consumers.consume_name_tasks(lake.workspace)
        view_df = lake.spark.table("entry_groups")
        assert collect_rows(view_df, "target_resource_name") == expected_rows(
            "x", target_name
        )
        assert collect_rows(view_df) == collect_rows(
            views.build_resource_view(lake.workspace, ENTRY_GROUP)
        )


def test_one_policy_row_is_kept_per_resource_and_system(lake):
    def make_policy_task(task_id, system, day):
        return task_row(
            task_id,
            "policies",
            task_body("g", system=system) | {"created_at": str(day)},
        )

    lake.add(
        tables.SOURCE_CATALOG,
        (group_name("g"), 3, None, None, bindings(reader=["ann"])),
    )
    lake.add(tables.TARGET_CATALOG)
    lake.add(
        QUEUE,
        make_policy_task(1, "SOURCE", TODAY),
        make_policy_task(2, "TARGET", YESTERDAY),
    )
    lake.add(QUEUE, make_policy_task(3, "SOURCE", YESTERDAY))
    result_df = consumers.consume_policy_tasks(lake.workspace, ONE_FILE_PER_BATCH)
    assert collect_rows(result_df.drop("resource_name")) == expected_rows(
        ("SOURCE", (("reader", ("ann",)),), TODAY), ("TARGET", (), YESTERDAY)
    )


def test_state_consumers_share_one_catalog_and_apply_each_task_once(lake):
    template_body = task_body("t", "TagTemplate")
    transfer_task = task_row(2, "transfer", template_body)
    lake.add(
        tables.SOURCE_CATALOG,
        (template_name("t"), 2),
        (template_name("t"), 2),
        ("other", 1),
    )
    lake.add(QUEUE, task_row(1, "publish", task_body("t", None)), transfer_task)
    consumers.consume_publish_tasks(lake.workspace)
    with crash_in(VersionedTable, "upsert", after=True):
        consumers.consume_transfer_tasks(lake.workspace)

    missing_resource_task = task_row(4, "transfer", task_body("absent", "TagTemplate"))
    lake.add(
        QUEUE,
        transfer_task,
        task_row(3, "transfer", template_body),
        missing_resource_task,
        task_row(5, "clean_up", template_body),
    )
    counts_df = consumers.consume_transfer_tasks(lake.workspace)
    assert collect_rows(
        counts_df, "processed", "already_transferred", "failed"
    ) == expected_rows((1, 1, 0), (0, 0, 1))
    assert dead_letters(lake) == expected_rows((4, "error"))
    flags = collect_rows(
        lake.inputs.source_catalog, "transferred", "is_publicly_readable"
    )
    assert flags == expected_rows((True, True), (None, None))

    consumers.consume_clean_up_tasks(lake.workspace)
    assert collect_rows(lake.inputs.source_catalog, "resource_name") == expected_rows(
        "other"
    )
