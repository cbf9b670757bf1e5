"""Tests for batch job output, idempotency and crash recovery."""

from datetime import timedelta
from pathlib import Path

import pytest

from metaferry import ENTRY_GROUP, TARGET, Inputs, Workspace, files
from metaferry.errors import MissingTablesError
from metaferry.jobs import (
    gather,
    history,
    imports,
    maintenance,
    migrate,
    views,
    workflows,
)
from metaferry.operators.policies import fetch_policies, repair_keys
from metaferry.sources import tables
from metaferry.sources.versioned import VersionedTable
from tests.support import (
    GROUP_MAPPINGS,
    GROUPS,
    NOON,
    TEMPLATE_MAPPINGS,
    TEMPLATES,
    TODAY,
    YESTERDAY,
    append_parquet_file,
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
    settings,
    template_name,
    template_row,
)

SCOPE = "organizations/1"
OLD = "oldcatalog.api.example"
NEW = "newcatalog.api.example"


@pytest.fixture
def company(lake):
    """Seed the lake with live exports of a partial migration and yesterday's project snapshot."""
    lake.add(
        tables.SERVICE_RECORDS,
        ("//x/projects/p1", "projects/9", OLD),
        ("//x/projects/p1", "projects/1", NEW),
        ("//x/projects/adrift", "projects/2", OLD),
        ("//x/projects/p1", "projects/pending", OLD),
        ("//x/projects/other", "projects/3", "blobs.api.example"),
    )
    nodes = [("1", "organization"), ("5", "folder", "1"), ("p1", "project", "5")]
    lake.add(tables.HIERARCHY_NODES, *nodes)
    lake.add(tables.PROJECT_SNAPSHOTS, project_row())
    pending_row = (
        group_name("pending"),
        3,
        None,
        None,
        bindings(reader=["ann"]),
        "notes",
    )
    lake.add(
        tables.SOURCE_CATALOG,
        pending_row,
        pending_row,
        (group_name("moved"), 3, True),
        (group_name("moved") + "/entries/e", 1),
        (group_name("moved2"), 3, False),
        (template_name("private"), 2, False, False),
        (group_name("foreign", "adrift"), 3, False),
        ("nonsense", 3),
    )
    lake.add(
        tables.TARGET_CATALOG,
        (group_name("pending"), "MIGRATED"),
        (group_name("moved"), "TRANSFERRED", bindings(owner=["bob"])),
        (aspect_name("private"), None),
        (aspect_name("private_us"), "MIGRATED"),
    )
    return lake


@pytest.fixture
def dashboard(lake):
    """Seed the lake with the input tables for the analytics views."""
    lake.add(
        tables.AUDIT_LOG,
        audit_log_row(permissions=["DATA_READ", "ADMIN_READ"]),
        audit_log_row("StarEntry"),
    )
    lake.add(tables.IAM_POLICIES, (group_name("g"), "SOURCE", bindings(reader=["ann"])))
    lake.add(GROUPS, group_row("g"))
    for table in (TEMPLATES, GROUP_MAPPINGS, TEMPLATE_MAPPINGS):
        lake.add(table)
    return lake


def add_public_template(lake):
    """Add a public template whose migrated copy uses the fallback name due to a name collision."""
    lake.add(tables.SOURCE_CATALOG, (template_name("open"), 2, False, True))
    conflicting_row = (aspect_name("open"), None)
    migrated_row = (aspect_name("open_us"), "MIGRATED")
    lake.add(tables.TARGET_CATALOG, conflicting_row, migrated_row)


def match_done_marker(stage):
    return lambda spark, path: path.endswith(f"/{stage}.done")


def test_project_discovery_stores_ancestry_and_reject_reasons(company):
    for day in (YESTERDAY, TODAY, TODAY):
        snapshot_df = gather.discover_projects(company.workspace, day)
    ancestry = (("FOLDER", "5"), ("ORGANIZATION", "1"))
    assert collect_rows(snapshot_df) == expected_rows(
        ("p1", 1, True, True, ancestry, TODAY)
    )
    assert company.stored("project_snapshots.parquet", "created_at") == expected_rows(
        YESTERDAY, TODAY
    )
    reject_reasons = {
        "projects": "missing_node",
        "service_records": "bad_project_number",
    }
    for name, reason in reject_reasons.items():
        assert company.stored(
            f"rejects/{name}/run={TODAY}", "reject_reason"
        ) == expected_rows(reason)


def test_name_mapping_recovers_from_crash_between_table_writes(company):
    add_public_template(company)
    gather.discover_resources(company.workspace, TODAY)
    assert company.stored("rejects/resources", "resource_name") == expected_rows(
        "nonsense"
    )
    with crash_in(
        VersionedTable, "replace", lambda store, *_: store.table == TEMPLATE_MAPPINGS
    ):
        gather.map_resource_names(company.workspace, TODAY)

    merged_df = gather.map_resource_names(company.workspace, TODAY)
    assert collect_rows(merged_df, "target_resource_name", "is_new") == expected_rows(
        (group_name("pending"), False),
        (group_name("moved"), False),
        (aspect_name("open_us"), True),
    )
    assert company.stored("names_not_found", "resource_name") == expected_rows(
        group_name("moved2")
    )
    view_df = company.spark.table("tag_templates")
    assert collect_rows(
        view_df, "tag_template_id", "target_resource_name"
    ) == expected_rows(("open", aspect_name("open_us")), ("private", None))
    rerun_df = gather.map_resource_names(company.workspace, TODAY)
    assert collect_rows(rerun_df, "is_new") == expected_rows(False, False, False)


def test_daily_run_resumes_without_duplicating_policies(company, monkeypatch):
    add_public_template(company)
    with crash_in(files, "touch", match_done_marker("collect_policies")):
        workflows.daily_gather_run(company.workspace, SCOPE, TODAY)
    for completed_stage in (
        "discover_projects",
        "discover_resources",
        "map_resource_names",
    ):
        monkeypatch.setattr(
            gather, completed_stage, lambda *_: pytest.fail("ran a finished stage")
        )

    result_df = workflows.daily_gather_run(company.workspace, SCOPE, TODAY)
    assert collect_rows(result_df, "resource_name", "grants") == expected_rows(
        (group_name("pending"), "reader=ann"),
        (group_name("moved"), "owner=bob"),
        (group_name("moved2"), None),
        (template_name("open"), ""),
        (template_name("private"), None),
    )
    assert company.inputs.policies.count() == 3

    tomorrow = TODAY + timedelta(days=1)
    gather.collect_policies(company.workspace, SCOPE, tomorrow, [ENTRY_GROUP], [TARGET])
    assert company.inputs.policies.count() == 4


def test_daily_run_returns_no_rows_for_empty_export(company, tmp_path):
    append_parquet_file(tmp_path / "empty", tables.SERVICE_RECORDS, [])
    workspace = Workspace(company.spark, [str(tmp_path / "empty"), str(company.input)])
    assert (
        collect_rows(workflows.daily_gather_run(workspace, SCOPE, TODAY))
        == expected_rows()
    )
    assert collect_rows(
        Inputs(workspace, TODAY).latest_projects, "created_at"
    ) == expected_rows(YESTERDAY)


def test_extended_history_is_visible_to_other_sessions_through_views(company):
    company.add(GROUPS, group_row("pending"), group_row("replaced", day=TODAY))
    company.add(GROUP_MAPPINGS, *[(group_name("old"), "x")] * 2)
    company.add(
        tables.IAM_POLICIES, (group_name("pending"), "SOURCE", bindings(reader=["ann"]))
    )
    company.add(TEMPLATES)
    company.add(TEMPLATE_MAPPINGS)
    other_session = company.spark.newSession()

    def count_in_other_session():
        counts_df = other_session.sql(
            "SELECT count(*), count(target_resource_name) FROM entry_groups"
        )
        return tuple(counts_df.first())

    with crash_in(gather, "discover_resources"):
        history.extend_stored_history(company.workspace, SCOPE, TODAY)
    assert count_in_other_session() == (2, 0)
    assert collect_rows(
        history.extend_stored_history(company.workspace, SCOPE, TODAY)
    ) == expected_rows(
        ("project_snapshots", YESTERDAY, 1, 1, None),
        ("project_snapshots", TODAY, 0, 1, None),
        ("entry_group_snapshots", YESTERDAY, 1, 1, None),
        ("entry_group_snapshots", TODAY, 1, 3, None),
        ("tag_template_snapshots", TODAY, 0, 1, None),
        ("entry_group_mappings", None, 2, 4, None),
        ("iam_policies", None, 1, 3, None),
        ("entry_groups_view", YESTERDAY, 1, 1, 0),
        ("entry_groups_view", TODAY, 1, 3, 1),
        ("tag_templates_view", TODAY, 0, 1, 1),
    )
    assert count_in_other_session() == (4, 3)
    gather.discover_resources(company.workspace, TODAY)
    assert count_in_other_session() == (4, 3)
    gather.discover_resources(company.workspace, TODAY + timedelta(days=1))
    assert count_in_other_session() == (7, 5)


def test_dry_run_does_not_modify_shared_views(company):
    gather.discover_resources(company.workspace, TODAY)
    company.add(GROUP_MAPPINGS)
    views.register_resource_view(company.workspace, ENTRY_GROUP)
    gather.map_resource_names(company.workspace.dry_run(), TODAY)
    for view, mapped_count in (("entry_groups", 0), ("dry_run_entry_groups", 2)):
        assert (
            company.spark.table(view).where("target_resource_name IS NOT NULL").count()
            == mapped_count
        )


def test_same_day_append_is_idempotent_and_supports_legacy_keys(company):
    company.add(tables.SOURCE_CATALOG, (template_name("t"), 2, True, True))
    company.add(
        tables.TARGET_CATALOG, (aspect_name("t"), "TRANSFERRED", bindings(owner=["cy"]))
    )
    company.add(GROUPS, group_row("given", day=TODAY))
    options = {"append": "second", "legacy_keys": True}
    with crash_in(files, "touch", match_done_marker("discover_resources")):
        workflows.daily_gather_run(company.workspace, SCOPE, TODAY, **options)
    result_df = workflows.daily_gather_run(company.workspace, SCOPE, TODAY, **options)
    assert (template_name("t"), "owner=cy") in collect_rows(
        result_df, "resource_name", "grants"
    )
    legacy_key = template_name("t", location="global")
    assert (legacy_key,) in collect_rows(company.inputs.policies, "resource_name")
    stored_ids = collect_rows(company.workspace.read(GROUPS), "entry_group_id")
    assert stored_ids == expected_rows("given", "pending", "moved", "moved2")


def test_publish_optionally_includes_orphan_projects(lake):
    lake.add(tables.PROJECT_SNAPSHOTS, project_row(ancestry=[]))
    lake.add(TEMPLATES, template_row("t", public=False))
    lake.add(tables.SOURCE_CATALOG, (template_name("t"), 2))
    for include_orphans, expected in (
        (False, expected_rows()),
        (True, expected_rows("processed")),
    ):
        result_df = migrate.publish_private_templates(
            lake.workspace, "projects/1", TODAY, include_orphans=include_orphans
        )
        assert collect_rows(result_df, "outcome") == expected


def test_migration_rerun_can_include_orphan_projects(lake):
    lake.add(tables.PROJECT_SNAPSHOTS, project_row(ancestry=[]))
    lake.add(tables.SOURCE_CATALOG, (template_name("t"), 2, False, False))
    lake.add(tables.TARGET_CATALOG)
    for include_orphans, expected in (
        (False, expected_rows()),
        (True, expected_rows(True)),
    ):
        result_df = workflows.migrate_scope_end_to_end(
            lake.workspace, "projects/1", TODAY, include_orphans
        )
        assert collect_rows(result_df, "published") == expected


def test_dry_run_does_not_write_to_output_directory(company):
    workflows.daily_gather_run(company.workspace, SCOPE, TODAY, dry_run=True)
    assert not company.output.exists()
    assert list(Path(f"{company.output}_dry_run").glob("*/iam_policies"))


def test_migration_applies_changes_exactly_once_after_crashes_around_commits(company):
    def migrate_scope():
        return workflows.migrate_scope_end_to_end(company.workspace, SCOPE, TODAY)

    with crash_in(files, "touch", match_done_marker("publish")):
        migrate_scope()
    with crash_in(
        files, "create", lambda spark, path, manifest: manifest.startswith("transfer-")
    ):
        migrate_scope()

    assert collect_rows(migrate_scope().drop("kind")) == expected_rows(
        (group_name("pending"), False, True, True),
        (group_name("moved"), False, False, True),
        (group_name("moved2"), False, False, False),
        (template_name("private"), True, True, True),
    )
    remaining_names = collect_rows(company.inputs.source_catalog, "resource_name")
    assert remaining_names == expected_rows(
        group_name("moved2"), group_name("foreign", "adrift"), "nonsense"
    )
    assert company.stored(
        "entry_group_snapshots.parquet", "count(DISTINCT created_at)"
    ) == expected_rows(3)
    assert company.stored(
        "outcome_counts", "task_type", "outcome", "request_count"
    ) == expected_rows(
        ("publish", "processed", 1),
        ("transfer", "processed", 2),
        ("clean_up", "processed", 3),
    )


def test_transfer_updates_one_flag_and_is_idempotent(company):
    company.add(GROUPS, group_row("pending"), group_row("gone"))
    company.add(TEMPLATES, template_row("gone"))
    company.add(GROUP_MAPPINGS, (group_name("pending"), "x"), (group_name("gone"), "x"))
    company.add(TEMPLATE_MAPPINGS, (template_name("gone"), "x"))
    rows_before = set(collect_rows(company.inputs.source_catalog))

    first_run_df = migrate.transfer_resources(company.workspace, SCOPE, TODAY)
    rerun_df = migrate.transfer_resources(company.workspace, SCOPE, TODAY)
    missing_resource_outcomes = [("not_found", 200), ("error", 500)]
    assert collect_rows(first_run_df, "outcome", "status") == expected_rows(
        ("processed", 200), *missing_resource_outcomes
    )
    assert collect_rows(rerun_df, "outcome", "status") == expected_rows(
        ("already_transferred", 200), *missing_resource_outcomes
    )
    assert collect_rows(company.inputs.source_catalog) == expected_rows(
        *(
            (*row[:2], True, *row[3:]) if row[0] == group_name("pending") else row
            for row in rows_before
        )
    )


def test_clean_up_prefers_live_state_over_snapshot(company):
    company.add(GROUPS, group_row("moved", TARGET), group_row("moved2", TARGET))
    company.add(GROUP_MAPPINGS, (group_name("moved"), "x"), (group_name("moved2"), "x"))
    outcomes_df = migrate.clean_up_resources(
        company.workspace, SCOPE, TODAY, [ENTRY_GROUP]
    )
    assert collect_rows(outcomes_df, "outcome", "names_removed") == expected_rows(
        ("processed", 2), ("not_transferred", 0)
    )
    remaining_df = company.inputs.source_catalog.where("resource_name LIKE '%moved%'")
    assert collect_rows(remaining_df, "resource_name") == expected_rows(
        group_name("moved2")
    )


@pytest.mark.parametrize(
    "job",
    [
        gather.collect_policies,
        migrate.publish_private_templates,
        migrate.transfer_resources,
        migrate.clean_up_resources,
        workflows.daily_gather_run,
        workflows.migrate_scope_end_to_end,
    ],
)
def test_rejects_malformed_scope_before_any_write(company, job):
    with pytest.raises(ValueError, match="scope must be"):
        job(company.workspace, "projects/p1", TODAY)
    assert not company.output.exists()


def test_view_build_reports_all_missing_tables_in_one_error(lake):
    for table in (tables.IAM_POLICIES, GROUPS, GROUP_MAPPINGS, TEMPLATES):
        lake.add(table)
    with pytest.raises(MissingTablesError) as exc_info:
        views.build_analytics_views(lake.workspace)
    assert exc_info.value.names == (
        "audit_log",
        "tag_templates",
        "tag_template_mappings",
    )
    assert not lake.output.exists()


def test_views_refresh_when_due_and_report_staleness(dashboard):
    def build_and_count_after(hours):
        counts_df = views.build_analytics_views(
            dashboard.workspace, NOON + timedelta(hours=hours)
        )
        return [row_count for _, row_count in sorted(collect_rows(counts_df))]

    def get_freshness_after(hours):
        freshness_df = views.view_freshness(
            dashboard.workspace, NOON + timedelta(hours=hours)
        )
        return set(collect_rows(freshness_df, "is_due", "is_stale"))

    assert get_freshness_after(0) == {(True, True)}
    assert build_and_count_after(0) == [1, 1, 2]
    dashboard.add(tables.AUDIT_LOG, audit_log_row(principal=None))
    dashboard.add(GROUPS, group_row("h"))
    assert build_and_count_after(11) == [1, 1, 2]
    assert build_and_count_after(12) == [2, 2, 3]
    assert [get_freshness_after(hours) for hours in (23, 36, 37)] == [
        {(False, False)},
        {(True, False)},
        {(True, True)},
    ]


def test_failed_refresh_preserves_previous_policy_comparison(dashboard):
    views.refresh_policy_comparison(dashboard.workspace)
    binding_exprs = ("source_bindings[1].role", "len(target_bindings)")
    assert dashboard.stored("policy_comparison", *binding_exprs) == expected_rows(
        ("reader", 0)
    )
    dashboard.add(GROUPS, group_row("h"))
    with crash_in(files, "create"):
        views.refresh_policy_comparison(dashboard.workspace)
    comparison_df = views.register_analytics_views(dashboard.workspace)[
        "policy_comparison"
    ]
    assert collect_rows(
        comparison_df, "source_grants", "target_grants"
    ) == expected_rows(("reader=ann", ""))


def test_import_merges_with_stored_tables_and_is_idempotent(company):
    company.add(GROUPS, group_row("old"), group_row("superseded", day=TODAY))
    company.add(TEMPLATES)
    company.add(GROUP_MAPPINGS, (group_name("old"), "x"), (group_name("old"), "x"))
    company.add(tables.IAM_POLICIES, (group_name("old"), "SOURCE", []))
    gather.discover_resources(company.workspace, TODAY)
    first_counts, rerun_counts = (
        collect_rows(imports.import_stored_tables(company.workspace)) for _ in range(2)
    )
    assert (
        first_counts
        == rerun_counts
        == expected_rows(
            ("project_snapshots", 1),
            ("entry_group_snapshots", 4),
            ("tag_template_snapshots", 1),
            ("entry_group_mappings", 1),
            ("tag_template_mappings", 0),
            ("iam_policies", 1),
        )
    )
    dates = company.stored("entry_group_snapshots.parquet", "created_at")
    assert dates == expected_rows(YESTERDAY, TODAY, TODAY, TODAY)


def test_reload_catalog_loads_new_export_rows(company):
    rows_before = collect_rows(
        company.workspace.adopt(tables.SOURCE_CATALOG).read(), "resource_name"
    )
    company.add(tables.SOURCE_CATALOG, (group_name("new"), 3), (group_name("new"), 3))
    assert collect_rows(company.inputs.source_catalog, "resource_name") == rows_before
    imports.reload_catalog(company.workspace)
    assert collect_rows(
        company.inputs.source_catalog, "resource_name"
    ) == rows_before + expected_rows(group_name("new"))


def test_validation_and_repeated_compaction_account_for_all_rows(lake):
    invalid_row = ("nonsense", "p1", "us", "x", "", TODAY + timedelta(days=1))
    lake.add(
        GROUPS, group_row("g"), group_row("g"), group_row("g", TARGET), invalid_row
    )
    lake.add(TEMPLATES, template_row("t", public=None), template_row("t", public=False))
    quarantine_df = maintenance.validate_snapshot_rows(lake.workspace, TODAY)
    assert collect_rows(quarantine_df, "reasons") == expected_rows(
        "bad_name,bad_system,future_date"
    )

    validated_workspace = Workspace(
        lake.spark, str(lake.output / "accepted"), str(lake.output)
    )
    for _ in range(2):
        compacted_df = maintenance.compact_snapshots(validated_workspace)
        actual = collect_rows(
            compacted_df, "managing_system", "is_publicly_readable", "rows_merged"
        )
        assert actual == expected_rows((TARGET, None, 3), ("SOURCE", False, 2))
    assert (
        Inputs(
            Workspace(lake.spark, str(lake.output / "compacted"))
        ).resource_rows.count()
        == 2
    )


def test_incremental_compaction_preserves_earlier_partitions(lake):
    lake.add(GROUPS, group_row("g"))
    lake.add(TEMPLATES)
    maintenance.compact_snapshots(lake.workspace)
    lake.add(
        GROUPS, group_row("g"), group_row("g", day=TODAY), group_row("g", day=TODAY)
    )
    compacted_df = maintenance.compact_snapshots(lake.workspace, since=TODAY)
    assert collect_rows(compacted_df, "created_at", "rows_merged") == expected_rows(
        (YESTERDAY, 1), (TODAY, 2)
    )


def test_compaction_keeps_minimum_column_tuple_regardless_of_name_match(lake):
    # Synthetic rows with nulls, malformed names, and columns that don't match the resource name.
    sorted_versions_by_name = {
        group_name("a"): [("p1", "us", "a"), ("p1", "us", "a"), ("p2", "eu", "a")],
        group_name("b"): [("p0", "us", "z"), ("p1", "eu", "b"), ("p1", "us", "b")],
        group_name("c"): [("p1", "us", "d"), ("p1", "za", "a")],
        group_name("d"): [(None, None, None), ("p1", "us", "d")],
        group_name("e"): [("p1", "us", "e"), ("p2", None, None)],
        group_name("f/entries/e"): [("p1", "us", "f"), ("p1", "us", "f/entries/e")],
        "nonsense": [("nonsense",) * 3, ("p1", "us", "x")],
        "": [("", "", ""), ("", "", "x")],
        None: [("p1", None, "x"), ("p1", "us", "x")],
    }
    for name, versions in sorted_versions_by_name.items():
        lake.add(
            GROUPS, *((name, *columns, None, TODAY) for columns in reversed(versions))
        )
    lake.add(TEMPLATES, (None,) * 7)
    compacted_df = maintenance.compact_snapshots(lake.workspace)
    columns = ("resource_name", "project_id", "location", "resource_id", "rows_merged")
    expected = [
        (name, *versions[0], len(versions))
        for name, versions in sorted_versions_by_name.items()
    ]
    assert collect_rows(compacted_df, *columns) == expected_rows(
        *expected, (None, None, None, None, 1)
    )


def test_compaction_writes_small_partition_as_one_file_sorted_by_project(lake):
    projects = [f"p{number}" for number in range(10)]
    lake.add(
        GROUPS,
        *(group_row(name, project=project) for name in "gh" for project in projects),
    )
    lake.add(TEMPLATES)
    with settings(
        lake.spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        compacted_df = maintenance.compact_snapshots(lake.workspace)
    assert len(compacted_df.inputFiles()) == 1
    assert [row.project_id for row in compacted_df.collect()] == sorted(projects * 2)


def test_repair_keys_normalizes_legacy_policy_keys(company):
    schema = "kind string, project_id string, location string, resource_id string, policy_system string"
    requests_df = create_df(
        company.spark, [("TAG_TEMPLATE", "p1", "global", "t", TARGET)], schema
    )
    catalogs = company.inputs.source_catalog, company.inputs.target_catalog
    legacy_df = fetch_policies(requests_df, *catalogs, legacy_keys=True)
    assert collect_rows(legacy_df, "resource_name") == expected_rows(
        template_name("t", location="global")
    )

    repaired_df = repair_keys(legacy_df.union(fetch_policies(requests_df, *catalogs)))
    columns = ("resource_name", "rows_merged", "rows_repaired")
    assert collect_rows(repaired_df, *columns) == expected_rows(
        (aspect_name("t"), 2, 1)
    )
    assert collect_rows(repair_keys(repaired_df), *columns) == expected_rows(
        (aspect_name("t"), 1, 0)
    )
