"""Test the core operators on small inputs whose results can be verified by hand."""

import pytest

from metaferry import TARGET, Scope
from metaferry.model import SOURCE_SERVICE, TARGET_SERVICE
from metaferry.operators import (
    access,
    discovery,
    hierarchy,
    mapping,
    policies,
    scope,
    skew,
    transitions,
)
from metaferry.operators.quality import REJECT_REASON, filter_accepted, filter_rejected
from metaferry.sources import tables
from tests.support import (
    GROUP_MAPPINGS,
    GROUPS,
    TEMPLATE_MAPPINGS,
    TEMPLATES,
    TODAY,
    aspect_name,
    expected_rows,
    bindings,
    audit_log_row,
    create_df,
    group_name,
    group_row,
    project_row,
    collect_rows,
    template_name,
    template_row,
)

SEGMENTED_SCHEMA = "kind string, project_id string, location string, resource_id string"


def test_service_records_are_merged_per_project(spark):
    records = [
        ("projects/old", "projects/1", SOURCE_SERVICE),
        ("projects/old", "projects/1", SOURCE_SERVICE),
        ("projects/new", "projects/2", TARGET_SERVICE),
        ("projects/both", "projects/4", SOURCE_SERVICE),
        ("projects/both", "projects/3", TARGET_SERVICE),
        ("projects/neither", "projects/5", SOURCE_SERVICE.upper()),
        ("folders/6", None, SOURCE_SERVICE),
    ]
    validated = discovery.read_service_records(
        create_df(spark, records, tables.SERVICE_RECORDS.schema)
    )
    assert collect_rows(
        discovery.merge_projects(filter_accepted(validated))
    ) == expected_rows(
        ("old", 1, True, False), ("new", 2, False, True), ("both", 3, True, True)
    )
    assert collect_rows(filter_rejected(validated), REJECT_REASON) == expected_rows(
        "bad_project_id,bad_project_number"
    )


def test_ancestry_lists_nearest_ancestor_first(spark):
    nodes = [
        ("nested", "project", "11"),
        ("11", "folder", "1"),
        ("1", "organization"),
        ("direct", "project", "1"),
        ("alone", "project"),
    ]
    projects = create_df(
        spark, [("nested",), ("direct",), ("alone",)], "project_id string"
    )
    placements = hierarchy.placements(
        create_df(spark, nodes, tables.HIERARCHY_NODES.schema)
    )
    projects_with_ancestry = hierarchy.with_ancestry(projects, placements)
    assert collect_rows(filter_accepted(projects_with_ancestry)) == expected_rows(
        ("nested", (("FOLDER", "11"), ("ORGANIZATION", "1"))),
        ("direct", (("ORGANIZATION", "1"),)),
        ("alone", ()),
    )


def test_search_matrix_finds_each_resource_exactly_once(spark):
    flags = (True, False, None)
    catalog_rows = [
        (build_name(f"{transferred}-{public}"), search_type, transferred, public)
        for build_name, search_type in ((template_name, 2), (group_name, 3))
        for transferred in flags
        for public in flags
    ]
    source_catalog = create_df(spark, catalog_rows * 2, tables.SOURCE_CATALOG.schema)
    projects = create_df(
        spark, [project_row(), project_row("p2")] * 2, tables.PROJECT_SNAPSHOTS.schema
    )
    searches = discovery.build_search_matrix(projects, TODAY)
    assert collect_rows(searches, "scope") == expected_rows(*["p1", "p2"] * 6)
    hits = discovery.run_searches(searches, discovery.searchable(source_catalog))
    assert collect_rows(hits, "resource_name") == expected_rows(
        *(name for name, *_ in catalog_rows)
    )
    counts = collect_rows(discovery.count_hits(searches, source_catalog), "hit_count")
    assert counts == expected_rows(1, 2, 2, 4, 3, 6, *[0] * 6)


def test_target_resource_resolves_by_preferred_or_fallback_name(spark):
    target_rows = [
        (build_name(resource_id), status)
        for build_name in (group_name, aspect_name)
        for resource_id, status in [
            ("direct", "MIGRATED"),
            ("direct_us", "MIGRATED"),
            ("taken", None),
            ("taken_us", "TRANSFERRED"),
            ("native_us", None),
        ]
    ]
    requests = [
        (kind, "p1", "us", resource_id)
        for kind in ("ENTRY_GROUP", "TAG_TEMPLATE")
        for resource_id in ("direct", "taken", "native")
    ]
    target_catalog = create_df(spark, target_rows, tables.TARGET_CATALOG.schema)
    resolved = mapping.resolve_names(
        create_df(spark, requests, SEGMENTED_SCHEMA), target_catalog
    )
    assert collect_rows(
        resolved, "resource_name", "target_resource_name"
    ) == expected_rows(
        (group_name("direct"), group_name("direct")),
        (group_name("taken"), group_name("taken_us")),
        (group_name("native"), None),
        (template_name("direct"), aspect_name("direct")),
        (template_name("taken"), aspect_name("taken_us")),
        (template_name("native"), None),
    )


@pytest.mark.parametrize(
    ("within", "expected"),
    [
        ("organizations/1", "abcd"),
        ("folders/1", "abc"),
        ("projects/2", "bc"),
        ("folders/2", ""),
    ],
)
def test_private_templates_are_selected_by_scope(lake, within, expected):
    project_by_template = {"a": "p1", "b": "p2", "c": "p2", "d": "p3"}
    folder_ancestry = [("FOLDER", "1"), ("ORGANIZATION", "1")]
    lake.add(
        tables.PROJECT_SNAPSHOTS,
        *(project_row(f"p{n}", n, folder_ancestry) for n in (1, 2)),
    )
    lake.add(tables.PROJECT_SNAPSHOTS, project_row("p3", 3))
    lake.add(GROUPS, group_row("g"))
    lake.add(TEMPLATES, template_row("open"), template_row("unknown", public=None))
    lake.add(
        TEMPLATES,
        *(
            template_row(t, public=False, project=p)
            for t, p in project_by_template.items()
        ),
    )
    inputs = lake.inputs
    private_templates = scope.private_templates_in_scope(
        inputs.latest_rows, inputs.latest_projects, Scope.parse(within)
    )
    assert collect_rows(private_templates, "resource_name") == expected_rows(
        *(template_name(t, project_by_template[t]) for t in expected)
    )


@pytest.mark.parametrize("slice_rows", [1, skew.SLICE_ROWS])
def test_policy_comparison_pairs_all_versions_and_keeps_unmatched_rows(
    lake, monkeypatch, slice_rows
):
    monkeypatch.setattr(skew, "SLICE_ROWS", slice_rows)
    lake.add(GROUPS, group_row("unmapped"))
    lake.add(TEMPLATES, template_row("t"))
    lake.add(GROUP_MAPPINGS)
    lake.add(TEMPLATE_MAPPINGS, (template_name("t"), aspect_name("t")))
    lake.add(
        tables.IAM_POLICIES,
        (template_name("t"), "SOURCE", bindings(earlier=[])),
        (template_name("t"), "SOURCE", bindings(later=[])),
        (aspect_name("t"), TARGET, bindings(new=[])),
        (template_name("t", location="global"), TARGET, bindings(misfiled=[])),
        (group_name("unmapped"), TARGET, bindings(unreachable=[])),
    )
    inputs = lake.inputs
    comparison = policies.compare_policies(
        inputs.newest_rows, inputs.mappings, inputs.policies
    )
    assert collect_rows(
        comparison, "source_bindings.role", "target_resource_name", "target_bindings"
    ) == expected_rows(
        (("earlier",), aspect_name("t"), (("new", ()),)),
        (("later",), aspect_name("t"), (("new", ()),)),
        ((), None, ()),
    )


def test_each_permission_check_counts_as_one_interaction(spark):
    log = [
        audit_log_row("GetTagTemplate", permissions=["ADMIN_READ", "ADMIN_READ"]),
        audit_log_row("CreateTag", permissions=["DATA_WRITE", "ADMIN_WRITE"]),
        audit_log_row(principal="user:bob", permissions=[]),
        audit_log_row("ListEntries", principal=None),
    ]
    summary = access.access_summary(
        access.extract_interactions(create_df(spark, log, tables.AUDIT_LOG.schema))
    )
    assert collect_rows(summary) == expected_rows(
        ("user:ann", 4, 2, 0, 1, 2, 0, 0), (None, 0, 0, 1, 0, 0, 1, 0)
    )


@pytest.mark.parametrize("task_type", transitions.STATE_TASK_TYPES)
def test_aggregated_outcomes_match_replay_for_single_task_type(spark, task_type):
    states = [("done", 2, True, True), ("open", 2, False, None)]
    catalog = create_df(spark, states * 2, tables.SOURCE_CATALOG.schema)
    names = ["done", "open", "absent"] * 3 + ["once"]
    requests = create_df(
        spark,
        [
            (index, index, task_type, "TAG_TEMPLATE", name)
            for index, name in enumerate(names)
        ],
        "task_id long, enqueued_at long, task_type string, kind string, resource_name string",
    )
    replayed = transitions.replay_tasks(requests, catalog).groupBy(
        "kind", "resource_name", "outcome"
    )
    assert collect_rows(
        transitions.aggregate_request_outcomes(task_type, requests, catalog)
    ) == collect_rows(replayed.count())


def test_lookup_deduplicates_both_join_sides(spark):
    requests = create_df(spark, [("a",), ("a",), ("blank",), ("absent",)], "key string")
    lookup_table = create_df(
        spark, [("a", 1), ("a", 1), ("blank",), ("unasked", 2)], "key string, value int"
    )
    assert collect_rows(
        skew.lookup_distinct_keys(requests, lookup_table, ["key"])
    ) == expected_rows(("a", 2, 1), ("blank", 1, None), ("absent", 1, None))
