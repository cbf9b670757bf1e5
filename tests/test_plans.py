"""Test scope selection, the messages written by plans, and their delivery to consumers."""

import json
from datetime import timedelta

import pytest

from metaferry import (
    ENTRY_GROUP,
    KINDS,
    SOURCE,
    SYSTEMS,
    TAG_TEMPLATE,
    TARGET,
    Inputs,
    Scope,
)
from metaferry.errors import MissingSnapshotError, MissingTablesError
from metaferry.operators import messages
from metaferry.operators.quality import filter_accepted
from metaferry.operators.scope import projects_in_scope
from metaferry.plans import dispatch, queueing, steps, work_items
from metaferry.sources.tables import (
    PROJECT_SNAPSHOTS,
    SERVICE_RECORDS,
    SOURCE_CATALOG,
    TASK_MESSAGES,
)
from metaferry.streaming import consumers
from tests.support import (
    GROUP_MAPPINGS,
    GROUPS,
    NOON,
    TEMPLATE_MAPPINGS,
    TEMPLATES,
    TODAY,
    task_body,
    aspect_name,
    expected_rows,
    create_df,
    group_name,
    group_row,
    project_row,
    collect_rows,
    task_row,
    template_name,
    template_row,
)


@pytest.fixture
def estate(lake):
    """Seed projects p1 (transferred), p2 (in a folder, not transferred) and p3 (no organization)."""
    folder_ancestry = [("FOLDER", "2"), ("ORGANIZATION", "1")]
    projects = [
        project_row(),
        project_row("p2", 2, folder_ancestry),
        project_row("p3", 3, []),
    ]
    lake.add(PROJECT_SNAPSHOTS, *projects)
    lake.add(
        GROUPS,
        group_row("moved", TARGET, location="eu"),
        group_row("waiting", project="p2"),
        group_row("waiting", project="p2"),
        group_row("orphan", project="p3"),
        group_row("unmapped", TARGET),
        group_row("unmapped", location="../" + "x" * 300),
        ("nonsense", *group_row("nonsense")[1:]),
    )
    lake.add(
        TEMPLATES,
        template_row("moved-template", TARGET),
        template_row("waiting-template", project="p2"),
        template_row("private", public=False, project="p2"),
        template_row("unknown", public=None, project="p2"),
    )
    groups = [
        group_name("moved", "p1", "eu"),
        group_name("waiting", "p2"),
        group_name("orphan", "p3"),
    ]
    lake.add(GROUP_MAPPINGS, *((name, name) for name in [*groups, "nonsense"]))
    lake.add(
        TEMPLATE_MAPPINGS,
        (template_name("moved-template"), aspect_name("moved-template_us")),
        (
            template_name("waiting-template", "p2"),
            aspect_name("waiting-template", "p2"),
        ),
    )
    return lake


@pytest.mark.parametrize(
    ("scope", "kinds", "systems", "expected"),
    [
        (
            "organizations/1",
            KINDS,
            SYSTEMS,
            "moved moved-template_us waiting waiting-template",
        ),
        ("organizations/1", [ENTRY_GROUP], [TARGET], "moved"),
        ("organizations/1", KINDS, [SOURCE], "waiting waiting-template"),
        ("folders/2", [TAG_TEMPLATE], SYSTEMS, "waiting-template"),
        ("projects/1", KINDS, [TARGET], "moved moved-template_us"),
        ("folders/1", KINDS, SYSTEMS, ""),
        ("projects/3", KINDS, SYSTEMS, ""),
        ("projects/" + "9" * 30, KINDS, SYSTEMS, ""),
    ],
)
def test_selection_by_scope_kind_and_system(estate, scope, kinds, systems, expected):
    inputs = Inputs(estate.workspace, TODAY, kinds)
    items = filter_accepted(
        work_items.build_policy_requests(inputs, Scope.parse(scope), systems)
    )
    assert collect_rows(items, "resource_id") == expected_rows(*expected.split())


def test_project_without_ancestry_can_be_included(estate):
    projects = estate.inputs.latest_projects
    scoped_projects = projects_in_scope(
        projects, Scope.parse("projects/3"), include_orphans=True
    )
    assert collect_rows(scoped_projects) == expected_rows("p3")


def test_every_plan_writes_valid_messages(estate):
    estate.add(SERVICE_RECORDS, ("projects/p1", "projects/1", "oldcatalog.api.example"))
    workspace = estate.workspace
    scope = "organizations/1"
    plans = {
        "projects": steps.project_discovery_plan(workspace, TODAY),
        "resources": steps.resource_discovery_plan(workspace, TODAY),
        "names": steps.name_mapping_plan(workspace, TODAY),
        "policies": steps.policy_collection_plan(workspace, scope, TODAY),
        "publish": steps.publish_plan(workspace, scope, TODAY),
        "transfer": steps.transfer_plan(workspace, scope, TODAY),
        "clean_up": steps.clean_up_plan(workspace, scope, TODAY),
    }
    for task_type, items in plans.items():
        queue = [
            task_row(n, task_type, body)
            for n, body in enumerate(estate.messages(task_type))
        ]
        queue_df = create_df(estate.spark, queue, TASK_MESSAGES.schema)
        tasks = messages.valid_tasks(messages.validate_messages(queue_df, [task_type]))
        columns = [field.column for field in messages.BODY_SCHEMAS[task_type]]
        assert queue and collect_rows(tasks, *columns) == collect_rows(items, *columns)


def test_policy_requests_are_partitioned_by_route_and_overwritten_on_rerun(estate):
    def read_resource_ids(route):
        bodies = estate.messages(f"policies/route={route}")
        return sorted(body["resource"]["resource_name"] for body in bodies)

    steps.policy_collection_plan(estate.workspace, "organizations/1", TODAY)
    assert read_resource_ids("_unrouted") == ["waiting", "waiting-template"]
    assert (read_resource_ids("eu"), read_resource_ids("us-central1")) == (
        ["moved"],
        ["moved-template_us"],
    )
    rejects = estate.stored("rejects/policies_plan", "resource_name", "reject_reason")
    assert rejects == expected_rows(("nonsense", "bad_name"))

    steps.policy_collection_plan(
        estate.workspace, "folders/2", TODAY, kinds=[ENTRY_GROUP]
    )
    assert len(estate.messages("policies")) == 1


def test_plan_requires_snapshot_on_or_before_run_date(estate):
    with pytest.raises(MissingSnapshotError, match="project_snapshots"):
        steps.resource_discovery_plan(estate.workspace, TODAY.replace(year=2024))
    assert not estate.output.exists()


def test_chunk_partitions_can_be_read_individually(estate):
    dispatch.work_chunks(estate.workspace, TODAY, chunk_size=2)
    last_chunk = estate.stored(
        "work_chunks/kind=ENTRY_GROUP/chunk_index=1", "resource_name"
    )
    assert last_chunk == expected_rows(group_name("orphan", "p3"))


def test_enqueue_appends_tasks_and_rate_limits_each_route(estate):
    estate.add(GROUPS, *(group_row(f'é "{n}"\n', location="eu") for n in range(5)))
    estate.add(TASK_MESSAGES, task_row(40, "names", None))
    steps.name_mapping_plan(estate.workspace, TODAY)
    tasks = queueing.enqueue_plan(estate.workspace, "names", rate=2, start=NOON)

    planned = estate.messages("names")
    queued = [json.loads(body) for (body,) in collect_rows(tasks, "body").elements()]
    assert sorted(queued, key=str) == sorted(planned, key=str)
    assert collect_rows(estate.inputs.messages) == collect_rows(
        tasks.drop("route")
    ) + expected_rows(task_row(40, "names", None))
    assert estate.stored("task_messages.parquet", "route") == collect_rows(
        tasks, "route"
    )
    first_id = queueing.FIRST_PLANNED_ID
    assert collect_rows(tasks, "task_id") == expected_rows(
        *range(first_id, first_id + len(planned))
    )
    for route, offsets in {"eu": (0, 0, 1, 1, 2), "us": (0,)}.items():
        enqueue_times = collect_rows(tasks.where(tasks.route == route), "enqueued_at")
        assert enqueue_times == expected_rows(
            *(NOON + timedelta(seconds=offset) for offset in offsets)
        )


def test_plan_enqueued_twice_is_applied_once(estate):
    pending_group = group_name("waiting", "p2")
    estate.add(SOURCE_CATALOG, (pending_group, 3))
    steps.transfer_plan(estate.workspace, "folders/2", TODAY, [ENTRY_GROUP])
    for _ in range(2):
        queueing.enqueue_plan(estate.workspace, "transfer", rate=2)
    counts = consumers.consume_transfer_tasks(estate.workspace)
    assert collect_rows(
        counts, "resource_name", "processed", "already_transferred"
    ) == expected_rows((pending_group, 1, 1))


def test_consumer_processes_input_and_planned_tasks(estate):
    pending_group = group_name("waiting", "p2")
    estate.add(
        SOURCE_CATALOG,
        (pending_group, 3),
        (group_name("early"), 3),
        (group_name("late"), 3),
    )
    estate.add(TASK_MESSAGES, task_row(1, "transfer", task_body("early")))
    consumers.consume_transfer_tasks(estate.workspace)
    steps.transfer_plan(estate.workspace, "folders/2", TODAY, [ENTRY_GROUP])
    queueing.enqueue_plan(estate.workspace, "transfer", rate=2)
    estate.add(TASK_MESSAGES, task_row(2, "transfer", task_body("late")))
    counts = consumers.consume_transfer_tasks(estate.workspace).where("processed = 1")
    assert collect_rows(counts, "resource_name") == expected_rows(
        group_name("early"), pending_group, group_name("late")
    )


def test_enqueue_requires_existing_plan(estate):
    with pytest.raises(MissingTablesError, match="messages/clean_up"):
        queueing.enqueue_plan(estate.workspace, "clean_up", rate=2)
    steps.clean_up_plan(estate.workspace, "folders/404", TODAY)
    assert (
        collect_rows(queueing.enqueue_plan(estate.workspace, "clean_up", rate=2))
        == expected_rows()
    )
