"""Test removing contents orphaned by queued clean-up tasks, and requeueing lost tasks."""

import pytest

from metaferry import Workspace
from metaferry.jobs.retries import RETRY_FOLDER, requeue_lost_tasks
from metaferry.jobs.sweep import sweep_orphaned_contents
from metaferry.sources import tables
from metaferry.sources.tables import SOURCE_CATALOG, TASK_MESSAGES
from metaferry.sources.versioned import VersionedTable
from metaferry.streaming import consumers
from tests.support import (
    GROUP_MAPPINGS,
    GROUPS,
    TEMPLATE_MAPPINGS,
    TEMPLATES,
    YESTERDAY,
    task_body,
    expected_rows,
    crash_in,
    group_name,
    group_row,
    project_row,
    collect_rows,
    task_row,
)


@pytest.mark.parametrize("after_the_change", [False, True])
def test_sweep_removes_only_contents_of_deleted_resources(lake, after_the_change):
    deleted, retained, unknown = map(group_name, ("a", "a_1", "never"))
    lake.add(SOURCE_CATALOG, (deleted, 3, True), *[(f"{deleted}/entries/e", 1)] * 2)
    retained_rows = [
        (retained, 3),
        (f"{retained}/entries/e", 1),
        (f"{unknown}/x", 1),
        ("nonsense/x", 1),
    ]
    lake.add(SOURCE_CATALOG, (f"{deleted}/", 3, False), *retained_rows)
    lake.add(
        TASK_MESSAGES,
        *(
            task_row(n, "clean_up", task_body(group_id))
            for n, group_id in enumerate(["a", "a_1", "never"])
        ),
    )

    def is_sweep_write(store, new_rows, label=None):
        return store.table is SOURCE_CATALOG and label is None

    with crash_in(VersionedTable, "replace", is_sweep_write, after_the_change):
        sweep_orphaned_contents(lake.workspace)
    assert collect_rows(sweep_orphaned_contents(lake.workspace)) == expected_rows(
        (f"{deleted}/entries/e", 1, deleted, True),
        (f"{deleted}/", 3, deleted, True),
        (f"{unknown}/x", 1, unknown, False),
    )
    assert collect_rows(
        lake.inputs.source_catalog, "resource_name", "search_result_type"
    ) == expected_rows(*retained_rows)
    assert lake.stored("task_outcomes", "outcome") == expected_rows(
        "processed", "not_transferred", "not_found"
    )


def test_lost_tasks_are_requeued_and_consumed_from_retry_queue(lake):
    base_body = {"created_at": str(YESTERDAY)}
    lake.add(tables.HIERARCHY_NODES, ("p1", "project"), ("p2", "project"))
    lake.add(tables.PROJECT_SNAPSHOTS, project_row("p1"))
    lake.add(
        SOURCE_CATALOG, *((group_name(name), 3) for name in ("stored", "lost", "lost/"))
    )
    lake.add(
        tables.TARGET_CATALOG,
        *((group_name(name), "MIGRATED") for name in ("stored", "lost")),
    )
    lake.add(GROUPS, group_row("stored"))
    lake.add(GROUP_MAPPINGS, (group_name("stored"), "x"))
    lake.add(tables.IAM_POLICIES, (group_name("stored"), "SOURCE", []))
    lake.add(TEMPLATES)
    lake.add(TEMPLATE_MAPPINGS)
    projects = [
        base_body | {"project_id": name, "project_number": 1}
        for name in ("p1", "p2", "adrift")
    ]
    searches = [
        base_body | {"scope": name, "resource_type": "entry_group"}
        for name in ("p1", "p2")
    ]
    lookups = [task_body(name) for name in ("stored", "lost", "uncopied")]
    policy_requests = [
        base_body | task_body("stored", system=system)
        for system in ("SOURCE", "TARGET", "BOTH")
    ]
    bodies_by_type = {
        "projects": projects,
        "resources": searches,
        "names": lookups,
        "policies": policy_requests,
    }
    queue = [
        task_row(10 * type_index + body_index, task_type, body)
        for type_index, (task_type, bodies) in enumerate(bodies_by_type.items(), 1)
        for body_index, body in enumerate(bodies)
    ]
    lake.add(TASK_MESSAGES, *queue * 2)

    assert collect_rows(requeue_lost_tasks(lake.workspace)) == expected_rows(
        (11, "projects", 1, 1),
        (20, "resources", 2, 1),
        (31, "names", 1, 1),
        (41, "policies", 1, 1),
    )
    assert lake.stored("rejects/requeue", "task_id") == expected_rows(42)
    retry_workspace = Workspace(
        lake.spark, [str(lake.output / RETRY_FOLDER), str(lake.input)], str(lake.output)
    )
    assert collect_rows(retry_workspace.read(TASK_MESSAGES)) == expected_rows(
        *(task for task in queue if task[0] in (11, 20, 31, 41))
    )

    consumers.consume_name_tasks(retry_workspace)
    consumers.consume_resource_tasks(retry_workspace)
    consumers.consume_project_tasks(retry_workspace)
    requeue_lost_tasks(lake.workspace)
    assert lake.stored(RETRY_FOLDER, "task_id") == expected_rows(41)
