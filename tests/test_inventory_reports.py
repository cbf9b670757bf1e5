"""Tests for snapshot, name and progress reports against hand-computed expected rows."""

from datetime import date, timedelta

from metaferry.queries import inventory, planning
from metaferry.queries.presets import FOLDER, ORGANIZATION, PROJECT
from metaferry.sources.tables import PROJECT_SNAPSHOTS as PROJECTS
from metaferry.sources.tables import SOURCE_CATALOG, TARGET_CATALOG, TASK_MESSAGES
from tests.support import (
    GROUP_MAPPINGS,
    GROUPS,
    FOLDER_ANCESTOR,
    ORGANIZATION_ANCESTOR,
    NOON,
    TEMPLATE_MAPPINGS,
    TEMPLATES,
    TODAY,
    YESTERDAY,
    task_body,
    aspect_name,
    expected_rows,
    group_name,
    group_row,
    project_row,
    task_row,
    template_name,
    template_row,
)

GROUP, TEMPLATE = "ENTRY_GROUP", "TAG_TEMPLATE"
EARLIER = TODAY - timedelta(days=4)
FUTURE = date(2052, 3, 28)


def test_routing_queues(lake):
    lake.add(PROJECTS, project_row(ancestry=[ORGANIZATION_ANCESTOR]))
    groups = [group_row(name) for name in "aabc"] + [group_row("outside", project="p2")]
    groups += [
        group_row("moved", "TARGET", location=location) for location in ("eu", "global")
    ]
    lake.add(GROUPS, *groups, group_row("unmapped"), group_row("misnamed", "TARGET"))
    lake.add(
        GROUP_MAPPINGS,
        *((row[0], row[0]) for row in groups),
        (group_name("misnamed"), "?"),
    )
    lake.add(TEMPLATES, template_row("t", "TARGET"))
    lake.add(TEMPLATE_MAPPINGS, (template_name("t"), aspect_name("t")))
    assert lake.answer(planning.routing_queues) == expected_rows(
        ("iam-discovery", 3, 2, 2),
        ("iam-discovery-eu", 1, 4, 1),
        ("iam-discovery-us-central1", 2, 4, 1),
    )


def test_snapshot_health(lake):
    lake.add(PROJECTS, project_row())
    lake.add(GROUPS, group_row("a", day=EARLIER), group_row("a", day=FUTURE))
    lake.add(GROUPS, group_row("a"), group_row("a", "TARGET"), group_row("b"))
    lake.add(TEMPLATES, template_row("t", day=date(1990, 1, 1)))
    assert lake.answer(inventory.snapshot_health) == expected_rows(
        (PROJECTS.name, YESTERDAY, 1, 1, 0, None, True, True),
        (GROUPS.name, EARLIER, 1, 1, 0, None, False, False),
        (GROUPS.name, YESTERDAY, 3, 2, 1, 3, True, False),
        (GROUPS.name, FUTURE, 1, 1, 0, (FUTURE - YESTERDAY).days, False, True),
        (TEMPLATES.name, date(1990, 1, 1), 1, 1, 0, None, True, False),
    )


def test_snapshot_changes(lake):
    lake.add(GROUPS, group_row("gone", day=EARLIER), group_row("same", day=EARLIER))
    lake.add(
        GROUPS, group_row("new"), group_row("same"), group_row("misdated", day=FUTURE)
    )
    lake.add(
        TEMPLATES,
        template_row("on", "SOURCE", None),
        template_row("back", "TARGET", True),
    )
    lake.add(TEMPLATES, template_row("on", "TARGET", True, TODAY))
    lake.add(
        TEMPLATES,
        *(template_row(name, "SOURCE", False, TODAY) for name in ("on", "back")),
    )
    assert lake.answer(inventory.snapshot_changes) == expected_rows(
        (GROUP, group_name("gone"), YESTERDAY, "removed", EARLIER),
        (GROUP, group_name("new"), YESTERDAY, "added", EARLIER),
        (TEMPLATE, template_name("on"), TODAY, "transferred", YESTERDAY),
        (TEMPLATE, template_name("on"), TODAY, "published", YESTERDAY),
        (TEMPLATE, template_name("back"), TODAY, "reverted", YESTERDAY),
        (TEMPLATE, template_name("back"), TODAY, "hidden", YESTERDAY),
    )


def test_snapshot_drift(lake):
    lake.add(GROUPS, group_row("gone"), group_row("same"))
    lake.add(TEMPLATES, template_row("t", "SOURCE", None))
    lake.add(
        SOURCE_CATALOG, (group_name("new"), 3), (group_name("same"), 3, None, True)
    )
    lake.add(
        SOURCE_CATALOG, (template_name("t"), 2, True, True), (group_name("gone"), 1)
    )
    assert lake.answer(inventory.snapshot_drift) == expected_rows(
        (GROUP, group_name("new"), "only_live"),
        (GROUP, group_name("gone"), "only_snapshot"),
        (TEMPLATE, template_name("t"), "transfer_differs"),
        (TEMPLATE, template_name("t"), "visibility_differs"),
    )


def test_project_moves(lake):
    folder_ancestry = [("FOLDER", "5"), ("ORGANIZATION", "1")]
    lake.add(PROJECTS, project_row(day=EARLIER), project_row(ancestry=folder_ancestry))
    lake.add(PROJECTS, project_row(ancestry=[], day=TODAY), project_row(day=FUTURE))
    lake.add(
        PROJECTS, project_row("still", day=EARLIER), project_row("still", day=TODAY)
    )
    assert lake.answer(inventory.project_moves) == expected_rows(
        ("p1", YESTERDAY, EARLIER, "ORGANIZATION:1", "FOLDER:5/ORGANIZATION:1", False),
        ("p1", TODAY, YESTERDAY, "FOLDER:5/ORGANIZATION:1", "", True),
    )


def test_target_name_collisions(lake):
    lake.add(GROUPS, group_row("taken"), group_row("copied"))
    lake.add(
        TEMPLATES,
        template_row("t"),
        template_row("t"),
        template_row("t", location="eu"),
    )
    lake.add(
        TARGET_CATALOG, (group_name("taken"), None), (group_name("copied"), "MIGRATED")
    )
    lake.add(
        TARGET_CATALOG, (aspect_name("t_eu"), "MIGRATED"), (aspect_name("t_us"), None)
    )
    target_name = aspect_name("t")
    assert lake.answer(inventory.target_name_collisions) == expected_rows(
        (
            GROUP,
            group_name("taken"),
            group_name("taken"),
            1,
            True,
            group_name("taken_us"),
            False,
        ),
        (
            TEMPLATE,
            template_name("t"),
            target_name,
            2,
            False,
            f"{target_name}_us",
            False,
        ),
        (
            TEMPLATE,
            template_name("t", location="eu"),
            target_name,
            2,
            False,
            f"{target_name}_eu",
            True,
        ),
    )


def test_resources_in_scopes(lake):
    project_number = int(PROJECT.split("/")[1])
    lake.add(
        PROJECTS,
        project_row("p1", project_number, [FOLDER_ANCESTOR, ORGANIZATION_ANCESTOR]),
    )
    lake.add(
        PROJECTS,
        project_row("p2", 2, [ORGANIZATION_ANCESTOR]),
        project_row("orphan", project_number, []),
    )
    groups = [group_row("g", project=project) for project in ("p1", "p2", "orphan")]
    groups.append(group_row("odd", "BOTH"))
    lake.add(GROUPS, *groups)
    lake.add(GROUP_MAPPINGS, *[(row[0], "copy") for row in groups] * 2)
    lake.add(TEMPLATES, template_row("unmapped"))
    assert lake.answer(inventory.resources_in_scopes) == expected_rows(
        *(
            (scope, GROUP, group_name("g"), "copy", "SOURCE")
            for scope in (ORGANIZATION, FOLDER, PROJECT)
        ),
        (ORGANIZATION, GROUP, group_name("g", "p2"), "copy", "SOURCE"),
    )


def test_mapping_conflicts(lake):
    lake.add(
        GROUP_MAPPINGS,
        ("a", "x"),
        ("a", "x"),
        ("a", "y"),
        ("b", "gone"),
        *[("c", "z")] * 2,
    )
    lake.add(TEMPLATE_MAPPINGS, ("d", "z"), ("e", "z"))
    lake.add(TARGET_CATALOG, ("x",), ("y",), ("z",))
    assert lake.answer(inventory.mapping_conflicts) == expected_rows(
        (GROUP, "a", "x", 2, 1, True, 2),
        (GROUP, "a", "y", 2, 1, True, 1),
        (GROUP, "b", "gone", 1, 1, False, 1),
        (TEMPLATE, "d", "z", 1, 2, True, 1),
        (TEMPLATE, "e", "z", 1, 2, True, 1),
    )


def test_reconcile_catalogs(lake):
    lake.add(GROUP_MAPPINGS, *((name, name.upper()) for name in "abcdef"))
    lake.add(SOURCE_CATALOG, ("e", 3, True), ("f", 3, None), ("g", 2), ("g", 2))
    lake.add(TARGET_CATALOG, ("B", None), ("C", "TRANSFERRED"), ("native", None))
    lake.add(TARGET_CATALOG, *((name, "MIGRATED") for name in "DEFH"))
    assert lake.answer(inventory.reconcile_catalogs) == expected_rows(
        (GROUP, "a", "A", "target_missing"),
        (GROUP, "b", "B", "target_missing"),
        (GROUP, "c", "C", "cleaned_up"),
        (GROUP, "d", "D", "source_missing"),
        (GROUP, "e", "E", "state_mismatch"),
        (GROUP, "f", "F", "consistent"),
        (TEMPLATE, "g", None, "unmapped"),
        (None, None, "H", "unclaimed_target"),
    )


def test_migration_progress(lake):
    lake.add(GROUPS, *(group_row(name, "TARGET", EARLIER) for name in "ab"))
    lake.add(
        GROUPS, group_row("a", "TARGET"), group_row("a"), group_row("b", project="p2")
    )
    lake.add(TEMPLATES, template_row("t", public=False), template_row("u", public=None))
    lake.add(TEMPLATES, template_row("v", public=False), template_row("v"))
    lake.add(TEMPLATES, template_row("t", day=FUTURE))
    assert lake.answer(inventory.migration_progress) == expected_rows(
        (GROUP, EARLIER, 2, 1, 2, 0, 1.0, None),
        (GROUP, YESTERDAY, 2, 2, 1, 0, 0.5, -1),
        (TEMPLATE, YESTERDAY, 3, 1, 0, 1, 0.0, None),
    )


def test_progress_by_ancestor(lake):
    root = ("ORGANIZATION", "1")
    lake.add(
        PROJECTS,
        project_row("p1", 1, [("FOLDER", "5"), root]),
        *[project_row("p2")] * 2,
    )
    lake.add(PROJECTS, project_row("idle", 3, [("FOLDER", "6"), root]))
    lake.add(GROUPS, group_row("a", "TARGET"), group_row("lost", project="unknown"))
    lake.add(TEMPLATES, template_row("t", project="p2"))
    lake.add(GROUP_MAPPINGS, (group_name("a"), "x"), (group_name("a"), "y"))
    assert lake.answer(inventory.progress_by_ancestor) == expected_rows(
        (*root, 3, 2, 1, 1, 1, 0.5),
        ("FOLDER", "5", 1, 1, 1, 1, 1, 1.0),
        ("FOLDER", "6", 1, 0, 0, 0, 0, None),
    )


def test_transfer_blockers(lake):
    lake.add(PROJECTS, project_row(), project_row("orphan", 2, []))
    rows_by_blocker = {
        "bad_name": ("nonsense", *group_row("x")[1:]),
        "unknown_system": group_row("odd", "BOTH"),
        "unknown_project": group_row("g", project="unknown"),
        "no_ancestry": group_row("g", project="orphan"),
        "unmapped": group_row("g"),
        "none": group_row("ready"),
    }
    lake.add(
        GROUPS,
        *rows_by_blocker.values(),
        group_row("done", "TARGET"),
        group_row("done"),
    )
    lake.add(GROUP_MAPPINGS, (group_name("ready"), "x"))
    lake.add(TEMPLATES, template_row("t", public=None))
    assert lake.answer(inventory.transfer_blockers) == expected_rows(
        *((GROUP, *row[:2], blocker) for blocker, row in rows_by_blocker.items()),
        (TEMPLATE, template_name("t"), "p1", "private"),
    )


def test_completion_forecast(lake):
    lake.add(
        PROJECTS,
        *(project_row(name, 1, [("FOLDER", name)]) for name in ("p1", "stuck", "done")),
    )
    lake.add(
        GROUPS,
        *(group_row(name, day=EARLIER) for name in "abc"),
        group_row("a", day=TODAY),
    )
    lake.add(
        GROUPS, *(group_row("s", day=day, project="stuck") for day in (EARLIER, TODAY))
    )
    lake.add(GROUPS, group_row("d", day=EARLIER, project="done"))
    lake.add(TEMPLATES, template_row("t"))
    assert lake.answer(inventory.completion_forecast) == expected_rows(
        ("FOLDER", "p1", GROUP, 1, -0.5, 2.0),
        ("FOLDER", "p1", TEMPLATE, 1, None, None),
        ("FOLDER", "stuck", GROUP, 1, 0.0, None),
        ("FOLDER", "done", GROUP, 0, -0.25, 0.0),
    )


def test_task_error_tally(lake):
    lake.add(
        TASK_MESSAGES,
        *[task_row(1, "names", task_body("g"))] * 3,
        task_row(2, "names", "{"),
    )
    lake.add(TASK_MESSAGES, task_row(3, "other", task_body("g"), minute=12 * 60))
    assert lake.answer(inventory.task_error_tally) == expected_rows(
        (NOON.date(), "names", 4, 2, 1, 3, 1, 0.5),
        (NOON.date() + timedelta(days=1), "other", 1, 1, 0, 1, 1, 1.0),
    )


def test_unplanned_tasks(lake):
    lake.add(GROUPS, group_row("planned"))
    lake.add(GROUP_MAPPINGS, (group_name("planned"), "x"))
    lake.add(TEMPLATES, template_row("t"))
    lake.add(
        TASK_MESSAGES,
        task_row(1, "transfer", task_body("planned")),
        task_row(2, "names", task_body("what")),
    )
    lake.add(TASK_MESSAGES, *[task_row(3, "clean_up", task_body("what"))] * 2)
    lake.add(TASK_MESSAGES, task_row(4, "transfer", task_body("t", "TagTemplate")))
    assert lake.answer(inventory.unplanned_tasks) == expected_rows(
        (3, "clean_up", GROUP, group_name("what"), "unknown_resource"),
        (4, "transfer", TEMPLATE, template_name("t"), "unmapped"),
    )
