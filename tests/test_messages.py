"""Test strict validation of task messages. The malformed bodies are synthetic."""

import json
from datetime import date

from metaferry.jobs import backlog
from metaferry.operators import messages
from metaferry.reports import queues
from metaferry.sources.tables import SOURCE_CATALOG, TASK_MESSAGES
from tests.support import (
    task_body,
    expected_rows,
    create_df,
    group_name,
    collect_rows,
    task_row,
    template_name,
)

PROJECT_MESSAGE = {"project_id": "p1", "project_number": 12, "created_at": "2024-02-29"}
SEARCH_MESSAGE = {
    "scope": "p1",
    "resource_type": "entry_group",
    "created_at": "2025-03-28",
}
PROJECT_JSON = json.dumps(PROJECT_MESSAGE)

CASES = {
    "valid": [
        ("projects", PROJECT_MESSAGE),
        (
            "projects",
            PROJECT_MESSAGE | {"project_number": "0" * 18, "source_api_enabled": None},
        ),
        (
            "projects",
            PROJECT_MESSAGE
            | {"project_id": "", "location": 5, "extra": [{}], "_seal": 1},
        ),
        ("projects", f"\n{PROJECT_JSON} "),
        ("resources", SEARCH_MESSAGE),
        (
            "resources",
            SEARCH_MESSAGE | {"resource_type": "tag_template", "is_public": False},
        ),
        ("publish", task_body("t", None) | {"resource": 1}),
        ("transfer", task_body("g", system=4)),
        (
            "transfer",
            json.dumps(task_body("g", extra=0)).replace("0", '{"a": 1, "a": 2}'),
        ),
        ("policies", task_body("g", system="TARGET") | {"created_at": "2025-03-28"}),
    ],
    "unknown_type": [("Projects", PROJECT_MESSAGE), ("", None)],
    "bad_json": [
        ("projects", body)
        for body in (
            None,
            "",
            " ",
            "null",
            "1",
            PROJECT_JSON[:-1],
            f"[{PROJECT_JSON}]",
            PROJECT_JSON.replace('"', "'"),
        )
        + tuple(
            PROJECT_JSON + suffix
            for suffix in (
                " x",
                "]",
                "}",
                PROJECT_JSON,
                f",{PROJECT_JSON}",
                ',{"_seal":1}]',
            )
        )
    ],
    "missing_field": [
        ("projects", {}),
        (
            "projects",
            PROJECT_MESSAGE | {"project_id": None, "project_number": "bad as well"},
        ),
        ("resources", SEARCH_MESSAGE | {"resource_type": "tag_template"}),
        ("names", {"resource_type": "EntryGroup"}),
        ("names", {"resource_type": "EntryGroup", "resource": {}}),
        ("names", task_body("g", None) | {"resource_type": "EntryGroup"}),
        ("policies", task_body("g") | {"created_at": "2025-03-28"}),
    ],
    "bad_value": [
        *(
            ("projects", PROJECT_MESSAGE | {"project_number": number})
            for number in (-1, 1.0, 10**18, "", "1\n", True)
        ),
        *(
            ("projects", PROJECT_MESSAGE | {"created_at": day})
            for day in (
                "2025-02-29",
                "2025-3-1",
                "2025-03-01T00:00",
                "0000-01-01",
                20250301,
            )
        ),
        ("projects", PROJECT_MESSAGE | {"project_id": 5}),
        ("projects", PROJECT_MESSAGE | {"source_api_enabled": "true"}),
        ("resources", SEARCH_MESSAGE | {"is_public": 0}),
        ("resources", SEARCH_MESSAGE | {"resource_type": "EntryGroup"}),
        ("names", task_body("g", "entry_group")),
        ("names", {"resource_type": "EntryGroup", "resource": "p1/us/g"}),
        ("policies", task_body("g", system="target") | {"created_at": "2025-03-28"}),
    ],
}


def test_each_message_gets_first_matching_verdict(spark):
    cases = [
        (*case, verdict)
        for verdict, verdict_cases in CASES.items()
        for case in verdict_cases
    ]
    queue = [
        task_row(n, task_type, body) for n, (task_type, body, _) in enumerate(cases)
    ]
    validated = messages.validate_messages(
        create_df(spark, queue, TASK_MESSAGES.schema)
    )
    verdicts = dict(collect_rows(validated, "task_id", "verdict").keys())
    assert [(*case[:2], verdicts[n]) for n, case in enumerate(cases)] == cases


def test_validation_stores_deduplicated_typed_tasks_and_quarantines_invalid_messages(
    lake,
):
    valid_task = task_row(
        1,
        "projects",
        PROJECT_MESSAGE | {"project_number": "012", "target_api_enabled": True},
    )
    lake.add(
        TASK_MESSAGES,
        valid_task,
        valid_task,
        task_row(2, "projects", "{"),
        task_row(3, "names", task_body("g")),
    )
    verdicts = backlog.validate_task_messages(lake.workspace)
    assert collect_rows(verdicts, "task_id", "deliveries") == expected_rows(
        (1, 2), (2, 1), (3, 1)
    )
    assert lake.stored("tasks/projects", "* EXCLUDE (enqueued_at)") == expected_rows(
        (1, "p1", 12, False, True, date(2024, 2, 29))
    )
    assert lake.stored("tasks/names", "resource_type", "resource_id") == expected_rows(
        ("EntryGroup", "g")
    )
    assert lake.stored("rejects/task_messages", "body", "verdict") == expected_rows(
        ("{", "bad_json")
    )


def test_replay_follows_enqueue_order_not_arrival_order(lake):
    lake.add(SOURCE_CATALOG, (group_name("g"), 3, False))
    lake.add(
        TASK_MESSAGES,
        task_row(1, "clean_up", task_body("g"), minute=2),
        task_row(2, "transfer", task_body("g"), minute=1),
        task_row(3, "clean_up", task_body("g"), minute=0),
        task_row(4, "transfer", None),
    )
    outcomes = collect_rows(
        backlog.replay_state_tasks(lake.workspace), "task_id", "outcome"
    )
    assert outcomes == expected_rows(
        (3, "not_transferred"), (2, "processed"), (1, "processed")
    )
    assert lake.stored(
        "replay/final_state", "is_transferred", "is_deleted"
    ) == expected_rows((True, True))
    assert lake.stored("replay/outcome_counts", "sum(request_count)") == expected_rows(
        3
    )
    assert lake.stored("rejects/replay", "task_id") == expected_rows(4)


def test_transfer_is_premature_until_one_day_after_effective_publish(spark):
    template_body = task_body("t", "TagTemplate")
    queue = [
        task_row(1, "publish", task_body("t", None)),
        task_row(2, "publish", task_body("t", None), minute=600),
        task_row(3, "transfer", template_body, minute=-5),
        task_row(4, "transfer", template_body, minute=24 * 60 - 1),
        task_row(5, "transfer", template_body, minute=24 * 60),
        task_row(6, "transfer", task_body("always public", "TagTemplate")),
        task_row(7, "publish", task_body("always public", None)),
        task_row(8, "transfer", task_body("absent", "TagTemplate")),
        task_row(9, "publish", task_body("absent", None)),
    ]
    catalog_rows = [
        (template_name("t"), 2, False, False),
        (template_name("always public"), 2, False, True),
    ]
    premature = queues.premature_transfers(
        create_df(spark, queue * 2, TASK_MESSAGES.schema),
        create_df(spark, catalog_rows, SOURCE_CATALOG.schema),
    )
    assert collect_rows(premature, "task_id") == expected_rows(3, 4)
