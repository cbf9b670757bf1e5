"""Tests for audit log reports against hand-computed expected rows. All principals are synthetic."""

from datetime import timedelta

from metaferry.queries import traffic
from metaferry.sources.tables import AUDIT_LOG
from tests.support import (
    GROUPS,
    NOON,
    TEMPLATES,
    expected_rows,
    audit_log_row,
    group_name,
    group_row,
    template_name,
    template_row,
)

OLD = "oldcatalog.api.example"
NEW = "newcatalog.api.example"
V1 = "oldcatalog.v1.Catalog."
GROUP_NAME = group_name("g")
DAY = timedelta(days=1)
HOUR = timedelta(hours=1)
MINUTE = timedelta(minutes=1)
WRITE_CALL_KWARGS = {"permissions": ["DATA_WRITE"]}


def override_payload(entry, **overrides):
    return entry | {"payload": entry["payload"] | overrides}


def test_audit_filter_coverage(lake):
    lake.add(
        AUDIT_LOG,
        *[audit_log_row()] * 2,
        audit_log_row(),
        audit_log_row("StarEntry"),
        audit_log_row("Ping"),
    )
    lake.add(
        AUDIT_LOG,
        *(
            override_payload(audit_log_row(), method_name=name)
            for name in (None, "oldcatalog.v2.Get")
        ),
    )
    lake.add(
        AUDIT_LOG,
        override_payload(audit_log_row(), service_name=NEW),
        audit_log_row() | {"payload": None},
    )
    assert lake.answer(traffic.audit_filter_coverage) == expected_rows(
        (OLD, f"{V1}GetEntry", "tracked", 3, 2),
        (OLD, f"{V1}StarEntry", "excluded", 1, 1),
        (OLD, f"{V1}Ping", "unlisted", 1, 1),
        (OLD, None, "no_method", 1, 1),
        (OLD, "oldcatalog.v2.Get", "v2", 1, 1),
        (NEW, f"{V1}GetEntry", "other_service", 1, 1),
        (None, None, "other_service", 1, 1),
    )


def test_audit_log_coverage(lake):
    lake.add(
        GROUPS,
        *(
            group_row("g", project=project_id)
            for project_id in ("p1", "quiet", "elsewhere")
        ),
    )
    lake.add(TEMPLATES, template_row("t"))
    lake.add(
        AUDIT_LOG,
        audit_log_row("StarEntry"),
        audit_log_row(at=NOON - DAY),
        audit_log_row(at=NOON - DAY),
    )
    lake.add(
        AUDIT_LOG,
        *(audit_log_row(project="quiet", at=NOON + days * DAY) for days in (-5, 30)),
    )
    lake.add(
        AUDIT_LOG,
        override_payload(audit_log_row(project="elsewhere"), service_name=NEW),
    )
    assert lake.answer(traffic.audit_log_coverage) == expected_rows(
        ("p1", 2, 2, NOON, "logged"),
        ("quiet", 1, 1, NOON - 5 * DAY, "stopped"),
        ("elsewhere", 1, 0, None, "no_log"),
    )


def test_resource_usage(lake):
    lake.add(GROUPS, group_row("g"), group_row("g", "TARGET"))
    lake.add(TEMPLATES, template_row("t"))
    lake.add(
        AUDIT_LOG,
        *[
            audit_log_row(
                resource=f"{GROUP_NAME}/entries/e", status=9, **WRITE_CALL_KWARGS
            )
        ]
        * 2,
        audit_log_row(resource=GROUP_NAME),
    )
    lake.add(
        AUDIT_LOG,
        audit_log_row(principal=None, resource=GROUP_NAME, at=NOON - DAY),
        audit_log_row(resource=f"{GROUP_NAME}2"),
    )
    assert lake.answer(traffic.resource_usage) == expected_rows(
        ("ENTRY_GROUP", GROUP_NAME, True, 3, 1, 1, 2, NOON, 3),
        ("TAG_TEMPLATE", template_name("t"), False, 0, 0, 0, 0, None, None),
    )


def test_client_integrations(lake):
    later_entry = audit_log_row(
        "CreateTag", "user:bob", project="p2", at=NOON + HOUR, **WRITE_CALL_KWARGS
    )
    lake.add(
        AUDIT_LOG,
        *(
            override_payload(entry, user_agent="sdk/1/b (os)")
            for entry in (audit_log_row(), later_entry)
        ),
    )
    lake.add(
        AUDIT_LOG,
        override_payload(audit_log_row(), user_agent="curl x/1"),
        *[audit_log_row(principal=None)] * 2,
    )
    assert lake.answer(traffic.client_integrations) == expected_rows(
        ("sdk", "1/b", 2, 1, 2, 2, "CreateTag,GetEntry", NOON + HOUR),
        ("curl", "", 1, 0, 1, 1, "GetEntry", NOON),
        ("", "", 1, 0, 0, 1, "GetEntry", NOON),
    )


def test_api_adoption(lake):
    old_timestamp = NOON - 5 * DAY
    lake.add(
        AUDIT_LOG,
        *[audit_log_row("Ping", "old")] * 2,
        audit_log_row(principal="both"),
        audit_log_row(principal=None),
    )
    lake.add(AUDIT_LOG, audit_log_row(principal="moved", at=old_timestamp))
    for principal in ("both", "moved", "new"):
        lake.add(
            AUDIT_LOG,
            override_payload(audit_log_row(principal=principal), service_name=NEW),
        )
    assert lake.answer(traffic.api_adoption) == expected_rows(
        ("old", 1, 0, NOON, None, "old_only"),
        ("new", 0, 1, None, NOON, "new_only"),
        ("moved", 1, 1, old_timestamp, NOON, "switched"),
        ("both", 1, 1, NOON, NOON, "mixed"),
    )


def test_peak_request_rates(lake):
    for minute, call_count in enumerate([60, 61, 61]):
        lake.add(
            AUDIT_LOG,
            *(
                audit_log_row(resource=GROUP_NAME, at=NOON + minute * MINUTE)
                for _ in range(call_count)
            ),
        )
    other_project_entry = audit_log_row(
        resource=group_name("g", "p2", "eu"), at=NOON + MINUTE / 2
    )
    lake.add(
        AUDIT_LOG,
        other_project_entry,
        other_project_entry,
        audit_log_row(resource="projects/p1/locations/us"),
    )
    assert lake.answer(traffic.peak_request_rates) == expected_rows(
        ("p1", "us", 182, 3, 61, NOON + MINUTE, 2), ("p2", "eu", 1, 1, 1, NOON, 0)
    )


def test_transfer_windows(lake):
    lake.add(
        AUDIT_LOG,
        *(
            audit_log_row(at=NOON.replace(hour=hour), **WRITE_CALL_KWARGS)
            for hour in range(2, 22)
        ),
    )
    lake.add(
        AUDIT_LOG,
        audit_log_row(at=NOON.replace(hour=23)),
        audit_log_row(project="p2", at=NOON.replace(hour=2)),
    )
    assert lake.answer(traffic.transfer_windows) == expected_rows(
        ("p1", 22, 0, 1, 20), ("p2", 3, 0, 0, 0)
    )


def test_cross_project_dependencies(lake):
    p2_account_a, p2_account_b, p1_account = (
        f"serviceAccount:{name}.iam.example" for name in ("a@p2", "b@p2", "c@p1")
    )
    lake.add(
        AUDIT_LOG,
        *[
            audit_log_row(
                principal=p2_account_a, resource=GROUP_NAME, **WRITE_CALL_KWARGS
            )
        ]
        * 2,
        audit_log_row(principal=p1_account),
        audit_log_row(),
    )
    lake.add(
        AUDIT_LOG,
        audit_log_row(principal=p2_account_b, resource=f"{GROUP_NAME}/entries/e"),
    )
    lake.add(
        AUDIT_LOG,
        audit_log_row(principal=p2_account_b, at=NOON + HOUR),
        audit_log_row(principal=p1_account, project="p2"),
    )
    assert lake.answer(traffic.cross_project_dependencies) == expected_rows(
        ("p2", "p1", 3, 1, 2, 1, NOON + HOUR), ("p1", "p2", 1, 0, 1, 0, NOON)
    )
