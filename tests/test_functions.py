"""Tests for column expressions, including edge cases. All names and addresses are synthetic."""

from datetime import date, datetime, timezone

import pytest
from pyspark.sql.functions import col

from metaferry import Scope
from metaferry.functions import ancestry, audit, basics, names, policies
from metaferry.operators import quality
from metaferry.sources.tables import ANCESTRY, BINDINGS, struct
from tests.support import (
    aspect_name,
    create_df,
    group_name,
    template_name,
    table_to_tuples,
)


def evaluate_columns(spark, inputs, schema, *columns):
    """Evaluate the column expressions for each input, preserving input order."""
    rows = [value if isinstance(value, tuple) else (value,) for value in inputs]
    results = table_to_tuples(create_df(spark, rows, schema).select(*columns).toArrow())
    return [row if len(row) > 1 else row[0] for row in results]


def test_name_parsing_requires_complete_root_prefix(spark):
    cases = {
        group_name("g"): ("ENTRY_GROUP", group_name("g")),
        group_name("g") + "/entries/e/tags/t": ("ENTRY_GROUP", group_name("g")),
        group_name("g\n"): ("ENTRY_GROUP", group_name("g\n")),
        template_name("t") + "/": ("TAG_TEMPLATE", template_name("t")),
        aspect_name("t"): ("TAG_TEMPLATE", aspect_name("t")),
        " " + group_name("g"): (None, None),
        "\n" + group_name("g"): (None, None),
        group_name(""): (None, None),
        group_name("g", location=""): (None, None),
        "projects/p1/locations/us/entrygroups/g": (None, None),
        None: (None, None),
    }
    actual = evaluate_columns(
        spark,
        cases,
        "name string",
        names.parse_kind("name"),
        names.extract_root_name("name"),
    )
    assert actual == list(cases.values())


def test_names_are_rebuilt_for_both_catalogs_or_rejected(spark):
    cases = {
        ("ENTRY_GROUP", group_name("g") + "/x"): (
            group_name("g"),
            group_name("g"),
            None,
        ),
        ("TAG_TEMPLATE", template_name("t")): (
            template_name("t"),
            aspect_name("t"),
            None,
        ),
        ("ENTRY_GROUP", template_name("t")): (None, None, "bad_name"),
        ("TAG_TEMPLATE", None): (None, None, "bad_name"),
    }
    parsed_df = quality.parse_names(
        create_df(spark, cases, "kind string, resource_name string")
    )
    actual_df = parsed_df.select(
        names.build_source_name(), names.build_target_name(), quality.REJECT_REASON
    )
    assert table_to_tuples(actual_df.toArrow()) == list(cases.values())


def test_classifies_tracked_methods(spark):
    classes = evaluate_columns(
        spark, audit.TRACKED_METHODS, "method string", audit.classify_method("method")
    )
    class_by_method = dict(zip(audit.TRACKED_METHODS, classes))
    class_counts = {label: classes.count(label) for label in set(classes)}
    assert class_counts == {
        "TAG_TEMPLATE": 8,
        "ENTRY_GROUP": 6,
        "ENTRY": 5,
        "TAG": 5,
        "": 6,
    }
    assert class_by_method["ListEntries"] == "ENTRY_GROUP"
    assert class_by_method["LookupEntry"] == "ENTRY"
    assert (
        class_by_method["SearchEntries"]
        == class_by_method["RenameTagTemplateFieldEnumValue"]
        == ""
    )


def test_normalize_principal_prefers_subject_even_when_empty(spark):
    cases = {("s", "e"): "s", ("", "e"): "", (None, "e"): "user:e", (None, None): None}
    actual = evaluate_columns(
        spark, cases, "a string, b string", audit.normalize_principal("a", "b")
    )
    assert actual == list(cases.values())


def test_custom_audit_filter_predicate_matches_tracked_verdict(spark):
    audit_filter = audit.AuditFilter(
        "svc", "v1.", ("Get", "Put", "Beta"), ("Put",), "Beta"
    )
    cases = {
        ("svc", "v1.Get"): "tracked",
        ("svc", "v1.Put"): "excluded",
        ("svc", "v1.Beta"): "v2",
        ("svc", "v1.Other"): "unlisted",
        ("svc", None): "no_method",
        (None, "v1.Get"): "other_service",
    }
    columns = audit_filter.verdict("a", "b"), basics.is_true(
        audit_filter.keeps("a", "b")
    )
    actual = evaluate_columns(spark, cases, "a string, b string", *columns)
    assert actual == [(verdict, verdict == "tracked") for verdict in cases.values()]


def test_policy_formatting_ignores_order_duplicates_and_nulls(spark):
    raw_bindings = [
        ("b", ["y", None, "y"]),
        None,
        (None, ["z"]),
        ("a", None),
        ("a", ["y", "x"]),
    ]
    columns = policies.format_policy(), policies.extract_members()
    actual = evaluate_columns(
        spark, [raw_bindings, [], None], struct(bindings=BINDINGS), *columns
    )
    assert actual == [("a=x;a=y;b=y", ("x", "y")), ("", ()), ("", ())]


def test_ancestry_skips_incomplete_elements(spark):
    raw_ancestry = [
        ("FOLDER", "2"),
        None,
        ("ORGANIZATION", None),
        ("ORGANIZATION", "1"),
    ]
    columns = ancestry.format_ancestry(), ancestry.get_organization_id()
    actual = evaluate_columns(
        spark, [raw_ancestry, []], struct(ancestry=ANCESTRY), *columns
    )
    assert actual == [("FOLDER:2/ORGANIZATION:1", "1"), ("", None)]


def test_day_and_hour_truncation_uses_utc_before_and_after_epoch(spark):
    timestamps = [
        datetime(year, 12, 31, 23, 59, 59, 999999, timezone.utc)
        for year in (1969, 2024)
    ]
    columns = basics.utc_day("at"), basics.utc_floor("at", basics.HOUR)
    assert evaluate_columns(spark, timestamps, "at timestamp", *columns) == [
        (date(year, 12, 31), datetime(year, 12, 31, 23, tzinfo=timezone.utc))
        for year in (1969, 2024)
    ]


def test_ascii_lower_only_lowercases_ascii_letters(spark):
    actual = evaluate_columns(
        spark, ["Kim K É"], "text string", basics.ascii_lower(col("text"))
    )
    assert actual == ["kim K É"]


def test_parses_valid_scope():
    assert Scope.parse("folders/12") == Scope("FOLDER", "12")


@pytest.mark.parametrize(
    "text",
    [
        "",
        "folders/",
        "folder/1",
        "projects/p1",
        "folders/1\n",
        "folders/1/x",
        "folders/٧",
    ],
)
def test_rejects_malformed_scopes(text):
    with pytest.raises(ValueError, match="scope must be"):
        Scope.parse(text)
