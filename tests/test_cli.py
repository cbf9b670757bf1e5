"""Test the command-line interface."""

import inspect
from datetime import timedelta

import pytest
from pyspark.sql import DataFrame

from metaferry import Inputs, cli
from metaferry.commands import COMMANDS
from metaferry.session import PREFERRED_SETTINGS
from metaferry.sources.tables import AUDIT_LOG, PROJECT_SNAPSHOTS
from tests.support import (
    GROUP_MAPPINGS,
    GROUPS,
    NOON,
    expected_rows,
    audit_log_row,
    group_name,
    group_row,
    project_row,
    settings,
)


@pytest.fixture
def run(lake):
    """Yield a function that runs a command on the test lake with the CLI's preferred settings."""
    path_args = ["--input", str(lake.input), "--output", str(lake.output)]
    with settings(lake.spark, PREFERRED_SETTINGS):
        yield lambda *args: cli.main([*args, *path_args])


def test_every_dataframe_parameter_is_an_inputs_attribute():
    for command in COMMANDS.values():
        for name, parameter in inspect.signature(command).parameters.items():
            assert parameter.annotation is not DataFrame or hasattr(Inputs, name)


@pytest.mark.parametrize("command", [[], *([name] for name in COMMANDS)], ids="".join)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([*command, "--help"])
    assert "usage: metaferry" in capsys.readouterr().out


def test_job_accepts_parameters_as_cli_options(lake, run):
    lake.add(PROJECT_SNAPSHOTS, project_row())
    lake.add(GROUPS, group_row("g"))
    lake.add(GROUP_MAPPINGS, (group_name("g"), group_name("g")))
    options = [
        "--scope",
        "projects/1",
        "--kinds",
        "entry_group",
        "--run-date",
        "2025-03-31",
    ]
    assert run("transfer_plan", *options) == 0
    assert [
        body["resource"]["resource_name"] for body in lake.messages("transfer")
    ] == ["g"]


def test_dry_run_writes_to_separate_directory(lake, run):
    lake.add(PROJECT_SNAPSHOTS, project_row())
    assert run("resource_discovery_plan", "--dry-run") == 0
    assert not lake.output.exists()
    assert list(lake.output.parent.glob("output_dry_run/*/messages/resources/*.json"))


def test_save_option_writes_report(lake, run):
    lake.add(
        AUDIT_LOG, audit_log_row(), audit_log_row(), audit_log_row(principal="user:bob")
    )
    assert (
        run("top_callers_per_project", "--top", "1", "--save", str(lake.output / "top"))
        == 0
    )
    assert lake.stored("top", "principal", "call_count") == expected_rows(
        ("user:ann", 2)
    )


def test_since_option_excludes_older_entries(lake, run):
    lake.add(
        AUDIT_LOG,
        audit_log_row(),
        audit_log_row(at=NOON - timedelta(hours=12, microseconds=1)),
    )
    run(
        "access_summary",
        "--since",
        str(NOON.date()),
        "--save",
        str(lake.output / "recent"),
    )
    assert lake.stored("recent", "total_calls") == expected_rows(1)


def test_report_reads_exported_log_with_custom_filter(lake, run):
    lake.add(
        AUDIT_LOG, audit_log_row(), audit_log_row("ListTags"), audit_log_row("ListTags")
    )
    run("export_audit_log")
    lake.add(AUDIT_LOG, audit_log_row("ListTags"))
    options = ["--from-export", "--audit-filter", '{"methods": ["ListTags"]}']
    run(
        "transfer_windows",
        *options,
        "--window-hours",
        "24",
        "--save",
        str(lake.output / "calls")
    )
    assert lake.stored("calls", "window_calls") == expected_rows(2)
    run(
        "sql",
        "--query",
        "FROM exported_audit_log SELECT 1 AS n",
        "--save",
        str(lake.output / "n"),
    )
    assert lake.stored("n", "sum(n)") == expected_rows(3)


def test_sql_command_queries_streaming_output(lake, run, capsys):
    lake.add(AUDIT_LOG, audit_log_row(), audit_log_row())
    run("stream_access_summary")
    run(
        "sql",
        "--query",
        "SELECT principal || '=' || total_calls FROM principal_summary",
    )
    assert "user:ann=2" in capsys.readouterr().out


def test_invalid_scope_prints_error_and_exits_nonzero(run, capsys):
    assert run("clean_up_resources", "--scope", "everything") == 1
    assert "scope must be" in capsys.readouterr().err


def test_sql_error_is_reported_without_query_plan(run, capsys):
    assert run("sql", "--query", "SELECT typo FROM access_summary") == 1
    assert "`typo`" in capsys.readouterr().err.splitlines()[-1]


def test_destructive_job_requires_explicit_scope(run):
    with pytest.raises(SystemExit):
        run("clean_up_resources")
