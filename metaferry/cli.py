"""Command-line interface. Each command's options are derived from its function signature."""

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from metaferry.commands import COMMANDS, JOBS, Command
from metaferry.errors import MigrationError
from metaferry.functions.audit import DEFAULT_FILTER, AuditFilter
from metaferry.model import KINDS, SYSTEMS, Kind
from metaferry.session import build_session
from metaferry.sources.inputs import Inputs, today
from metaferry.sources.workspace import Workspace
from metaferry.streaming.runner import Schedule


def _parse_kind(slug: str) -> Kind:
    kinds_by_slug = {kind.slug: kind for kind in KINDS}
    if slug not in kinds_by_slug:
        raise argparse.ArgumentTypeError(f"choose from {', '.join(kinds_by_slug)}")
    return kinds_by_slug[slug]


def _parse_audit_filter(text: str) -> AuditFilter:
    fields = dict(json.loads(text))
    return AuditFilter(
        **{k: tuple(v) if isinstance(v, list) else v for k, v in fields.items()}
    )


# add_argument() kwargs by type annotation. Parameters of other types keep their default.
_ARGPARSE_KWARGS_BY_TYPE = {
    bool: {"action": "store_true"},
    int: {"type": int},
    float: {"type": float},
    str: {},
    str | None: {},
    date: {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    date | None: {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    datetime | None: {"type": datetime.fromisoformat, "metavar": "TIMESTAMP"},
    Sequence[str]: {"nargs": "+"},
    Sequence[Kind]: {"nargs": "+", "type": _parse_kind},
    Schedule: {"type": Schedule, "metavar": "INTERVAL"},
    AuditFilter: {"type": _parse_audit_filter, "metavar": "JSON"},
}

_OPTION_HELP = {
    "scope": "organizations/N, folders/N or projects/N",
    "kinds": f"any of {', '.join(kind.slug for kind in KINDS)} (default: all)",
    "systems": f"any of {', '.join(SYSTEMS)} (default: all)",
    "schedule": "keep running, e.g. every '5 minutes' (default: catch up and stop)",
    "since": "leave out log entries and snapshot history before this day (default: read all)",
    "audit_filter": 'which log entries count, e.g. {"methods": ["GetEntry"]} (default: tracked)',
    "from_export": "read the log from the table that export_audit_log keeps",
    "append": "name a further run of the day, which adds to that day's snapshot rows",
}

# Inputs that grow over time and can be limited with --since.
_LOG_INPUTS = {"log", "calls"}
_HISTORY_INPUTS = {*_LOG_INPUTS, "project_rows", "resource_rows"}


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job and report."""
    parser = argparse.ArgumentParser(
        prog="metaferry", description="Catalog migration on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, command in COMMANDS.items():
        description = inspect.getdoc(command)
        summary = description.splitlines()[0]
        subparser = subparsers.add_parser(name, help=summary, description=description)
        _add_common_options(subparser, is_job=name in JOBS)
        for parameter in _get_option_parameters(command):
            _add_option(subparser, parameter)
        _add_input_options(subparser, set(inspect.signature(command).parameters))
    return parser


def run(args: argparse.Namespace) -> DataFrame:
    """Run the parsed command and return its result."""
    command = COMMANDS[args.command]
    options = dict(vars(args))
    spark = build_session(f"metaferry {args.command}", args.web_ui)
    workspace = Workspace(spark, args.input, args.output)
    if options.pop("dry_run", False):
        workspace = workspace.dry_run()
    inputs = Inputs(
        workspace,
        args.run_date,
        since=options.get("since"),
        audit_filter=options.get("audit_filter") or DEFAULT_FILTER,
        from_export=options.get("from_export", False),
    )
    kwargs = {}
    for name, parameter in inspect.signature(command).parameters.items():
        if parameter.annotation in (DataFrame, Workspace):
            kwargs[name] = getattr(inputs, name)
        elif name in options:
            kwargs[name] = options[name]
    return command(**kwargs)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command, save or show its result, and return the exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("metaferry").setLevel(logging.INFO)
    try:
        result = run(args)
    except (MigrationError, ValueError, AnalysisException) as error:
        reason = str(error).strip().partition("\n")[0]
        print(f"metaferry {args.command}: {reason}", file=sys.stderr)
        return 1
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(args.show, truncate=False)
    return 0


def _add_common_options(parser: argparse.ArgumentParser, is_job: bool) -> None:
    add = parser.add_argument
    add(
        "--input",
        nargs="+",
        required=True,
        metavar="FOLDER",
        help="searched in this order",
    )
    add(
        "--output", required=is_job, metavar="FOLDER", help="searched before the inputs"
    )
    add(
        "--run-date",
        **_ARGPARSE_KWARGS_BY_TYPE[date],
        default=today(),
        help="default: today in UTC",
    )
    add(
        "--save",
        metavar="FOLDER",
        help="write the whole result to this new folder as Parquet",
    )
    add(
        "--show", type=int, default=20, metavar="ROWS", help="else print this many rows"
    )
    add(
        "--web-ui",
        action="store_true",
        help="serve Spark's web page while the command runs",
    )
    if is_job:
        add(
            "--dry-run",
            action="store_true",
            help="write beside the output folder, not into it",
        )


def _add_input_options(
    parser: argparse.ArgumentParser, parameter_names: set[str]
) -> None:
    """Add the ``Inputs`` options that apply to the command's input tables."""
    if _HISTORY_INPUTS & parameter_names:
        parser.add_argument(
            "--since", **_ARGPARSE_KWARGS_BY_TYPE[date], help=_OPTION_HELP["since"]
        )
    if _LOG_INPUTS & parameter_names:
        parser.add_argument(
            "--from-export",
            **_ARGPARSE_KWARGS_BY_TYPE[bool],
            help=_OPTION_HELP["from_export"],
        )
    if "calls" in parameter_names and "audit_filter" not in parameter_names:
        parser.add_argument(
            "--audit-filter",
            **_ARGPARSE_KWARGS_BY_TYPE[AuditFilter],
            help=_OPTION_HELP["audit_filter"],
        )


def _get_option_parameters(command: Command) -> list[inspect.Parameter]:
    """Return the parameters that need a command-specific CLI option."""
    return [
        parameter
        for name, parameter in inspect.signature(command).parameters.items()
        if parameter.annotation in _ARGPARSE_KWARGS_BY_TYPE
        and name not in ("run_date", "dry_run")
    ]


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    required = parameter.default is inspect.Parameter.empty
    parser.add_argument(
        f"--{parameter.name.replace('_', '-')}",
        **_ARGPARSE_KWARGS_BY_TYPE[parameter.annotation],
        required=required,
        default=argparse.SUPPRESS,
        help=_OPTION_HELP.get(
            parameter.name, None if required else f"default: {parameter.default}"
        ),
    )
