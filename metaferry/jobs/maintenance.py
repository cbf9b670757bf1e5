"""Jobs that validate, compact and repair the stored tables.

These jobs never modify their input tables. Each writes to its own subfolder of the output
folder using the standard table names, so the subfolder can be passed as the first input folder.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from metaferry.model import KINDS, Kind
from metaferry.operators import quality, resources
from metaferry.operators.policies import repair_keys
from metaferry.runtime import run_in_parallel, materialize, union_all
from metaferry.sources.inputs import Inputs
from metaferry.sources.snapshots import to_resource_rows, to_snapshot_rows
from metaferry.sources.tables import IAM_POLICIES, SNAPSHOT_DATE, SNAPSHOTS
from metaferry.sources.workspace import Workspace, folder_name


def validate_snapshot_rows(workspace: Workspace, run_date: date) -> DataFrame:
    """Write all valid resource rows to ``accepted`` tables; quarantine and return the rest."""
    validated_df = quality.validate_resource_rows(
        Inputs(workspace).resource_rows, run_date
    )
    rejected_df = quality.filter_rejected(validated_df).withColumnRenamed(
        quality.REJECT_REASON, "reasons"
    )

    def write_accepted(kind: Kind) -> None:
        snapshot_df = to_snapshot_rows(quality.filter_accepted(validated_df), kind)
        workspace.write(f"accepted/{folder_name(SNAPSHOTS[kind])}", snapshot_df)

    quarantined_df, *_ = run_in_parallel(
        workspace.spark,
        partial(workspace.write, "rejects/snapshot_rows", rejected_df),
        *(partial(write_accepted, kind) for kind in KINDS),
    )
    return quarantined_df.select(
        "kind", "resource_name", "managing_system", "created_at", "reasons"
    )


def compact_snapshots(workspace: Workspace, since: date | None = None) -> DataFrame:
    """Deduplicate snapshots to one row per resource and day, and write them to ``compacted``.

    If ``since`` is set, earlier partitions are left unchanged. Returns the compacted rows for
    all dates.
    """

    def compact_kind(kind: Kind) -> DataFrame:
        output_name = f"compacted/{folder_name(SNAPSHOTS[kind])}"
        compacted_df = resources.deduplicate_snapshots(
            Inputs(workspace, kinds=[kind], since=since).resource_rows, arranged=True
        )
        snapshot_df = to_snapshot_rows(compacted_df, kind)
        workspace.write_partitions(output_name, snapshot_df, [SNAPSHOT_DATE])
        stored_df = workspace.read_output(output_name, snapshot_df.schema)
        return to_resource_rows(stored_df, kind, keep=["rows_merged"]).select(
            *compacted_df.columns
        )

    return union_all(
        run_in_parallel(
            workspace.spark, *(partial(compact_kind, kind) for kind in KINDS)
        )
    )


def repair_policy_keys(workspace: Workspace) -> DataFrame:
    """Fix the join keys used by the policy comparison and write the table to ``repaired``.

    Returns the policies as text, each with its counts of merged and renamed input rows.
    """
    repaired_df = materialize(repair_keys(workspace.read(IAM_POLICIES)))
    workspace.write(
        f"repaired/{folder_name(IAM_POLICIES)}", IAM_POLICIES.conform(repaired_df)
    )
    return repaired_df.drop("bindings")
