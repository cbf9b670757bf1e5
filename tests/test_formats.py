"""Tests for reading tables in formats other than Parquet."""

import pytest

from metaferry.sources import snapshots
from metaferry.sources.tables import AUDIT_LOG, HIERARCHY_NODES
from metaferry.streaming import audit
from tests.support import (
    GROUPS,
    TODAY,
    YESTERDAY,
    expected_rows,
    audit_log_row,
    create_df,
    group_row,
    collect_rows,
)


@pytest.mark.parametrize("file_format", ["json", "orc"])
def test_batch_and_streaming_reads_of_nested_log_match(lake, file_format):
    log_df = create_df(
        lake.spark,
        [audit_log_row(), audit_log_row(principal=None, permissions=[])],
        AUDIT_LOG.schema,
    )
    log_df.write.format(file_format).save(str(lake.input / f"audit_log.{file_format}"))
    assert collect_rows(lake.inputs.log) == collect_rows(log_df)
    assert collect_rows(
        audit.export_audit_log(lake.workspace).drop("log_date")
    ) == collect_rows(log_df)


def test_read_latest_finds_partition_in_json_table(lake):
    groups_df = create_df(
        lake.spark, [group_row("old"), group_row("new", day=TODAY)], GROUPS.schema
    )
    groups_df.write.partitionBy("created_at").json(
        str(lake.input / f"{GROUPS.name}.json")
    )
    latest_df = snapshots.read_latest(lake.workspace, GROUPS, YESTERDAY)
    assert collect_rows(latest_df) == expected_rows(group_row("old"))


def test_csv_header_must_match_schema(lake):
    csv_path = lake.input / "hierarchy_nodes.csv"
    csv_path.write_text(
        'node_id,node_type,parent_id,display_name\n007,folder,,"A ""B"", C"\n'
    )
    assert collect_rows(lake.workspace.read(HIERARCHY_NODES)) == expected_rows(
        ("007", "folder", None, 'A "B", C')
    )
    csv_path.write_text(
        "parent_id,node_type,node_id,display_name\n1,folder,2,swapped\n"
    )
    with pytest.raises(Exception, match="hierarchy_nodes.csv"):
        lake.workspace.read(HIERARCHY_NODES).collect()


def test_read_fails_on_corrupt_record(lake):
    # Synthetic data: the second line is intentionally truncated.
    (lake.input / "hierarchy_nodes.json").write_text(
        '{"node_id": "1"}\n{"node_id": "2\n'
    )
    with pytest.raises(Exception, match="hierarchy_nodes.json"):
        lake.workspace.read(HIERARCHY_NODES).collect()
