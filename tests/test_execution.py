"""Query plan and shuffle checks for regressions that timing small tables would not reveal."""

import re
from uuid import uuid4

import pytest
from pyspark.sql import DataFrame

from metaferry import ENTRY_GROUP, Inputs
from metaferry.jobs import views
from metaferry.operators.policies import fetch_policies
from metaferry.queries import governance, migration, traffic
from metaferry.queries.presets import open_inputs
from metaferry.reports import usage
from metaferry.runtime import materialize
from metaferry.sources.snapshots import write_snapshot
from metaferry.sources.tables import AUDIT_LOG, SOURCE_CATALOG
from metaferry.streaming import audit
from metaferry.streaming.journal import Journal
from tests.support import (
    GROUP_MAPPINGS,
    GROUPS,
    TODAY,
    bindings,
    audit_log_row,
    create_df,
    group_name,
    group_row,
    settings,
)

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def plan_of(capsys):
    """Return a function that captures a DataFrame's formatted physical plan."""

    def explain(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def sample(test_data) -> str:
    return str(test_data / "sf0.001")


def extract_plan_field(plan: str, label: str) -> str:
    return " ".join(re.findall(rf"^{label}: (.*)$", plan, re.MULTILINE))


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"^\(\d+\) Exchange$", plan, re.MULTILINE))


def collect_stage_metrics(spark, action) -> list:
    """Run an action and return the Spark metrics for each of its stages."""
    tag = f"measured-{uuid4()}"
    sc = spark.sparkContext
    sc.addJobTag(tag)
    try:
        action()
    finally:
        sc.removeJobTag(tag)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, sc._jsc.sc().statusTracker().getJobIdsForTag(tag))
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    return [store.lastStageAttempt(stage_id) for stage_id in stage_ids]


def measure_shuffle_rows(spark, action) -> int:
    """Run an action and return the total shuffle records written across its stages."""
    return sum(
        stage.shuffleWriteRecords() for stage in collect_stage_metrics(spark, action)
    )


def measure_shuffle_bytes(spark, action) -> int:
    """Run an action and return the total shuffle bytes written across its stages."""
    return sum(
        stage.shuffleWriteBytes() for stage in collect_stage_metrics(spark, action)
    )


@pytest.mark.parametrize(
    ("query", "fields"),
    [
        (
            traffic.access_summary,
            "method_name principal_subject principal_email permission_type",
        ),
        (
            traffic.peak_request_rates,
            "insert_id event_time service_name method_name resource_name",
        ),
    ],
)
def test_log_report_prunes_unused_nested_fields(spark, sample, plan_of, query, fields):
    read_schema = extract_plan_field(plan_of(query(spark, sample)), "ReadSchema")
    assert (
        re.findall(r"(\w+):(?:string|int|boolean|timestamp)", read_schema)
        == fields.split()
    )


def test_audit_and_time_range_filters_are_pushed_down(spark, sample, plan_of):
    pushed_filters = extract_plan_field(
        plan_of(governance.clean_up_risk(spark, sample)), "PushedFilters"
    )
    assert "EqualTo(payload.service_name" in pushed_filters
    assert "In(payload.method_name" in pushed_filters
    assert "GreaterThanOrEqual(event_time" in pushed_filters
    assert "EqualTo(created_at" in pushed_filters


def test_date_filter_on_view_prunes_partitions(lake, plan_of):
    lake.add(GROUP_MAPPINGS)
    groups_df = create_df(lake.spark, [group_row("g")], GROUPS.schema)
    write_snapshot(lake.workspace, GROUPS, groups_df, TODAY)
    views.register_resource_view(lake.workspace, ENTRY_GROUP)
    filtered_df = lake.spark.sql(
        f"SELECT * FROM entry_groups WHERE created_at = DATE '{TODAY}'"
    )
    assert str(TODAY) in extract_plan_field(plan_of(filtered_df), "PartitionFilters")


def test_reading_recent_calls_from_export_prunes_date_partitions(lake, plan_of):
    lake.add(AUDIT_LOG, audit_log_row())
    audit.export_audit_log(lake.workspace)
    recent_df = Inputs(lake.workspace, since=TODAY, from_export=True).calls
    assert re.search(
        rf"log_date#\d+ >= {TODAY}",
        extract_plan_field(plan_of(recent_df), "PartitionFilters"),
    )


def test_top_callers_applies_window_group_limit_before_shuffle(spark, sample, plan_of):
    plan = plan_of(traffic.top_callers_per_project(spark, sample))
    assert "row_number(), 6, Partial" in extract_plan_field(plan, "Arguments")


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (traffic.resource_interactions, 0),
        (traffic.access_summary, 1),
        (traffic.approx_principals_per_project, 1),
        (traffic.api_adoption, 2),
    ],
)
def test_shuffle_count_with_broadcast_disabled(spark, sample, plan_of, query, shuffles):
    with settings(spark, NO_BROADCAST_CONF):
        plan = plan_of(query(spark, sample))
    assert "Broadcast" not in plan
    assert count_shuffles(plan) == shuffles


def test_resource_view_shuffles_snapshots_once(spark, sample):
    view_df = migration.entry_groups_view(spark, sample)
    view_df.collect()
    final_plan = (
        view_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan")[0]
    )
    scans = [line for line in final_plan.splitlines() if "FileScan" in line]
    assert sum("managing_system" in scan for scan in scans) == 1


def test_compaction_shuffle_bytes_stay_close_to_one_repartition(spark, test_data):
    input_dir = str(test_data / "sf0.01")
    resources_df = open_inputs(spark, input_dir).resource_rows
    baseline_bytes = measure_shuffle_bytes(spark, resources_df.repartition(8).collect)
    compaction_bytes = measure_shuffle_bytes(
        spark, lambda: migration.compact_snapshots(spark, input_dir)
    )
    assert compaction_bytes < 1.25 * baseline_bytes


@pytest.mark.parametrize("copies", [0, 1000])
def test_unused_grants_shuffles_each_grant_twice_regardless_of_duplicates(lake, copies):
    policy = bindings(r=[f"user:{number}" for number in range(50)])
    catalog = [(group_name(str(number)), 3, None, None, policy) for number in range(20)]
    lake.add(SOURCE_CATALOG, *catalog, *catalog[:1] * copies)
    lake.add(
        AUDIT_LOG, *(audit_log_row(principal=f"user:{uuid4()}") for _ in range(100))
    )
    with settings(lake.spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        unused_df = governance.unused_grants(lake.spark, str(lake.input))
        assert measure_shuffle_rows(lake.spark, unused_df.collect) < 2.5 * 20 * 50


def test_unused_grants_scans_audit_log_once(spark, sample):
    with settings(spark, NO_BROADCAST_CONF):
        unused_df = governance.unused_grants(spark, sample)
        unused_df.collect()
    final_plan = (
        unused_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan")[0]
    )
    assert len(re.findall("FileScan.*event_time", final_plan)) == 1


def test_project_transfer_impact_shuffles_members_without_roles(spark, sample, plan_of):
    with settings(spark, NO_BROADCAST_CONF):
        plan = plan_of(governance.project_transfer_impact(spark, sample))
    shuffled_columns = " ".join(
        re.findall(r"^\(\d+\) Exchange\nInput (.*)$", plan, re.MULTILINE)
    )
    assert "bindings" not in shuffled_columns
    assert "source_members" in shuffled_columns


def test_fetch_policies_shuffles_only_requested_policies(spark, sample):
    inputs = open_inputs(spark, sample)
    requests_df = inputs.latest_rows.withColumnRenamed(
        "managing_system", "policy_system"
    ).limit(3)
    policies_df = fetch_policies(
        materialize(requests_df), inputs.source_catalog, inputs.target_catalog
    )
    assert measure_shuffle_rows(spark, policies_df.collect) <= 12


def test_small_batch_does_not_shuffle_journal(lake):
    keys_df = lake.spark.range(100_000).selectExpr(
        "id", f"DATE '{TODAY}' - int(id % 2) AS day"
    )
    journal = Journal(lake.workspace, "journal", keys_df.schema, ["id"], "day")
    shuffle_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "20k",
    }
    with settings(lake.spark, shuffle_conf):
        journal.add(keys_df, 0)
        assert len(journal.read().inputFiles()) == 2
        batch_df = create_df(lake.spark, [(0, TODAY), (-1, TODAY)], keys_df.schema)
        assert measure_shuffle_rows(lake.spark, lambda: journal.add(batch_df, 1)) < 20
    assert journal.read().count() == 100_001


def test_stored_calls_avoid_audit_log_shuffle(lake, plan_of):
    lake.add(AUDIT_LOG, audit_log_row())
    assert count_shuffles(plan_of(usage.transfer_windows(lake.inputs.calls))) == 2
    audit.store_calls(lake.workspace)
    assert count_shuffles(plan_of(usage.transfer_windows(lake.inputs.calls))) == 1
