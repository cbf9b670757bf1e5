"""Test that sketch-based estimates stay within their error bounds of the exact values."""

from bisect import bisect_left, bisect_right
from datetime import timedelta

import pytest

from metaferry import Workspace
from metaferry.jobs import summaries
from metaferry.queries import traffic
from metaferry.queries.statements import with_shared_ctes
from metaferry.reports import estimates
from metaferry.sources.tables import AUDIT_LOG
from tests.support import (
    NOON,
    append_parquet_file,
    expected_rows,
    audit_log_row,
    connect_duckdb,
    group_name,
    collect_rows,
)


@pytest.fixture(params=["sample", "awkward"])
def folder(request, test_data, awkward_dir):
    return test_data / "sf0.1" if request.param == "sample" else awkward_dir


def query_exact_values(data_dir, sql):
    """Run the SQL in DuckDB and return its rows keyed by the first column."""
    statement = with_shared_ctes(f"-- uses: tracked_rows\n{sql}")
    with connect_duckdb(data_dir) as conn:
        return {key: values for key, *values in conn.sql(statement).fetchall()}


def collect_estimates(df, *columns):
    return {key: values for key, *values in collect_rows(df, *columns)}


def test_distinct_counts_per_project(spark, folder):
    expected = query_exact_values(
        folder,
        """SELECT project_id, count(DISTINCT principal), count(DISTINCT resource_name)
           FROM tracked_rows GROUP BY 1""",
    )
    actual = collect_estimates(
        traffic.approx_principals_per_project(spark, str(folder))
    )
    assert actual.keys() == expected.keys()
    for column in (0, 1):
        errors = [
            (abs(actual[key][column] - exact[column]), exact[column])
            for key, exact in expected.items()
        ]
        assert all(error <= max(0.2 * exact, 5) for error, exact in errors)
        assert sum(
            error <= max(0.05 * exact, 2) for error, exact in errors
        ) >= 0.95 * len(errors)


def test_distinct_counts_ignore_duplicates_and_row_order(spark, test_data):
    log_df = Workspace(spark, str(test_data / "sf0.1")).read(AUDIT_LOG)
    duplicated_df = log_df.union(log_df).repartition(5, "insert_id")
    estimate = estimates.approx_principals_per_project
    assert collect_rows(estimate(duplicated_df)) == collect_rows(estimate(log_df))


def test_rolling_distinct_counts(spark, folder):
    expected = query_exact_values(
        folder,
        """SELECT last_day, count(DISTINCT principal), count(DISTINCT root)
           FROM (SELECT DISTINCT log_date AS last_day FROM tracked_rows)
           JOIN tracked_rows ON log_date BETWEEN last_day - 6 AND last_day GROUP BY 1""",
    )
    actual = collect_estimates(traffic.approx_rolling_activity(spark, str(folder)))
    assert actual == {
        day: pytest.approx(exact, rel=0.05, abs=3) for day, exact in expected.items()
    }


def test_persisted_sketches_merge_across_dates_without_reading_log(lake):
    principals_by_day = {0: "", 1: "user:ann", 30: "user:ann", 31: None}
    log_rows = [
        audit_log_row(principal=principal, at=NOON + timedelta(n))
        for n, principal in principals_by_day.items()
    ]
    lake.add(AUDIT_LOG, *log_rows)
    lake.add(AUDIT_LOG, audit_log_row(principal=None, resource=group_name("g")))
    summaries.approx_rolling_activity(lake.workspace)
    sketches_df = lake.workspace.read(summaries.DAILY_SKETCHES)
    assert collect_rows(
        sketches_df.agg(*estimates.activity_estimates())
    ) == expected_rows((2, 1))


def test_persisted_sketches_are_retained_after_log_rows_expire(lake, tmp_path):
    lake.add(
        AUDIT_LOG,
        audit_log_row(at=NOON - timedelta(1)),
        audit_log_row(principal="user:bob"),
    )
    summaries.approx_rolling_activity(lake.workspace)
    append_parquet_file(
        tmp_path / "later", AUDIT_LOG, [audit_log_row(principal="user:cy")]
    )
    later_workspace = Workspace(lake.spark, str(tmp_path / "later"), str(lake.output))
    assert collect_rows(
        summaries.approx_rolling_activity(later_workspace), "principal_estimate"
    ) == expected_rows(1, 3)


def test_heavy_callers(spark, folder):
    expected = query_exact_values(
        folder, "SELECT principal, count(principal) FROM tracked_rows GROUP BY 1"
    )
    total = sum(count for (count,) in expected.values())
    actual = collect_estimates(traffic.approx_heavy_callers(spark, str(folder)))
    assert {
        name for name, (count,) in expected.items() if count >= 0.005 * total
    } <= actual.keys()
    for name, (estimate, total_rows) in actual.items():
        assert total_rows == total
        assert expected[name][0] >= 0.004 * total
        assert abs(estimate - expected[name][0]) <= 0.001 * total


def test_detects_heavy_callers_when_cardinality_exceeds_sketch_capacity(spark):
    subject_expr = "CASE WHEN id % 200 = 0 THEN 'heavy' WHEN id % 260 = 1 THEN 'light' ELSE string(id) END"
    log_df = spark.range(400_000, numPartitions=16).selectExpr(f"""struct(
            'oldcatalog.api.example' AS service_name,
            'oldcatalog.v1.Catalog.GetEntry' AS method_name,
            struct({subject_expr} AS principal_subject, '' AS principal_email) AS authentication_info
        ) AS payload""").to(AUDIT_LOG.schema)
    actual = collect_estimates(estimates.approx_heavy_callers(log_df))
    assert actual == {"heavy": [pytest.approx(2000, abs=400), 400_000]}
    assert (
        collect_rows(estimates.approx_heavy_callers(log_df.where("payload IS NULL")))
        == expected_rows()
    )


def test_delay_quantiles(spark, folder):
    expected = query_exact_values(
        folder,
        """SELECT log_date, list(delay ORDER BY delay)
           FROM (SELECT DISTINCT insert_id, event_time, log_date, delay FROM log_rows)
           GROUP BY 1""",
    )
    actual = collect_estimates(traffic.approx_log_delay(spark, str(folder)))
    assert actual.keys() == expected.keys()
    for day, (entry_count, late_count, *quantiles) in actual.items():
        (delays,) = expected[day]
        assert (entry_count, late_count) == (
            len(delays),
            sum(delay > 86_400e6 for delay in delays),
        )
        tolerance = 0.002 * entry_count + 1
        for probability, value in zip((0.5, 0.95, 0.99), quantiles):
            min_rank = bisect_left(delays, value) + 1
            max_rank = bisect_right(delays, value)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= probability * entry_count
                <= max_rank + tolerance
            )
