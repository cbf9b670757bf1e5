"""Test the SQL-expressible parts of queries with no full SQL equivalent on edge-case tables."""

import json

from metaferry.learning import anomalies
from metaferry.queries import planning, traffic
from metaferry.queries.presets import open_inputs
from metaferry.queries.statements import with_shared_ctes
from tests.support import assert_matches_sql, expected_rows, collect_rows


def test_forecast_covers_every_resource_called_before_cutoff(spark, awkward_dir):
    forecast = traffic.predict_resource_activity(spark, str(awkward_dir))
    sql = """-- uses: calls
        SELECT root AS resource_name,
               count(*) FILTER (log_date < DATE '2025-03-24') AS past_calls,
               bool_or(log_date BETWEEN DATE '2025-03-24' AND DATE '2025-03-30') AS was_active
        FROM calls WHERE root IS NOT NULL GROUP BY root HAVING past_calls > 0"""
    assert_matches_sql(forecast.drop("probability"), awkward_dir, with_shared_ctes(sql))
    probabilities = collect_rows(forecast, "probability")
    assert probabilities and all(
        0 < probability < 1 for (probability,) in probabilities
    )


def test_usage_profiles_match_sql_and_cover_all_clusters(spark, awkward_dir):
    clustered = traffic.cluster_principals(spark, str(awkward_dir))
    sql = """-- uses: calls
        SELECT principal, count(*) AS call_count, avg(is_write::INT) AS write_share,
               avg((resource_type = 'TAG_TEMPLATE')::INT) AS template_share,
               avg((resource_type = 'ENTRY_GROUP')::INT) AS group_share,
               avg((resource_type = 'ENTRY')::INT) AS entry_share,
               avg((resource_type = 'TAG')::INT) AS tag_share
        FROM calls WHERE principal IS NOT NULL GROUP BY principal"""
    assert_matches_sql(clustered.drop("cluster_id"), awkward_dir, with_shared_ctes(sql))
    assert {
        cluster_id for (cluster_id,) in collect_rows(clustered, "cluster_id")
    } == set(range(5))


def test_daily_activity_counts_match_sql(spark, awkward_dir):
    sql = """-- uses: calls
        SELECT principal, log_date, count(*) AS call_count,
               count(*) FILTER (is_failure) AS failed_count,
               count(*) FILTER (is_write) AS write_count,
               count(*) FILTER (status_code = 9) AS read_only_count
        FROM calls WHERE principal IS NOT NULL GROUP BY principal, log_date"""
    scored = anomalies.score_daily_activity(open_inputs(spark, str(awkward_dir)).calls)
    count_columns = ("call_count", "failed_count", "write_count", "read_only_count")
    daily_counts = scored.select("principal", "log_date", *count_columns)
    assert_matches_sql(daily_counts, awkward_dir, with_shared_ctes(sql))


def test_random_log_has_no_anomalies(spark, awkward_dir):
    assert (
        collect_rows(traffic.detect_unusual_access(spark, str(awkward_dir)))
        == expected_rows()
    )


def test_enqueued_lookups_match_deduplicated_plan(spark, awkward_dir):
    planned = collect_rows(planning.name_mapping_plan(spark, str(awkward_dir)))
    queued = collect_rows(
        planning.enqueue_name_lookups(spark, str(awkward_dir)), "body"
    )
    bodies = [json.loads(body) for (body,) in queued.elements()]
    parsed_lookups = expected_rows(
        *((body["resource_type"], *body["resource"].values()) for body in bodies)
    )
    assert planned and parsed_lookups == expected_rows(*planned)
