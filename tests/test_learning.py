"""Test the ML models against held-out weeks, brute-force baselines and injected anomalies."""

from datetime import timedelta
from random import Random

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from metaferry import Workspace
from metaferry.learning import activity, anomalies, profiles
from metaferry.operators import access
from metaferry.queries.presets import FORECAST_CUTOFF
from metaferry.sources.tables import AUDIT_LOG
from tests.support import (
    NOON,
    TODAY,
    expected_rows,
    audit_log_row,
    create_df,
    group_name,
    collect_rows,
)


def area_under_roc(scores: pd.Series, is_positive: pd.Series) -> float:
    n_pos = is_positive.sum()
    n_neg = (~is_positive).sum()
    return (scores.rank()[is_positive].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * n_neg
    )


def within_cluster_sum_of_squares(points: np.ndarray, labels: np.ndarray) -> float:
    clusters = (points[labels == label] for label in np.unique(labels))
    return sum(((members - members.mean(axis=0)) ** 2).sum() for members in clusters)


def reference_kmeans(points: np.ndarray, n_clusters: int, seed: int) -> np.ndarray:
    def squared_distances(centroids):
        return ((points[:, None] - np.array(centroids)) ** 2).sum(axis=2)

    rng = np.random.default_rng(seed)
    centroids = [rng.choice(points)]
    while len(centroids) < n_clusters:
        min_distances = squared_distances(centroids).min(axis=1)
        centroids.append(rng.choice(points, p=min_distances / min_distances.sum()))
    for _ in range(100):
        labels = squared_distances(centroids).argmin(axis=1)
        centroids = [
            points[labels == label].mean(axis=0) for label in np.unique(labels)
        ]
    return labels


def test_forecast_beats_baselines_on_held_out_week(spark, test_data, tmp_path):
    workspace = Workspace(spark, str(test_data / "sf0.1"), str(tmp_path))
    forecast = activity.predict_resource_activity(workspace, FORECAST_CUTOFF)
    result = forecast.toPandas()
    active = result.was_active
    assert min(active.sum(), (~active).sum()) >= 100
    assert area_under_roc(result.probability, active) >= area_under_roc(
        result.past_calls, active
    )
    assert ((result.probability - active) ** 2).mean() < active.var(ddof=0)
    assert collect_rows(
        activity.score_resource_activity(workspace, FORECAST_CUTOFF)
    ) == collect_rows(forecast)


def test_calls_after_cutoff_do_not_leak_into_forecast(lake, test_data):
    def predict_probabilities():
        forecast = activity.predict_resource_activity(lake.workspace, FORECAST_CUTOFF)
        return dict(collect_rows(forecast, "resource_name", "probability").keys())

    log = pq.read_table(test_data / "sf0.01" / "audit_log.parquet").to_pylist()
    lake.add(
        AUDIT_LOG, *(row for row in log if row["event_time"].date() < FORECAST_CUTOFF)
    )
    baseline = predict_probabilities()
    lake.add(
        AUDIT_LOG, *(row for row in log if row["event_time"].date() >= FORECAST_CUTOFF)
    )
    assert predict_probabilities() == pytest.approx(baseline, abs=1e-12)


def test_probability_defaults_to_half_with_insufficient_history(lake):
    lake.add(
        AUDIT_LOG,
        audit_log_row(resource=group_name("g")),
        audit_log_row(resource="nonsense"),
    )
    forecast = activity.predict_resource_activity(lake.workspace, TODAY)
    assert collect_rows(forecast) == expected_rows((group_name("g"), 1, False, 0.5))


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_cluster_inertia_is_close_to_best_of_ten_reference_runs(
    spark, test_data, tmp_path, scale
):
    workspace = Workspace(spark, str(test_data / scale), str(tmp_path))
    result = profiles.cluster_principals(workspace).toPandas()
    points = result[list(profiles.SHARE_CONDITIONS)].to_numpy()
    labels = result.cluster_id.to_numpy()
    best_inertia = min(
        within_cluster_sum_of_squares(points, reference_kmeans(points, 5, seed))
        for seed in range(10)
    )
    assert set(labels) == set(range(5))
    assert within_cluster_sum_of_squares(points, labels) <= 1.15 * best_inertia
    centroids = pd.read_parquet(tmp_path / "principal_clusters").set_index("cluster_id")
    assert (
        centroids.principal_count.to_dict()
        == result.cluster_id.value_counts().to_dict()
    )


def test_clustering_handles_fewer_profiles_than_clusters(lake):
    lake.add(AUDIT_LOG, audit_log_row(principal=None))
    assert collect_rows(profiles.cluster_principals(lake.workspace)) == expected_rows()
    lake.add(
        AUDIT_LOG,
        audit_log_row(principal="user:ann"),
        audit_log_row(principal="user:bob"),
    )
    assert collect_rows(
        profiles.cluster_principals(lake.workspace), "cluster_id"
    ) == expected_rows(0, 0)
    lake.add(
        AUDIT_LOG, audit_log_row("CreateTag", "user:cy", permissions=["DATA_WRITE"])
    )
    cluster_sizes = collect_rows(
        profiles.cluster_principals(lake.workspace), "cluster_id"
    ).values()
    assert sorted(cluster_sizes) == [1, 2]


def test_flags_injected_anomalies_but_not_baseline_activity(spark):
    rng = Random(7)
    # Synthetic principals, each with a daily call count, a failure rate and a write rate.
    baselines = {f"steady{n}": (12, 0.03, 0.2) for n in range(10)}
    baselines |= {
        "busy": (150, 0.03, 0.2),
        "always failing": (12, 0.9, 0.0),
        "reader": (12, 0, 0),
    }
    injected = {
        ("steady0", 9): (120, 0.03, 0.2),
        ("steady1", 12): (12, 1.0, 0.2),
        ("reader", 15): (12, 0.0, 1.0),
        ("steady3", 10): baselines["steady3"],
    }
    log = [audit_log_row(principal="newcomer") for _ in range(90)]
    log += [
        audit_log_row(principal="steady3", at=NOON + timedelta(day), status=9)
        for day in (10, 10, 11)
    ]
    for name, baseline in baselines.items():
        for day in range(20):
            calls, failure_rate, write_rate = injected.get((name, day), baseline)
            for _ in range(rng.randint(calls * 2 // 3, calls * 4 // 3)):
                status = 7 if rng.random() < failure_rate else None
                permissions = [
                    "DATA_WRITE" if rng.random() < write_rate else "DATA_READ"
                ]
                event_time = NOON + timedelta(days=day)
                log.append(
                    audit_log_row(
                        principal=name,
                        at=event_time,
                        status=status,
                        permissions=permissions,
                    )
                )
    redelivered = [audit_log_row(principal="steady2")] * 200

    calls = access.calls(create_df(spark, log + redelivered, AUDIT_LOG.schema))
    flagged = anomalies.detect_unusual_access(calls)
    assert collect_rows(flagged, "principal", "log_date", "reason") == expected_rows(
        *(
            (name, NOON.date() + timedelta(days=day), reason)
            for (name, day), reason in zip(injected, anomalies.SIGNALS)
        )
    )
