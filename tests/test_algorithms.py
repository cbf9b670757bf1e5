"""Test the distributed algorithms against brute-force results on random and extreme inputs."""

from datetime import timedelta
from itertools import combinations, groupby
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from metaferry.operators import graph, hierarchy, pacing, similarity, skew, transitions
from metaferry.reports import history
from metaferry.sources.tables import HIERARCHY_NODES, SOURCE_CATALOG
from tests.support import (
    GROUPS,
    NOON,
    TEMPLATES,
    TODAY,
    expected_rows,
    create_df,
    collect_rows,
    settings,
    template_name,
    template_row,
)

MANY_SMALL_TASKS_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}
LOW_SKEW_THRESHOLDS_CONF = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


def test_lookup_join_between_aggregations_splits_hot_key(spark):
    facts_df = spark.range(30_000, numPartitions=8).selectExpr(
        "if(id % 2 = 0, 0, id) AS key", "id"
    )
    totals_df = facts_df.groupBy("key").count()
    with settings(spark, MANY_SMALL_TASKS_CONF | LOW_SKEW_THRESHOLDS_CONF):
        joined_df = (
            skew.lookup_join(facts_df, totals_df, "key")
            .groupBy("key")
            .agg(F.max("id"), F.max("count"))
        )
        assert (0, 29_998, 15_000) in joined_df.collect()
        assert "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()


def test_skew_left_join_splits_hot_key_on_right_side(spark):
    skewed_df = spark.range(30_000, numPartitions=8).selectExpr(
        "if(id % 2 = 0, 0, id) AS key", "id"
    )
    keys_df = create_df(spark, [(0,), (1,), (2,), (2,), (None,)], "key long")
    with settings(spark, MANY_SMALL_TASKS_CONF | LOW_SKEW_THRESHOLDS_CONF):
        joined_df = skew.skew_left_join(keys_df, skewed_df, ["key"])
        assert expected_rows(*map(tuple, joined_df.collect())) == collect_rows(
            keys_df.join(skewed_df, "key", "left")
        )
        assert "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()


def test_skew_left_join_spreads_duplicates_across_partitions_without_broadcast(
    spark, tmp_path
):
    spark.range(3_000_000).selectExpr("'a' AS key", "'b' AS value").write.parquet(
        f"{tmp_path}/t"
    )
    keys_df = create_df(spark, [("a",), ("other",)], "key string")
    joined_df = skew.skew_left_join(
        keys_df, spark.read.parquet(f"{tmp_path}/t"), ["key"]
    )
    partition_counts_df = joined_df.groupBy(spark_partition_id()).count()
    counts = [row["count"] for row in partition_counts_df.collect()]
    assert sum(counts) == 3_000_001 and max(counts) < 500_000
    assert (
        "Broadcast"
        not in partition_counts_df._jdf.queryExecution().executedPlan().toString()
    )


def test_assign_chunks_numbers_group_rows_across_partitions(spark):
    rng = Random(1)
    rows = [
        (rng.choice(["hot"] * 8 + ["a", None]), f"{rng.random()}") for _ in range(900)
    ]
    expected = [
        (group, name, index, index // 7)
        for group in ("hot", "a", None)
        for index, name in enumerate(sorted(name for key, name in rows if key == group))
    ]
    with settings(spark, MANY_SMALL_TASKS_CONF):
        chunks_df = pacing.assign_chunks(
            create_df(spark, rows, "g string, name string"), ["g"], ["name"], size=7
        )
        assert collect_rows(chunks_df) == expected_rows(*expected)


@pytest.mark.parametrize(
    ("quotas", "share", "rate"),
    [([1000], 20, 4), ([1500, 900], 20, 3), ([1], 1, 1), ([61], 100, 2)],
)
def test_rate_limit_is_percentage_of_lowest_quota(quotas, share, rate):
    assert pacing.compute_rate_limit(quotas, share) == rate


@pytest.mark.parametrize(
    ("quotas", "share"), [([60], 0), ([60], 101), ([0], 20), ([], 20)]
)
def test_rate_limit_rejects_invalid_quotas_or_share(quotas, share):
    with pytest.raises(ValueError):
        pacing.compute_rate_limit(quotas, share)


def test_hierarchy_traversal_stops_at_roots_missing_parents_and_cycles(spark):
    rng = Random(2)
    parents = {f"deep{n}": f"deep{n - 1}" if n else None for n in range(150)}
    parents |= {f"ring{n}": f"ring{(n + 1) % 37}" for n in range(37)}
    parents |= {f"a-tail{n}": f"a-tail{n - 1}" if n else "ring5" for n in range(20)}
    parents |= {
        f"n{n}": rng.choice([None, *(f"n{m}" for m in range(44))]) for n in range(40)
    }
    types = dict.fromkeys(parents, "folder") | {"n3": "team", "n9": "Folder"}
    expected_closure, expected_faults = [], []
    for node in parents:
        path = [node]
        while (parent := parents[path[-1]]) in parents and parent not in path:
            path.append(parent)
        expected_closure += [
            (node, ancestor, path.index(ancestor)) for ancestor in path[1:]
        ]
        if unknown_type_nodes := [
            visited for visited in path if types[visited] != "folder"
        ]:
            expected_faults.append((node, "unknown_type", unknown_type_nodes[0]))
        elif parent in path:
            expected_faults.append((node, "loop", min(path[path.index(parent) :])))
        elif parent is not None:
            expected_faults.append((node, "missing_parent", parent))

    nodes_df = create_df(
        spark, [(n, types[n], parents[n]) for n in parents], HIERARCHY_NODES.schema
    )
    assert collect_rows(
        hierarchy.closure(nodes_df), "node_id", "ancestor_id", "distance"
    ) == expected_rows(*expected_closure)
    assert collect_rows(
        hierarchy.faults(nodes_df), "node_id", "fault", "culprit_id"
    ) == expected_rows(*expected_faults)


def test_detects_long_cycle_without_building_path_arrays(spark):
    cycle_df = spark.range(30_000).selectExpr(
        "string(id) AS node_id",
        "'folder' AS node_type",
        "string((id + 1) % 30000) AS parent_id",
    )
    faults_df = hierarchy.faults(cycle_df)
    assert "array" not in faults_df._jdf.queryExecution().analyzed().toString()
    assert collect_rows(faults_df, "fault", "culprit_id") == {("loop", "0"): 30_000}


def test_connected_components_span_long_shuffled_chains(spark):
    rng = Random(3)
    chain = rng.sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *(rng.choices(range(200, 400), k=2) for _ in range(120)),
    ]
    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = components[a] | components[b]
        components |= dict.fromkeys(merged, merged)
    expected = [
        (node, min(members))
        for node, members in components.items()
        if node != min(members)
    ]
    components_df = graph.connected_components(
        create_df(spark, map(tuple, edges), "a int, b int")
    )
    assert collect_rows(components_df) == expected_rows(*expected)


def test_shortest_paths_break_ties_by_smallest_next_hop(spark):
    chain = [(f"c{n + 1}", f"c{n}") for n in range(9)]
    edges = [
        ("a", "t"),
        ("b", "t"),
        ("c0", "b"),
        ("c0", "a"),
        ("t", "c3"),
        ("x", "x"),
        *chain,
    ]
    paths_df = graph.shortest_paths(
        create_df(spark, edges, "node string, via string"),
        create_df(spark, [("t",)], "node string"),
    )
    chain_paths = [(node, hops, via) for hops, (node, via) in enumerate(chain, start=3)]
    assert collect_rows(paths_df) == expected_rows(
        ("t", 0, None), ("a", 1, "t"), ("b", 1, "t"), ("c0", 2, "a"), *chain_paths
    )


def test_bfs_materializes_each_node_once_and_stops_on_empty_frontier(
    spark, monkeypatch
):
    row_counts, materialize = [], graph.materialize
    monkeypatch.setattr(
        graph,
        "materialize",
        lambda df: row_counts.append(df.count()) or materialize(df),
    )
    edges_df = create_df(
        spark,
        [("a", "t"), ("b", "t"), ("c", "a"), ("t", "c")],
        "node string, via string",
    )
    graph.shortest_paths(edges_df, create_df(spark, [("t",)], "node string"))
    assert row_counts[1:] == [1, 2, 1, 0]


@pytest.mark.parametrize("threshold", [0.8, 0.55, 0.9])
def test_similar_sets_match_brute_force_jaccard(spark, monkeypatch, threshold):
    monkeypatch.setattr(similarity, "TILE_SETS", 4)
    monkeypatch.setattr(similarity, "POPULAR_SETS", 20)
    rng = Random(4)
    unique_sets = set()
    for size in [*range(22), 30, 45, 120]:
        base = rng.sample(range(150), size)
        unique_sets.update(frozenset(base[offset:]) for offset in range(3))
        for _ in range(12):
            subset = rng.sample(base, size - rng.randint(0, size // 4))
            unique_sets.add(
                frozenset(subset + rng.sample(range(150), rng.randint(0, 2)))
            )
    sets = {f"s{index:03d}": members for index, members in enumerate(unique_sets)}
    expected = [
        (a, b, len(sets[a] & sets[b]))
        for a, b in combinations(sets, 2)
        if len(sets[a] & sets[b]) / len(sets[a] | sets[b]) >= threshold
    ]
    sets_df = create_df(
        spark,
        [(n, list(m)) for n, m in sets.items()],
        "name string, members array<int>",
    )
    pairs_df = similarity.find_similar_sets(sets_df, threshold)
    assert len(expected) > 50
    assert collect_rows(
        pairs_df, "name_a", "name_b", "shared_members"
    ) == expected_rows(*expected)


def test_members_common_to_all_sets_generate_no_candidate_pairs(spark):
    # An all-pairs comparison (450 million pairs per set size) would make this test far too slow.
    sets_df = spark.range(60_000).selectExpr(
        "string(id) AS name",
        "concat(sequence(-4L - 12 * (id % 2), -1L), sequence(id * 4, id * 4 + id % 2 * 3))"
        " AS members",
    )
    assert similarity.find_similar_sets(sets_df, 0.8).isEmpty()


def test_dissimilar_sets_with_frequent_members_rarely_collide(spark, monkeypatch):
    collision_counts = []
    original_tiled = similarity.tiled

    def record_collisions(signatures_df, *args):
        collision_counts.append(signatures_df.agg(F.sum(col("count") - 1)).first()[0])
        return original_tiled(signatures_df, *args)

    monkeypatch.setattr(similarity, "tiled", record_collisions)
    members_expr = (
        "array_distinct(transform(sequence(1, 21), n -> pmod(xxhash64(id, n), 200)))"
    )
    sets_df = spark.range(5000).selectExpr(
        "string(id) AS name", f"{members_expr} AS members"
    )
    assert similarity.find_similar_sets(sets_df, 0.8).isEmpty()
    assert max(collision_counts) < 5000


def test_task_replay_matches_sequential_execution(spark):
    rng = Random(5)
    flag_values = [True, False, None]
    catalog = [
        (f"r{n}", 2, rng.choice(flag_values), rng.choice(flag_values))
        for n in range(50)
    ]
    tasks = [
        (
            NOON + timedelta(minutes=rng.randrange(3)),
            task_id,
            task_type,
            "TAG_TEMPLATE",
            name,
        )
        for task_id in range(-50, 250)
        for task_type, name in [
            (rng.choice(transitions.STATE_TASK_TYPES), f"r{rng.randrange(55)}")
        ]
    ]
    state = {
        name: {"transfer": transferred, "publish": public}
        for name, _, transferred, public in catalog
    }
    noop_outcomes = {"publish": "already_public", "transfer": "already_transferred"}
    expected = []
    for _, task_id, task_type, _, name in sorted(tasks):
        if name not in state:
            outcome = "error" if task_type == "transfer" else "not_found"
        elif task_type != "clean_up":
            outcome = (
                noop_outcomes[task_type] if state[name][task_type] else "processed"
            )
            state[name][task_type] = True
        elif state[name]["transfer"]:
            outcome = "processed"
            del state[name]
        else:
            outcome = "not_transferred"
        expected.append((task_id, outcome))

    catalog_df = create_df(spark, catalog * 2, SOURCE_CATALOG.schema)
    schema = "enqueued_at timestamp, task_id long, task_type string, kind string, resource_name string"
    outcomes_df = transitions.replay_tasks(create_df(spark, tasks, schema), catalog_df)
    assert collect_rows(outcomes_df, "task_id", "outcome") == expected_rows(*expected)
    remaining_df = transitions.compute_final_state(catalog_df, outcomes_df).where(
        "NOT is_deleted"
    )
    assert collect_rows(
        remaining_df, "resource_name", "is_transferred", "is_public"
    ) == expected_rows(
        *(
            (name, bool(flags["transfer"]), bool(flags["publish"]))
            for name, flags in state.items()
        )
    )


@pytest.mark.parametrize("date_count", [124, 130])
def test_state_periods_match_brute_force_over_long_history(lake, date_count):
    rng = Random(6)
    days = [TODAY - timedelta(days=2 * n) for n in reversed(range(date_count))]
    states = [None, (False, False), (False, True), (True, True)]
    timelines = {"steady": [(False, False)] * date_count}
    timelines |= {
        f"until{n}": [(True, True)] * n + [None] * (date_count - n)
        for n in (61, 62, 63)
    }
    timelines |= {f"restless{n}": rng.choices(states, k=date_count) for n in range(4)}
    snapshot_rows, expected = [], []
    for name, timeline in timelines.items():
        for state, run in groupby(range(date_count), timeline.__getitem__):
            if state is not None:
                run = list(run)
                system = "TARGET" if state[0] else "SOURCE"
                snapshot_rows += [
                    template_row(name, system, state[1], days[n]) for n in run
                ]
                end_date = [*days, None][run[-1] + 1]
                expected.append(
                    (template_name(name), days[run[0]], end_date, *state, len(run))
                )
    lake.add(GROUPS)
    lake.add(TEMPLATES, *snapshot_rows)
    periods_df = history.build_state_periods(lake.inputs.resource_rows, TODAY)
    assert collect_rows(periods_df.drop("kind")) == expected_rows(*expected)
