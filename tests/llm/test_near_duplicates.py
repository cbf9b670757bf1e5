"""Compare the shingle similarity join with a brute-force all-pairs reference."""

from collections import Counter
from itertools import combinations
from random import Random

import pytest

from metaferry.llm import near_duplicates, queries
from metaferry.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_duplicate_groups,
    find_similar_pairs,
)
from metaferry.llm.signatures import compute_prefix_signatures
from tests.llm.corpus import (
    DOCS_SCHEMA,
    assert_matches_sql,
    create_documents,
    generate_words,
    with_conflicting_columns,
)
from tests.support import expected_rows, create_df, collect_rows


def shingles(text, width):
    words = (text or "").encode().lower().split()
    starts = range(max(1, len(words) - width + 1)) if words else ()
    return {tuple(words[start : start + width]) for start in starts}


def brute_force_near_duplicates(texts, similarity):
    """Return duplicate groups, and similar pairs among the first texts of distinct shingle sets."""
    sets = [shingles(text, similarity.shingle_words) for text in texts]
    groups = [{n} for n in range(len(texts))]
    pairs = []
    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= similarity.percent * len(
            sets[a] | sets[b]
        ):
            merged = groups[a] | groups[b]
            for member in merged:
                groups[member] = merged
            if (sets.index(sets[a]), sets.index(sets[b])) == (a, b):
                pairs.append((b, a, len(sets[a] & sets[b]), len(sets[a] | sets[b])))
    return expected_rows(
        *((n, len(sets[n]), min(groups[n])) for n in range(len(texts)))
    ), expected_rows(*pairs)


def mutate_words(rng, words, n_edits):
    mutated = list(words)
    for _ in range(n_edits):
        pos = rng.randrange(len(mutated))
        mutated[pos : pos + rng.randint(0, 1)] = rng.choices("xyz", k=rng.randint(1, 2))
    return mutated


@pytest.mark.parametrize("percent", [30, 50, 80, 85, 100])
def test_similar_sets_share_signature_with_sufficient_overlap_bound(percent):
    rng = Random(percent)
    token_sets = []
    for size in [*range(1, 20), 31, 33, 63, 66, 130]:
        base = rng.sample(range(400), size)
        for _ in range(8):
            subset = rng.sample(base, size - rng.randint(0, size // 4))
            token_sets.append({*subset, *rng.sample(range(400), rng.randint(0, 2))})
    hashes = [rng.getrandbits(63) for _ in range(400)]
    counts = Counter(token for tokens in token_sets for token in tokens)
    shared = [
        sorted((counts[t], hashes[t]) for t in tokens if counts[t] > 1)
        for tokens in token_sets
    ]
    signatures = [
        compute_prefix_signatures(s, len(tokens), percent, (6, 12))
        for s, tokens in zip(shared, token_sets)
    ]
    n_similar_pairs = 0
    for (a, sigs_a), (b, sigs_b) in combinations(zip(token_sets, signatures), 2):
        if 100 * len(a & b) >= percent * len(a | b):
            n_similar_pairs += 1
            assert max(
                min(sigs_a[s], sigs_b[s]) for s in sigs_a.keys() & sigs_b.keys()
            ) >= len(a & b)
    assert n_similar_pairs > 5


def test_signatures_combine_only_frequent_shingles():
    tokens = sorted(Random(1).sample(range(2**62), 2000))
    rare, frequent = (
        compute_prefix_signatures([(n, t) for t in tokens], 2000, 80) for n in (2, 5000)
    )
    assert list(rare) == tokens[:401]
    assert frequent.keys().isdisjoint(tokens) and 401 <= len(frequent) < 10 * 401


@pytest.mark.parametrize(
    "similarity", [SimilarityConfig(4, 85), SimilarityConfig(2, 70, (3, 12))]
)
def test_groups_and_pairs_match_brute_force(spark, monkeypatch, similarity):
    monkeypatch.setattr(near_duplicates, "TILE_SETS", 8)
    rng = Random(2)
    texts = [None, "", " \n\t", "One", "ONE ", "one two", "É", "é"]
    footer = generate_words(rng, 25)
    for size, n_variants in [(3, 6), (12, 10), (40, 12), (90, 90), (200, 12), (700, 6)]:
        base = generate_words(rng, size)
        for _ in range(n_variants):
            variant = mutate_words(rng, base, rng.randint(0, 1 + size // 25))
            base = rng.choice([base, base, variant])
            texts += [" ".join(variant), " ".join(variant[:2] + footer)][
                : rng.randint(1, 2)
            ]
    rng.shuffle(texts)
    result = find_duplicate_groups(create_documents(spark, texts), similarity)
    expected_groups, expected_pairs = brute_force_near_duplicates(texts, similarity)
    assert (
        collect_rows(result, "doc_id", "n_shingles", "component_id") == expected_groups
    )
    assert (
        collect_rows(find_similar_pairs(create_documents(spark, texts), similarity))
        == expected_pairs
    )


def test_verified_pair_count_is_linear_in_group_size(spark, monkeypatch):
    pair_counts = []
    original_verify = near_duplicates._verified

    def count_and_verify(pairs, *args):
        pair_counts.append(pairs.count())
        return original_verify(pairs, *args)

    monkeypatch.setattr(near_duplicates, "_verified", count_and_verify)
    base = " ".join(generate_words(Random(3), 60))
    docs = spark.range(3000).selectExpr(
        "id AS doc_id", f"concat('{base} ', id) AS text"
    )
    assert collect_rows(find_duplicate_groups(docs), "component_id") == {(0,): 3000}
    assert sum(pair_counts) <= 2 * 3000


def test_keeps_one_row_per_group_for_edge_case_input(spark):
    words = generate_words(Random(4), 100_000)
    rows = [
        *[(5, "the same few words")] * 2,
        (7, "The same  few words"),
        (None, "the same few words"),
        (-1, " ".join(words)),
        (8, " ".join(words[:95_000])),
        (9, " ".join(words[:70_000])),
        (10, None),
        (11, None),
        (12, "one text of this id"),
        (12, "and quite another"),
    ]
    docs = with_conflicting_columns(create_df(spark, rows, DOCS_SCHEMA))
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert collect_rows(deduplicated, "doc_id") == expected_rows(
        5, None, -1, 9, 10, 11, 12, 12
    )


def test_rejects_invalid_parameters():
    for parameters in [(0, 80), (5, 0), (5, 101)]:
        with pytest.raises(ValueError):
            SimilarityConfig(*parameters)


def test_query_matches_sql(spark, test_data):
    data_dir = test_data / "sf0.01"
    result = queries.near_duplicate_groups(spark, str(data_dir))
    assert_matches_sql(result, data_dir, "near_duplicate_groups")
