"""Test the factorization machine against its definition and the classifier on held-out rows."""

from itertools import combinations
from random import Random

import numpy as np
import pytest

from metaferry.llm import presets, quality_model, queries
from metaferry.llm.factorization import Machine, SparseRows, fit
from metaferry.llm.quality_model import score_quality, train_quality_model
from tests.llm.corpus import (
    DOCS_SCHEMA,
    create_documents,
    generate_words,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import expected_rows, create_df, collect_rows

LABELS_SCHEMA = "doc_id long, quality int"
SAMPLE_SPARSE_ROWS = SparseRows(
    np.array([0, 2, 3, 1, 1, 4]),
    np.array([1, 2, -1, 3, 0.5, 2]),
    np.array([0, 3, 4, 6]),
)


@pytest.fixture
def machine():
    rng = np.random.default_rng(1)
    return Machine(rng.normal(size=5) / 2, rng.normal(size=(5, 3)) / 2)


def generate_labelled_texts(count):
    """Yield (text, label) pairs: 1 for prose and 0 for three kinds of synthetic junk."""
    rng = Random(1)
    for index in range(count):
        words = generate_words(rng, rng.randint(10, 120))
        junk = [" | ".join(words), "!! ".join(words).upper(), " ".join(words[:4] * 20)]
        yield (
            (rng.choice(junk), 0)
            if index % 3 == 0
            else (generate_prose(rng, len(words) // 10), 1)
        )


def test_linear_time_logits_match_pairwise_sum(machine):
    expected = []
    for start, stop in zip(SAMPLE_SPARSE_ROWS.bounds, SAMPLE_SPARSE_ROWS.bounds[1:]):
        entries = list(
            zip(
                SAMPLE_SPARSE_ROWS.features[start:stop],
                SAMPLE_SPARSE_ROWS.values[start:stop],
            )
        )
        pairs = combinations(entries, 2)
        interaction_term = sum(
            machine.factors[i] @ machine.factors[j] * x * y for (i, x), (j, y) in pairs
        )
        expected.append(
            interaction_term + sum(machine.weights[i] * x for i, x in entries)
        )
    assert machine.logits(SAMPLE_SPARSE_ROWS) == pytest.approx(expected)


def test_gradient_matches_finite_differences(machine):
    labels = np.array([1.0, 0.0, 1.0])

    def compute_loss():
        return -np.log(
            np.abs(1 - labels - machine.probabilities(SAMPLE_SPARSE_ROWS))
        ).mean()

    for parameters, gradients in zip(
        machine, machine.gradient(SAMPLE_SPARSE_ROWS, labels)
    ):
        for index in np.ndindex(parameters.shape):
            loss_before = compute_loss()
            parameters[index] += 1e-7
            assert (compute_loss() - loss_before) / 1e-7 == pytest.approx(
                gradients[index], abs=1e-4
            )


def test_learns_xor_from_feature_interactions():
    xor_rows = SparseRows(
        np.array([0, 2, 0, 3, 1, 2, 1, 3] * 50), np.ones(400), np.arange(201) * 2
    )
    labels = np.array([0, 1, 1, 0] * 50)
    assert (
        np.abs(fit(xor_rows, labels, 4, 4).probabilities(xor_rows) - labels).max() < 0.2
    )


def test_classifies_held_out_texts_regardless_of_partitioning(spark):
    texts, true_labels = zip(*generate_labelled_texts(300))
    docs = create_documents(spark, texts)
    labels = create_df(spark, enumerate(true_labels[:150]), LABELS_SCHEMA)
    scored = score_quality(docs, train_quality_model(docs, labels))
    n_correct = sum(
        row.predicted == true_labels[row.doc_id]
        for row in scored.where("doc_id >= 150").collect()
    )
    assert n_correct >= 147
    repartitioned = docs.repartition(3)
    assert collect_rows(
        score_quality(repartitioned, train_quality_model(repartitioned, labels))
    ) == collect_rows(scored)


def test_training_sample_respects_row_and_entry_limits(spark):
    texts, true_labels = zip(*generate_labelled_texts(60))
    docs = create_documents(spark, texts)
    labels = create_df(spark, enumerate(true_labels), LABELS_SCHEMA)
    assert (
        quality_model._sample_training_rows(
            docs, labels, (), max_rows=20, max_entries=10**6
        ).count()
        == 20
    )
    sample = quality_model._sample_training_rows(
        docs, labels, (), max_rows=100, max_entries=500
    ).collect()
    assert 300 < sum(len(row.features) for row in sample) <= 500


def test_handles_edge_case_rows_and_missing_labels(spark):
    rows = [
        *[(1, "Twice.", 6, "a")] * 2,
        (None, "No id.", -1),
        (2, None),
        (3, ""),
        (4, "w " * 300_000),
    ]
    docs = with_conflicting_columns(
        create_df(spark, rows, f"{DOCS_SCHEMA}, n_chars long, site string")
    )
    labels = create_df(
        spark,
        [(1, 1), (1, 0), (None, 1), (2, 0), (3, None), (4, 0), (99, 1)],
        LABELS_SCHEMA,
    )
    scored = score_quality(
        docs, train_quality_model(docs, labels, ["n_chars", "site"])
    ).collect()
    scores = {row.doc_id: row.score for row in scored}
    assert len(scored) == 6 and scores[2] == scores[3]
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in scored
    )
    untrained_scores = score_quality(docs, train_quality_model(docs, labels.limit(0)))
    assert collect_rows(
        untrained_scores, "score", "predicted", "label"
    ) == expected_rows(*[(0.5, 1, "theirs")] * 6)


def test_query_is_accurate_on_held_out_rows_without_label_leakage(spark, test_data):
    data_dir = str(test_data / "sf0.01")
    docs, labels = (
        presets.read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    scores = queries.quality_scores(spark, data_dir)
    confusion = collect_rows(
        scores.where("held_out").join(labels, "doc_id"), "quality", "predicted"
    )
    assert (
        confusion[0, 0] >= 9 * confusion[0, 1] + 10
        and confusion[1, 1] >= 50 * confusion[1, 0] + 50
    )

    flipped_labels = labels.withColumn(
        "quality", labels.quality.bitwiseXOR(presets.is_held_out().cast("int"))
    )
    retrained_scores = score_quality(
        docs.drop("lang", "source"),
        presets.train_quality_classifier(docs, flipped_labels),
    )
    assert collect_rows(retrained_scores, "doc_id", "score") == collect_rows(
        scores, "doc_id", "score"
    )
