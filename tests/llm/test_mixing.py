"""Test the domain classifier on held-out texts and check sampling rates against mixture targets."""

from collections import Counter
from random import Random

import pytest
from pyspark.sql.functions import lit

from metaferry.llm.domains import MAX_DOMAINS, train_domain_model
from metaferry.llm.mixing import MixtureConfig, sample_mixture, compute_mixture_rates
from tests.llm.corpus import (
    DOCS_SCHEMA,
    by_id,
    create_documents,
    generate_words,
    with_conflicting_columns,
)
from tests.support import expected_rows, create_df, collect_rows

LABELLED_SCHEMA = "text string, domain string"
DOMAIN_SYLLABLES = {"law": ["lex", "ius"], "sea": ["mar", "nav"], "web": ["www", "net"]}


def generate_text(rng, **words_per_domain):
    parts = [
        generate_words(rng, n, DOMAIN_SYLLABLES[domain])
        for domain, n in words_per_domain.items()
    ]
    return " ".join(sum(parts, []))


def tokens_per_domain(rates, get_rate=lambda row: row["rate"]):
    totals = Counter()
    for row in rates.values():
        for domain, posterior in row["posteriors"]:
            totals[domain] += get_rate(row) * row["n_tokens"] * posterior
    return totals


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(1)
    labelled = [
        (generate_text(rng, **{domain: 40}), domain)
        for domain in DOMAIN_SYLLABLES
        for _ in range(60)
    ]
    rows_with_nulls = [(None, "law"), ("no label", None)]
    return train_domain_model(
        create_df(spark, labelled + rows_with_nulls, LABELLED_SCHEMA), max_rows=90
    )


@pytest.fixture(scope="module")
def corpus(spark):
    """Return 300 web, 40 law, 30 sea and 60 short mixed law/sea documents, in that order."""
    rng = Random(2)
    domains = ["web"] * 300 + ["law"] * 40 + ["sea"] * 30
    single_domain_texts = [
        generate_text(rng, **{domain: rng.randint(20, 80)}) for domain in domains
    ]
    return create_documents(
        spark,
        single_domain_texts + [generate_text(rng, law=8, sea=8) for _ in range(60)],
    )


def test_expected_domain_token_counts_match_targets(model, corpus):
    rates = by_id(
        compute_mixture_rates(
            corpus, model, MixtureConfig({"law": 2, "sea": 1, "web": 1}, budget=0.6)
        )
    )
    posteriors = [dict(rates[n]["posteriors"]) for n in range(len(rates))]
    assert all(posterior["web"] > 0.99 for posterior in posteriors[:300])
    assert all(posterior["law"] > 0.99 for posterior in posteriors[300:340])
    assert sum(0.1 < posterior["law"] < 0.9 for posterior in posteriors[370:]) > 50

    token_budget = 0.6 * sum(row["n_tokens"] for row in rates.values())
    targets = {
        "law": token_budget / 2,
        "sea": token_budget / 4,
        "web": token_budget / 4,
    }
    assert tokens_per_domain(rates) == pytest.approx(targets, rel=1e-3)
    assert tokens_per_domain(rates, lambda row: row["copies"]) == pytest.approx(
        targets, rel=0.25
    )
    assert all(
        0 <= row["rate"] <= 4 and abs(row["copies"] - row["rate"]) < 1
        for row in rates.values()
    )


def test_rates_are_clamped_for_infeasible_targets(model, corpus):
    rates = by_id(
        compute_mixture_rates(
            corpus, model, MixtureConfig({"sea": 1, "unknown": 5}, max_rate=2)
        )
    )
    assert max(rates[n]["rate"] for n in range(340)) < 1e-3
    assert {rates[n]["rate"] for n in range(340, 370)} == {2.0}


def test_mixture_is_independent_of_partitioning(model, corpus):
    config = MixtureConfig({"law": 1, "sea": 1, "web": 2})
    mixture = sample_mixture(corpus, model, config)
    assert "Python" not in mixture._jdf.queryExecution().executedPlan().toString()
    assert collect_rows(mixture) == collect_rows(
        sample_mixture(corpus.repartition(5), model, config)
    )
    assert max(collect_rows(mixture, "doc_id", "copy").values()) == 1 and (
        1,
    ) in collect_rows(mixture, "copy")


def test_handles_edge_case_rows_with_untrained_model(spark):
    untrained_model = train_domain_model(create_df(spark, [], LABELLED_SCHEMA))
    rows = [
        (None, "lex"),
        (1, "mar"),
        (1, "mar"),
        (2, None),
        (3, ""),
        (4, "net " * 200_000),
    ]
    docs = with_conflicting_columns(create_df(spark, rows, DOCS_SCHEMA))
    mixture = sample_mixture(docs, untrained_model, MixtureConfig({"law": 1}, budget=2))
    assert collect_rows(mixture, "doc_id", "rate", "copy", "domain") == expected_rows(
        *(
            (doc_id, 2.0, copy, "theirs")
            for doc_id in (None, 1, 1, 4)
            for copy in (0, 1)
        )
    )


def test_rejects_invalid_parameters(spark):
    with pytest.raises(ValueError, match="negative"):
        MixtureConfig({"law": -1})
    too_many_domains = (
        spark.range(MAX_DOMAINS + 1).select(lit("x"), "id").toDF("text", "domain")
    )
    with pytest.raises(ValueError, match="domains"):
        train_domain_model(too_many_domains)
