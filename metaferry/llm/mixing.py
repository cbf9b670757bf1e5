"""Resample a corpus to target domain weights using soft domain assignments.

A classifier gives document i a posterior p[i][d] for each domain d. With t[i] tokens and sampling
rate r[i], the expected token count of domain d is the sum of r[i] * t[i] * p[i][d]. The rates
minimize the squared error between these totals and the targets, subject to 0 <= r <= max_rate.

The solver is projected gradient descent with momentum. Each step runs one aggregation, and the
step history is the only state: replaying it on a posterior yields the sampling rate. Only
built-in functions run on the executors, and the documents are never shuffled.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_remove,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    map_from_arrays,
    sequence,
    size,
    struct,
    when,
    zip_with,
)

from metaferry.llm.domains import DomainModel, large_literal, deterministic_uniform
from metaferry.llm.frames import (
    let,
    alias_columns,
    coalesce_text,
    unique_column_name,
    split_words,
)
from metaferry.runtime import materialize


@dataclass(frozen=True)
class MixtureConfig:
    """Target mixture and solver settings.

    ``weights`` are the target domain proportions, normalized over the domains that have tokens.
    Unlisted domains get weight 0. If no listed domain has tokens, the original mix is preserved.
    ``budget`` is the mixture size as a multiple of the corpus token count, and ``max_rate`` caps
    each document's sampling rate. Fitting stops when no domain total changes by more than
    ``tolerance`` times the mixture size, or after ``max_steps``. Infeasible targets yield the
    closest feasible mixture.
    """

    weights: Mapping[str, float]
    budget: float = 1.0
    max_rate: float = 4.0
    tolerance: float = 1e-5
    max_steps: int = 60
    seed: int = 0

    def __post_init__(self):
        if min([self.budget, self.max_rate, *self.weights.values()]) < 0:
            raise ValueError("weights, budget and max_rate can't be negative")


class _GradientStep(NamedTuple):
    """A rate update: ``momentum`` times the previous update, plus ``dot(posteriors, pull)``."""

    momentum: float
    pull: list[float]


def compute_mixture_rates(
    docs: DataFrame, model: DomainModel, config: MixtureConfig
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, domain ``posteriors``, ``rate`` and ``copies`` per row.

    Tokens are words. ``copies`` is the rate stochastically rounded using a hash of the ID and
    text, so its expected value equals the rate. Null and empty texts have no tokens and rate 0.
    Duplicate rows are all counted, null IDs need no special handling, and other columns are
    ignored.
    """
    membership_df = materialize(
        docs.select("doc_id", _compute_domain_membership(model, config).alias("member"))
    )
    membership = col("member")
    rate = _compute_document_rate(
        membership,
        _fit_sampling_rates(membership_df.select("member.*"), model.domains, config),
        config,
    )
    domains = large_literal(model.domains, "array<string>")
    return membership_df.withColumn("rate", rate).select(
        "doc_id",
        "member.n_tokens",
        map_from_arrays(domains, membership["shares"]).alias("posteriors"),
        "rate",
        floor(col("rate") + membership["luck"]).alias("copies"),
    )


def sample_mixture(
    docs: DataFrame, model: DomainModel, config: MixtureConfig
) -> DataFrame:
    """Resample rows according to ``compute_mixture_rates``, adding ``rate`` and ``copy``.

    ``copy`` is a zero-based index, and all input columns are preserved. A rate depends only on the
    row's text and the solver steps, so rows are classified a second time to avoid a join.
    """
    membership_col = unique_column_name(docs, "member")
    membership = col(membership_col)
    membership_df = docs.withColumn(
        membership_col, _compute_domain_membership(model, config)
    )
    steps = _fit_sampling_rates(
        membership_df.select(f"{membership_col}.*"), model.domains, config
    )
    n_copies = floor(col("rate") + membership["luck"])
    copy_indices = array_remove(sequence(lit(0), n_copies), n_copies)
    rates_df = membership_df.withColumn(
        "rate", _compute_document_rate(membership, steps, config)
    )
    return rates_df.withColumn("copy", explode(copy_indices)).drop(membership_col)


def _compute_domain_membership(model: DomainModel, config: MixtureConfig) -> Column:
    """Return a struct of ``n_tokens``, posteriors (``shares``) and a rounding offset (``luck``)."""

    def build_membership_struct(words):
        fields = {
            "n_tokens": size(words).cast("long"),
            "shares": model.posteriors(words),
            "luck": deterministic_uniform(
                lit(config.seed), "doc_id", coalesce_text("text")
            ),
        }
        return struct(*alias_columns(fields))

    # Explode a single-element array so later projections do not inline the expression per field.
    return explode(array(let(split_words("text"), build_membership_struct)))


def _compute_document_rate(
    membership: Column, steps: list[_GradientStep], config: MixtureConfig
) -> Column:
    return when(
        membership["n_tokens"] > 0,
        _compute_sampling_rate(membership["shares"], steps, config),
    ).otherwise(0.0)


def _fit_sampling_rates(
    membership_df: DataFrame, domains: list[str], config: MixtureConfig
) -> list[_GradientStep]:
    """Return the gradient steps from a uniform rate to the least-squares solution.

    Residuals are normalized by domain token count, and each document's update by its own token
    count. With this scaling, a full step never overshoots and documents with equal posteriors
    receive equal updates.
    """
    profiles_df = materialize(
        membership_df.groupBy("shares").agg(F.sum("n_tokens").alias("n_tokens"))
    )
    available_tokens = _estimate_domain_tokens(profiles_df, len(domains), lit(1.0))
    weights = np.array([config.weights.get(domain, 0.0) for domain in domains]) * (
        available_tokens > 0
    )
    if not weights.any():
        return []
    token_budget = config.budget * available_tokens.sum()
    targets = token_budget * weights / weights.sum()
    steps: list[_GradientStep] = []
    totals = prev_totals = min(config.budget, config.max_rate) * available_tokens
    for iteration in range(config.max_steps):
        momentum = max(0, iteration - 1) / (iteration + 2)
        residuals = targets - totals - momentum * (totals - prev_totals)
        scaled_residuals = np.divide(
            residuals,
            available_tokens,
            out=np.zeros(len(domains)),
            where=available_tokens > 0,
        )
        steps.append(_GradientStep(momentum, scaled_residuals.tolist()))
        rate = _compute_sampling_rate(col("shares"), steps, config)
        prev_totals = totals
        totals = _estimate_domain_tokens(profiles_df, len(domains), rate)
        if np.abs(totals - prev_totals).max() <= config.tolerance * token_budget:
            break
    return steps


def _estimate_domain_tokens(
    profiles_df: DataFrame, n_domains: int, rate: Column
) -> np.ndarray:
    """Return the expected token count per domain at the given sampling rates."""
    weighted_df = profiles_df.select("shares", (rate * col("n_tokens")).alias("used"))
    # Decimal sums are order-independent, so reruns produce identical solver steps.
    terms = [
        (col("used") * col("shares")[i]).cast("decimal(28, 6)")
        for i in range(n_domains)
    ]
    sums = weighted_df.agg(count("*"), *map(F.sum, terms)).first()[1:]
    return np.array([float(value or 0) for value in sums])


def _compute_sampling_rate(
    posteriors: Column, steps: list[_GradientStep], config: MixtureConfig
) -> Column:
    """Compute a sampling rate by replaying the gradient steps on a posterior vector."""

    def build_state(rate, prev_rate):
        return struct(rate.alias("rate"), prev_rate.alias("before"))

    def apply_step(state, step):
        updates = zip_with(
            posteriors, step["pull"], lambda posterior, residual: posterior * residual
        )
        lookahead = state["rate"] + step["momentum"] * (state["rate"] - state["before"])
        updated_rate = aggregate(updates, lookahead, lambda acc, x: acc + x)
        projected_rate = least(
            greatest(updated_rate, lit(0.0)), lit(float(config.max_rate))
        )
        return build_state(projected_rate, state["rate"])

    initial_rate = lit(float(min(config.budget, config.max_rate)))
    history = large_literal(
        [step._asdict() for step in steps],
        "array<struct<momentum: double, pull: array<double>>>",
    )
    return aggregate(history, build_state(initial_rate, initial_rate), apply_step)[
        "rate"
    ]
