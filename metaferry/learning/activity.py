"""Predict which resources will be called next week, so inactive ones can be migrated first."""

from datetime import date, timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, datediff, exp, expr, lit

from metaferry.runtime import materialize
from metaferry.sources.inputs import Inputs
from metaferry.sources.workspace import Workspace

HORIZON_DAYS = 7
MODEL_FOLDER = "models/resource_activity"

# Features derived from a resource's call history. Full-history features are normalized to rates
# because the history is one week shorter at training time than at scoring time.
_FEATURE_EXPRESSIONS = {
    "weekly_calls": f"ln(past_calls * {HORIZON_DAYS} / history_days)",
    "weekly_active_days": f"ln(active_days * {HORIZON_DAYS} / history_days)",
    "calls_last_week": "log1p(recent_calls)",
    "silence": "idle_days / history_days",
    "machine_share": "machine_calls / past_calls",
    "failure_share": "failed_calls / past_calls",
}


def predict_resource_activity(workspace: Workspace, cutoff: date) -> DataFrame:
    """Train on calls before ``cutoff``, save the model, and score the week starting that day.

    ``was_active`` is the observed label for that week, for evaluating the predictions. Calls on
    or after the cutoff never leak into ``probability``.
    """
    daily_df = materialize(aggregate_daily_calls(Inputs(workspace).calls))
    model = train(daily_df, cutoff)
    model.write().overwrite().save(workspace.path(MODEL_FOLDER))
    return score(model, daily_df, cutoff)


def score_resource_activity(workspace: Workspace, cutoff: date) -> DataFrame:
    """Score the week starting at ``cutoff`` with the previously saved model."""
    model = GeneralizedLinearRegressionModel.load(workspace.path(MODEL_FOLDER))
    return score(
        model, materialize(aggregate_daily_calls(Inputs(workspace).calls)), cutoff
    )


def aggregate_daily_calls(calls_df: DataFrame) -> DataFrame:
    """Count calls per resource and day. Training and scoring need only these aggregates."""
    return (
        calls_df.where("root IS NOT NULL")
        .groupBy(col("root").alias("resource_name"), "log_date")
        .agg(
            expr("count(*) AS calls"),
            expr("count_if(is_machine) AS machine_calls"),
            expr("count_if(is_failure) AS failed_calls"),
        )
    )


def train(daily_df: DataFrame, cutoff: date) -> GeneralizedLinearRegressionModel:
    """Fit a model with labels from the week before ``cutoff`` and features from earlier history."""
    examples_df = _build_labelled_features(
        daily_df, cutoff - timedelta(days=HORIZON_DAYS)
    ).selectExpr(*_FEATURE_EXPRESSIONS, "double(was_active) AS label", "1D AS weight")
    # One half-weight pseudo-observation per class keeps the fit defined if any class is absent.
    prior_df = daily_df.sparkSession.range(2, numPartitions=1).selectExpr(
        *(f"0D AS {name}" for name in _FEATURE_EXPRESSIONS),
        "double(id) AS label",
        "0.5D AS weight",
    )
    # Low-activity resources often have identical features; merging them speeds up each iteration.
    grouped = examples_df.unionByName(prior_df).groupBy(*_FEATURE_EXPRESSIONS, "label")
    weighted_df = grouped.agg(F.sum("weight").alias("weight")).sortWithinPartitions(
        *_FEATURE_EXPRESSIONS, "label"
    )
    training_df = materialize(weighted_df).withColumn(
        "features", array_to_vector(array(*_FEATURE_EXPRESSIONS))
    )
    # With so few features, logistic regression as a binomial GLM converges in a few iterations.
    regression = GeneralizedLinearRegression(family="binomial", regParam=0.01, tol=0.01)
    return regression.setWeightCol("weight").fit(training_df)


def score(
    model: GeneralizedLinearRegressionModel, daily_df: DataFrame, cutoff: date
) -> DataFrame:
    """Predict each resource's probability of being called in the week starting at ``cutoff``.

    Only resources with calls before the cutoff are scored.
    """
    # Score with a column expression, which stays in whole-stage codegen, unlike model.transform.
    terms = (
        col(name) * float(weight)
        for name, weight in zip(_FEATURE_EXPRESSIONS, model.coefficients)
    )
    probability = 1 / (1 + exp(-sum(terms, lit(model.intercept))))
    return _build_labelled_features(daily_df, cutoff).select(
        "resource_name", "past_calls", "was_active", probability.alias("probability")
    )


def _build_labelled_features(daily_df: DataFrame, cutoff: date) -> DataFrame:
    """Build per-resource features from the calls before ``cutoff``.

    The ``was_active`` label is true if the resource was called in the week starting at the cutoff.
    """
    with_age_df = daily_df.withColumn("age", datediff(lit(cutoff), "log_date"))
    (history_days,) = with_age_df.agg(expr("greatest(max(age), 1)")).first()
    history_filter = "FILTER (WHERE age > 0)"
    return (
        with_age_df.where(col("age") > -HORIZON_DAYS)
        .groupBy("resource_name")
        .agg(
            expr(f"sum(calls) {history_filter} AS past_calls"),
            expr(f"count(*) {history_filter} AS active_days"),
            expr(f"min(age) {history_filter} AS idle_days"),
            expr(f"sum(machine_calls) {history_filter} AS machine_calls"),
            expr(f"sum(failed_calls) {history_filter} AS failed_calls"),
            expr(
                f"sum(if(age BETWEEN 1 AND {HORIZON_DAYS}, calls, 0)) AS recent_calls"
            ),
            expr("bool_or(age <= 0) AS was_active"),
            lit(history_days).alias("history_days"),
        )
        .where("active_days > 0")
        .withColumns(
            {
                name: expr(expression)
                for name, expression in _FEATURE_EXPRESSIONS.items()
            }
        )
    )
