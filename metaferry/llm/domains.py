"""A naive Bayes classifier over hashed words that assigns each text a probability per domain.

Training is a single aggregation. The model has a fixed size and is applied as a column expression.
"""

import json
import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    col,
    exp,
    explode,
    from_json,
    greatest,
    lit,
    shiftrightunsigned,
    size,
    sqrt,
    transform,
    xxhash64,
)

from metaferry.llm.frames import let, split_words

# These limits bound the size of the model, which is embedded in the query plan of every task.
NUM_HASH_BUCKETS = 2048
MAX_DOMAINS = 64

# Posteriors are rounded to this many decimals.
_DECIMALS = 4


class DomainModel(NamedTuple):
    """The log prior of each domain and the log likelihood of each hash bucket given the domain."""

    domains: list[str]
    log_priors: list[float]
    log_likelihoods: list[list[float]]

    def posteriors(self, words: Column) -> Column:
        """Return the probability of each domain for an array of words, in ``domains`` order.

        Words aren't independent, so the log likelihood is divided by the square root of the word
        count. A mixed text then retains probability mass in several domains. An empty array
        yields the priors.
        """

        def compute_logits(buckets):
            damping = sqrt(greatest(size(buckets), lit(1)))
            domain_params = zip(self.log_priors, self.log_likelihoods)
            return array(
                *[
                    log_prior + _sum_bucket_weights(weights, buckets) / damping
                    for log_prior, weights in domain_params
                ]
            )

        buckets = transform(words, _hash_bucket)
        return let(let(buckets, compute_logits).cast("array<double>"), _softmax)


def train_domain_model(labelled_df: DataFrame, max_rows: int = 20_000) -> DomainModel:
    """Fit a model to a table of ``text`` and ``domain``. Rows with a null domain are ignored.

    Distinct texts are sampled by hash, with ``max_rows`` split about evenly across domains. The
    priors use all rows. Raises ``ValueError`` if there are more than ``MAX_DOMAINS`` domains.
    """
    training_df = labelled_df.select(col("domain").cast("string"), "text").where(
        "domain IS NOT NULL"
    )
    domain_counts = dict(
        training_df.groupBy("domain").count().orderBy("domain").take(MAX_DOMAINS + 1)
    )
    if len(domain_counts) > MAX_DOMAINS:
        raise ValueError(f"there are more than {MAX_DOMAINS} domains")
    sampling_rates = {
        domain: max_rows / len(domain_counts) / n_rows
        for domain, n_rows in domain_counts.items()
    }
    bucket_counts_df = (
        training_df.where(
            deterministic_uniform("text")
            < large_literal(sampling_rates, "map<string, double>")[col("domain")]
        )
        .distinct()
        .select("domain", explode(split_words("text")).alias("word"))
        .groupBy("domain", _hash_bucket(col("word")))
        .count()
    )
    smoothed_counts = {domain: [1] * NUM_HASH_BUCKETS for domain in domain_counts}
    for domain, bucket, count in bucket_counts_df.collect():
        smoothed_counts[domain][bucket] += count
    log_likelihoods = [
        _log_probabilities(counts) for counts in smoothed_counts.values()
    ]
    return DomainModel(
        list(domain_counts),
        _log_probabilities(list(domain_counts.values())),
        log_likelihoods,
    )


def large_literal(value: list | dict, data_type: str) -> Column:
    """Build a large literal that is sent to Spark as one JSON string and constant-folded."""
    return from_json(lit(json.dumps(value)), data_type)


def deterministic_uniform(*columns: str | Column) -> Column:
    """Return a deterministic pseudorandom number in [0, 1) derived from a hash of the columns."""
    return shiftrightunsigned(xxhash64(*columns), 11) / float(1 << 53)


def _hash_bucket(word: Column) -> Column:
    return F.hash(word).bitwiseAND(NUM_HASH_BUCKETS - 1)


def _sum_bucket_weights(weights: list[float], buckets: Column) -> Column:
    weights_array = large_literal(weights, "array<double>")
    return aggregate(buckets, lit(0.0), lambda acc, bucket: acc + weights_array[bucket])


def _softmax(logits: Column) -> Column:
    def normalize(exp_logits):
        total = aggregate(exp_logits, lit(0.0), lambda acc, x: acc + x)
        return transform(exp_logits, lambda x: F.round(x / total, _DECIMALS))

    return let(
        transform(logits, lambda logit: exp(logit - array_max(logits))), normalize
    )


def _log_probabilities(counts: list[int]) -> list[float]:
    total = sum(counts)
    return [round(math.log(count / total), 4) for count in counts]
