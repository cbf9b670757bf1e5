"""Find near-duplicate sets without an all-pairs comparison.

Each set generates signatures that dissimilar sets rarely share, regardless of member frequency.
Exact similarity is computed only for candidate pairs that share a signature.

* A small set's signatures are the subsets formed by dropping up to as many members as a similar
  set may lack. This produces no false negatives for pairs of small sets.
* A large set has too many such subsets, so its signatures are its least frequent members. Any
  similar set shares at least one of these signatures (prefix filtering; Xiao et al., "Efficient
  Similarity Joins for Near Duplicate Detection", 2008).
* Prefix members that are still frequent are combined with each of the set's MinHash bands. Pairs
  that rely on these signatures alone are missed with probability ``_FALSE_NEGATIVE_RATE`` at the
  threshold, and much less often above it.

Skewed signatures are split into tiles and distributed across tasks. No signature is dropped.
"""

from fractions import Fraction
from math import ceil, log

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, row_number, struct, xxhash64

from metaferry.operators.skew import filter_by_keys, lookup_join, tiled
from metaferry.runtime import materialize

# Subsets are enumerated only for sets that need at most this many members dropped.
_MAX_DROPPED = 2

# Members that occur in more than this many sets are too frequent to be standalone signatures.
POPULAR_SETS = 32

# Bands are sized so that sets at the threshold match on a band with roughly this probability.
_BAND_MATCH_PROBABILITY = 0.26
_MAX_BAND_SIZE = 16
_FALSE_NEGATIVE_RATE = 1e-4

TILE_SETS = 2048

# Each member flips one bit, so the Hamming distance between two fingerprints is a lower bound
# on the size of the sets' symmetric difference.
_FINGERPRINT = (
    "reduce(members, 0L, (bits, member) -> bits ^ shiftleft(1L, hash(member) & 63))"
)

# Set-level columns included in every signature row.
_SET_COLUMNS = ("id", "size", "fingerprint")


def find_similar_sets(sets: DataFrame, threshold: float) -> DataFrame:
    """Return the pairs of sets whose Jaccard similarity is at least ``threshold``.

    ``sets`` has a ``name`` and an array of distinct ``members``; deduplicate identical sets
    beforehand. Returns ``name_a`` < ``name_b``, ``shared_members`` and ``similarity``.
    """
    if not 0 < threshold < 1:
        raise ValueError(f"threshold must lie between 0 and 1, not {threshold}")
    exact_threshold = Fraction(str(threshold))
    sets = materialize(
        sets.selectExpr(
            "monotonically_increasing_id() AS id",
            "name",
            "members",
            "size(members) AS size",
            f"{_FINGERPRINT} AS fingerprint",
        )
    )
    pairs = _generate_candidate_pairs(sets, exact_threshold)
    for side in ("larger", "smaller"):
        details = sets.selectExpr(
            f"id AS {side}_id", f"struct(name, members, size) AS {side}"
        )
        pairs = lookup_join(pairs, details, f"{side}_id")
    return (
        pairs.selectExpr(
            "*", "bigint(size(array_intersect(larger.members, smaller.members))) AS n"
        )
        .withColumn("united", expr("larger.size + smaller.size - n"))
        .where(
            f"n * {exact_threshold.denominator} >= united * {exact_threshold.numerator}"
        )
        .selectExpr(
            "least(larger.name, smaller.name) AS name_a",
            "greatest(larger.name, smaller.name) AS name_b",
            "n AS shared_members",
            "n / united AS similarity",
        )
    )


def _generate_candidate_pairs(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return distinct ``(larger_id, smaller_id)`` candidate pairs that share a signature."""
    larger_diff_ratio = 1 - threshold
    smaller_diff_ratio = (1 - threshold) / (1 + threshold)
    min_large_size = ceil((_MAX_DROPPED + 1) / larger_diff_ratio)
    small_sets = sets.where(f"size > 0 AND size < {min_large_size}")
    # Include sets just below the size cutoff, since they can still be similar to a large set.
    large_sets = sets.where(f"size >= {ceil(min_large_size * threshold)}")
    subsets = _hash_subsets(small_sets, _max_difference_sql(larger_diff_ratio))
    prefixes = materialize(
        _rank_members_by_frequency(large_sets).where(
            f"dropped <= {_max_difference_sql(larger_diff_ratio)}"
        )
    )
    inverted_index = materialize(
        subsets.unionByName(_refine_signatures(prefixes, large_sets, float(threshold)))
    )
    shared_signatures = inverted_index.groupBy("signature").count().where("count > 1")
    inverted_index = materialize(
        lookup_join(inverted_index, shared_signatures, "signature", "inner")
    )
    grid = dict.fromkeys(
        ["larger_band", "smaller_band"], F.ceil(col("count") / TILE_SETS)
    )

    def build_join_side(side: str, diff_ratio: Fraction) -> DataFrame:
        df = inverted_index.where(f"dropped <= {_max_difference_sql(diff_ratio)}")
        df = tiled(df, "signature", "id", grid, f"{side}_band")
        return df.select(
            "signature", *grid, struct(*_SET_COLUMNS, "dropped").alias(side)
        )

    max_overlap = "least(larger.size - larger.dropped, smaller.size - smaller.dropped)"
    return (
        build_join_side("larger", larger_diff_ratio)
        .join(build_join_side("smaller", smaller_diff_ratio), ["signature", *grid])
        .where("(smaller.size, smaller.id) < (larger.size, larger.id)")
        .where(
            f"bigint({max_overlap}) * {threshold.denominator + threshold.numerator}"
            f" >= bigint(larger.size + smaller.size) * {threshold.numerator}"
        )
        .where(
            f"bit_count(larger.fingerprint ^ smaller.fingerprint) * {smaller_diff_ratio.denominator}L"
            f" <= bigint(larger.size + smaller.size) * {smaller_diff_ratio.numerator}"
        )
        .selectExpr("larger.id AS larger_id", "smaller.id AS smaller_id")
        .distinct()
    )


def _max_difference_sql(diff_ratio: Fraction) -> str:
    """Build SQL for the maximum number of a set's members that a similar set may lack."""
    return f"bigint(size) * {diff_ratio.numerator} div {diff_ratio.denominator}"


def _hash_subsets(sets: DataFrame, max_difference: str) -> DataFrame:
    """Hash each subset missing at most ``max_difference`` members by XORing its member hashes."""
    df = sets.selectExpr(
        *_SET_COLUMNS, "transform(members, m -> xxhash64(m)) AS hashes"
    )
    df = df.selectExpr(
        "*",
        "reduce(hashes, 0L, (all, one) -> all ^ one) AS signature",
        "0 AS dropped",
        "0 AS at",
    )
    for step in range(_MAX_DROPPED):
        can_drop = f"dropped = {step} AND dropped < {max_difference}"
        # next = at leaves the subset unchanged; next > at drops the member at position next.
        exploded = df.selectExpr(
            "*", f"explode(sequence(at, if({can_drop}, size, at))) AS next"
        )
        df = exploded.selectExpr(
            *_SET_COLUMNS,
            "hashes",
            "if(next > at, signature ^ hashes[next - 1], signature) AS signature",
            "dropped + int(next > at) AS dropped",
            "next AS at",
        )
    return df.select(*_SET_COLUMNS, "signature", "dropped")


def _rank_members_by_frequency(sets: DataFrame) -> DataFrame:
    """Return each member's hash, frequency (``count``) and rank within its set (``dropped``).

    Ranks are zero-based, with the least frequent member first.
    """
    members = sets.selectExpr(*_SET_COLUMNS, "explode(members) AS member").selectExpr(
        *_SET_COLUMNS, "xxhash64(member) AS signature"
    )
    frequency_window = Window.partitionBy("id").orderBy("count", "signature")
    with_counts = lookup_join(
        members, members.groupBy("signature").count(), "signature"
    )
    return with_counts.withColumn("dropped", row_number().over(frequency_window) - 1)


def _refine_signatures(
    prefixes: DataFrame, sets: DataFrame, threshold: float
) -> DataFrame:
    """Expand frequent members into one signature per MinHash band, leaving rare ones unchanged."""
    frequent = prefixes.where(col("count") > POPULAR_SETS)
    bands = _hash_minhash_bands(filter_by_keys(sets, frequent.select("id")), threshold)
    banded = frequent.join(bands, "id").withColumn(
        "signature", xxhash64("signature", "band")
    )
    rare = prefixes.where(col("count") <= POPULAR_SETS)
    return rare.unionByName(banded.drop("band")).drop("count")


def _hash_minhash_bands(sets: DataFrame, threshold: float) -> DataFrame:
    """Return one hash per MinHash band for each set."""
    band_size = min(
        max(1, round(log(_BAND_MATCH_PROBABILITY, threshold))), _MAX_BAND_SIZE
    )
    num_bands = ceil(log(_FALSE_NEGATIVE_RATE, 1 - threshold**band_size))
    minhash_exprs = [
        f"array_min(transform(seeded, h -> xxhash64(h + {n})))"
        for n in range(band_size)
    ]
    return (
        sets.selectExpr("id", "transform(members, m -> xxhash64(m)) AS hashes")
        .selectExpr("*", f"explode(sequence(1, {num_bands})) AS number")
        .selectExpr(
            "id", "transform(hashes, h -> shiftright(xxhash64(h, number), 1)) AS seeded"
        )
        .selectExpr("id", f"xxhash64({', '.join(minhash_exprs)}) AS band")
    )
