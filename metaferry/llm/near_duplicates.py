"""Near-duplicate document detection using an exact Jaccard similarity join on word shingles.

1. Deduplicate documents with identical shingle sets, keeping the lowest id.
2. Prune sets that have too many unshared shingles to meet the similarity threshold.
3. Index the remaining sets by their token-combination prefixes (see ``signatures``).
4. Verify each set against the pivots (most central sets) of its buckets. This connects a group
   of near-duplicates in time linear in its size, however large it is.
5. Verify all remaining candidate pairs in buckets that still span multiple groups.

There are no false negatives: only candidates that are already connected skip verification.
``find_similar_pairs`` omits step 4 to return every similar pair, so its cost grows with the output.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise
from operator import add

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    min_by,
    row_number,
    shiftright,
    struct,
)

from metaferry.llm import words
from metaferry.llm.frames import join_narrow_table
from metaferry.llm.signatures import FREQUENCY_CLASS_LIMITS, compute_prefix_signatures
from metaferry.operators.graph import connected_components
from metaferry.operators.skew import lookup_join, tiled
from metaferry.runtime import materialize

# Maximum pivots verified per set in step 4. Step 5 handles the remaining candidates.
_NUM_PIVOTS = 2

# Approximate sets per tile side. Step 5 tiles each bucket to spread its self-join across tasks.
TILE_SETS = 2048

# Length of a set's parity sketch, in 64-bit words.
_SKETCH_WORDS = 8


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle width in words and the minimum Jaccard similarity for two texts to match."""

    shingle_words: int = 5
    percent: int = 80
    class_limits: Sequence[int] = FREQUENCY_CLASS_LIMITS

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingles need a word at least, and percent must be from 1 to 100"
            )

    def reached(self, overlap: Column, total_size: Column) -> Column:
        """Check if ``overlap`` meets the threshold for two sets of combined size ``total_size``."""
        return (100 + self.percent) * overlap.cast(
            "long"
        ) >= self.percent * total_size.cast("long")


def find_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``n_shingles``, ``component_id``, ``copy_of`` and ``n_rows`` for each ``doc_id``.

    Text is split on ASCII whitespace, and only A-Z is lowercased. A text shorter than the shingle
    width yields one shingle; a null or blank text yields none and never matches.
    ``component_id`` is the lowest id in the connected component, and ``copy_of`` is the lowest id
    with an identical shingle set. The ``n_rows`` rows sharing an id count as one document; if
    their texts differ, one is chosen by hash. Rows with a null id are dropped. Other columns are
    ignored.
    """
    profiles, sets, index = _build_similarity_index(docs, similarity)
    groups = connected_components(
        _verified(_generate_pivot_pairs(index, similarity), sets, similarity)
    )
    cross_group_edges = _verified(
        _generate_cross_group_pairs(index, sets, groups, similarity), sets, similarity
    )
    groups = connected_components(cross_group_edges.select("a", "b").union(groups))
    return lookup_join(
        profiles, groups.withColumnRenamed("node", "copy_of"), "copy_of"
    ).select(
        "doc_id",
        col("size").alias("n_shingles"),
        coalesce("component", "copy_of").alias("component_id"),
        "copy_of",
        "n_rows",
    )


def find_similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return all similar pairs of distinct sets: ids ``a`` > ``b``, ``overlap`` and ``union``.

    Input is handled as in ``find_duplicate_groups``, and identical sets are represented by their
    ``copy_of`` id.
    """
    _, sets, index = _build_similarity_index(docs, similarity)
    empty_groups = sets.selectExpr("doc_id AS node", "doc_id AS component").limit(0)
    return _verified(
        _generate_cross_group_pairs(index, sets, empty_groups, similarity),
        sets,
        similarity,
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the lowest-id document in each near-duplicate group, preserving all columns.

    Its rows are deduplicated on ``doc_id`` and ``text``. Documents with no words and rows with a
    null id are always kept.
    """
    groups = materialize(find_duplicate_groups(docs, similarity))
    join_key = {"doc_id": col("doc_id")}
    duplicate_ids = groups.where("doc_id != component_id OR n_rows > 1").select(
        "doc_id"
    )
    repeated_canonical_ids = groups.where(
        "doc_id = component_id AND n_rows > 1"
    ).select("doc_id")
    deduplicated = join_narrow_table(
        docs, repeated_canonical_ids, join_key, "left_semi"
    ).dropDuplicates(["doc_id", "text"])
    return join_narrow_table(docs, duplicate_ids, join_key, "left_anti").union(
        deduplicated
    )


def _build_similarity_index(
    docs: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Materialize the document profiles, candidate sets and signature index (steps 1-3)."""
    texts = docs.select(col("doc_id").cast("long"), col("text").cast("string"))
    texts = texts.where("doc_id IS NOT NULL")
    profiles = materialize(_build_document_profiles(texts, similarity))
    sets = materialize(_select_candidate_sets(texts, profiles, similarity))
    signatures = materialize(_generate_signatures(sets, similarity))
    return profiles, sets, materialize(_build_signature_index(signatures, similarity))


def _shingle_batches(
    batches: Iterator[pa.RecordBatch], shingle_words: int
) -> Iterator[tuple]:
    for batch in batches:
        for batch_slice in words.iter_batch_slices(batch["text"]):
            sets = words.build_shingle_sets(
                words.hash_words(batch["text"][batch_slice]), shingle_words
            )
            yield batch["doc_id"][batch_slice], sets


def _compute_fingerprints(sets: words.Hashes) -> pa.Array:
    spans = pairwise(sets.bounds.tolist())
    return pa.array(
        [xxhash.xxh3_128_digest(sets.values[start:end]) for start, end in spans],
        pa.binary(),
    )


def _compute_parity_sketches(sets: words.Hashes) -> pa.Array:
    """Compute the parity of each set's shingle count per hash slot.

    Each bit that differs between two sketches implies at least one shingle the sets don't share.
    """
    num_sets = len(sets.sizes())
    num_slots = 64 * _SKETCH_WORDS
    slot_indices = sets.owners() * num_slots + (
        sets.values % np.uint64(num_slots)
    ).view(np.int64)
    bits = np.packbits(
        np.bincount(slot_indices, minlength=num_sets * num_slots) % 2
    ).view(np.uint64)
    return words.Hashes(bits, _SKETCH_WORDS * np.arange(num_sets + 1)).to_arrow()


def _build_document_profiles(
    texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each id's set ``size``, ``n_rows`` and ``copy_of`` (lowest id with the same set)."""

    def fingerprint_batches(batches):
        for doc_ids, sets in _shingle_batches(batches, similarity.shingle_words):
            fingerprints = _compute_fingerprints(sets)
            yield pa.record_batch(
                {"doc_id": doc_ids, "size": sets.sizes(), "print": fingerprints}
            )

    doc_fingerprints = materialize(
        texts.mapInArrow(fingerprint_batches, "doc_id long, size long, print binary")
        .groupBy("doc_id")
        .agg(F.min(struct("print", "size")).alias("set"), count("*").alias("n_rows"))
        .select("doc_id", "set.*", "n_rows")
    )
    canonical_ids = (
        doc_fingerprints.where("size > 0")
        .groupBy("print")
        .agg(F.min("doc_id").alias("first"))
    )
    return lookup_join(doc_fingerprints, canonical_ids, "print").select(
        "doc_id", "size", "n_rows", coalesce("first", "doc_id").alias("copy_of")
    )


def _count_unshared_shingles(
    texts: DataFrame, duplicate_ids: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return ``own``, a lower bound on unshared shingles, for ids not in ``duplicate_ids``.

    A lower bound only requires counting one hash range across all texts. The sampled fraction of
    the hash space is twice the fraction of unshared shingles that a matching set may have.
    """
    max_hash = np.uint64(
        (2**64 - 1) * min(100, max(10, 2 * (100 - similarity.percent))) // 100
    )

    def sample_shingles(batches):
        for doc_ids, sets in _shingle_batches(batches, similarity.shingle_words):
            sampled = sets.where(sets.values <= max_hash)
            yield pa.record_batch({"doc_id": doc_ids, "shingles": sampled.to_arrow()})

    return (
        join_narrow_table(texts, duplicate_ids, {"doc_id": col("doc_id")}, "left_anti")
        .mapInArrow(sample_shingles, "doc_id long, shingles array<long>")
        .select("doc_id", explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("doc_id").alias("doc_id"), F.max("doc_id").alias("last"))
        .where("doc_id = last")
        .groupBy("doc_id")
        .agg(count("*").alias("own"))
    )


def _select_candidate_sets(
    texts: DataFrame, profiles: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return ``doc_id``, ``shingles`` and ``sketch`` for each distinct set that could match."""
    duplicate_ids = profiles.where("doc_id != copy_of").select("doc_id")
    unshared_counts = _count_unshared_shingles(texts, duplicate_ids, similarity)
    max_overlap = col("size") - coalesce("own", lit(0))
    candidate_ids = (
        profiles.where("doc_id = copy_of AND size > 0")
        .join(unshared_counts, "doc_id", "left")
        .where(
            (col("n_rows") > 1)
            | (100 * max_overlap >= similarity.percent * col("size"))
        )
        .select("doc_id")
    )

    def build_set_batches(batches):
        for doc_ids, sets in _shingle_batches(batches, similarity.shingle_words):
            columns = [
                doc_ids,
                _compute_fingerprints(sets),
                _compute_parity_sketches(sets),
                sets.to_arrow(),
            ]
            yield pa.record_batch(columns, ["doc_id", "print", "sketch", "shingles"])

    return (
        join_narrow_table(texts, candidate_ids, {"doc_id": col("doc_id")}, "left_semi")
        .mapInArrow(
            build_set_batches,
            "doc_id long, print binary, sketch array<long>, shingles array<long>",
        )
        .groupBy("doc_id")
        .agg(min_by(struct("sketch", "shingles"), "print").alias("set"))
        .select("doc_id", "set.*")
    )


def _generate_signatures(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return one row per set and signature: ``doc_id``, ``size``, ``signature`` and ``reach``.

    ``reach`` is the overlap upper bound from ``compute_prefix_signatures``.
    """
    postings = sets.select(
        "doc_id", F.size("shingles").alias("size"), explode("shingles").alias("shingle")
    )
    frequencies = postings.groupBy("shingle").count().where("count > 1")
    shared_by_doc = (
        lookup_join(postings, frequencies, "shingle", "inner")
        .groupBy("doc_id", "size")
        .agg(collect_list(struct("count", "shingle")).alias("shared"))
    )

    def build_signature_batches(batches):
        for batch in batches:
            for doc_id, size, shared in zip(*batch.columns):
                sorted_shingles = sorted(
                    zip(*(field.to_pylist() for field in shared.values.flatten()))
                )
                signatures = compute_prefix_signatures(
                    sorted_shingles,
                    size.as_py(),
                    similarity.percent,
                    similarity.class_limits,
                )
                if signatures:
                    doc_columns = [
                        np.full(len(signatures), value.as_py())
                        for value in (doc_id, size)
                    ]
                    columns = [
                        *doc_columns,
                        list(signatures),
                        list(signatures.values()),
                    ]
                    yield pa.record_batch(
                        columns, ["doc_id", "size", "signature", "reach"]
                    )

    return shared_by_doc.mapInArrow(
        build_signature_batches, "doc_id long, size long, signature long, reach long"
    )


def _build_signature_index(
    signatures: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep signatures whose overlap bound allows a match with the smallest set in their bucket.

    Adds the bucket size (``members``) and the bucket's ``pivot``: the member with the lowest
    fraction of shingles rarer than the signature.
    """
    pivot_sort_key = expr("struct(1 - reach / size AS rare, doc_id, size, reach)")
    buckets = signatures.groupBy("signature").agg(
        count("*").alias("members"),
        F.min(pivot_sort_key).alias("pivot"),
        F.min("size").alias("least"),
    )
    return (
        lookup_join(signatures, buckets.where("members > 1"), "signature", "inner")
        .where(similarity.reached(col("reach"), col("size") + col("least")))
        .drop("least")
    )


def _generate_pivot_pairs(index: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Pair each set ``a`` with the pivots ``b`` of its largest buckets."""
    is_candidate = similarity.reached(
        least("reach", "pivot.reach"), expr("size + pivot.size")
    )
    rank_window = Window.partitionBy("a").orderBy(desc("members"), "b")
    return (
        index.where(is_candidate & (col("doc_id") != col("pivot.doc_id")))
        .groupBy(col("doc_id").alias("a"), col("pivot.doc_id").alias("b"))
        .agg(F.sum("members").alias("members"))
        .withColumn("place", row_number().over(rank_window))
        .where(col("place") <= _NUM_PIVOTS)
        .select("a", "b")
    )


def _find_unresolved_bucket_members(
    index: DataFrame, sets: DataFrame, groups: DataFrame
) -> DataFrame:
    """Return the index rows of buckets that span multiple groups.

    Each row includes its set's ``group`` and ``sketch``, plus its bucket's largest group
    (``lead``), size (``members``) and number of members outside the largest group (``strays``).
    """
    index = index.drop("members", "pivot")
    group_labels = lookup_join(
        sets, groups.withColumnRenamed("node", "doc_id"), "doc_id"
    ).select("doc_id", coalesce("component", "doc_id").alias("group"), "sketch")
    buckets = (
        lookup_join(index, group_labels.drop("sketch"), "doc_id", "inner")
        .groupBy("signature", "group")
        .count()
        .groupBy("signature")
        .agg(
            F.max(struct("count", "group"))["group"].alias("lead"),
            F.sum("count").alias("members"),
            (F.sum("count") - F.max("count")).alias("strays"),
        )
        .where("strays > 0")
    )
    return lookup_join(
        lookup_join(index, buckets, "signature", "inner"),
        group_labels,
        "doc_id",
        "inner",
    )


def _generate_cross_group_pairs(
    index: DataFrame, sets: DataFrame, groups: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return cross-group pairs ``(a, b)`` that pass the overlap bound and sketch filters."""
    members = materialize(_find_unresolved_bucket_members(index, sets, groups))
    tile_grid = {
        f"{side}_band": ceil(col(side) / TILE_SETS) for side in ("strays", "members")
    }
    minority_tiles = tiled(
        members.where("group != lead"), "signature", "doc_id", tile_grid, "strays_band"
    )
    member_tiles = tiled(members, "signature", "doc_id", tile_grid, "members_band")
    total_size = col("one.size") + col("two.size")
    hamming_distance = reduce(
        add,
        [
            expr(f"bit_count(one.sketch[{i}] ^ two.sketch[{i}])")
            for i in range(_SKETCH_WORDS)
        ],
    )
    return (
        minority_tiles.alias("one")
        .join(member_tiles.alias("two"), ["signature", *tile_grid])
        .where("two.group = two.lead OR two.group > one.group")
        .where(similarity.reached(least("one.reach", "two.reach"), total_size))
        .where(
            similarity.reached(shiftright(total_size - hamming_distance, 1), total_size)
        )
        .select(
            greatest("one.doc_id", "two.doc_id").alias("a"),
            least("one.doc_id", "two.doc_id").alias("b"),
        )
        .distinct()
    )


def _verified(
    pairs: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep pairs ``(a, b)`` that meet the Jaccard threshold, adding ``overlap`` and ``union``."""
    for side in ("a", "b"):
        shingles = sets.selectExpr(f"doc_id AS {side}", f"shingles AS {side}_set")
        pairs = lookup_join(pairs, shingles, side, "inner")
    # The inline() generator blocks predicate pushdown, so the intersection is computed only once.
    metrics_sql = "size(array_intersect(a_set, b_set)) AS overlap, size(a_set) + size(b_set) AS sizes"
    return (
        pairs.selectExpr("a", "b", f"inline(array(struct({metrics_sql})))")
        .where(similarity.reached(col("overlap"), col("sizes")))
        .selectExpr("a", "b", "overlap", "sizes - overlap AS `union`")
    )
