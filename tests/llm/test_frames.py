"""Test narrow table joins and word hashing."""

from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id

from metaferry.llm import frames, words
from tests.llm.corpus import random_concat
from tests.support import expected_rows, create_df, collect_rows


@pytest.mark.parametrize(
    ("limit", "join"), [(10_000, "BroadcastHashJoin"), (100, "SortMergeJoin")]
)
def test_broadcasts_table_only_within_size_limit(spark, monkeypatch, limit, join):
    monkeypatch.setattr(frames, "BROADCAST_BYTES", limit)
    schema = "id long, note string, _attached_id string"
    wide = create_df(
        spark, [(1, "old", "x"), (None, "old", "y"), (3, "old", "z")], schema
    )
    narrow = create_df(spark, [(1, "one"), (None, "none")], "id long, note string")
    joined = frames.join_narrow_table(wide, narrow, {"id": col("id")})
    assert join in joined._jdf.queryExecution().executedPlan().toString()
    assert collect_rows(joined) == expected_rows(
        (1, "x", "one"), (None, "y", "none"), (3, "z", None)
    )


@pytest.mark.parametrize("how", ["left", "left_anti", "left_semi", "inner"])
@pytest.mark.parametrize("slots", [1, 64, frames.SIEVE_SLOTS])
def test_bitmap_prefilter_preserves_join_results_at_any_load_factor(
    spark, monkeypatch, how, slots
):
    monkeypatch.setattr(frames, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(frames, "SIEVE_SLOTS", slots)
    ids = [None, None, 0, 0, *range(-100, 100)]
    wide = create_df(
        spark, [(n, "theirs") for n in ids], "id int, _sieve_bitmap string"
    )
    notes = [(n, f"about {n}") for n in (None, 2**40, *range(-90, 150, 6))]
    narrow = create_df(spark, notes, "key long, note string")
    expected = wide.join(narrow, wide.id.eqNullSafe(narrow.key), how).drop("key")
    joined = frames.join_narrow_table(wide, narrow, {"key": col("id")}, how)
    assert joined.columns == expected.columns
    assert collect_rows(joined) == collect_rows(expected)


def test_unmatched_rows_bypass_shuffle(spark, monkeypatch):
    monkeypatch.setattr(frames, "BROADCAST_BYTES", 0)
    wide = spark.range(5000, numPartitions=1)
    narrow = spark.range(0, 5000, 10).selectExpr("id", "true AS matched")
    joined = frames.join_narrow_table(wide, narrow, {"id": col("id")})
    partition_stats = joined.groupBy(spark_partition_id()).agg(
        count("*").alias("n"), F.max("matched")
    )
    assert collect_rows(
        partition_stats.where("`max(matched)` IS NULL"), "n"
    ) == expected_rows(4500)


def test_word_hashes_match_iff_words_are_equal():
    rng = Random(1)
    parts = [*"aAé\0\xa0 \t\n\x0b\x1c", "eight ch", "a" * 7]
    texts = [None, *(random_concat(rng, parts, 20) for _ in range(3000)), None]
    expected = [(text or "").encode().lower().split() for text in texts]
    hashes = words.hash_words(pa.array(texts, pa.string()))
    all_words = [word for text in expected for word in text]
    assert hashes.sizes().tolist() == [len(text) for text in expected]
    assert (
        len(set(zip(all_words, hashes.values)))
        == len(set(all_words))
        == len(set(hashes.values))
    )


def test_slices_cover_batch_without_splitting_texts():
    texts = pa.array(["x" * 300_000, None, "y" * 2_000_000, "", "z" * 300_000])
    chunks = [
        texts[batch_slice].to_pylist() for batch_slice in words.iter_batch_slices(texts)
    ]
    assert len(chunks) > 1 and sum(chunks, []) == texts.to_pylist()
