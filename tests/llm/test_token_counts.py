"""Test incremental token counts against fully retokenizing the edited text."""

import os
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
import tokenizers
from pyspark.sql.functions import col

from metaferry.llm import queries
from metaferry.llm.edits import Edit, apply_text_edits
from metaferry.llm.personal_data import mask_personal_data
from metaferry.llm.token_counts import Tokenizer, apply_edits, count_tokens
from metaferry.llm.token_tree import TokenTree
from tests.llm.corpus import (
    DOCS_SCHEMA,
    by_id,
    random_concat,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import expected_rows, create_df, collect_rows

EDITS_SCHEMA = (
    f"{DOCS_SCHEMA}, edits array<struct<start: long, end: long, text: string>>"
)
TEXT_FRAGMENTS = [*"  \n\t\xa0\x1c'sé😀水。.,", "ll", "the", "42"]


@pytest.fixture(scope="module")
def tokenizer(spark):
    return Tokenizer.load(spark)


@pytest.fixture(scope="module")
def whole_count():
    """Return a reference token counter that uses the same vocabulary in another library."""
    reference_tokenizer = tokenizers.Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    )
    reference_tokenizer.encode_special_tokens = True
    return lambda text: len(
        reference_tokenizer.encode(text or "", add_special_tokens=False).ids
    )


def test_edits_are_clipped_and_applied_in_order():
    edits = [Edit(8, 99, "!"), Edit(2, 5, "B"), Edit(-3, 3, "A"), Edit(6, 6, "+")]
    assert apply_text_edits("0123456789", edits) == "AB5+67!"


@pytest.mark.parametrize("leaf_chars", [1, 4, 20])
def test_token_tree_matches_full_recount_after_random_edits(
    tokenizer, whole_count, leaf_chars
):
    rng = Random(leaf_chars)
    count_fn = tokenizer.counter()
    for _ in range(120):
        text = random_concat(rng, TEXT_FRAGMENTS, 60)
        tree = TokenTree.of(text, count_fn, leaf_chars)
        for _ in range(8):
            starts = [rng.randint(-1, len(text) + 1) for _ in range(rng.randint(0, 3))]
            inserts = [
                random_concat(rng, TEXT_FRAGMENTS, rng.choice([2, 2, 40]))
                for _ in starts
            ]
            ends = [start + rng.choice([0, 1, 3, 50]) for start in starts]
            edits = list(map(Edit, starts, ends, inserts))
            expected = apply_text_edits(text, edits)
            text, _ = tree.apply(text, edits)
            assert (text, tree.chars[1]) == (expected, len(expected))
            assert tree.tokens[1] == whole_count(text)


def test_edit_in_long_text_retokenizes_only_a_few_leaves(tokenizer):
    text = generate_prose(Random(1), 3000)
    count_fn = tokenizer.counter()
    encoded_leaves = []
    tree = TokenTree.of(text, count_fn, 256)
    tree.count = lambda leaf: encoded_leaves.append(leaf) or count_fn(leaf)
    new_text, retokenized_chars = tree.apply(
        text, [Edit(100_000, 100_010, "something else")]
    )
    assert retokenized_chars == len("".join(encoded_leaves)) < 3 * 256
    assert tree.tokens[1] == count_fn(new_text)


def test_very_long_runs_are_counted_exactly(tokenizer, whole_count):
    for text in ("a" + " " * 1_100_000 + "b", "x" + "\n" * 20_000, "ab" * 20_000):
        assert TokenTree.of(text, tokenizer.counter(), 256).tokens[1] == whole_count(
            text
        )


def test_apply_edits_to_persisted_trees_handles_edge_cases(
    spark, tmp_path, tokenizer, whole_count
):
    rows = [
        *[(1, "Say <|endoftext|> twice", [(0, 3, "Never say"), (17, 23, None)])] * 2,
        (None, "left alone", None),
        (2, None, []),
        (3, None, [(0, 0, "from nothing")]),
        (4, "to nothing", [None, (None, 2, "x"), (0, 99, "")]),
    ]
    docs_df = with_conflicting_columns(create_df(spark, rows, EDITS_SCHEMA)).coalesce(1)
    count_tokens(docs_df, tokenizer).write.parquet(str(tmp_path / "counted"))
    updated_df = apply_edits(
        spark.read.parquet(str(tmp_path / "counted")), col("edits"), tokenizer
    )
    expected_texts = [
        *["Never say <|endoftext|>"] * 2,
        "left alone",
        None,
        "from nothing",
        "",
    ]
    assert collect_rows(updated_df, "text", "n_tokens", "edited") == expected_rows(
        *((text, whole_count(text), "theirs") for text in expected_texts)
    )
    empty_df = count_tokens(create_df(spark, [], EDITS_SCHEMA), tokenizer)
    assert apply_edits(empty_df, col("edits"), tokenizer).collect() == []


def test_query_counts_tokens_before_and_after_masking(spark, test_data, whole_count):
    docs_path = test_data / "sf0.001" / "documents.parquet"
    counts = by_id(queries.masked_token_counts(spark, str(docs_path.parent)))
    masked = by_id(mask_personal_data(spark.read.parquet(str(docs_path))))
    assert any(row["n_edits"] for row in counts.values())
    for doc in pq.read_table(docs_path).to_pylist():
        row = counts[doc["doc_id"]]
        assert row["n_tokens"] == whole_count(doc["text"])
        assert row["n_tokens_masked"] == whole_count(masked[doc["doc_id"]]["text"])
