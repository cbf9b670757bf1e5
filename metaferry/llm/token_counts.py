"""Exact token counts, updated incrementally when documents are edited.

``count_tokens`` tokenizes a corpus once and builds a ``TokenTree`` that can be stored with each
document. ``apply_edits`` then retokenizes only the few leaves around each edit.
"""

import base64
import os
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from pathlib import Path
from typing import Tuple

import pyarrow as pa
import tiktoken
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, size, when
from pyspark.sql.pandas.types import from_arrow_type

from metaferry.llm.edits import Edit
from metaferry.llm.frames import coalesce_text, unique_column_name
from metaferry.llm.token_tree import TokenTree

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"

# Byte-level BPE pre-tokenizer: matches contractions, words, numbers, punctuation and whitespace.
PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Match the pre-token for a very long whitespace run, which would overflow the stack in the
# tokenizer's regex engine. Unlike Python, that engine doesn't treat \x1c to \x1f as whitespace.
_WHITESPACE_PATTERN = r"[^\S\x1c-\x1f]"
_LONG_WHITESPACE_CHARS = 10_000
_LONG_WHITESPACE_PATTERN = re.compile(
    rf"(?<!{_WHITESPACE_PATTERN})({_WHITESPACE_PATTERN}{{{_LONG_WHITESPACE_CHARS},}}(?={_WHITESPACE_PATTERN}|\Z))"
)

_TOKEN_TREE_TYPE = pa.struct(
    [("chars", pa.list_(pa.int32())), ("tokens", pa.list_(pa.int32()))]
)
_EDIT_RESULT_TYPE = pa.struct(
    [("text", pa.string()), ("encoded", pa.int64()), *_TOKEN_TREE_TYPE]
)


@dataclass(frozen=True)
class Tokenizer:
    """A broadcast BPE ranks file and the token tree leaf size in code points."""

    ranks: Broadcast
    leaf_chars: int = 256

    @classmethod
    def load(cls, spark: SparkSession, path: str | None = None) -> "Tokenizer":
        """Load a ``.tiktoken`` file, defaulting to ``DEFAULT_VOCABULARY`` in ``$TOKENIZER_DIR``.

        The file is broadcast, so only the driver needs it. Its size is independent of the corpus.
        """
        vocab_path = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        )
        return cls(spark.sparkContext.broadcast(vocab_path.read_bytes()))

    def counter(self) -> Callable[[str], int]:
        """Return a token-counting function that treats special tokens as ordinary text."""
        lines = map(bytes.split, self.ranks.value.splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        encoding = tiktoken.Encoding(
            "ranks",
            pat_str=PRETOKENIZER_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )

        def count_text_tokens(text: str) -> int:
            if len(text) < _LONG_WHITESPACE_CHARS:
                return len(encoding.encode_ordinary(text))
            parts = _LONG_WHITESPACE_PATTERN.split(text)
            num_whitespace_tokens = sum(
                len(encoding._encode_single_piece(run)) for run in parts[1::2]
            )
            return num_whitespace_tokens + sum(
                len(encoding.encode_ordinary(part)) for part in parts[0::2]
            )

        return count_text_tokens


def count_tokens(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add ``n_tokens`` and ``token_tree`` for each row's full ``text``, without a shuffle.

    Null and empty texts have 0 tokens. Rows are counted independently, so ids and duplicates
    don't affect the result.
    """

    @arrow_udf(from_arrow_type(_TOKEN_TREE_TYPE))
    def build_token_trees(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        count_fn = tokenizer.counter()
        for texts in batches:
            trees = (
                TokenTree.of(text.as_py(), count_fn, tokenizer.leaf_chars)
                for text in texts
            )
            yield pa.array(
                [(tree.chars, tree.tokens) for tree in trees], _TOKEN_TREE_TYPE
            )

    return docs.withColumn(
        "token_tree", build_token_trees(coalesce_text("text"))
    ).withColumn("n_tokens", _root_token_count())


def apply_edits(
    tokenized_docs: DataFrame, edits: Column, tokenizer: Tokenizer
) -> DataFrame:
    """Edit ``text``, update ``token_tree`` and ``n_tokens``, and add ``reencoded_chars``.

    ``tokenized_docs`` must come from ``count_tokens`` or this function, using the same tokenizer.
    ``edits`` is an array of (``start``, ``end``, ``text``) as in ``edits.resolve_overlaps``. An
    edit with null ``text`` deletes its span, and one with a null offset is skipped. Rows with a
    null or empty array are left unchanged, and their data is not sent to the Python workers.
    """

    def edit_row(count_fn, text, tree, row_edits):
        if row_edits is None:
            return None
        tree = TokenTree(count_fn, tokenizer.leaf_chars, **tree)
        valid_edits = [
            e
            for e in row_edits
            if e and e["start"] is not None and e["end"] is not None
        ]
        result = tree.apply(
            text, [Edit(e["start"], e["end"], e["text"] or "") for e in valid_edits]
        )
        return *result, tree.chars, tree.tokens

    @arrow_udf(from_arrow_type(_EDIT_RESULT_TYPE))
    def edit_batches(
        batches: Iterator[Tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        count_fn = tokenizer.counter()
        for columns in batches:
            rows = zip(*(column.to_pylist() for column in columns))
            yield pa.array(
                [edit_row(count_fn, *row) for row in rows], _EDIT_RESULT_TYPE
            )

    temp_col_name = unique_column_name(tokenized_docs, "edited")
    result = col(temp_col_name)
    udf_inputs = (
        when(size(edits) > 0, c)
        for c in (coalesce_text("text"), col("token_tree"), edits)
    )
    new_tree = when(result["text"].isNotNull(), result.dropFields("text", "encoded"))
    columns = {
        "text": coalesce(result["text"], "text"),
        "token_tree": coalesce(new_tree, "token_tree"),
        "reencoded_chars": coalesce(result["encoded"], lit(0)),
    }
    updated_docs = tokenized_docs.withColumn(
        temp_col_name, edit_batches(*udf_inputs)
    ).withColumns(columns)
    return updated_docs.withColumn("n_tokens", _root_token_count()).drop(temp_col_name)


def _root_token_count() -> Column:
    return col("token_tree.tokens")[1].cast("long")
