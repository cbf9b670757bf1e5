"""Builders for small test corpora. All texts, names and numbers in these tests are synthetic."""

from pathlib import Path
from random import Random

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from metaferry.llm.queries import get_duckdb_sql
from tests.support import expected_rows, create_df, collect_rows, table_to_tuples

DOCS_SCHEMA = "doc_id long, text string"

# Names that the operators use for intermediate or output columns.
CONFLICTING_COLUMN_NAMES = (
    "count size group score predicted spans kind start end rate copy copies n_tokens n_words kept "
    "facts edited text_hash _attached_doc_id label metadata shingles component_id item_id position "
    "section tokens payload content original domain shares token_tree"
).split()

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu".split()


def generate_words(rng: Random, count: int, syllables=_SYLLABLES) -> list[str]:
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count)]


def random_concat(rng: Random, parts, max_count: int) -> str:
    """Concatenate up to ``max_count`` parts, sampled with replacement."""
    return "".join(rng.choices(parts, k=rng.randint(0, max_count)))


def generate_prose(rng: Random, num_sentences: int = 8, syllables=_SYLLABLES) -> str:
    """Generate random text with one capitalized sentence per line."""
    lines = (
        generate_words(rng, rng.randint(7, 14), syllables) for _ in range(num_sentences)
    )
    return "\n".join(" ".join(words).capitalize() + "." for words in lines)


def create_documents(spark: SparkSession, texts) -> DataFrame:
    """Create a DataFrame of documents with sequential IDs starting at 0."""
    return create_df(spark, enumerate(texts), DOCS_SCHEMA).coalesce(2)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("theirs")))


def by_id(result: DataFrame, key: str = "doc_id") -> dict:
    return {row[key]: row for row in result.toArrow().to_pylist()}


def assert_matches_sql(result: DataFrame, data_dir: Path, query_name: str) -> None:
    """Assert that ``result`` matches the DuckDB reference query on the columns it selects."""
    with duckdb.connect() as connection:
        for table in ("documents", "pages"):
            connection.sql(f"CREATE VIEW {table} AS FROM '{data_dir / table}.parquet'")
        expected = connection.sql(get_duckdb_sql(query_name)).arrow().read_all()
    assert expected.num_rows
    assert result.columns[: expected.num_columns] == expected.column_names
    assert collect_rows(result, *expected.column_names) == expected_rows(
        *table_to_tuples(expected)
    )
