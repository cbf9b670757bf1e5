"""Five-stage pipeline that builds a training mixture from raw documents.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the
``documents``, ``labels`` and ``benchmark`` tables. Stages read only ``DOCUMENT_COLUMNS`` and
ignore any other columns. Each stage's docstring describes how it handles null or empty text,
null ids and duplicate rows. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from metaferry.llm import presets
from metaferry.llm.decontamination import decontaminate
from metaferry.llm.mixing import sample_mixture
from metaferry.llm.near_duplicates import drop_near_duplicates
from metaferry.llm.personal_data import mask_personal_data
from metaferry.llm.quality_model import score_quality
from metaferry.runtime import materialize

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labelled rows and drop the rows it rejects.

    Rows are scored independently, with null text treated as empty. Without labels, all rows
    are kept.
    """
    docs = _select_document_columns(spark, docs)
    model = presets.train_quality_classifier(
        docs, presets.read_table(spark, sf_dir, "labels")
    )
    return score_quality(docs, model).where("predicted = 1").select(*DOCUMENT_COLUMNS)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster (80% five-word shingle similarity).

    Identical rows are deduplicated. Rows with no words or a null id are not clustered and are kept.
    """
    return drop_near_duplicates(_select_document_columns(spark, docs))


def drop_benchmark_quotations(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that quote a benchmark item. Rows with null or empty text are kept."""
    return decontaminate(
        _select_document_columns(spark, docs),
        presets.read_table(spark, sf_dir, "benchmark"),
    )


def mask_identifiers(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII and update ``n_chars``. All rows are kept; those without PII are unchanged."""
    masked = mask_personal_data(_select_document_columns(spark, docs))
    n_chars = when(size("spans") > 0, length("text")).otherwise(col("n_chars"))
    return masked.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample rows so that each language reaches its target token share.

    Adds each row's sampling ``rate`` and ``copy`` index. Rows with no words are dropped.
    Language is predicted from the text for every row, including those with a null ``lang``.
    """
    docs = _select_document_columns(spark, docs)
    return sample_mixture(
        docs, presets.train_language_classifier(docs), presets.DEFAULT_MIXTURE
    )


PIPELINE_STAGES = [
    ("quality_classifier", keep_good_quality),
    ("near_duplicates", keep_one_per_group),
    ("decontamination", drop_benchmark_quotations),
    ("personal_data", mask_identifiers),
    ("mixing", mix_languages),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = presets.read_table(spark, sf_dir, "documents")
    for _, stage in PIPELINE_STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _select_document_columns(spark: SparkSession, docs: DataFrame) -> DataFrame:
    presets.configure_session(spark)
    return docs.select(*DOCUMENT_COLUMNS)
