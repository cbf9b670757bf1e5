"""Queries that run the corpus operators with preset parameters, given ``(spark, data_dir)``."""

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    get,
    sha2,
    size,
    transform,
)

from metaferry.llm import presets
from metaferry.llm.captures import assemble_captures, get_field_value, resolve_revisits
from metaferry.llm.decontamination import find_contamination
from metaferry.llm.frames import alias_columns
from metaferry.llm.identifiers import SEED_KINDS
from metaferry.llm.line_rules import RULES, clean_lines
from metaferry.llm.main_text import extract_main_text
from metaferry.llm.mixing import compute_mixture_rates
from metaferry.llm.near_duplicates import SimilarityConfig, find_duplicate_groups
from metaferry.llm.personal_data import (
    DISCOVERED_KIND,
    find_personal_data,
    build_masking_edits,
)
from metaferry.llm.presets import read_table
from metaferry.llm.quality_model import score_quality
from metaferry.llm.token_counts import Tokenizer, apply_edits, count_tokens
from metaferry.llm.warc import PAGE_ID_FIELD, read_records, write_archives
from metaferry.runtime import new_scratch_path


def get_duckdb_sql(query_name: str) -> str:
    """Return the DuckDB SQL that reproduces the exact columns of the named query."""
    return (files(__package__) / "sql" / f"{query_name}.sql").read_text(
        encoding="utf-8"
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's rule-based match counts by kind and all its ``spans`` as a string.

    Spans are formatted as ``kind:start:end``. ``base_sha256`` hashes only the rule-based spans.
    """

    def filter_spans(*kinds):
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    counts = {f"n_{kind}": size(filter_spans(kind)).cast("long") for kind in SEED_KINDS}
    return find_personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *alias_columns(counts),
        sha2(_listed(filter_spans(*SEED_KINDS)), 256).alias("base_sha256"),
        _listed(col("spans")).alias("spans"),
        size(filter_spans(DISCOVERED_KIND)).cast("long").alias("n_discovered"),
    )


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word and repetition counts, filter result and removal counts."""
    return clean_lines(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        *(f"n_{rule}_lines" for rule in RULES),
        "lost_chars",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's group, using 85% Jaccard similarity on four-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    return find_duplicate_groups(
        docs, SimilarityConfig(shingle_words=4, percent=85)
    ).drop("n_rows")


def language_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's language posteriors, sampling rate and copies (default mixture)."""
    docs = read_table(spark, data_dir, "documents")
    return compute_mixture_rates(
        docs, presets.train_language_classifier(docs), presets.DEFAULT_MIXTURE
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip pages through WARC archives and return each one's payload and record metadata."""
    archive_dir = new_scratch_path(spark, "archives")
    write_archives(
        read_table(spark, data_dir, "pages"), archive_dir, presets.CAPTURED_AT
    )
    captures = assemble_captures(read_records(spark, archive_dir, with_payloads=False))
    payload_record = coalesce("original.response", "response")
    return resolve_revisits(captures).select(
        get_field_value(col("metadata"), PAGE_ID_FIELD).cast("long").alias("page_id"),
        payload_record["payload_bytes"].alias("payload_bytes"),
        payload_record["payload_digest"].alias("payload_digest"),
        "response.record_type",
        get_field_value(col("original.metadata"), PAGE_ID_FIELD)
        .cast("long")
        .alias("refers_to"),
        "response.target_uri",
        get("requests.start_line", 0).alias("request_line"),
    )


def benchmark_quotations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per document and benchmark item it quotes, with position and distance."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark)


def masked_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count before and after masking personal data.

    ``n_tokens_masked`` is derived incrementally from ``n_tokens`` by retokenizing only
    ``reencoded_chars`` code points.
    """
    tokenizer = Tokenizer.load(spark)
    annotated_docs = find_personal_data(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    tokenized_docs = count_tokens(annotated_docs, tokenizer).withColumn(
        "before", col("n_tokens")
    )
    return apply_edits(
        tokenized_docs, build_masking_edits(col("spans")), tokenizer
    ).select(
        "doc_id",
        col("before").alias("n_tokens"),
        size("spans").cast("long").alias("n_edits"),
        col("n_tokens").alias("n_tokens_masked"),
        "reencoded_chars",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    extracted = extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted.select("page_id", "url", "text", "n_chars")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether its label was held out from training."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    scored_docs = score_quality(docs, presets.train_quality_classifier(docs, labels))
    return scored_docs.select(
        "doc_id", presets.is_held_out().alias("held_out"), "score", "predicted"
    )


def _listed(spans: Column) -> Column:
    formatted_spans = transform(
        spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return array_join(formatted_spans, ",")
