"""Detect personal data (PII) with rules, then bootstrap further matches from their contexts.

Emails, IP addresses, card numbers and phone numbers that pass validation are the seeds. Every
other identifier-like token is a candidate. The words around each mention form its context
patterns, giving a bipartite graph of patterns and instances. A pattern is trusted if nearly all
its instances are known, and its remaining instances are then added to the known set.

The graph is built from mentions only, and each instance counts once per pattern regardless of
duplicates. Rule-based spans can be computed from the text alone, so only the much smaller set of
discovered spans is joined back to the documents.
"""

from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    lit,
    size,
    sort_array,
    struct,
    transform,
    upper,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from metaferry.llm import identifiers, words
from metaferry.llm.edits import Edit, apply_text_edits
from metaferry.llm.frames import (
    join_narrow_table,
    document_key,
    alias_columns,
    coalesce_text,
)
from metaferry.operators.skew import lookup_join
from metaferry.runtime import materialize

# Span kind for matches detected from context alone.
DISCOVERED_KIND = "identifier"

KINDS = (*identifiers.SEED_KINDS, DISCOVERED_KIND)

_SPAN_TYPE = pa.struct(
    [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]
)
_MENTIONS_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("text_hash", pa.int64()),
        *_SPAN_TYPE,
        ("instance", pa.int64()),
        ("patterns", pa.list_(pa.string())),
    ]
)


@dataclass(frozen=True)
class BootstrapConfig:
    """Pattern acceptance thresholds and the iteration limit for bootstrapping.

    A pattern's confidence is ``sum(instance confidences) / (instance count + doubt)``, where
    ``doubt`` is a smoothing term. A trusted pattern needs at least ``min_confidence`` and at least
    ``min_support`` known instances. A discovered instance inherits the confidence of its best
    pattern, so confidence decays with each hop from the seeds.
    """

    iterations: int = 3
    min_confidence: float = 0.75
    min_support: int = 5
    doubt: float = 1.0


def find_personal_data(
    docs: DataFrame, config: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Add ``spans``: the ``kind``, ``start`` and ``end`` of each match, in code points.

    Spans are ordered by kind as in ``KINDS``, then by position. Rule-based spans may overlap each
    other; discovered spans never overlap any span. Null and empty texts have no spans. Rows with
    a null or duplicate ``doc_id`` get the spans of their own text.
    """

    @arrow_udf(from_arrow_type(pa.list_(_SPAN_TYPE)))
    def find_seed_spans(texts: pa.Array) -> pa.Array:
        return pa.array(
            [identifiers.find_seed_mentions(text.as_py() or "") for text in texts],
            pa.list_(_SPAN_TYPE),
        )

    candidate_text = when(col("text").rlike(identifiers.PREFILTER_PATTERN), col("text"))
    annotated_docs = join_narrow_table(
        docs, discover_spans(docs, config), document_key()
    )
    return annotated_docs.withColumn(
        "spans", concat(find_seed_spans(candidate_text), coalesce("spans", array()))
    )


def discover_spans(
    docs: DataFrame, config: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Return the ``spans`` found only by bootstrapping, keyed by ``document_key``.

    Documents with no such spans are omitted.
    """
    mentions = materialize(_extract_mentions(docs))
    known_instances = _bootstrap_instances(mentions, config).select("instance")
    span = struct(lit(DISCOVERED_KIND).alias("kind"), "start", "end")
    return (
        lookup_join(
            mentions.where("kind IS NULL"), known_instances, "instance", "left_semi"
        )
        .groupBy(*document_key())
        .agg(sort_array(collect_set(span)).alias("spans"))
    )


def build_masking_edits(spans: Column) -> Column:
    """Build edits (``start``, ``end``, ``text``) that replace spans with masks like ``[EMAIL]``."""

    def span_to_edit(span):
        mask = concat(lit("["), upper(span["kind"]), lit("]"))
        return span.dropFields("kind").withField("text", mask)

    return transform(spans, span_to_edit)


def mask_personal_data(
    docs: DataFrame, config: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Replace each match in ``text`` with its mask, and add the ``spans`` that were masked.

    Overlapping matches produce consecutive masks. Texts with no matches, including nulls, are
    left unchanged.
    """

    @arrow_udf("string")
    def apply_masks(texts: pa.Array, edits: pa.Array) -> pa.Array:
        rows = zip(texts.to_pylist(), edits.to_pylist())
        results = (
            text and apply_text_edits(text, [Edit(**edit) for edit in row_edits])
            for text, row_edits in rows
        )
        return pa.array(results, pa.string())

    text_to_mask = when(size("spans") > 0, coalesce_text("text"))
    masked_text = coalesce(
        apply_masks(text_to_mask, build_masking_edits(col("spans"))), "text"
    )
    return find_personal_data(docs, config).withColumn("text", masked_text)


def _extract_mentions(docs: DataFrame) -> DataFrame:
    """Return one row per seed or candidate, storing only a hash of its value (``instance``)."""

    def iter_mention_rows(doc):
        text = doc.pop("text")
        for mention in identifiers.find_mentions(text):
            value = text[mention.start : mention.end].lower().encode()
            yield {
                **doc,
                **mention._asdict(),
                "instance": xxhash.xxh3_64_intdigest(value) >> 1,
                "patterns": identifiers.extract_context_patterns(text, mention),
            }

    def scan_batches(batches):
        for batch in batches:
            candidate_docs = batch.filter(
                pc.match_substring_regex(batch["text"], identifiers.PREFILTER_PATTERN)
            )
            for batch_slice in words.iter_batch_slices(candidate_docs["text"]):
                rows = [
                    row
                    for doc in candidate_docs[batch_slice].to_pylist()
                    for row in iter_mention_rows(doc)
                ]
                yield pa.RecordBatch.from_pylist(rows, _MENTIONS_SCHEMA)

    texts = docs.select(
        *alias_columns(document_key()), coalesce_text("text").alias("text")
    )
    return texts.mapInArrow(scan_batches, from_arrow_schema(_MENTIONS_SCHEMA))


def _bootstrap_instances(mentions: DataFrame, config: BootstrapConfig) -> DataFrame:
    """Return ``instance`` and ``confidence`` for the seeds and all instances found from them."""
    occurrences = mentions.select("instance", explode("patterns").alias("pattern"))
    edges = materialize(occurrences.distinct())
    seeds = mentions.where("kind IS NOT NULL").select("instance").distinct()
    known_instances = materialize(seeds.withColumn("confidence", lit(1.0)))
    for _ in range(config.iterations):
        scored_edges = lookup_join(edges, known_instances, "instance")
        trusted_patterns = (
            scored_edges.groupBy("pattern")
            .agg(
                (F.sum("confidence") / (count("*") + config.doubt)).alias("trust"),
                count("confidence").alias("support"),
            )
            .where(col("trust") >= config.min_confidence)
            .where(col("support") >= config.min_support)
        )
        new_instances = materialize(
            lookup_join(
                scored_edges.where("confidence IS NULL"),
                trusted_patterns,
                "pattern",
                "inner",
            )
            .groupBy("instance")
            .agg(F.max("trust").alias("confidence"))
        )
        if new_instances.isEmpty():
            break
        known_instances = known_instances.union(new_instances)
    return known_instances
