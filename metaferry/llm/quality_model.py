"""Document quality classifier: a factorization machine over words, structure and metadata.

Features are hashed words, character, line and repetition statistics, and hashed metadata. The
model captures all pairwise feature interactions through low-rank factors, so it can learn that
heavy repetition is harmless in a very long text but indicates low quality in a short one.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    col,
    expr,
    floor,
    lit,
    log1p,
    size,
    struct,
    xxhash64,
)
from pyspark.sql.types import NumericType

from metaferry.llm import words
from metaferry.llm.factorization import Machine, SparseRows, fit
from metaferry.llm.frames import join_narrow_table, coalesce_text

# Size of the hashed feature space shared by words and metadata. This bounds the model size.
NUM_HASHED_FEATURES = 1 << 15

# Character classes whose relative frequency in a text is used as a feature.
_CHARACTER_CLASSES = (
    bytes(range(ord("A"), ord("Z") + 1)),
    b"0123456789",
    b".",
    b",;:",
    b"!?",
    b"|",
    b"#*$%&<>=~^_{}[]\\/@+",
    b" \t",
    b"\n",
)
_BYTE_TO_CLASS = bytes(
    next(
        (
            class_id
            for class_id, chars in enumerate(_CHARACTER_CLASSES, 1)
            if byte in chars
        ),
        0,
    )
    for byte in range(256)
)

# A bias term, one ratio per character class, and five word-level statistics.
_NUM_STATISTICS = 1 + len(_CHARACTER_CLASSES) + 5
_NUM_FEATURES = NUM_HASHED_FEATURES + _NUM_STATISTICS


class QualityModel(NamedTuple):
    """A fitted factorization machine and the metadata columns it uses in addition to ``text``."""

    machine: Machine
    metadata: tuple[str, ...]


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str] = (),
    rank: int = 8,
    max_rows: int = 10_000,
    max_entries: int = 5_000_000,
) -> QualityModel:
    """Train a model on the documents listed in ``labels`` (``doc_id``, ``quality`` 0 or 1).

    Training uses a sample ordered by id hash and capped at ``max_rows`` documents and
    ``max_entries`` non-zero features in total. Null ids and labels are ignored. For duplicate
    ids, labels are averaged and a single document row is used. With no labels, the model scores
    every document 0.5. Numeric ``metadata`` columns are bucketed by order of magnitude; other
    columns are treated as categorical.
    """
    sample = _sample_training_rows(docs, labels, metadata, max_rows, max_entries)
    sorted_sample = sample.repartition(1).sortWithinPartitions("entries")
    model_rows = sorted_sample.mapInArrow(
        partial(_fit_partition, rank=rank), "parameters binary"
    ).collect()
    parameters = np.zeros((_NUM_FEATURES, 1 + rank), np.float32)
    if model_rows:
        parameters = np.frombuffer(model_rows[0].parameters, np.float32).reshape(
            parameters.shape
        )
    return QualityModel(Machine.of(parameters), tuple(metadata))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score`` (probability of good quality) and ``predicted`` (1 if ``score >= 0.5``).

    Each row is scored on its full text, without a shuffle. Null and empty texts are scored as
    texts with no words, and null metadata is treated as its own category.
    """
    broadcast_params = docs.sparkSession.sparkContext.broadcast(tuple(model.machine))

    @arrow_udf("double")
    def score_batch(texts: pa.Array, metadata: pa.Array) -> pa.Array:
        classifier = Machine(*broadcast_params.value)
        feature_batches = (
            _extract_features(texts[batch_slice], metadata[batch_slice])
            for batch_slice in words.iter_batch_slices(texts)
        )
        return pa.array(
            np.concatenate([classifier.probabilities(rows) for rows in feature_batches])
        )

    scores = score_batch(coalesce_text("text"), _hash_metadata(docs, model.metadata))
    return docs.withColumn("score", scores).withColumn(
        "predicted", expr("int(score >= 0.5)")
    )


def _sample_training_rows(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str],
    max_rows: int,
    max_entries: int,
) -> DataFrame:
    """Sample training rows: ``label``, ``features``, ``values`` and a running ``entries`` count."""
    sort_keys = [xxhash64("doc_id"), col("doc_id")]
    sampled_labels = (
        labels.where("quality IS NOT NULL")
        .groupBy("doc_id")
        .agg(avg(col("quality").cast("double")).alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy(*sort_keys)
        .limit(max_rows)
    )
    input_struct = struct(
        coalesce_text("text").alias("text"),
        _hash_metadata(docs, metadata).alias("tags"),
    )
    inputs = docs.select("doc_id", input_struct.alias("given"))
    encode_udf = arrow_udf(_encode_features, "features array<int>, values array<float>")
    cumulative_window = Window.orderBy(*sort_keys).rowsBetween(
        Window.unboundedPreceding, 0
    )
    return (
        join_narrow_table(inputs, sampled_labels, {"doc_id": col("doc_id")}, "inner")
        .groupBy("doc_id", "label")
        .agg(F.max("given").alias("given"))
        .select("doc_id", "label", encode_udf("given.text", "given.tags").alias("row"))
        .withColumn("entries", F.sum(size("row.features")).over(cumulative_window))
        .where(col("entries") <= max_entries)
        .select("entries", "label", "row.*")
    )


def _hash_metadata(docs: DataFrame, columns: Sequence[str]) -> Column:
    def to_category(name):
        if isinstance(docs.schema[name].dataType, NumericType):
            return floor(log1p(F.abs(col(name).cast("double"))))
        return col(name)

    return F.array(*[xxhash64(lit(name), to_category(name)) for name in columns]).cast(
        "array<long>"
    )


def _encode_features(texts: pa.Array, metadata: pa.Array) -> pa.Array:
    chunks = []
    for batch_slice in words.iter_batch_slices(texts):
        rows = _extract_features(texts[batch_slice], metadata[batch_slice])
        offsets = rows.bounds.astype(np.int32)
        list_arrays = [
            pa.ListArray.from_arrays(offsets, flat)
            for flat in (rows.features, rows.values)
        ]
        chunks.append(pa.StructArray.from_arrays(list_arrays, ["features", "values"]))
    return pa.concat_arrays(chunks)


def _fit_partition(
    sample: Iterator[pa.RecordBatch], rank: int
) -> Iterator[pa.RecordBatch]:
    """Fit the model on the executor holding the sample, so only parameters reach the driver."""
    table = pa.concat_batches(list(sample))
    features = table["features"]
    values = table["values"]
    rows = SparseRows(
        *(
            array.to_numpy()
            for array in (features.values, values.values, features.offsets)
        )
    )
    classifier = fit(rows, table["label"].to_numpy(), _NUM_FEATURES, rank)
    yield pa.record_batch({"parameters": [np.column_stack(classifier).tobytes()]})


def _extract_features(texts: pa.Array, metadata: pa.Array) -> SparseRows:
    """Build a sparse row per text from its statistics, metadata and unit-norm bag of words."""
    word_hashes = words.hash_words(texts)
    word_indices = words.Hashes(
        (word_hashes.values % NUM_HASHED_FEATURES).astype(np.int32), word_hashes.bounds
    ).sorted()
    is_first_occurrence = word_indices.changes()
    bag_of_words = word_indices.where(is_first_occurrence)
    term_counts = np.diff(
        np.flatnonzero(is_first_occurrence), append=len(is_first_occurrence)
    )
    term_weights = np.sqrt(
        term_counts / np.repeat(word_hashes.sizes(), bag_of_words.sizes())
    )

    metadata_indices = metadata.flatten().to_numpy() % NUM_HASHED_FEATURES
    metadata_indices = metadata_indices.reshape(
        len(texts), len(metadata_indices) // len(texts)
    )
    statistic_indices = np.tile(
        NUM_HASHED_FEATURES + np.arange(_NUM_STATISTICS), (len(texts), 1)
    )
    features = np.hstack([statistic_indices, metadata_indices])
    values = np.hstack(
        [
            _compute_text_statistics(texts, word_hashes, bag_of_words.sizes()),
            np.ones(metadata_indices.shape),
        ]
    )
    insert_positions = np.repeat(bag_of_words.bounds[:-1], features.shape[1])
    return SparseRows(
        np.insert(bag_of_words.values, insert_positions, features.ravel()),
        np.insert(term_weights, insert_positions, values.ravel()).astype(np.float32),
        bag_of_words.bounds + features.shape[1] * np.arange(len(texts) + 1),
    )


def _compute_text_statistics(
    texts: pa.Array, word_hashes: words.Hashes, vocab_sizes: np.ndarray
) -> np.ndarray:
    """Compute one row of ``_NUM_STATISTICS`` features per text.

    Most ratios are small, so a square-root transform is applied to spread them out.
    """
    data, offsets = words.concat_utf8(texts)
    class_ids = np.frombuffer(data.translate(_BYTE_TO_CLASS), np.uint8)
    num_classes = len(_CHARACTER_CLASSES) + 1
    spans = zip((offsets[:-1] + 1).tolist(), offsets[1:].tolist())
    class_counts = np.array(
        [
            np.bincount(class_ids[start:end], minlength=num_classes)[1:]
            for start, end in spans
        ]
    )
    num_words = word_hashes.sizes()
    consecutive_repeats = word_hashes.where(~word_hashes.changes()).sizes()
    repeated_trigrams = np.maximum(
        num_words - 2 - words.build_shingle_sets(word_hashes, 3).sizes(), 0
    )
    repetitions = np.column_stack(
        [consecutive_repeats, repeated_trigrams, num_words - vocab_sizes]
    )
    ratios = [
        class_counts / np.diff(offsets)[:, None],
        repetitions / (num_words[:, None] + 1),
    ]
    bias_and_length = [
        np.ones(len(texts)),
        np.log1p(num_words) / 5,
        1 / np.sqrt(1 + num_words),
    ]
    return np.column_stack([*bias_and_length, 4 * np.sqrt(np.hstack(ratios))])
