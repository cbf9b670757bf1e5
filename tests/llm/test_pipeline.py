"""Test the pipeline on a synthetic corpus that exercises all five stages."""

from random import Random

import pytest

import corpus_pipeline
from metaferry.runtime import materialize
from tests.llm.corpus import (
    by_id,
    generate_words,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import create_df, collect_rows

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
JUNK_DOC_IDS = range(100, 130)
COPY, NEAR_COPY, LEAK, PRIVATE, LONG, NULL, EMPTY = range(200, 207)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = Random(1)
    path = tmp_path_factory.mktemp("corpus")
    question = generate_prose(rng, 2)
    texts = {n: generate_prose(rng, 12) for n in range(80)}
    texts |= {
        n: generate_prose(rng, 12, "sch ei ung ver ach keit lich zu".split())
        for n in range(80, 100)
    }
    texts |= {n: " | ".join(generate_words(rng, 90)) for n in JUNK_DOC_IDS}
    texts |= {
        COPY: texts[3],
        NEAR_COPY: texts[4] + " More.",
        LONG: generate_prose(rng, 3000),
    }
    texts |= {
        LEAK: f"{generate_prose(rng)}\n{question}",
        PRIVATE: f"{generate_prose(rng)} me@mail.example",
    }
    texts |= {None: generate_prose(rng), NULL: None, EMPTY: ""}
    languages = dict.fromkeys(range(80), "en") | dict.fromkeys(range(80, 100), "de")
    docs = [
        (n, text, languages.get(n), None, len(text or "")) for n, text in texts.items()
    ]
    labels = [(n, int(n < 100)) for n in range(130)]
    tables = {
        "documents": create_df(spark, docs + docs[:1], DOCUMENTS_SCHEMA),
        "labels": create_df(spark, labels, "doc_id long, quality int"),
        "benchmark": create_df(spark, [(1, question)], "item_id long, text string"),
    }
    for name, table in tables.items():
        table.coalesce(1).write.parquet(str(path / f"{name}.parquet"))
    return str(path)


def test_each_stage_processes_previous_stage_output(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    outputs = []
    for _, stage in corpus_pipeline.PIPELINE_STAGES:
        input_docs = with_conflicting_columns(outputs[-1] if outputs else docs)
        outputs.append(materialize(stage(spark, input_docs, folder)))
    assert all(output.schema == docs.schema for output in outputs[:-1])
    input_docs, filtered, deduplicated, decontaminated, masked = map(
        by_id, [docs, *outputs[:-1]]
    )

    assert input_docs.keys() - filtered.keys() - {NULL, EMPTY} == set(JUNK_DOC_IDS)
    assert filtered.keys() - deduplicated.keys() == {COPY, NEAR_COPY} and outputs[
        1
    ].count() == len(deduplicated)
    assert deduplicated.keys() - decontaminated.keys() == {LEAK}
    assert [n for n in decontaminated if decontaminated[n] != masked[n]] == [PRIVATE]
    assert masked[PRIVATE]["text"].endswith(" [EMAIL]")
    assert masked[PRIVATE]["n_chars"] == len(masked[PRIVATE]["text"])
    language_counts = collect_rows(outputs[-1], "lang")
    assert language_counts["de",] > 2 * 20 and language_counts["en",] < 80
    assert collect_rows(corpus_pipeline.run(spark, folder)) == collect_rows(outputs[-1])


@pytest.mark.parametrize("name", dict(corpus_pipeline.PIPELINE_STAGES))
def test_stage_handles_empty_input_and_null_rows(spark, folder, name):
    stage = dict(corpus_pipeline.PIPELINE_STAGES)[name]
    assert stage(spark, create_df(spark, [], DOCUMENTS_SCHEMA), folder).count() == 0
    null_docs = create_df(
        spark, [(None,), (None,), (NULL,), (EMPTY, "")], DOCUMENTS_SCHEMA
    ).coalesce(1)
    assert stage(spark, null_docs, folder).count() == (0 if name == "mixing" else 4)
