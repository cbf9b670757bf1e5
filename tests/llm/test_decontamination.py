"""Compare segment search and bit-parallel edit distance with a dynamic programming reference."""

from random import Random

from metaferry.llm import decontamination
from metaferry.llm.decontamination import (
    MatchTolerance,
    decontaminate,
    find_contamination,
)
from metaferry.llm.edit_distance import find_best_match
from tests.llm.corpus import (
    DOCS_SCHEMA,
    create_documents,
    random_concat,
    with_conflicting_columns,
)
from tests.support import expected_rows, create_df, collect_rows

ITEMS_SCHEMA = "item_id long, text string"

# A synthetic benchmark item.
QUESTION = "Which of the four rivers runs through the old town?"


def min_edit_distance(pattern, text, anywhere=True):
    row = [0 if anywhere else j for j in range(len(text) + 1)]
    for i, pattern_token in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_token in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_token != text_token),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row) if anywhere else row[-1]


def test_bit_parallel_edit_distance_matches_reference():
    rng = Random(1)
    for _ in range(400):
        pattern = "a" + random_concat(rng, "abc", 90)
        text = random_concat(rng, "abc", 120)
        distance = min_edit_distance(pattern, text)
        assert find_best_match(pattern, text, distance - 1) is None
        match = find_best_match(pattern, text, distance)
        passage = text[match.start : match.stop]
        assert (
            match.distance
            == distance
            == min_edit_distance(pattern, passage, anywhere=False)
        )


def test_finds_all_matches_within_edit_budget_in_every_block(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 300)
    rng, tolerance = Random(1), MatchTolerance()
    vocabulary = [*"abcdefghijkl"]
    items = [rng.choices(vocabulary, k=size) for size in (2, 5, 6, 9, 15, 15, 33, 80)]
    texts = []
    for _ in range(150):
        passage = list(rng.choice(items))
        for _ in range(rng.randint(0, len(passage) // 3)):
            pos = rng.randrange(len(passage))
            passage[pos : pos + rng.randint(0, 1)] = ["zz"] * rng.randint(0, 1)
        prefix, suffix = (
            rng.choices(vocabulary, k=rng.randint(0, 12)) for _ in range(2)
        )
        texts.append(prefix + passage + suffix)
    expected = [
        (doc_id, item_id, distance)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if len(item) >= tolerance.min_words
        if (distance := min_edit_distance(item, text)) <= tolerance.budget(len(item))
    ]
    benchmark = create_df(spark, enumerate(map(" ".join, items)), ITEMS_SCHEMA)
    matches = find_contamination(
        create_documents(spark, map(" ".join, texts)), benchmark
    )
    assert 50 < len(expected) < len(texts)
    assert collect_rows(matches, "doc_id", "item_id", "distance") == expected_rows(
        *expected
    )


def test_matching_handles_case_punctuation_and_cjk_text(spark):
    passages = [
        "WHICH of the “four”\nrivers — runs through the new town",
        "这条河流经哪座古城的中心",
    ]
    benchmark = create_df(
        spark, [(1, QUESTION), (2, "这条河流过哪座古城的中心？")], ITEMS_SCHEMA
    )
    texts = [f"😀 Quiz: {passage}? No idea." for passage in passages]
    matches = find_contamination(create_documents(spark, texts), benchmark).collect()
    assert sorted((row.item_id, row.distance) for row in matches) == [(1, 1), (2, 1)]
    assert sorted(texts[row.doc_id][row.start : row.end] for row in matches) == passages


def test_removes_only_contaminated_rows_from_edge_case_input(spark):
    rows = [
        *[(1, QUESTION)] * 2,
        (1, "another text of this id"),
        (None, QUESTION),
        (None, "clean"),
        (2, "filler " * 200_000 + QUESTION),
        (3, None),
        (4, ""),
        (5, QUESTION[:24]),
        (6, QUESTION[24:]),
    ]
    docs = with_conflicting_columns(create_df(spark, rows, DOCS_SCHEMA)).coalesce(1)
    benchmark = create_df(
        spark, [*[(None, QUESTION)] * 2, (7, None), (8, ""), (9, "?!")], ITEMS_SCHEMA
    )
    decontaminated = decontaminate(
        docs, benchmark.withColumn("doc_id", benchmark.item_id)
    )
    assert decontaminated.columns == docs.columns
    assert collect_rows(decontaminated, "doc_id") == expected_rows(1, None, 3, 4, 5, 6)
    assert collect_rows(find_contamination(docs, benchmark), "doc_id") == expected_rows(
        1, 1, None, 2
    )
    assert decontaminate(docs, benchmark.limit(0)).count() == len(rows)
