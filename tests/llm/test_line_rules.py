"""Test line and document filtering, and compare counts with a pure Python reference."""

from collections import Counter
from random import Random

from metaferry.llm import queries
from metaferry.llm.line_rules import RULES, LineRules, clean_lines
from tests.llm.corpus import (
    DOCS_SCHEMA,
    assert_matches_sql,
    by_id,
    create_documents,
    random_concat,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import expected_rows, create_df, collect_rows

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)

# Synthetic junk lines, each mapped to the rule it fails.
JUNK_LINE_REASONS = {
    "This site uses cookies.": "boilerplate",
    "© Example. ALL RIGHTS RESERVED.": "boilerplate",
    "Home | News | About us | Contact.": "navigation",
    "« Back to top!": "navigation",
    "cheap shoes best shoes": "punctuation",
    "BUY!! NOW!! OR!! NEVER!!": "punctuation",
    "Win### big$$$ today.": "punctuation",
}


def reference_counts(text):
    words = [word.decode() for word in (text or "").encode().split()]
    lines = [line for line in (text or "").split("\n") if line.encode().split()]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeated = len(
        {
            pos + n
            for pos, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for n in range(3)
        }
    )
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    failed = len(words) < 50 or 2 * n_repeated > len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def test_counts_match_python_reference(spark):
    rng = Random(1)
    parts = [
        "a ",
        "b ",
        "A ",
        "é😀",
        "\n",
        "\n",
        "\r",
        "\t",
        "\x0b",
        "\xa0",
        "#",
        "<|>",
        " ",
    ]
    texts = [random_concat(rng, parts, 250) for _ in range(300)]
    texts += [
        None,
        "",
        "a a a",
        "a a a a",
        "spam " * 100_000,
        generate_prose(rng, 10_000),
    ]
    expected = expected_rows(
        *((n, *reference_counts(text)) for n, text in enumerate(texts))
    )
    assert (
        collect_rows(
            clean_lines(create_documents(spark, texts)), "doc_id", *COUNT_COLUMNS
        )
        == expected
    )


def test_junk_lines_are_removed_by_expected_rule(spark):
    body = (
        generate_prose(Random(2))
        + '\n\nShe said: "Go home."\nThe list follows:\nIt ends. With a tail'
    )
    cleaned = by_id(
        clean_lines(
            create_documents(spark, [f"{line}\n{body}" for line in JUNK_LINE_REASONS])
        )
    )
    for doc_id, (line, rule) in enumerate(JUNK_LINE_REASONS.items()):
        row = cleaned[doc_id]
        assert [name for name in RULES if row[f"n_{name}_lines"]] == [rule], line
        assert row["lost_chars"] == len("".join(line.split()))
        assert row["clean_text"] == body and row["kept"]


def test_rejects_document_when_too_much_text_is_removed(spark):
    docs = create_documents(spark, ["Abcdef.\nabc", "Abcdef.\nabcd", "Abcdefghi."])
    cleaned = clean_lines(docs, LineRules(min_words=2))
    assert collect_rows(cleaned, "doc_id", "base_failed", "kept") == expected_rows(
        (0, False, True), (1, False, False), (2, True, False)
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    text = generate_prose(Random(3))
    docs = with_conflicting_columns(
        create_df(spark, [(None, text), (None, text), (1, None)], DOCS_SCHEMA)
    )
    cleaned = clean_lines(docs)
    assert collect_rows(
        cleaned, "doc_id", "clean_text", "kept", "facts"
    ) == expected_rows(*[(None, text, True, "theirs")] * 2, (1, "", False, "theirs"))
    assert cleaned.where("kept").count() == 2
    assert clean_lines(docs.limit(0)).collect() == []


def test_query_matches_sql_without_python_udfs_or_shuffle(spark, test_data):
    data_dir = test_data / "sf0.01"
    result = queries.line_quality(spark, str(data_dir))
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Exchange" not in plan
    assert_matches_sql(result, data_dir, "line_quality")
