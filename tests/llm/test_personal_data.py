"""Compare PII rules with reference regexes and test bootstrapping. All data is synthetic."""

import hashlib
import re
from random import Random

import pyarrow.parquet as pq

from metaferry.llm import identifiers, queries
from metaferry.llm.personal_data import (
    BootstrapConfig,
    discover_spans,
    find_personal_data,
    mask_personal_data,
)
from tests.llm.corpus import (
    DOCS_SCHEMA,
    by_id,
    create_documents,
    random_concat,
    with_conflicting_columns,
)
from tests.support import expected_rows, create_df, collect_rows

VALID_CARD_NUMBER = "4111 1111 1111 1111"


def extract_digits(text):
    return [int(character) for character in text if character.isdigit()]


def passes_luhn(digits):
    products = (digit * (1 + pos % 2) for pos, digit in enumerate(reversed(digits)))
    return sum(product - 9 * (product > 9) for product in products) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 13 <= len(extract_digits(value)) <= 19
        and passes_luhn(extract_digits(value)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def find_reference_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def discover_identifiers(spark, texts, config=BootstrapConfig()):
    annotated = find_personal_data(create_documents(spark, texts), config).collect()
    return {
        row.text[span.start : span.end]
        for row in annotated
        for span in row.spans
        if span.kind == "identifier"
    }


def test_rules_match_reference_regexes():
    rng = Random(1)
    parts = [
        *"a@@.+-( )é😀_\n",
        "1",
        "0",
        "25",
        "256",
        "1.2",
        "0001.",
        "b.org",
        "555-0100",
        VALID_CARD_NUMBER,
    ]
    chained = (
        "a@b.org@c.org x@y@z.org @a.b_c@d.e a@b.c.@d.e 999.1.1.1.1 1.2.3.4.5.6.7.8"
    )
    for text in [chained, *(random_concat(rng, parts, 30) for _ in range(20_000))]:
        mentions = identifiers.find_mentions(text)
        assert [
            mention for mention in mentions if mention.kind
        ] == find_reference_spans(text), text
        for candidate in (mention for mention in mentions if not mention.kind):
            assert all(
                candidate.end <= other.start or other.end <= candidate.start
                for other in mentions
                if other != candidate
            )


def test_scans_long_repetitive_text_in_linear_time():
    for fragment in ("a", "7", "1.", "a@", "+1 ", "x-", "é1 "):
        assert (
            len(identifiers.find_mentions(fragment * 100_000 + " me@mail.example 5"))
            >= 1
        )


def test_high_confidence_patterns_discover_identifiers_iteratively(spark):
    handles = [f"user{n}x{n}id" for n in range(8)]
    texts = [f"Please reach me at name{n}@mail.example" for n in range(90)]
    texts += [f"You reach me at {handle}" for handle in handles]
    texts += [f"My badge reads {handle}" for handle in [*handles, "ZK-4471-Q"]]
    texts += [
        "ZK-4471-Q",
        "Order number 99123456 has shipped",
        "Order number 10.0.0.1 too",
    ]
    overrides = {"min_confidence": 0.7}
    assert discover_identifiers(
        spark, texts, BootstrapConfig(iterations=1, **overrides)
    ) == set(handles)
    assert discover_identifiers(spark, texts, BootstrapConfig(**overrides)) == {
        *handles,
        "ZK-4471-Q",
    }


def test_ignores_patterns_from_one_repeated_seed_or_common_words(spark):
    texts = ["Write to boss@mail.example"] * 50 + ["Write to SKU-100200"]
    texts += [f"see the 10.0.0.{n}" for n in range(20)]
    texts += [f"see the 2024-01-{n}" for n in range(20)]
    assert discover_identifiers(spark, texts) == set()


def test_joins_only_discovered_spans_to_documents(spark):
    texts = [f"Please reach me at name{n}@mail.example" for n in range(30)]
    docs = create_documents(
        spark, ["You reach me at user7x7id\nor else 10.0.0.1", *texts]
    )
    assert collect_rows(discover_spans(docs), "doc_id") == expected_rows(0)
    first_doc = find_personal_data(docs).where("doc_id = 0").first()
    assert first_doc.spans == [("ip", 34, 42), ("identifier", 16, 25)]


def test_masking_handles_edge_case_rows(spark):
    filler = "word " * 200_000
    rows = [
        *[(1, f"😀 me@mail.example pays {VALID_CARD_NUMBER}.")] * 2,
        (1, "the same id at 10.0.0.1"),
        (None, "call +1 (555) 010-0199"),
        (2, "+192.168.100.200"),
        (3, filler + "last@mail.example"),
        (4, None),
        (5, ""),
    ]
    masked = mask_personal_data(
        with_conflicting_columns(create_df(spark, rows, DOCS_SCHEMA))
    )
    assert collect_rows(
        masked.where("kind = 'theirs'"), "doc_id", "text"
    ) == expected_rows(
        *[(1, "😀 [EMAIL] pays [CARD].")] * 2,
        (1, "the same id at [IP]"),
        (None, "call [PHONE]"),
        (2, "[PHONE][IP]"),
        (3, filler + "[EMAIL]"),
        (4, None),
        (5, ""),
    )


def test_query_hashes_and_counts_match_reference_spans(spark, test_data):
    data_dir = test_data / "sf0.01"
    results = by_id(queries.personal_data(spark, str(data_dir)))
    docs = pq.read_table(data_dir / "documents.parquet").to_pylist()
    assert len(results) == len(docs) and any(row["spans"] for row in results.values())
    for doc in docs:
        row, spans = results[doc["doc_id"]], find_reference_spans(doc["text"] or "")
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert row["spans"].split(",")[: len(serialized_spans)] == serialized_spans
        for kind in REFERENCE_RULES:
            assert row[f"n_{kind}"] == sum(span[0] == kind for span in spans)
