"""Compare chat windows with a reference formatter and check round trips. All data is synthetic."""

import re
from random import Random
from urllib.parse import quote_plus

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, length, lit, size, startswith

from metaferry.llm.chat import (
    CLOSE,
    OPEN,
    TokenBudget,
    format_chats,
    extract_loss_texts,
    parse_turns,
)
from tests.llm.corpus import with_conflicting_columns
from tests.support import expected_rows, create_df, collect_rows

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def tokens(turns):
    return sum(len(text) + 5 for _, text in turns)


def reference_windows(turns, budget):
    """Yield each window's first turn, repeated turn count, token count, text and loss spans."""
    system = turns[:1] if turns[0][0] == "system" else []
    start, is_first = len(system), True
    while is_first or start < len(turns):
        stop = min(start + 1, len(turns))
        history = turns[max(len(system), start - budget.history_turns) : start]
        history_budget = min(
            budget.history_tokens, budget.tokens - tokens(system + turns[start:stop])
        )
        while history and tokens(history) > history_budget:
            history = history[1:]
        context = system + history
        while stop < len(turns) and stop % budget.section_turns:
            if tokens(context + turns[start : stop + 1]) > budget.tokens:
                break
            stop += 1
        text, spans = "", []
        for index, (role, content) in enumerate(context + turns[start:stop]):
            text += f"{OPEN}{quote_plus(role)}\n"
            escaped = re.sub(r"<(\\*)\|", r"<\\\1|", content)
            if role == "assistant" and index >= len(context):
                spans.append((len(text), len(text) + len(escaped)))
            text += escaped + CLOSE
        metadata = (0, 0) if is_first else (start, len(context))
        yield *metadata, tokens(context + turns[start:stop]), text, tuple(spans)
        start, is_first = stop, False


def reconstruct_conversations(windows):
    """Map each conversation ID to its turns (excluding repeated context) and loss span texts."""
    parsed = windows.withColumn("turns", parse_turns(col("text")))
    parsed = parsed.withColumn(
        "taught", extract_loss_texts(col("text"), col("loss_spans"))
    )
    conversations = {}
    for window in parsed.orderBy("first_turn").collect():
        turns, loss_texts = conversations.setdefault(window.conv_id, ([], []))
        turns += map(tuple, window.turns[window.n_repeated :])
        loss_texts += window.taught
    return conversations


@pytest.mark.parametrize(
    "budget",
    [TokenBudget(90, 2, 45, 256), TokenBudget(120, 3, 60, 5), TokenBudget(60, 0, 0, 4)],
)
def test_windows_match_reference_formatter_and_round_trip(spark, budget):
    rng = Random(1)
    parts = ["hi ", "é😀", "\n", "<|", "<\\|", "\\", "<", "|>", "$1", OPEN, CLOSE]
    conversations = {}
    for conv_id in range(40):
        roles = rng.choices(
            ["user", "assistant", "assistant", "system", "a\nb<|"], k=conv_id + 1
        )
        roles[0] = rng.choice([roles[0], "system"])
        texts = [
            "".join(rng.choices(parts, k=rng.choice([0, 2, 5, 9, 30]))) for _ in roles
        ]
        conversations[conv_id] = list(zip(roles, texts))
    rows = [
        (c, 1000 * n, *turn)
        for c, turns in conversations.items()
        for n, turn in enumerate(turns)
    ]
    rng.shuffle(rows)

    windows = format_chats(create_df(spark, rows, TURNS_SCHEMA), budget, length("text"))
    expected = {
        c: reference_windows(turns, budget) for c, turns in conversations.items()
    }
    assert collect_rows(windows) == expected_rows(
        *((c, *window) for c in expected for window in expected[c])
    )
    assert reconstruct_conversations(windows) == {
        conv_id: (turns, [text for role, text in turns if role == "assistant"])
        for conv_id, turns in conversations.items()
    }


def test_edge_case_turns_are_ordered_deterministically(spark):
    long_text = "word " * 200_000
    rows = [
        (1, None, "user", "unnumbered"),
        *[(1, 2, "assistant", "twice")] * 2,
        (1, 1, "user", "b"),
        (1, 1, "user", "a"),
        (1, -5, None, None),
        (None, 0, "assistant", long_text),
        (2, 0, "system", "alone"),
    ]
    windows = format_chats(
        with_conflicting_columns(create_df(spark, rows, TURNS_SCHEMA))
    )
    numbered_turns = [
        ("", ""),
        ("user", "a"),
        ("user", "b"),
        *[("assistant", "twice")] * 2,
    ]
    assert reconstruct_conversations(windows) == {
        1: ([*numbered_turns, ("user", "unnumbered")], ["twice"] * 2),
        None: ([("assistant", long_text)], [long_text]),
        2: ([("system", "alone")], []),
    }
    assert "Python" not in windows._jdf.queryExecution().executedPlan().toString()
    assert format_chats(create_df(spark, [], TURNS_SCHEMA)).collect() == []


def test_long_conversation_stays_within_budget_with_one_loss_span_per_reply(spark):
    role_expr = "CASE WHEN id = 0 THEN 'system' WHEN id % 2 = 1 THEN 'user' ELSE 'assistant' END AS role"
    turns = spark.range(20_001).selectExpr(
        "7L AS conv_id", "id AS turn", role_expr, "string(id) AS text"
    )
    windows = format_chats(turns, TokenBudget(tokens=100))
    has_system_prompt = startswith("text", lit(f"{OPEN}system\n0{CLOSE}"))
    summary = windows.agg(
        F.max("n_tokens") <= 100, bool_and(has_system_prompt), F.sum(size("loss_spans"))
    )
    assert tuple(summary.first()) == (True, True, 10_000)
