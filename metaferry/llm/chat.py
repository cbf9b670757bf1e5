"""Format conversations as training windows that fit a token budget, with their loss masks.

Prefix sums of the turns' tokens cut a conversation into spans of whole turns. Each span becomes a
window that opens with the system turn and as much recent history as fits. These repeated turns
give context but carry no loss, so every assistant text is learned exactly once.

The texts are shuffled once, and only built-in functions run.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_min,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    element_at,
    explode,
    expr,
    get,
    greatest,
    inline,
    least,
    lit,
    regexp_count,
    regexp_replace,
    row_number,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    url_decode,
    url_encode,
    when,
)

from metaferry.llm.frames import (
    join_narrow_table,
    let,
    alias_columns,
    coalesce_text,
    total,
)
from metaferry.operators.ranking import with_group_row_number

SYSTEM, ASSISTANT = "system", "assistant"

# A turn is OPEN, its role, a line break, its text and CLOSE.
OPEN, CLOSE = "<|im_start|>", "<|im_end|>\n"

# The tokens that the template adds to a turn.
_TEMPLATE_TOKENS = 5

# Roughly what a subword vocabulary makes one token of.
_TOKEN_PATTERN = r"\p{L}{1,4}|\p{N}{1,3}|\S"

_TURN_SORT_COLUMNS = ("unnumbered", "turn", "role", "text")


@dataclass(frozen=True)
class TokenBudget:
    """A window holds ``tokens`` at most, and repeats history within the two limits for it.

    A turn is never cut: one too long to fit beside the system turn gets a window of its own.
    No task holds more than ``section_turns`` turns of a conversation in a row, and no window
    runs across the end of such a section.
    """

    tokens: int = 1024
    history_turns: int = 2
    history_tokens: int = 384
    section_turns: int = 256

    def __post_init__(self):
        if not 0 <= self.history_turns < self.section_turns:
            raise ValueError("history_turns must be from 0 to below section_turns")


def format_chats(
    turns: DataFrame,
    budget: TokenBudget = TokenBudget(),
    text_tokens: Column | None = None,
) -> DataFrame:
    """One row per window of the conversations in ``turns`` (conv_id, turn, role, text).

    Returns ``conv_id``; ``first_turn``, the position of the window's first new turn, which orders
    the windows; ``n_repeated``, how many turns at its head an earlier window has taught already;
    ``n_tokens``; ``text``; and ``loss_spans``, the code points ``start`` to ``end`` of each new
    assistant text. ``text_tokens`` may give exact token counts; others are estimated.

    Every row is a turn, repeated rows too. They are ordered by ``turn``, nulls last, and ties by
    role and text. A null role or text is empty, and the rows without ``conv_id`` form one
    conversation. Other columns are ignored.
    """
    rows = turns.select(
        "conv_id",
        col("turn").isNull().alias("unnumbered"),
        "turn",
        *alias_columns({"role": coalesce_text("role"), "text": coalesce_text("text")}),
        lit(text_tokens).cast("long").alias("tokens"),
    )
    tokens = (
        coalesce("tokens", regexp_count("text", lit(_TOKEN_PATTERN))) + _TEMPLATE_TOKENS
    )
    sections = _aggregate_sections(
        _assign_sections(rows, budget).withColumn("tokens", tokens)
    )
    spans = sections.select("*", inline(_compute_window_spans(budget)))
    return _render_windows(spans, budget)


def escape(text: Column) -> Column:
    """Defuse control strings with one more backslash in each ``<|``, ``<\\|`` and so on."""
    return regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return regexp_replace(text, r"<\\(\\*+)\|", r"<$1|")


def parse_turns(text: Column) -> Column:
    """The ``role`` and the unescaped ``text`` of each turn of a window."""

    def parse(turn):
        role = substring_index(turn, "\n", 1)
        body = substr(turn, F.length(role) + 2)
        role = url_decode(substr(role, lit(len(OPEN) + 1)))
        return struct(role.alias("role"), unescape(body).alias("text"))

    return transform(array_remove(split(text, re.escape(CLOSE)), ""), parse)


def extract_loss_texts(text: Column, loss_spans: Column) -> Column:
    """The unescaped texts under a window's loss mask."""
    return transform(
        loss_spans,
        lambda span: unescape(
            substr(text, span["start"] + 1, span["end"] - span["start"])
        ),
    )


def _assign_sections(rows: DataFrame, budget: TokenBudget) -> DataFrame:
    """Give each turn its ``section``, and copy it, as ``borrowed``, to those that repeat it.

    Only conversations longer than a section need their turns numbered for that.
    """
    length = budget.section_turns
    sizes = (
        rows.groupBy("conv_id")
        .agg(count("*").alias("size"))
        .where(col("size") > length)
    )
    sized = join_narrow_table(rows, sizes, {"conv_id": col("conv_id")})
    own = expr(f"position div {length}")
    last = expr(f"(size - 1) div {length}")
    is_opener = (col("position") == 0) & (col("role") == SYSTEM)
    is_history = col("position") % length >= length - budget.history_turns
    furthest = (
        when(is_opener, last).when(is_history, least(own + 1, last)).otherwise(own)
    )
    long = (
        with_group_row_number(
            sized.where("size IS NOT NULL"), ["conv_id"], _TURN_SORT_COLUMNS, "position"
        )
        .withColumn("section", explode(sequence(own, furthest)))
        .select(
            *rows.columns,
            "section",
            (col("section") != own).alias("borrowed"),
            "position",
        )
    )
    short = sized.where("size IS NULL").selectExpr(
        *rows.columns, "0L AS section", "false AS borrowed", "0L AS position"
    )
    return short.unionByName(long)


def _aggregate_sections(rows: DataFrame) -> DataFrame:
    """One row per section: its formatted ``turns`` with their prefix sums, and ``pinned``.

    ``pinned`` is 1 if the first turn is the conversation's opening system turn, and otherwise 0.
    """
    in_order = Window.partitionBy("conv_id", "section").orderBy(
        "position", *_TURN_SORT_COLUMNS
    )
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    head = concat(lit(OPEN), url_encode("role"), lit("\n"))
    formatted = rows.withColumn("chunk", concat(head, escape(col("text")), lit(CLOSE)))
    fields = {
        "index": row_number().over(in_order) - 1,
        "tokens_to": F.sum("tokens").over(so_far),
        "tokens": col("tokens"),
        "chars_to": F.sum(F.length("chunk")).over(so_far),
        "text_chars": F.length("chunk") - F.length(head) - len(CLOSE),
        "is_target": col("role") == ASSISTANT,
        "chunk": col("chunk"),
    }
    opens = (col("entry.index") == 0) & (col("position") == 0) & (col("role") == SYSTEM)
    return (
        formatted.withColumn("entry", struct(*alias_columns(fields)))
        .groupBy("conv_id", "section")
        .agg(
            sort_array(collect_list("entry")).alias("turns"),
            count_if(opens).cast("int").alias("pinned"),
            count_if("borrowed").cast("int").alias("n_borrowed"),
            F.sum(when(opens, col("tokens")).otherwise(0)).alias("pinned_tokens"),
        )
    )


def _prefix_sum_before(index: Column, field: str) -> Column:
    """A prefix sum over the turns before an index."""
    return coalesce(get("turns", index - 1)[field], lit(0))


def _compute_window_spans(budget: TokenBudget) -> Column:
    """A section's windows: history from ``recall``, and new turns from ``start`` to ``stop``."""
    turns = col("turns")
    room = budget.tokens - col("pinned_tokens")

    def opened_at(start):
        def fits(recall):
            history = _prefix_sum_before(start, "tokens_to") - _prefix_sum_before(
                recall, "tokens_to"
            )
            first_turn = coalesce(get(turns, start)["tokens"], lit(0))
            return history <= least(lit(budget.history_tokens), room - first_turn)

        earliest = greatest(start - budget.history_turns, col("pinned"))
        recall = coalesce(array_min(F.filter(sequence(earliest, start), fits)), start)
        return struct(recall.alias("recall"), start.alias("start"))

    def place(opened, turn):
        current = element_at(opened, -1)
        overflows = (
            turn["tokens_to"] - _prefix_sum_before(current["recall"], "tokens_to")
            > room
        )
        begins = overflows & (turn["index"] > current["start"])
        return when(begins, concat(opened, array(opened_at(turn["index"])))).otherwise(
            opened
        )

    def closed(opened):
        def stop(n):
            return coalesce(get(opened, n + 1)["start"], size(turns))

        return transform(opened, lambda span, n: span.withField("stop", stop(n)))

    first = array(opened_at(greatest("pinned", "n_borrowed")))
    return let(aggregate(turns, first, place), closed)


def _render_windows(spans: DataFrame, budget: TokenBudget) -> DataFrame:
    pinned, recall, start, stop = map(col, ("pinned", "recall", "start", "stop"))

    def between(low, high):
        return F.slice("turns", low + 1, high - low)

    def loss_span(turn):
        skipped = _prefix_sum_before(recall, "chars_to") - _prefix_sum_before(
            pinned, "chars_to"
        )
        end = turn["chars_to"] - skipped - len(CLOSE)
        return struct((end - turn["text_chars"]).alias("start"), end.alias("end"))

    is_first = (col("section") == 0) & (start == pinned)
    position = col("section") * budget.section_turns + start - col("n_borrowed")
    targets = F.filter(between(start, stop), lambda turn: turn["is_target"])
    shown = concat(between(lit(0), pinned), between(recall, stop))
    columns = {
        "first_turn": when(is_first, 0).otherwise(position),
        "n_repeated": when(is_first, 0).otherwise(pinned + start - recall),
        "n_tokens": total(shown, lambda turn: turn["tokens"]),
        "text": array_join(shown["chunk"], ""),
        "loss_spans": transform(targets, loss_span),
    }
    return spans.select("conv_id", *alias_columns(columns))
