"""Line-level cleaning: remove non-prose lines, then apply document-level quality checks.

All logic uses per-row column expressions, so it needs no shuffle or Python UDF.
"""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    col,
    concat_ws,
    explode,
    flatten,
    get,
    greatest,
    least,
    length,
    lit,
    regexp_count,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from metaferry.llm.frames import (
    let,
    alias_columns,
    coalesce_text,
    total,
    unique_column_name,
    split_words,
)

RULES = ("boilerplate", "navigation", "punctuation")

# Common phrases in cookie banners, legal footers and calls to action.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "licensed under",
    "released under the",
    "terms of use",
    "terms of service",
    "privacy policy",
    "cookie policy",
    "uses cookies",
    "use cookies",
    "enable javascript",
    "subscribe to our",
    "lorem ipsum",
)

# Common menu and pagination labels.
NAVIGATION_LABELS = (
    "home",
    "menu",
    "search",
    "log in",
    "sign in",
    "sign up",
    "previous",
    "next",
    "read more",
    "back to top",
    "skip to content",
)

_SYMBOL_PATTERN = "[#*$%&|<>]"
_MENU_SEPARATOR_PATTERN = r"[|>»›•·](?<![^\s].)(?!\S)"
_SENTENCE_END_PATTERN = r"""[.!?…]["'”’)\]]*+(?!\S)|[。！？]|:\s*+$"""
_NOISE_PATTERN = r"[!?#*$%&=~^_]{2,}+"


@dataclass(frozen=True)
class LineRules:
    """Thresholds and phrase lists for ``clean_lines``."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_loss_percent: int = 30
    max_noise_percent: int = 25
    max_words_per_menu_item: int = 4
    max_boilerplate_words: int = 30
    boilerplate: Sequence[str] = BOILERPLATE_PHRASES
    navigation: Sequence[str] = NAVIGATION_LABELS


def clean_lines(docs: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """Add ``clean_text``, the ``kept`` flag and the underlying quality metrics.

    A non-blank line is removed by the first rule it matches:

    - boilerplate: it is short and contains a phrase from ``rules.boilerplate``;
    - navigation: it is a menu label, or a list of short items with separators such as ``|``;
    - punctuation: it has no sentence-ending punctuation, or too many symbol runs such as ``!!``
      and ``###`` relative to its word count.

    ``n_boilerplate_lines``, ``n_navigation_lines`` and ``n_punctuation_lines`` count the removed
    lines, and ``lost_chars`` counts the code points in their words. Metrics on the original text
    are ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (duplicates of an earlier line)
    and ``n_repeat_words`` (words in a repeated trigram). ``base_failed`` flags text that is too
    short or too repetitive. ``kept`` is true unless ``base_failed`` is set or more than
    ``max_loss_percent`` of the word characters were removed.

    Null and empty texts get zero counts and an empty ``clean_text``, and are not kept. Rows are
    evaluated independently, so IDs and duplicate rows do not affect the result.
    """
    stats_col = unique_column_name(docs, "facts")
    text = coalesce_text("text")
    lines = transform(split(text, "\n"), lambda line: _evaluate_line(line, rules))
    # Explode a single-element array to prevent filter pushdown into the expression.
    stats_df = docs.withColumn(
        stats_col, explode(array(let(lines, lambda ls: _compute_text_stats(text, ls))))
    )
    stat_names = stats_df.schema[stats_col].dataType.names
    flattened_df = stats_df.withColumns(
        {name: col(stats_col)[name] for name in stat_names}
    ).drop(stats_col)
    too_short = col("n_words") < rules.min_words
    too_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * col(
        "n_words"
    )
    exceeds_max_loss = 100 * col("lost_chars") > rules.max_loss_percent * col(
        "word_chars"
    )
    base_failed = too_short | too_repetitive
    return flattened_df.withColumns(
        {"base_failed": base_failed, "kept": ~(base_failed | exceeds_max_loss)}
    )


def _count_matches(text: Column, pattern: str) -> Column:
    return regexp_count(text, lit(pattern)).cast("long")


def _build_phrase_pattern(phrases: Sequence[str]) -> str:
    return "|".join(map(re.escape, phrases)) or "(?!)"


def _evaluate_line(line: Column, rules: LineRules) -> Column:
    """Return a struct of the line, its words, their total length and the failed rule, if any."""

    def build_line_struct(words):
        failed_rule = _first_failed_rule(line, size(words).cast("long"), rules)
        n_chars = length(array_join(words, ""))
        return struct(
            *alias_columns(
                {"text": line, "words": words, "chars": n_chars, "fault": failed_rule}
            )
        )

    return let(split_words(line), build_line_struct)


def _first_failed_rule(line: Column, n_words: Column, rules: LineRules) -> Column:
    is_short = n_words <= rules.max_boilerplate_words
    is_label = line.rlike(
        rf"(?i)^\W*+(?:{_build_phrase_pattern(rules.navigation)})\W*+$"
    )
    is_menu = let(
        _count_matches(line, _MENU_SEPARATOR_PATTERN),
        lambda n_seps: (n_seps >= 2)
        & (n_words - n_seps <= rules.max_words_per_menu_item * (n_seps + 1)),
    )
    is_noisy = (
        100 * _count_matches(line, _NOISE_PATTERN) > rules.max_noise_percent * n_words
    )
    return (
        when(n_words == 0, lit(None))
        .when(
            is_short & line.rlike(f"(?i){_build_phrase_pattern(rules.boilerplate)}"),
            "boilerplate",
        )
        .when(is_label | is_menu, "navigation")
        .when(~line.rlike(_SENTENCE_END_PATTERN) | is_noisy, "punctuation")
    )


def _compute_text_stats(text: Column, lines: Column) -> Column:
    def count_failed_lines(rule):
        return size(F.filter(lines, lambda line: line["fault"] == rule)).cast("long")

    nonblank_lines = F.filter(lines, lambda line: line["chars"] > 0)["text"]
    removed_lines = F.filter(lines, lambda line: line["fault"].isNotNull())
    retained_lines = F.filter(lines, lambda line: line["fault"].isNull())
    stats = {
        "n_words": total(lines, lambda line: size(line["words"])),
        "word_chars": total(lines, lambda line: line["chars"]),
        "n_symbols": _count_matches(text, _SYMBOL_PATTERN),
        "n_dup_lines": (
            size(nonblank_lines) - size(array_distinct(nonblank_lines))
        ).cast("long"),
        "n_repeat_words": let(flatten(lines["words"]), _count_repeated_trigram_words),
        **{f"n_{rule}_lines": count_failed_lines(rule) for rule in RULES},
        "lost_chars": total(removed_lines, lambda line: line["chars"]),
        "clean_text": array_join(retained_lines["text"], "\n"),
    }
    return struct(*alias_columns(stats))


def _count_repeated_trigram_words(words: Column) -> Column:
    """Count the words covered by trigrams that occur more than once.

    Sorting makes duplicate trigrams adjacent. Integers sort much faster than strings, so each
    trigram's hash and position are packed into a long, and only trigrams that share a hash are
    compared as strings.
    """

    def get_trigram(pos):
        return [words[pos], words[pos + 1], words[pos + 2]]

    def pack_sort_key(_, pos):
        return shiftleft(F.hash(*get_trigram(pos)).cast("long"), 32) + pos

    def build_trigram_struct(pos):
        return struct(concat_ws(" ", *get_trigram(pos)).alias("run"), pos.alias("at"))

    def count_covered_words(positions):
        gaps = transform(
            positions, lambda pos, i: least(get(positions, i + 1) - pos, lit(3))
        )
        return total(gaps, lambda gap: gap)

    start_words = F.slice(words, 1, greatest(size(words) - 2, lit(0)))
    candidates = _find_duplicates_by_key(
        transform(start_words, pack_sort_key), lambda key: shiftright(key, 32)
    )
    positions = transform(candidates, lambda key: key.bitwiseAND(2**32 - 1).cast("int"))
    duplicates = _find_duplicates_by_key(
        transform(positions, build_trigram_struct), lambda entry: entry["run"]
    )
    return let(sort_array(duplicates["at"]), count_covered_words)


def _find_duplicates_by_key(values: Column, key: Callable[[Column], Column]) -> Column:
    """Return all array elements with a duplicate key. Elements must sort by that key first."""

    def filter_duplicates(sorted_values):
        def is_duplicate(value, i):
            prev_key = key(get(sorted_values, i - 1))
            next_key = key(get(sorted_values, i + 1))
            return (key(value) == prev_key) | (key(value) == next_key)

        return F.filter(sorted_values, is_duplicate)

    return let(sort_array(values), filter_duplicates)
