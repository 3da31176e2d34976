"""Document-level text statistics, computed per row with built-in Spark functions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    coalesce,
    concat_ws,
    get,
    least,
    length,
    lit,
    regexp_count,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from wattfleet.llm.columns import WORD_PATTERN, bind_once, split_words

SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_WINDOW_WORDS = 5


def text_statistics(text: Column | str) -> Column:
    """Return a struct of counts, all 0 for a null or empty text. Runs in O(n log n) in the length of the text.

    The fields are ``n_words``; ``word_chars`` (code points in words); ``n_symbols``; ``n_capitals``; ``n_lines`` (lines
    containing a word); ``n_dup_lines`` (those that duplicate an earlier line); and ``n_repeat_words`` (words covered by
    a five-word window that occurs more than once in the text).
    """
    text = coalesce(text, lit(""))
    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def build_stats(tokens: Column, lines: Column) -> Column:
        stats = {
            "n_words": size(tokens),
            "word_chars": length(array_join(tokens, "")),
            "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(tokens),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in stats.items())
        )

    return bind_once(
        split_words(text),
        lambda tokens: bind_once(
            non_blank_lines, lambda lines: build_stats(tokens, lines)
        ),
    )


def _count_repeated_words(tokens: Column) -> Column:
    """Count the words covered by duplicate windows, which are adjacent after sorting.

    Most texts have no duplicates, so the sort is skipped when all window hashes are distinct.
    """

    def map_windows(
        values: Column, func: Callable[[list[Column], Column], Column]
    ) -> Column:
        last_values = F.slice(values, REPEAT_WINDOW_WORDS, size(values))
        offsets = range(REPEAT_WINDOW_WORDS - 1)
        return transform(
            last_values,
            lambda last, start: func(
                [*(values[start + offset] for offset in offsets), last], start
            ),
        )

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def has_duplicate(window: Column, index: Column) -> Column:
            return window["words"].isin(
                get(sorted_windows, index - 1)["words"],
                get(sorted_windows, index + 1)["words"],
            )

        return sort_array(F.filter(sorted_windows, has_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        new_word_counts = transform(
            starts,
            lambda start, index: least(
                start - get(starts, index - 1), lit(REPEAT_WINDOW_WORDS)
            ),
        )
        return aggregate(new_word_counts, lit(0), lambda acc, x: acc + x)

    def build_window_struct(window: list[Column], start: Column) -> Column:
        return struct(concat_ws(" ", *window).alias("words"), start.alias("start"))

    word_hashes = transform(tokens, lambda word: xxhash64(word))
    window_hashes = bind_once(
        word_hashes,
        lambda values: map_windows(values, lambda window, _: xxhash64(*window)),
    )
    all_distinct = (
        size(array_distinct(window_hashes)) > size(tokens) - REPEAT_WINDOW_WORDS
    )
    windows = map_windows(tokens, build_window_struct)
    return when(all_distinct, 0).otherwise(
        bind_once(
            bind_once(sort_array(windows), find_duplicate_starts), count_covered_words
        )
    )
