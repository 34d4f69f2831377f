"""Document-level text quality signals, computed with built-in Spark functions."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logwake.llm.decisions import temp_column_name
from logwake.llm.expressions import (
    WORD_PATTERN,
    sanitise_text,
    evaluate_once,
    split_words,
)
from logwake.operators.columns import with_computed_columns

_SYMBOLS = r"[#*$%&|<>]"
_WINDOW_WORDS = 3
_POSITION_BITS = 32


def compute_quality_signals(documents: DataFrame, **passthrough: Column) -> DataFrame:
    """Return the ``passthrough`` columns and the following counts per row. All counts are 0 for null or empty text.

    - ``n_words``: words.
    - ``word_chars``: code points in those words.
    - ``n_letters``: code points that are letters or marks.
    - ``n_capitals``: code points that are upper-case letters.
    - ``n_symbols``: code points in ``#*$%&|<>``.
    - ``n_lines``: lines containing at least one word.
    - ``n_dup_lines``: those lines that duplicate an earlier one.
    - ``n_repeat_words``: words covered by a trigram that occurs more than once.
    """
    text_col = temp_column_name()
    words_col = temp_column_name()
    lines_col = temp_column_name()
    text_df = documents.select(
        *(column.alias(name) for name, column in passthrough.items()),
        sanitise_text().alias(text_col)
    )
    non_blank_lines = F.filter(
        F.split(text_col, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    split_df = text_df.withColumns(
        {words_col: split_words(F.col(text_col)), lines_col: non_blank_lines}
    )
    characters = F.concat_ws("", words_col)

    def count_matching_chars(pattern: str) -> Column:
        return F.length(characters) - F.length(
            F.regexp_replace(characters, pattern, "")
        )

    counts = {
        "n_words": F.size(words_col),
        "word_chars": F.length(characters),
        "n_letters": F.length(characters) - count_matching_chars(r"[^\p{L}\p{M}]"),
        "n_capitals": count_matching_chars(r"\p{Lu}"),
        "n_symbols": count_matching_chars(_SYMBOLS),
        "n_lines": F.size(lines_col),
        "n_dup_lines": F.size(lines_col) - F.size(F.array_distinct(lines_col)),
        "n_repeat_words": _count_repeated_words(F.col(words_col)),
    }
    signals = with_computed_columns(
        split_df, **{name: count.cast("bigint") for name, count in counts.items()}
    )
    return signals.select(*passthrough, *counts)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by duplicate n-grams.

    Duplicates are found by sorting. Hashes are cheaper to sort, so only n-grams that share a hash are sorted by text.
    """

    def get_ngram(position: Column) -> list[Column]:
        return [F.get(words, position + offset) for offset in range(_WINDOW_WORDS)]

    def pack_hash_and_position(position: Column) -> Column:
        return F.shiftleft(
            F.hash(*get_ngram(position)).cast("bigint"), _POSITION_BITS
        ).bitwiseOR(position)

    def to_ngram_struct(entry: Column) -> Column:
        position = entry.bitwiseAND(2**_POSITION_BITS - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_ngram(position)).alias("window"),
            position.alias("position"),
        )

    positions = F.sequence(F.lit(0), F.size(words) - _WINDOW_WORDS)
    candidates = _find_duplicate_entries(
        F.transform(positions, pack_hash_and_position),
        lambda entry: F.shiftright(entry, _POSITION_BITS),
    )
    repeat_starts = _find_duplicate_entries(
        F.transform(candidates, to_ngram_struct), lambda entry: entry["window"]
    )["position"]
    covered_positions = F.flatten(
        F.transform(
            repeat_starts, lambda start: F.sequence(start, start + _WINDOW_WORDS - 1)
        )
    )
    return F.when(
        F.size(words) > _WINDOW_WORDS, F.size(F.array_distinct(covered_positions))
    ).otherwise(0)


def _find_duplicate_entries(entries: Column, key: Callable[[Column], Column]) -> Column:
    """Return the array entries that share a key with another entry. Entries must sort primarily by that key."""

    def keep_duplicates(sorted_entries: Column) -> Column:
        return F.filter(
            sorted_entries,
            lambda entry, i: (key(entry) == key(F.get(sorted_entries, i - 1)))
            | (key(entry) == key(F.get(sorted_entries, i + 1))),
        )

    return evaluate_once(F.sort_array(entries), keep_duplicates)
