"""Corpus-wide deduplication of lines, paragraphs and passages.

Texts are split into *units*, which are normalised and hashed. Digests are grouped across the corpus; the earliest
occurrence of each is kept and the rest are removed. This step shuffles only the digests, never the units' text.

Line matching misses passages embedded in the middle of a line, so sliding word windows are also treated as units.
They are sampled by winnowing (Schleimer, Wilkerson and Aiken, 2003), which selects the same windows regardless of a
passage's position. Texts that share one of these *anchors* are read a second time to hash every window around it,
which gives the exact passage boundaries.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from logwake.llm.batches import with_batch_columns
from logwake.llm.decisions import temp_column_name
from logwake.llm.expressions import sanitise_text
from logwake.llm.ragged import RaggedArray, lengths_to_offsets
from logwake.llm.word_hashes import HashedWords, hash_words
from logwake.operators.joins import join_summary
from logwake.options import OptionError, require_at_least
from logwake.sources.folders import materialised, scratch_folder

# Minimum number of line feeds between two words that marks a unit boundary.
_LINE_FEEDS = {"line": 1, "paragraph": 2}

_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
_REMOVAL_TYPE = pa.struct(
    {"removed": _SPANS_TYPE, "removed_chars": pa.int64(), "remains": pa.string()}
)


@dataclass(frozen=True)
class RepeatConfig:
    """Settings for detecting repeated text.

    ``kind`` is ``line`` or ``paragraph``. Later duplicates of a whole line or paragraph are removed regardless of
    length. Other repeats must span at least ``min_words`` words, which preserves common short phrases. A passage of
    ``passage_words`` words that recurs without overlapping its first occurrence is removed in full, at any position;
    shorter passages from other documents may be missed. With ``passage_words=None``, only whole lines or paragraphs
    are compared.
    """

    kind: str = "line"
    min_words: int = 36
    passage_words: int | None = 50

    def __post_init__(self) -> None:
        if self.kind not in _LINE_FEEDS:
            raise OptionError(
                f"kind must be one of {list(_LINE_FEEDS)}, got {self.kind!r}"
            )
        require_at_least(1, min_words=self.min_words)
        if self.passage_words is not None:
            require_at_least(self.min_words, passage_words=self.passage_words)


def remove_repeats(
    documents: DataFrame,
    config: RepeatConfig = RepeatConfig(),
    rank: Column | None = None,
) -> DataFrame:
    """Remove repeats from ``text``, adding ``removed_chars`` and ``removed`` (code point spans in the original text).

    Units are compared by their words after NFKC normalisation and lowercasing. The first occurrence is kept, ordering
    by ``rank``, then ``doc_id`` (nulls last), then position in the text. Rows that tie on both ``rank`` and ``doc_id``
    are not deduplicated against each other, so duplicate rows get the same result. No rows are dropped, and texts
    without repeats, including nulls, are unchanged.
    """
    result_col = temp_column_name()
    removal = F.col(result_col)
    outputs = {
        "text": _remaining_text(removal),
        "removed_chars": removal["removed_chars"],
        "removed": removal["removed"],
    }
    return (
        _with_removal_result(documents, result_col, config, rank)
        .withColumns(outputs)
        .drop(result_col)
    )


def drop_repeats(
    documents: DataFrame,
    config: RepeatConfig = RepeatConfig(),
    rank: Column | None = None,
) -> DataFrame:
    """Remove repeats like ``remove_repeats``, but add no columns and drop documents that become empty."""
    result_col = temp_column_name()
    removal = F.col(result_col)
    is_fully_removed = (removal["removed_chars"] > 0) & (removal["remains"] == "")
    return (
        _with_removal_result(documents, result_col, config, rank)
        .where(~is_fully_removed)
        .withColumn("text", _remaining_text(removal))
        .drop(result_col)
    )


def _remaining_text(removal: Column) -> Column:
    return F.coalesce(removal["remains"], "text")


def _with_removal_result(
    documents: DataFrame, result_col: str, config: RepeatConfig, rank: Column | None
) -> DataFrame:
    """Add a struct column with ``removed``, ``removed_chars`` and ``remains`` (null if nothing was removed)."""
    if rank is None:
        # A numeric key can be hash-aggregated, whereas a struct would force a sort.
        sort_key = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(2**63 - 1))
    else:
        sort_fields = (F.isnull(rank), rank, F.isnull("doc_id"), F.col("doc_id"))
        sort_key = F.struct(
            *(field.alias(f"order_{index}") for index, field in enumerate(sort_fields))
        )

    # Including the text hash in the join key limits each digest list to one text's units, even if many rows tie.
    join_key = F.struct(sort_key.alias("place"), F.hash("text").alias("content"))
    key_col = temp_column_name()
    seen_col = temp_column_name()
    texts = documents.select(
        join_key["place"].alias("place"), join_key["content"].alias("content"), "text"
    )
    seen_df = (
        _find_previously_seen_digests(texts, config)
        .select(F.struct("place", "content"), "digests")
        .toDF(key_col, seen_col)
    )
    # Force a sort-merge join: Spark broadcasts based on file size, and identical digest lists compress to almost nothing.
    joined_df = documents.withColumn(key_col, join_key).join(
        seen_df.hint("merge"), key_col, "left"
    )

    def deduplicate_batch(batch: pa.Array, digests: pa.Array) -> list[pa.Array]:
        rows = zip(hash_words(batch, _normalise_words), RaggedArray.of_lists(digests))
        return [
            pa.array(
                [
                    _remove_runs(words, _find_repeated_runs(words, config, seen))
                    for words, seen in rows
                ],
                _REMOVAL_TYPE,
            )
        ]

    schema = f"{result_col} {from_arrow_type(_REMOVAL_TYPE).simpleString()}"
    return with_batch_columns(
        joined_df, deduplicate_batch, schema, sanitise_text(), F.col(seen_col)
    ).drop(key_col, seen_col)


def _find_previously_seen_digests(texts: DataFrame, config: RepeatConfig) -> DataFrame:
    """Return, per ``place`` and ``content``, the sorted digests of units that also occur in an earlier document."""

    def compute_digests(batch: pa.Array) -> list[pa.Array]:
        rows = [
            _unit_and_anchor_digests(words, config)
            for words in hash_words(batch, _normalise_words)
        ]
        return [RaggedArray.of_rows(column).to_lists() for column in zip(*rows)]

    with scratch_folder(texts.sparkSession) as scratch_dir:
        schema = "digests array<bigint>, anchors array<bigint>"
        hashed_df = materialised(
            with_batch_columns(texts, compute_digests, schema, sanitise_text()).drop(
                "text"
            ),
            scratch_dir,
        )
        digests_df = hashed_df.drop("anchors")
        if config.passage_words is not None:
            windows_df = _hash_anchor_windows(
                texts,
                _collect_digests(_find_duplicate_digests(hashed_df, "anchors")),
                config,
            )
            digests_df = digests_df.unionByName(materialised(windows_df, scratch_dir))
        return materialised(
            _collect_digests(
                _find_duplicate_digests(digests_df, "digests").where(
                    F.col("place") != F.col("earliest")
                )
            )
        )


def _find_duplicate_digests(digests_df: DataFrame, column: str) -> DataFrame:
    """Return every occurrence of a duplicated ``digest``, with that digest's minimum ``place`` as ``earliest``."""
    occurrences = digests_df.select(
        "place", "content", F.explode(column).alias("digest")
    )
    digest_stats = occurrences.groupBy("digest").agg(
        F.min("place").alias("earliest"), F.count("*").alias("size")
    )
    return join_summary(occurrences, digest_stats.where(F.col("size") > 1), ["digest"])


def _collect_digests(occurrences: DataFrame) -> DataFrame:
    return occurrences.groupBy("place", "content").agg(
        F.sort_array(F.collect_set("digest")).alias("digests")
    )


def _hash_anchor_windows(
    texts: DataFrame, anchors: DataFrame, config: RepeatConfig
) -> DataFrame:
    """Hash every window near an anchor, for the texts that have a row in ``anchors``."""

    def compute_digests(batch: pa.Array, anchor_lists: pa.Array) -> list[pa.Array]:
        rows = zip(
            hash_words(batch, _normalise_words), RaggedArray.of_lists(anchor_lists)
        )
        return [
            RaggedArray.of_rows(
                [
                    _anchor_window_digests(words, config, shared_anchors)
                    for words, shared_anchors in rows
                ]
            ).to_lists()
        ]

    matched_df = texts.join(
        anchors.withColumnRenamed("digests", "anchors").hint("merge"),
        ["place", "content"],
    )
    hashed_df = with_batch_columns(
        matched_df,
        compute_digests,
        "digests array<bigint>",
        sanitise_text(),
        F.col("anchors"),
    )
    return hashed_df.drop("text", "anchors")


def _normalise_words(words: pa.Array) -> pa.Array:
    return pc.utf8_lower(pc.utf8_normalize(words, "NFKC"))


def _unit_boundaries(
    words: HashedWords, config: RepeatConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive stop word indices of each non-blank line or paragraph."""
    line_numbers = np.searchsorted(
        np.flatnonzero(words.data == ord("\n")), words.starts
    )
    is_boundary = np.ones(len(words) + 1, bool)
    is_boundary[1:-1] = line_numbers[1:] - line_numbers[:-1] >= _LINE_FEEDS[config.kind]
    boundaries = np.flatnonzero(is_boundary)
    return boundaries[:-1], boundaries[1:]


def _unit_and_anchor_digests(
    words: HashedWords, config: RepeatConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's distinct line or paragraph digests and its anchors (the minimum window hash per passage)."""
    anchors = np.empty(0, np.uint64)
    if config.passage_words is not None:
        anchors = _sliding_window_min(
            words.window_hashes(config.min_words),
            config.passage_words - config.min_words + 1,
        )
    return _unique_hashes(
        words.run_hashes(*_unit_boundaries(words, config))
    ), _unique_hashes(anchors)


def _anchor_window_digests(
    words: HashedWords, config: RepeatConfig, anchors: np.ndarray
) -> np.ndarray:
    """Return the distinct digests of windows close enough to an anchor to fall within the same passage."""
    hashes = words.window_hashes(config.min_words).view(np.int64)
    matches = np.flatnonzero(_isin_sorted(hashes, anchors))
    starts = np.arange(len(hashes))
    radius = config.passage_words - config.min_words
    is_near = np.searchsorted(matches, starts - radius, "left") < np.searchsorted(
        matches, starts + radius, "right"
    )
    return _unique_hashes(hashes[is_near])


def _unique_hashes(hashes: np.ndarray) -> np.ndarray:
    hashes = np.sort(hashes)
    return np.delete(hashes, np.flatnonzero(hashes[1:] == hashes[:-1])).view(np.int64)


def _isin_sorted(values: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    return np.searchsorted(sorted_values, values, "left") < np.searchsorted(
        sorted_values, values, "right"
    )


def _sliding_window_min(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``width`` values, computed by repeatedly doubling the window."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def _find_repeated_runs(
    words: HashedWords, config: RepeatConfig, seen_digests: np.ndarray
) -> np.ndarray:
    """Return the ``[start, stop)`` word ranges covered by units found in ``seen_digests`` or earlier in this text."""
    unit_ranges = [_unit_boundaries(words, config)]
    if config.passage_words is not None:
        window_starts = np.arange(len(words) - config.min_words + 1)
        unit_ranges.append((window_starts, window_starts + config.min_words))

    coverage_deltas = np.zeros(len(words) + 2, np.int64)
    for starts, stops in unit_ranges:
        hashes = words.run_hashes(starts, stops).view(np.int64)
        is_repeat = _isin_sorted(hashes, seen_digests)
        sorted_hashes = np.sort(hashes)
        if (sorted_hashes[1:] == sorted_hashes[:-1]).any():
            _, first_indices, group_ids = np.unique(
                hashes, return_index=True, return_inverse=True
            )
            # Skip windows that overlap their first occurrence, since removing them would delete part of it.
            is_repeat |= starts >= stops[first_indices[group_ids]]
        coverage_deltas[starts[is_repeat] + 1] += 1
        coverage_deltas[stops[is_repeat] + 1] -= 1
    is_covered = np.cumsum(coverage_deltas) > 0
    return np.flatnonzero(is_covered[1:] != is_covered[:-1]).reshape(-1, 2)


def _remove_runs(
    words: HashedWords, runs: np.ndarray
) -> tuple[list[tuple[int, int]], int, str | None]:
    """Remove the given word ranges and return their code point spans, their total length and the remaining text."""
    if not len(runs):
        return [], 0, None
    byte_spans = np.array(
        [_byte_span(words, start, stop) for start, stop in runs.tolist()]
    )
    char_spans = lengths_to_offsets((words.data & 0xC0) != 0x80)[byte_spans]
    remaining_bytes = b"".join(np.split(words.data, byte_spans.ravel())[::2])
    return (
        list(map(tuple, char_spans.tolist())),
        int(np.diff(char_spans).sum()),
        remaining_bytes.decode(),
    )


def _byte_span(words: HashedWords, start_word: int, stop_word: int) -> tuple[int, int]:
    """Return the byte span to remove for a word range, including surrounding whitespace.

    If words remain on both sides, the whitespace on the side with more line feeds is preserved.
    """
    prev_end = words.ends[start_word - 1] if start_word else 0
    next_start = words.starts[stop_word] if stop_word < len(words) else len(words.data)
    if start_word == 0 or stop_word == len(words):
        return prev_end, next_start
    start = words.starts[start_word]
    end = words.ends[stop_word - 1]
    newlines_before, newlines_after = (
        (gap == ord("\n")).sum()
        for gap in (words.data[prev_end:start], words.data[end:next_start])
    )
    return (start, next_start) if newlines_before >= newlines_after else (prev_end, end)
