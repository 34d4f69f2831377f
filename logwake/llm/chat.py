"""Format conversations as token sequences with a loss mask for training chat models.

A turn is laid out as ``<turn>`` role ``<text>`` text ``</turn>``. Role and text are encoded separately, and the three
markers are inserted as ids beyond the tokenizer's vocabulary, so no token crosses a mask boundary and no text can
inject a marker. Control strings inside a text are also escaped, which makes the decoded text unambiguous.
"""

import re
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logwake.llm.batches import with_batch_columns
from logwake.llm.bpe import BytePairCodec, OffsetTable
from logwake.llm.decisions import semi_join, anti_join
from logwake.llm.expressions import sanitise_text
from logwake.llm.ragged import RaggedArray, lengths_to_offsets, to_python_list
from logwake.operators.joins import join_summary
from logwake.operators.ranking import with_running_sums
from logwake.options import OptionError, require_at_least
from logwake.sources.folders import materialised

TURNS_PER_PART = 256

# The five segments of a turn, and the subset that are markers.
_SEGMENTS = _TURN_START, _ROLE, _TEXT_START, _TEXT, _TURN_END = range(5)
_MARKERS = [_TURN_START, _TEXT_START, _TURN_END]

_ESCAPED = re.compile(r"\\(.)", re.DOTALL)


@dataclass(frozen=True)
class ChatTemplate:
    """Marker strings and loss mask settings: which roles' text to train on, and whether to include end markers."""

    turn_start: str = "<turn>"
    text_start: str = "<text>"
    turn_end: str = "</turn>"
    learned_roles: tuple[str, ...] = ("assistant",)
    learns_turn_end: bool = False

    def __post_init__(self) -> None:
        if len(set(self.markers)) < 3 or any(
            len(marker) < 2 or "\\" in marker for marker in self.markers
        ):
            raise OptionError(
                f"markers must differ and have two or more characters but no backslash: {self.markers}"
            )

    @property
    def markers(self) -> tuple[str, str, str]:
        """The markers in the order of their reserved ids."""
        return self.turn_start, self.text_start, self.turn_end


def format_conversations(
    turns: DataFrame,
    tokenizer_path: str,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Tokenize rows of ``conv_id``, ``turn``, ``role`` and ``text`` into conversation sequences.

    Returns ``conv_id``, ``part``, ``n_parts``, ``ids`` and ``loss_mask``. Each conversation is one row (``part`` 0
    of 1) unless it exceeds ``turns_per_part`` turns, in which case it is split so no task has to hold all of it.

    Turns are ordered by ``turn``, nulls last, then by role and text; duplicate rows are preserved. A null role or
    text is treated as empty, and rows with a null ``conv_id`` form one conversation. Texts are never truncated,
    other columns are ignored, and empty input yields no rows.
    """
    require_at_least(1, turns_per_part=turns_per_part)
    codec = turns.sparkSession.sparkContext.broadcast(
        _ChatCodec(BytePairCodec(tokenizer_path), template)
    )
    content = sanitise_text("role").alias("role"), sanitise_text().alias("text")
    message = F.struct(F.isnull("turn").alias("is_last"), "turn", *content)
    # Wrap the id in a struct to make the join key null-safe.
    messages = turns.select(F.struct("conv_id").alias("key"), message.alias("message"))
    parts = _assign_parts(messages, turns_per_part).groupBy("key", "part", "n_parts")
    conversations = parts.agg(F.sort_array(F.collect_list("message")).alias("messages"))

    schema = "ids array<int>, loss_mask array<boolean>"
    encoded = with_batch_columns(
        conversations,
        lambda batch: codec.value.assemble(batch),
        schema,
        F.col("messages"),
    )
    return encoded.select("key.conv_id", "part", "n_parts", "ids", "loss_mask")


def parse_conversations(
    sequences: DataFrame, tokenizer_path: str, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Decode the ``ids`` and ``loss_mask`` produced by ``format_conversations``.

    Adds ``turns``, a list of the original role and text; ``loss_text``, the unescaped text included in the loss; and
    ``formatted``, the full sequence as text. Null or empty lists yield no turns and empty strings.
    """
    codec = sequences.sparkSession.sparkContext.broadcast(
        _ChatCodec(BytePairCodec(tokenizer_path), template)
    )
    schema = "turns array<struct<role string, text string>>, loss_text string, formatted string"
    inputs = F.col("ids"), F.col("loss_mask")
    return with_batch_columns(
        sequences, lambda ids, masks: codec.value.parse(ids, masks), schema, *inputs
    )


def _assign_parts(messages: DataFrame, turns_per_part: int) -> DataFrame:
    """Add ``part`` and ``n_parts``. Only oversized conversations need range-partitioned row numbering."""
    oversized = materialised(
        messages.groupBy("key").count().where(F.col("count") > turns_per_part)
    )
    single_part_cols = {
        "part": F.lit(0).cast("bigint"),
        "n_parts": F.lit(1).cast("bigint"),
    }
    if oversized.isEmpty():
        return messages.withColumns(single_part_cols)
    sort_cols = [F.col("key"), F.col("message")]
    numbered = with_running_sums(
        semi_join(messages, F.col("key"), oversized), sort_cols, number=F.lit(1)
    )
    n_parts = F.ceil(F.count("*") / turns_per_part).alias("n_parts")
    summary = numbered.groupBy("key").agg(F.min("number").alias("first"), n_parts)
    part = F.floor((F.col("number") - F.col("first")) / turns_per_part)
    multi_part = join_summary(numbered, summary, ["key"]).select(
        *sort_cols, part.alias("part"), "n_parts"
    )
    return (
        anti_join(messages, F.col("key"), oversized)
        .withColumns(single_part_cols)
        .unionByName(multi_part)
    )


class _ChatCodec:
    """Encodes batches of conversations to token ids and decodes them back."""

    def __init__(self, codec: BytePairCodec, template: ChatTemplate) -> None:
        self._codec = codec
        self._template = template
        # Escaping inserts a backslash before each backslash and before the second character of each control string.
        controls = [*template.markers, *codec.special_ids]
        patterns = [
            f"(?<={re.escape(control[0])})(?={re.escape(control[1:])})"
            for control in controls
            if control[1:]
        ]
        self._escape_here = re.compile("|".join([r"(?=\\)", *patterns]))
        self._needs_escape = re.compile("|".join(map(re.escape, ["\\", *controls])))

    def assemble(self, conversations: pa.ListArray) -> list[pa.Array]:
        """Return the token ids and loss mask for each list of messages."""
        messages = conversations.flatten()
        roles = to_python_list(messages.field("role"))
        contents = {
            _ROLE: self._encoded(roles),
            _TEXT: self._encoded(to_python_list(messages.field("text"))),
        }

        lengths = np.ones((len(messages), len(_SEGMENTS)), np.int64)
        for segment, content in contents.items():
            lengths[:, segment] = content.lengths
        segment_offsets = lengths_to_offsets(lengths.ravel())
        starts = segment_offsets[:-1].reshape(lengths.shape)

        ids = np.empty(segment_offsets[-1], np.int32)
        ids[starts[:, _MARKERS]] = len(self._codec.spellings) + np.arange(len(_MARKERS))
        for segment, content in contents.items():
            shifts = np.repeat(
                starts[:, segment] - content.offsets[:-1], content.lengths
            )
            ids[shifts + np.arange(len(shifts))] = content.values

        # Build the mask as a prefix sum: +1 at the start of each span included in the loss and -1 at its end.
        loss_turn_starts = starts[
            [role in self._template.learned_roles for role in roles]
        ]
        deltas = np.zeros(len(ids) + 1, np.int8)
        deltas[loss_turn_starts[:, _TEXT]] += 1
        deltas[loss_turn_starts[:, _TURN_END] + self._template.learns_turn_end] -= 1
        mask = np.cumsum(deltas[:-1], dtype=np.int8) > 0

        row_offsets = segment_offsets[
            len(_SEGMENTS)
            * lengths_to_offsets(conversations.value_lengths().to_numpy())
        ]
        return [
            RaggedArray(ids, row_offsets).to_lists(),
            RaggedArray(mask, row_offsets).to_lists(),
        ]

    def parse(self, sequences: pa.ListArray, masks: pa.ListArray) -> list[pa.Array]:
        """Return the turns, the text included in the loss and the full text of each sequence."""
        ids = RaggedArray.of_lists(sequences)
        is_marker = ids.values >= len(self._codec.spellings)
        marker_offsets = np.flatnonzero(is_marker)
        spans = self._unescaped(
            RaggedArray(ids.values, np.append(marker_offsets, len(ids.values))).where(
                ~is_marker
            )
        )
        roles = spans[0 :: len(_MARKERS)]
        texts = spans[1 :: len(_MARKERS)]
        turns = pa.ListArray.from_arrays(
            pa.array(
                np.searchsorted(marker_offsets, ids.offsets) // len(_MARKERS),
                pa.int32(),
            ),
            pa.StructArray.from_arrays(
                [pa.array(roles, pa.string()), pa.array(texts, pa.string())],
                ["role", "text"],
            ),
        )
        loss_texts = self._unescaped(ids.where(RaggedArray.of_lists(masks).values))
        return [turns, pa.array(loss_texts, pa.string()), self._spellings.decode(ids)]

    @cached_property
    def _spellings(self) -> OffsetTable:
        return self._codec.spellings.extended(self._template.markers)

    def _encoded(self, texts: list[str]) -> RaggedArray:
        escaped = [
            (
                self._escape_here.sub(r"\\", text)
                if self._needs_escape.search(text)
                else text
            )
            for text in texts
        ]
        return self._codec.encode(pa.array(escaped, pa.large_string()))

    def _unescaped(self, ids: RaggedArray) -> list[str]:
        return [
            _ESCAPED.sub(r"\1", text)
            for text in to_python_list(self._spellings.decode(ids))
        ]
