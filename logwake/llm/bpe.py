"""Byte-level BPE: a linear-time backtracking encoder and a decoder backed by an offset table.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is *compatible*: encoding its
concatenated text yields the same pair (van Antwerpen and Neubeck, "So many tokens, so little time", 2024). So the
encoder never applies merges. It tries tokens from longest to shortest at each position and backtracks if none fits.
Only one compatible sequence leads to any position, so no position is visited twice.
"""

import hashlib
import json
import math
import re
from collections.abc import Mapping, Sequence
from functools import cached_property, lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from logwake.llm.batches import with_batch_columns
from logwake.llm.expressions import sanitise_text
from logwake.llm.ragged import RaggedArray, to_python_list
from logwake.llm.tokenizing import (
    CachingEncoder,
    to_ragged_ids,
    uses_byte_level_pretokenizer,
)
from logwake.options import OptionError

# Vocabularies map printable bytes to themselves and all other bytes to consecutive code points from U+0100.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE} | {
    chr(0x100 + index): byte
    for index, byte in enumerate(sorted(set(range(0x100)) - set(_PRINTABLE)))
}

_UNSUPPORTED_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
)
_PAIR_CACHE_SIZE = 2**17


def encode(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``ids`` and ``n_tokens`` by encoding the full ``text``, matching the ``tokenizers`` library.

    Special token strings map to their ids; no special tokens are inserted. Null or empty text yields no ids.
    Rows are encoded independently without a shuffle, so null or duplicate document ids have no effect.
    """
    codec = documents.sparkSession.sparkContext.broadcast(BytePairCodec(tokenizer_path))

    def encode_batch(texts: pa.Array) -> list[pa.Array]:
        ids = codec.value.encode(texts)
        return [ids.to_lists(), pa.array(ids.lengths)]

    return with_batch_columns(
        documents, encode_batch, "ids array<int>, n_tokens bigint", sanitise_text()
    )


def decode(df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode ``ids`` into a ``decoded`` text column, including special tokens.

    Null and unknown ids are skipped, invalid UTF-8 becomes U+FFFD, and a null list decodes to an empty string.
    """
    codec = df.sparkSession.sparkContext.broadcast(BytePairCodec(tokenizer_path))

    def decode_batch(ids: pa.Array) -> list[pa.Array]:
        return [codec.value.spellings.decode(RaggedArray.of_lists(ids))]

    return with_batch_columns(df, decode_batch, "decoded string", F.col("ids"))


def encode_and_decode(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Run ``encode`` and ``decode`` in one pass, and add ``ids_sha256``, a hash of the ids as little-endian int32."""
    codec = documents.sparkSession.sparkContext.broadcast(BytePairCodec(tokenizer_path))

    def round_trip_batch(texts: pa.Array) -> list[pa.Array]:
        ids = codec.value.encode(texts)
        digests = pa.array([hashlib.sha256(row).hexdigest() for row in ids])
        return [
            ids.to_lists(),
            pa.array(ids.lengths),
            digests,
            codec.value.spellings.decode(ids),
        ]

    schema = "ids array<int>, n_tokens bigint, ids_sha256 string, decoded string"
    return with_batch_columns(documents, round_trip_batch, schema, sanitise_text())


class OffsetTable:
    """Lookup table that stores the bytes of all tokens contiguously, with a start offset per token id."""

    def __init__(self, tokens: Sequence[bytes]) -> None:
        self._table = pa.array(tokens, pa.large_binary())

    def __len__(self) -> int:
        return len(self._table)

    def extended(self, new_tokens: Sequence[str]) -> "OffsetTable":
        """Return a copy of the table with ``new_tokens`` assigned to the next available ids."""
        return OffsetTable([*to_python_list(self._table), *map(str.encode, new_tokens)])

    def decode(self, ids: RaggedArray) -> pa.Array:
        """Decode each row of token ids to text."""
        is_known = (ids.values >= 0) & (ids.values < len(self))
        known_ids = ids if is_known.all() else ids.where(is_known)
        tokens = RaggedArray.of_bytes(
            self._table.take(known_ids.values.astype(np.int32, copy=False))
        )
        rows = RaggedArray(tokens.values, tokens.offsets[known_ids.offsets])
        return pa.array([str(row, "utf-8", "replace") for row in rows], pa.string())


class BytePairCodec(CachingEncoder):
    """Codec loaded from a byte-level BPE tokenizer file. Raises ``OptionError`` for other tokenizer types."""

    def __init__(self, path: str) -> None:
        super().__init__(path)
        definition = json.loads(self.definition)
        model = definition["model"]
        added_tokens = definition.get("added_tokens") or []
        is_plain_bpe = model["type"] == "BPE" and not any(
            map(model.get, _UNSUPPORTED_OPTIONS)
        )
        is_literal = not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
        if not (
            is_plain_bpe
            and is_literal
            and uses_byte_level_pretokenizer(definition)
            and set(_CHAR_TO_BYTE) <= set(model["vocab"])
        ):
            raise OptionError(f"{path} is not a plain byte-level BPE tokenizer")
        self.special_ids = {token["content"]: token["id"] for token in added_tokens}
        longest_first = sorted(self.special_ids, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

    def encode_pieces(self, pieces: list[str]) -> RaggedArray:
        pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
        encode_word = self._backtracker.encode

        def encode_piece(piece: str) -> list[int]:
            ids = []
            for part in self._special.split(piece):
                if part in self.special_ids:
                    ids.append(self.special_ids[part])
                else:
                    for word, _ in pre_tokenize(part):
                        ids += encode_word(word)
            return ids

        return to_ragged_ids(map(encode_piece, pieces))

    @cached_property
    def spellings(self) -> OffsetTable:
        """The id-to-bytes lookup table used for decoding."""
        vocabulary = json.loads(self.definition)["model"]["vocab"]
        id_to_bytes = {
            token_id: bytes(map(_CHAR_TO_BYTE.get, token))
            for token, token_id in vocabulary.items()
        }
        id_to_bytes |= {
            token_id: token.encode() for token, token_id in self.special_ids.items()
        }
        return OffsetTable(
            [id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 1)]
        )

    @cached_property
    def _backtracker(self) -> "Backtracker":
        model = json.loads(self.definition)["model"]
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        return Backtracker(model["vocab"], merges)


class Backtracker:
    """Encodes single words. Merges must be in training order: each after the merges that produce its two parts."""

    def __init__(
        self, vocabulary: Mapping[str, int], merges: Sequence[Sequence[str]]
    ) -> None:
        pairs = [(vocabulary[left], vocabulary[right]) for left, right in merges]
        self._rank = {pair: rank for rank, pair in enumerate(pairs)}
        # Maps each token id that BPE can produce to (merge rank, left id, right id).
        self._origin = {
            token_id: (-1, None, None)
            for token, token_id in vocabulary.items()
            if len(token) == 1
        }
        seen_ids = set(self._origin)
        for rank, ((left, right), merge) in enumerate(zip(pairs, merges)):
            if left not in seen_ids or right not in seen_ids:
                raise OptionError(
                    f"the merge of {merge} comes before one that makes its parts"
                )
            token_id = vocabulary["".join(merge)]
            seen_ids.add(token_id)
            if (
                left in self._origin
                and right in self._origin
                and self._stay_apart(left, right, until=rank)
            ):
                self._origin[token_id] = (rank, left, right)

        reachable = {
            token: token_id
            for token, token_id in vocabulary.items()
            if token_id in self._origin
        }
        self._length = {token_id: len(token) for token, token_id in reachable.items()}
        self._shorter = {
            token_id: _longest_prefix(token, reachable)
            for token, token_id in reachable.items()
        }
        self._automaton = ahocorasick.Automaton()
        for token, token_id in reachable.items():
            self._automaton.add_word(token, (len(token) - 1, token_id))
        self._automaton.make_automaton()
        # A full compatibility table would have billions of entries, so compute and cache pairs on demand.
        self._compatible = lru_cache(_PAIR_CACHE_SIZE)(self._stay_apart)

    def encode(self, word: str) -> list[int]:
        """Return the same token ids as applying merges in rank order, leftmost first."""
        longest_match = [None] * (len(word) + 1)
        for end_index, (span, token_id) in self._automaton.iter(word):
            longest_match[end_index - span] = token_id

        lengths = self._length
        prefix_ids = self._shorter
        is_compatible = self._compatible
        ids, position, candidate = [], 0, longest_match[0]
        while position < len(word):
            if candidate is None:
                last_id = ids.pop()
                position -= lengths[last_id]
                candidate = prefix_ids[last_id]
            elif ids and not is_compatible(ids[-1], candidate):
                candidate = prefix_ids[candidate]
            else:
                ids.append(candidate)
                position += lengths[candidate]
                candidate = longest_match[position]
        return ids

    def _stay_apart(self, left: int, right: int, until: float = math.inf) -> bool:
        """Return True if no merge ranked before ``until`` crosses the boundary of the two tokens as they are built.

        Their merges are undone in reverse order. At each step, the two parts at the boundary must not have a merge
        that takes priority over the one consuming either part. Rank ties go to the leftmost merge.
        """
        while self._rank.get((left, right), math.inf) >= until:
            left_rank, _, left_tail = self._origin[left]
            right_rank, right_head, _ = self._origin[right]
            if left_rank > right_rank:
                until, left = left_rank, left_tail
            elif right_head is not None:
                until, right = right_rank + 1, right_head
            else:
                return True
        return False


def _longest_prefix(token: str, vocabulary: Mapping[str, int]) -> int | None:
    prefixes = (token[:end] for end in range(len(token) - 1, 0, -1))
    return next(
        (vocabulary[prefix] for prefix in prefixes if prefix in vocabulary), None
    )
