"""A static range asymmetric numeral system (rANS) codec for blocks of token ids.

Token ``i`` of a block is assigned to lane ``i % lanes``. Each lane has a 64-bit state, and all lanes share one stream
of 32-bit words (Giesen, "Interleaved entropy coders", 2014), so one vectorised operation advances them all. A
*checkpoint* stores the states and stream position at the start of a segment, so segments can be decoded independently.
"""

import zlib
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from logwake.llm.ragged import lengths_to_offsets

# Frequencies sum to 2**PRECISION.
PRECISION = 22
MAX_LANES = 512
STEPS_PER_SEGMENT = 256

_WORD_BITS = 32
_LOWEST_STATE = 2**31


class CorruptBlockError(ValueError):
    """Raised when a block does not decode to the ids that were written."""


@dataclass(frozen=True)
class EncodedBlock:
    """A block of encoded token ids. Each segment has ``lanes`` states, a payload position and a CRC-32 of its ids."""

    n_tokens: int
    lanes: int
    states: bytes
    positions: list[int]
    checksums: list[int]
    payload: bytes


def checksum(ids: np.ndarray) -> int:
    """Return the CRC-32 of ``ids`` serialised as little-endian unsigned 32-bit integers."""
    return zlib.crc32(ids.astype("<u4"))


def normalise_frequencies(counts: np.ndarray) -> np.ndarray:
    """Scale per-id counts to sum to ``2**PRECISION`` by the largest remainder method. Non-zero counts stay non-zero."""
    is_present = counts > 0
    remaining_slots = 2**PRECISION - int(is_present.sum())
    if remaining_slots < 0:
        raise ValueError(f"more than {2**PRECISION} distinct ids")
    quotas = counts[is_present] / max(1, counts.sum()) * remaining_slots
    allocated = np.floor(quotas).astype(np.int64)
    allocated[
        np.argsort(allocated - quotas, kind="stable")[
            : remaining_slots - allocated.sum()
        ]
    ] += 1
    frequencies = is_present.astype(np.int64)
    frequencies[is_present] += allocated
    return frequencies


class RansCodec:
    """Encodes and decodes blocks using a fixed frequency table indexed by token id."""

    def __init__(self, frequencies: np.ndarray) -> None:
        self._frequency = frequencies.astype(np.uint64)
        self._first_slot = lengths_to_offsets(frequencies).astype(np.uint64)

    def encode(self, ids: np.ndarray) -> EncodedBlock:
        """Encode a non-empty array of ids. They are processed in reverse so that they decode in order."""
        frequency = self._frequency[ids]
        first_slot = self._first_slot[ids]
        if not frequency.all():
            raise ValueError("an id has no frequency")
        # Each lane adds eight bytes per checkpoint, so short blocks use fewer lanes.
        lanes = min(MAX_LANES, -(-len(ids) // STEPS_PER_SEGMENT))
        segment_size = lanes * STEPS_PER_SEGMENT
        renorm_threshold = frequency * ((_LOWEST_STATE >> PRECISION) << _WORD_BITS)
        complement_frequency = 2**PRECISION - frequency

        states = np.full(lanes, _LOWEST_STATE, "<u8")
        words, n_words, checkpoints = [], 0, []
        for offset in reversed(range(0, len(ids), lanes)):
            step = slice(offset, offset + lanes)
            active_states = states[: len(ids) - offset]
            renorm_lanes = np.flatnonzero(active_states >= renorm_threshold[step])
            words.append(active_states[renorm_lanes])
            n_words += len(renorm_lanes)
            active_states[renorm_lanes] >>= _WORD_BITS
            active_states += (
                active_states // frequency[step] * complement_frequency[step]
                + first_slot[step]
            )
            if offset % segment_size == 0:
                checkpoints.append(
                    (
                        states.tobytes(),
                        n_words,
                        checksum(ids[offset : offset + segment_size]),
                    )
                )

        saved_states, remaining_words, checksums = zip(*reversed(checkpoints))
        positions = [n_words - remaining for remaining in remaining_words]
        payload = np.concatenate(words[::-1]).astype("<u4").tobytes()
        return EncodedBlock(
            len(ids), lanes, b"".join(saved_states), positions, list(checksums), payload
        )

    def decode(self, block: EncodedBlock, start: int, stop: int) -> np.ndarray:
        """Decode the ids at positions ``[start, stop)``. Only the overlapping segments are decoded and verified."""
        segment_size = block.lanes * STEPS_PER_SEGMENT
        segment_indices = range(start // segment_size, -(-stop // segment_size))
        ids = np.concatenate(
            [self._decode_segment(block, index) for index in segment_indices]
        )
        return ids[start % segment_size :][: stop - start]

    @cached_property
    def _id_of_slot(self) -> np.ndarray:
        ids = np.arange(
            len(self._frequency), dtype=np.min_scalar_type(len(self._frequency))
        )
        return np.repeat(ids, self._frequency.astype(np.int64))

    def _decode_segment(self, block: EncodedBlock, index: int) -> np.ndarray:
        segment_size = block.lanes * STEPS_PER_SEGMENT
        ids = np.empty(
            min(segment_size, block.n_tokens - index * segment_size), np.int32
        )
        states = (
            np.frombuffer(block.states, "<u8").reshape(-1, block.lanes)[index].copy()
        )
        words = np.frombuffer(block.payload, "<u4")
        position = block.positions[index]
        for offset in range(0, len(ids), block.lanes):
            active_states = states[: len(ids) - offset]
            slots = active_states & (2**PRECISION - 1)
            ids[offset : offset + block.lanes] = decoded = self._id_of_slot[
                slots.view(np.int64)
            ].astype(np.int64)
            active_states[:] = (
                self._frequency[decoded] * (active_states >> PRECISION)
                + slots
                - self._first_slot[decoded]
            )
            renorm_lanes = np.flatnonzero(active_states < _LOWEST_STATE)
            if position + len(renorm_lanes) > len(words):
                raise CorruptBlockError(
                    f"segment {index} runs past the end of its block"
                )
            active_states[renorm_lanes] = (
                active_states[renorm_lanes] << _WORD_BITS
            ) | words[position : position + len(renorm_lanes)]
            position += len(renorm_lanes)
        if checksum(ids) != block.checksums[index]:
            raise CorruptBlockError(f"segment {index} does not match its checksum")
        return ids
