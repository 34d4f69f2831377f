"""Vectorised 64-bit hashing of words and word n-grams over batches of texts."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from logwake.llm.batches import slice_batches
from logwake.llm.ragged import (
    RaggedArray,
    is_whitespace,
    lengths_to_offsets,
    to_python_list,
)

# SplitMix64 constants. The base is odd, so it has an inverse modulo 2**64.
_BASE = 0x9E3779B97F4A7C15
_MIXERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
_INVERSE_BASE = pow(_BASE, -1, 2**64)

# Hashing needs about 20 times the input size in working memory.
_SLICE_BYTES = 2**20


@dataclass(frozen=True)
class HashedWords:
    """Byte offsets of the words in one text, with prefix sums for computing the rolling hash of any word span."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    sums: np.ndarray
    inverse_powers: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    def run_hashes(
        self, start_indices: np.ndarray, stop_indices: np.ndarray
    ) -> np.ndarray:
        """Return a position-independent hash of each word span ``[start, stop)``."""
        return mix64(
            (self.sums[stop_indices] - self.sums[start_indices])
            * self.inverse_powers[start_indices]
        )

    def window_hashes(self, width: int) -> np.ndarray:
        """Return the hash of every sliding window of ``width`` words, in order."""
        start_indices = np.arange(len(self) - width + 1)
        return self.run_hashes(start_indices, start_indices + width)


def hash_words(
    texts: pa.Array, normalise: Callable[[pa.Array], pa.Array]
) -> Iterator[HashedWords]:
    """Split each text on ASCII whitespace, normalising and hashing each distinct word once per batch."""
    for batch in slice_batches([texts], _SLICE_BYTES):
        yield from _hash_batch(batch, normalise)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a uint64 permutation in which every output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * _MIXERS[0]
    values = (values ^ (values >> 27)) * _MIXERS[1]
    return values ^ (values >> 31)


def _hash_batch(
    texts: pa.Array, normalise: Callable[[pa.Array], pa.Array]
) -> list[HashedWords]:
    text_bytes = RaggedArray.of_bytes(texts)
    in_word = ~is_whitespace(text_bytes.values)
    is_boundary = np.diff(in_word, prepend=False, append=False)
    is_boundary[text_bytes.offsets] = True
    starts = np.flatnonzero(is_boundary[:-1] & in_word)
    ends = np.flatnonzero(is_boundary[1:] & in_word) + 1

    words = (
        RaggedArray(text_bytes.values[in_word], lengths_to_offsets(ends - starts))
        .to_binary()
        .dictionary_encode()
    )
    normalised_words = normalise(words.dictionary.cast(pa.large_string())).cast(
        pa.large_binary()
    )
    hashes = np.fromiter(
        map(xxh3_64_intdigest, to_python_list(normalised_words)), np.uint64
    )[words.indices.to_numpy()]

    prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * _powers(_BASE, len(hashes)), out=prefix_sums[1:])
    inverse_powers = _powers(_INVERSE_BASE, len(hashes))
    first_word_indices = np.searchsorted(starts, text_bytes.offsets).tolist()
    return [
        HashedWords(
            data,
            starts[a:b] - offset,
            ends[a:b] - offset,
            prefix_sums[a : b + 1],
            inverse_powers[a:b],
        )
        for data, offset, a, b in zip(
            text_bytes,
            text_bytes.offsets.tolist(),
            first_word_indices,
            first_word_indices[1:],
        )
    ]


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))
