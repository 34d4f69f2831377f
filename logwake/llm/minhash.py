"""Shingling, one-permutation MinHash with LSH banding, and exact Jaccard verification within small blocks."""

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from logwake.llm.ragged import RaggedArray, lengths_to_offsets
from logwake.llm.word_hashes import hash_words, mix64

_BIN_BITS = 8
NUM_BINS = 2**_BIN_BITS

# A shingle found in more than 1 in N sets gets a bitmap column, bounding the bitmap at N times the block's shingles.
_FREQUENT_ONE_IN = 16


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct hashes of each text's ``width``-word shingles, after ASCII lowercasing.

    A text with fewer than ``width`` words yields one shingle, and a text with no words yields none.
    """
    return [
        _unique_hashes(words.window_hashes(min(width, max(1, len(words)))))
        for words in hash_words(texts, pc.ascii_lower)
    ]


def signature(shingles: np.ndarray) -> np.ndarray:
    """Compute the one-permutation MinHash of a sorted, non-empty set: the minimum in each bin of the hash range.

    Empty bins use optimal densification (Shrivastava, 2017): each copies the first non-empty bin in its own random
    probe order. Two signatures then match in any given bin with probability equal to the sets' Jaccard similarity.
    """
    bins = (shingles >> (64 - _BIN_BITS)).astype(np.int64)
    is_bin_min = np.ones(len(bins), bool)
    is_bin_min[1:] = bins[1:] != bins[:-1]
    source_indices = _probe_ranks()[bins[is_bin_min]].argmin(axis=0)
    return shingles[is_bin_min][source_indices]


@dataclass(frozen=True)
class Banding:
    """An LSH banding scheme with ``rows`` signature bins per band. Sets that match on a whole band share a bucket."""

    rows: int

    @classmethod
    def for_threshold(cls, threshold: float, miss_rate: float) -> "Banding":
        """Choose the most selective banding whose false negative rate at ``threshold`` is at most ``miss_rate``."""
        valid_sizes = (
            rows
            for rows in range(1, NUM_BINS + 1)
            if (1 - threshold**rows) ** (NUM_BINS // rows) <= miss_rate
        )
        return cls(max(valid_sizes, default=1))

    def buckets(self, shingles: np.ndarray) -> np.ndarray:
        """Return one 64-bit bucket key per band, or no keys for an empty set."""
        if not len(shingles):
            return np.empty(0, np.int64)
        bin_hashes = mix64(signature(shingles) + np.arange(NUM_BINS, dtype=np.uint64))
        return (
            bin_hashes[: NUM_BINS - NUM_BINS % self.rows]
            .reshape(-1, self.rows)
            .sum(axis=1)
            .view(np.int64)
        )


def merge_cluster_labels(
    sets: Sequence[np.ndarray], labels: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Merge clusters linked by exact Jaccard similarity, and return the smallest label in each set's cluster.

    Each set is compared only with later sets outside its cluster, so most blocks finish after one pass.
    Intersections are counted with a bitmap for frequent shingles and an inverted index for the rest.
    """
    all_shingles = RaggedArray.of_rows(sets)
    sizes = all_shingles.lengths
    set_ids = np.repeat(np.arange(len(sets)), sizes)
    _, shingle_ids, frequencies = np.unique(
        all_shingles.values, return_inverse=True, return_counts=True
    )

    is_frequent = frequencies > max(1, len(sets) // _FREQUENT_ONE_IN)
    in_bitmap = is_frequent[shingle_ids]
    matrix = np.zeros((len(sets), 64 * (is_frequent.sum() // 64 + 1)), bool)
    matrix[
        set_ids[in_bitmap], lengths_to_offsets(is_frequent)[shingle_ids[in_bitmap]]
    ] = True
    bitmap = np.packbits(matrix, axis=1).view(np.uint64)

    in_index = ~in_bitmap & (frequencies[shingle_ids] > 1)
    forward_index = RaggedArray(shingle_ids, all_shingles.offsets).where(in_index)
    inverted_index = RaggedArray(
        set_ids[in_index][forward_index.values.argsort()],
        lengths_to_offsets(np.bincount(forward_index.values)),
    ).to_lists()

    labels = labels.copy()
    for set_id, rare_shingles in enumerate(forward_index):
        candidates = set_id + 1 + np.flatnonzero(labels[set_id + 1 :] != labels[set_id])
        if len(candidates):
            overlaps = np.bincount(
                inverted_index.take(rare_shingles).flatten(), minlength=len(sets)
            )[candidates]
            overlaps += np.bitwise_count(bitmap[candidates] & bitmap[set_id]).sum(
                axis=1, dtype=np.int64
            )
            union_sizes = sizes[set_id] + sizes[candidates] - overlaps
            linked_labels = labels[
                [
                    set_id,
                    *candidates[
                        threshold.denominator * overlaps
                        >= threshold.numerator * union_sizes
                    ],
                ]
            ]
            labels[np.isin(labels, linked_labels)] = linked_labels.min()
    return labels


def _unique_hashes(hashes: np.ndarray) -> np.ndarray:
    hashes.sort()
    is_first = np.ones(len(hashes), bool)
    is_first[1:] = hashes[1:] != hashes[:-1]
    return hashes[is_first]


@cache
def _probe_ranks() -> np.ndarray:
    """Return a matrix where ``[source, bin]`` is the source's rank in the bin's probe order, starting with itself."""
    priorities = mix64(np.arange(1, NUM_BINS * NUM_BINS + 1, dtype=np.uint64)).reshape(
        NUM_BINS, NUM_BINS
    )
    np.fill_diagonal(priorities, 0)
    return priorities.argsort(axis=0).argsort(axis=0).astype(np.uint8)
