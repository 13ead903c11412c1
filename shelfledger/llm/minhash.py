"""Executor-side near-duplicate detection: shingling, MinHash signatures and exact Jaccard checks.

Signatures use one-permutation hashing (Li, Owen and Zhang, 2012): each shingle is hashed once and
assigned to a bin, which keeps its minimum. Empty bins are filled by optimal densification
(Shrivastava, 2017): each probes the other bins in its own fixed pseudorandom order.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from xxhash import xxh3_64_intdigest

NUM_BINS = 256
# Maximum probability that a pair exactly at the similarity threshold shares no LSH band.
_FALSE_NEGATIVE_RATE = 1e-5


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts match if the Jaccard similarity of their word shingles is at least ``percent``%."""

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 5 <= self.percent <= 100:
            raise ValueError(
                "shingle_words must be positive, and percent from 5 to 100"
            )

    @property
    def band_rows(self) -> int:
        """The largest band size within the false negative limit, to minimise false positives."""
        jaccard = self.percent / 100
        band_sizes = range(1, NUM_BINS + 1)
        return max(
            rows
            for rows in band_sizes
            if (1 - jaccard**rows) ** (NUM_BINS // rows) <= _FALSE_NEGATIVE_RATE
        )


def hash_shingles(text: bytes, shingle_words: int) -> np.ndarray:
    """Return sorted, distinct 64-bit hashes of the text's word shingles.

    A non-blank text with fewer than ``shingle_words`` words forms a single shingle.
    """
    words = text.lower().split()
    word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    shingles = word_hashes
    for offset in range(1, min(shingle_words, len(words))):
        shingles = _mix_bits(shingles[:-1]) + word_hashes[offset:]
    shingles.sort()
    return np.delete(shingles, np.flatnonzero(shingles[1:] == shingles[:-1]))


def probe_orders() -> np.ndarray:
    """Return each bin's probe sequence, used for densification when the bin is empty."""
    sort_keys = _mix_bits(
        _mix_bits(np.arange(1, NUM_BINS * NUM_BINS + 1, dtype=np.uint64))
    )
    return np.argsort(sort_keys.reshape(NUM_BINS, NUM_BINS), axis=1)


def signature(shingles: np.ndarray, probes: np.ndarray) -> np.ndarray:
    """Compute the densified MinHash signature of a non-empty ``hash_shingles`` result."""
    bins = shingles // np.uint64(2**64 // NUM_BINS)
    all_bins = np.arange(NUM_BINS, dtype=np.uint64)
    min_idx = np.minimum(np.searchsorted(bins, all_bins), len(shingles) - 1)
    is_filled = bins[min_idx] == all_bins
    empty_bins = np.flatnonzero(~is_filled)
    min_idx[empty_bins] = min_idx[
        probes[empty_bins, is_filled[probes[empty_bins]].argmax(axis=1)]
    ]
    return shingles[min_idx]


def band_buckets(min_hashes: np.ndarray, band_rows: int) -> np.ndarray:
    """Hash each band of ``band_rows`` bins to a bucket. Different bands collide only by chance."""
    num_used_bins = NUM_BINS - NUM_BINS % band_rows
    salted = _mix_bits(
        _mix_bits(
            min_hashes[:num_used_bins] + np.arange(num_used_bins, dtype=np.uint64)
        )
    )
    return salted.reshape(-1, band_rows).sum(axis=1).view(np.int64)


def merge_similar(
    shingle_sets: list[np.ndarray], group_ids: np.ndarray, percent: int
) -> np.ndarray:
    """Merge groups of non-empty shingle sets wherever two members meet the Jaccard threshold.

    The first set is compared with all others. After that, only sets outside the largest group
    need to be compared, since every remaining cross-group edge has an endpoint among them.
    """
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    distinct_shingles, shingle_ids = np.unique(
        np.concatenate(shingle_sets), return_inverse=True
    )
    group_ids = group_ids.copy()

    def merge_matches(index: int) -> None:
        in_set = np.zeros(len(distinct_shingles), np.int32)
        in_set[shingle_ids[offsets[index] : offsets[index + 1]]] = 1
        overlap = np.add.reduceat(in_set[shingle_ids], offsets[:-1], dtype=np.int64)
        matched_groups = group_ids[
            100 * overlap >= percent * (sizes + sizes[index] - overlap)
        ]
        group_ids[np.isin(group_ids, matched_groups)] = matched_groups.min()

    merge_matches(0)
    largest_group_member = np.argmax(group_ids == np.bincount(group_ids).argmax())
    for index in range(1, len(shingle_sets)):
        if group_ids[index] != group_ids[largest_group_member]:
            merge_matches(index)
    return group_ids


def _mix_bits(values: np.ndarray) -> np.ndarray:
    product = values * np.uint64(0x9E3779B97F4A7C15)
    return product ^ product >> np.uint64(29)
