"""Suffix array construction for one text block using DC3 (difference cover {1, 2} modulo 3).

Based on Kärkkäinen, Sanders and Burkhardt, "Linear Work Suffix Array Construction" (2006).
"""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# Three symbols or ranks are packed into one 64-bit sort key.
_BITS = 21
MAX_SYMBOLS = 2**_BITS

_COMPARISON_BATCH_BYTES = 4 * 1024 * 1024


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return suffix start positions in lexicographic suffix order. Symbols must be positive."""
    size = len(symbols)
    if size > MAX_SYMBOLS:
        raise ValueError(f"a block holds at most {MAX_SYMBOLS} symbols, not {size}")
    if size <= 1:
        return np.arange(size)
    text = np.concatenate([symbols, np.zeros(3, np.int64)])
    return _merge_nonsample_suffixes(text, size, _sort_sample_suffixes(text, size))


def find_repeated_starts(
    data: np.ndarray, is_start: np.ndarray, length: int
) -> np.ndarray:
    """Return a mask of the ``is_start`` positions that share a ``length``-byte prefix with another.

    Such suffixes are neighbours in the suffix array, so only adjacent prefixes are compared.
    """
    suffix_array = build_suffix_array(data.astype(np.int64) + 1)
    suffix_array = suffix_array[is_start[suffix_array]]
    prefixes = sliding_window_view(data, length)
    is_repeated = np.zeros(len(data), bool)
    batch_size = max(1, _COMPARISON_BATCH_BYTES // length)
    for batch_start in range(0, len(suffix_array), batch_size):
        starts = suffix_array[batch_start : batch_start + batch_size + 1]
        sorted_prefixes = prefixes[starts]
        is_match = (sorted_prefixes[1:] == sorted_prefixes[:-1]).all(axis=1)
        is_repeated[starts[1:][is_match]] = is_repeated[starts[:-1][is_match]] = True
    return is_repeated


def _sort_sample_suffixes(text: np.ndarray, size: int) -> np.ndarray:
    """Sort the suffixes at positions 1 and 2 modulo 3 by leading triple, recursing on ties."""
    # Where needed, an empty sentinel suffix ends the first half to keep comparisons within it.
    sample = np.concatenate([np.arange(1, size + 1, 3), np.arange(2, size, 3)])
    triples = _pack_triple(text[sample], text[sample + 1], text[sample + 2])
    order = np.argsort(triples)
    sorted_ranks = np.cumsum(np.diff(triples[order], prepend=-1) != 0)
    if sorted_ranks[-1] < len(sample):
        ranks = np.empty_like(sorted_ranks)
        ranks[order] = sorted_ranks
        order = build_suffix_array(ranks)
    sample = sample[order]
    return sample[sample < size]


def _merge_nonsample_suffixes(
    text: np.ndarray, size: int, sample: np.ndarray
) -> np.ndarray:
    """Merge the suffixes at positions 0 modulo 3 into the sorted sample.

    Each comparison reads at most two symbols before it can use the sample ranks.
    """
    ranks = np.zeros(size + 3, np.int64)
    ranks[sample] = np.arange(1, len(sample) + 1)

    def pack_one_symbol_key(starts: np.ndarray) -> np.ndarray:
        return _pack_triple(0, text[starts], ranks[starts + 1])

    def pack_two_symbol_key(starts: np.ndarray) -> np.ndarray:
        return _pack_triple(text[starts], text[starts + 1], ranks[starts + 2])

    nonsample = 3 * np.argsort(pack_one_symbol_key(np.arange(0, size, 3)))
    is_mod1 = sample % 3 == 1
    merge_positions = (
        np.arange(len(nonsample))
        + np.searchsorted(
            pack_one_symbol_key(sample[is_mod1]), pack_one_symbol_key(nonsample)
        )
        + np.searchsorted(
            pack_two_symbol_key(sample[~is_mod1]), pack_two_symbol_key(nonsample)
        )
    )
    merged = np.full(size, -1)
    merged[merge_positions] = nonsample
    merged[merged < 0] = sample
    return merged


def _pack_triple(
    first: np.ndarray | int, second: np.ndarray, third: np.ndarray
) -> np.ndarray:
    return first << 2 * _BITS | second << _BITS | third
