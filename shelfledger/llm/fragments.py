"""Executor-side suffix array deduplication: split texts into fragments and sort their suffixes.

A *window* is the fixed-length prefix of a suffix. Its *anchor* (minimizer) is the smallest hash
among the k-grams that start in its first ``reach`` positions, so equal windows have equal anchors
regardless of position. A *fragment* is the text covered by consecutive windows sharing an anchor.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from shelfledger.llm.difference_cover import find_repeated_starts
from shelfledger.llm.ragged import (
    to_binary_array,
    flatten_bytes,
    lengths_to_offsets,
    concat_ranges,
    iter_batch_slices,
)

CUT_SCHEMA = "key binary, start int, anchor long, windows int, uses long"
FRAGMENT_SCHEMA = "key binary, start int, anchor long, data binary, copies long"
SPAN_SCHEMA = "key binary, start int, end int"

# Long texts are hashed in batches of this many windows, so positions fit in a hash's low bits.
_WINDOWS_PER_BATCH = 2**16
_POSITION_MASK = np.uint64(2**20 - 1)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BYTES_PER_BATCH = 128 * 1024


class TextFragments(NamedTuple):
    """The fragments of one text."""

    starts: np.ndarray
    windows: np.ndarray
    anchors: np.ndarray
    # Number of anchor positions per fragment. Periodic text can have more than one.
    places: np.ndarray


def split_into_fragments(data: np.ndarray, length: int, reach: int) -> TextFragments:
    """Split a text of at least ``length`` bytes into fragments of at most ``2 * reach`` windows."""
    n_windows = len(data) - length + 1
    anchor_runs = [
        _find_anchor_runs(
            data[offset : offset + _WINDOWS_PER_BATCH + length - 1],
            offset,
            length,
            reach,
        )
        for offset in range(0, n_windows, _WINDOWS_PER_BATCH)
    ]
    starts, anchors = map(np.concatenate, zip(*anchor_runs, strict=True))
    boundaries = np.flatnonzero(
        _differs_from_previous(anchors) | _differs_from_previous(starts // reach)
    )
    anchor_counts = _run_lengths(boundaries, len(starts))
    return TextFragments(
        starts[boundaries],
        _run_lengths(starts[boundaries], n_windows),
        anchors[boundaries],
        anchor_counts,
    )


def list_cuts(
    batches: Iterator[pa.RecordBatch], length: int, reach: int
) -> Iterator[pa.RecordBatch]:
    """Yield fragment metadata, without the bytes, for batches of texts (key, data, copies)."""
    for chunk, data, offsets in _iter_text_chunks(batches):
        row_indices, fragments = _fragment_texts(data, offsets, length, reach)
        yield pa.record_batch(
            {
                "key": chunk["key"].take(row_indices),
                "start": fragments.starts.astype(np.int32),
                "anchor": fragments.anchors,
                "windows": fragments.windows.astype(np.int32),
                "uses": fragments.places * chunk["copies"].to_numpy()[row_indices],
            }
        )


def cut_fragments(
    batches: Iterator[pa.RecordBatch], length: int, reach: int
) -> Iterator[pa.RecordBatch]:
    """Yield fragments of texts (key, data, copies, settled) whose start is not in ``settled``."""
    for chunk, data, offsets in _iter_text_chunks(batches):
        row_indices, fragments = _fragment_texts(data, offsets, length, reach)
        resolved_starts = chunk["settled"]
        is_unresolved = np.ones(len(data), bool)
        text_offsets = np.repeat(
            offsets[:-1], resolved_starts.value_lengths().fill_null(0).to_numpy()
        )
        is_unresolved[text_offsets + resolved_starts.flatten().to_numpy()] = False
        keep_mask = is_unresolved[offsets[row_indices] + fragments.starts]
        row_indices = row_indices[keep_mask]
        starts = fragments.starts[keep_mask]
        sizes = fragments.windows[keep_mask] + length - 1
        content = to_binary_array(
            data[concat_ranges(offsets[row_indices] + starts, sizes)],
            lengths_to_offsets(sizes),
        )
        yield pa.record_batch(
            {
                "key": chunk["key"].take(row_indices),
                "start": starts.astype(np.int32),
                "anchor": fragments.anchors[keep_mask],
                "data": content.cast(pa.binary()),
                "copies": chunk["copies"].take(row_indices),
            }
        )


def repeated_spans(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Yield repeated spans in distinct fragments (key, anchor, data, copies) sorted by anchor."""
    for block in _rebatch_by_anchor(batches):
        data, offsets = flatten_bytes(block["data"])
        sizes = np.diff(offsets)
        is_window_start = np.zeros(len(data), bool)
        is_window_start[concat_ranges(offsets[:-1], sizes - length + 1)] = True
        is_repeated = find_repeated_starts(data, is_window_start, length)
        # Identical fragments are suffix-sorted only once, so flag them using their copy count.
        is_repeated |= is_window_start & np.repeat(
            block["copies"].to_numpy() > 1, sizes
        )

        boundaries = np.flatnonzero(np.diff(is_repeated, prepend=False, append=False))
        run_starts = boundaries[::2]
        run_ends = boundaries[1::2]
        row_indices = np.searchsorted(offsets, run_starts, side="right") - 1
        yield pa.record_batch(
            {
                "key": block["key"].take(row_indices),
                "start": (run_starts - offsets[row_indices]).astype(np.int32),
                "end": (run_ends - offsets[row_indices] + length - 1).astype(np.int32),
            }
        )


def _iter_text_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield small chunks of rows, each with its flattened text bytes and offsets."""
    for batch in batches:
        for row_slice in iter_batch_slices(
            np.diff(flatten_bytes(batch["data"])[1]), _BYTES_PER_BATCH
        ):
            yield batch[row_slice], *flatten_bytes(batch["data"][row_slice])


def _fragment_texts(
    data: np.ndarray, offsets: np.ndarray, length: int, reach: int
) -> tuple:
    """Split multiple texts and return each fragment's source row index along with the fragments."""
    fragments_per_text = [
        split_into_fragments(text, length, reach)
        for text in np.split(data, offsets[1:-1])
    ]
    row_indices = np.repeat(
        np.arange(len(fragments_per_text)),
        [len(fragments.starts) for fragments in fragments_per_text],
    )
    return row_indices, TextFragments(
        *map(np.concatenate, zip(*fragments_per_text, strict=True))
    )


def _find_anchor_runs(
    data: np.ndarray, offset: int, length: int, reach: int
) -> tuple[np.ndarray, ...]:
    """Return the start and anchor hash of each run of windows that share an anchor position."""
    hashes = _hash_kgrams(data, length - reach + 1)
    minima = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    for step in _doubling_steps(1, reach):
        minima = np.minimum(minima[:-step], minima[step:])
    starts = np.flatnonzero(_differs_from_previous(minima))
    return offset + starts, hashes[minima[starts] & _POSITION_MASK].view(np.int64)


def _hash_kgrams(data: np.ndarray, k: int) -> np.ndarray:
    """Hash the ``k`` bytes at every position by combining hashes of doubling width."""
    width = 8 if k >= 8 else 1
    strided_view = np.ndarray(len(data) - width + 1, f"<u{width}", data, strides=1)
    hashes = strided_view.astype(np.uint64) * _HASH_MULTIPLIER
    for step in _doubling_steps(width, k):
        left = hashes[:-step]
        hashes = ((left ^ left >> np.uint64(29)) * _HASH_MULTIPLIER) + hashes[step:]
    return hashes


def _doubling_steps(width: int, target_width: int) -> Iterator[int]:
    while width < target_width:
        step = min(width, target_width - width)
        yield step
        width += step


def _differs_from_previous(values: np.ndarray) -> np.ndarray:
    """Return a mask of values that differ from the previous one. The first entry is always true."""
    return np.concatenate([[True], values[1:] != values[:-1]])


def _run_lengths(starts: np.ndarray, end: int) -> np.ndarray:
    return np.concatenate([starts[1:], [end]]) - starts


def _rebatch_by_anchor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by anchor into small blocks, keeping each anchor within one block."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        boundaries = np.append(
            np.flatnonzero(_differs_from_previous(rows["anchor"].to_numpy())), len(rows)
        )
        group_sizes = np.diff(flatten_bytes(rows["data"])[1][boundaries])
        group_slices = iter_batch_slices(group_sizes, _BYTES_PER_BATCH)
        blocks = [
            rows[boundaries[group_slice.start] : boundaries[group_slice.stop]]
            for group_slice in group_slices
        ]
        yield from blocks[:-1]
        pending = blocks[-1:]
    yield from pending
