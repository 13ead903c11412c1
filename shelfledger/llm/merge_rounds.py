"""Vectorised byte-pair encoding (BPE) and decoding of text batches using flat NumPy arrays.

The symbols of all distinct words are stored in one array. Each round finds every word's best-ranked
pair with a segmented minimum, merges its leftmost occurrence, and compacts the array, dropping
words with no mergeable pairs. Within each word, this matches SentencePiece's merge order.
"""

from __future__ import annotations

import heapq
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfledger.llm.piece_model import NO_MERGE, SPACE_MARK, PieceModel, pair_keys
from shelfledger.llm.ragged import (
    to_binary_array,
    flatten_bytes,
    lengths_to_offsets,
    concat_ranges,
)

# Each merge takes one round, so the vectorised cost is quadratic in word length. Words with more
# symbols than this use a priority queue, which applies the same merges in the same order.
_MAX_VECTORIZED_WORD_LENGTH = 256
_ESCAPED_BYTE_PATTERN = re.compile("[\udc80-\udcff]")


def encode(model: PieceModel, texts: pa.Array) -> pa.ListArray:
    """Encode each text as token ids. Null or empty texts produce an empty list."""
    texts = pc.replace_substring(
        _decode_utf8(texts.cast(pa.binary()).fill_null(b"")), SPACE_MARK, " "
    )
    prefixed = pc.if_else(
        pc.equal(texts, ""), "", pc.binary_join_element_wise(" ", texts, "")
    )
    data, text_offsets = flatten_bytes(prefixed)

    # No piece contains a space after a non-space character, so such a space is a word boundary.
    is_space = data == ord(" ")
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    words = to_binary_array(data, word_offsets).dictionary_encode()

    ids = _encode_words(model, words.dictionary).take(words.indices)
    return pa.ListArray.from_arrays(
        ids.offsets.take(np.searchsorted(word_offsets, text_offsets)), ids.values
    )


def decode(model: PieceModel, token_ids: pa.ListArray) -> pa.StringArray:
    """Decode each list of token ids to text. Null lists produce an empty string."""
    flat_ids = token_ids.flatten()
    ids = flat_ids.fill_null(-1).to_numpy()
    if len(ids) and not 0 <= ids.min() <= ids.max() < model.size:
        raise ValueError(f"token ids must be from 0 to {model.size - 1}")
    row_offsets = lengths_to_offsets(token_ids.value_lengths().fill_null(0).to_numpy())
    pieces = to_binary_array(model.surfaces, model.surface_offsets).take(flat_ids)
    data, piece_offsets = flatten_bytes(pieces)
    offsets = piece_offsets[row_offsets]

    # Strip the dummy prefix space added during encoding from each row's first non-empty piece.
    non_empty_rows = np.flatnonzero(np.diff(offsets))
    first_piece = (
        np.searchsorted(piece_offsets, offsets[non_empty_rows], side="right") - 1
    )
    prefix_offsets = offsets[non_empty_rows[model.starts_word[ids[first_piece]]]]
    return _decode_utf8(
        to_binary_array(
            np.delete(data, prefix_offsets),
            offsets - np.searchsorted(prefix_offsets, offsets),
        )
    )


def _decode_utf8(values: pa.Array) -> pa.StringArray:
    """Decode binary values as UTF-8, replacing each invalid byte with U+FFFD."""
    try:
        return values.cast(pa.string())
    except pa.ArrowInvalid:
        escaped = (
            value.decode(errors="surrogateescape") for value in values.to_pylist()
        )
        return pa.array(
            [
                _ESCAPED_BYTE_PATTERN.sub("\N{REPLACEMENT CHARACTER}", text)
                for text in escaped
            ]
        )


def _encode_words(model: PieceModel, words: pa.LargeBinaryArray) -> pa.ListArray:
    data, _ = flatten_bytes(words)
    code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.int32)
    offsets = lengths_to_offsets(
        pc.utf8_length(words.view(pa.large_string())).to_numpy()
    )
    indices, in_vocab = _look_up(model.characters, code_points)
    symbols = np.where(in_vocab, model.character_ids[indices], model.size + code_points)

    # Characters that are not adjacent in any piece never merge, so most long words can be split.
    is_boundary = np.ones(len(code_points) + 1, bool)
    is_boundary[1:-1] = ~_look_up(
        model.neighbours, pair_keys(code_points[:-1], code_points[1:])
    )[1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    starts = boundaries[:-1]
    lengths = np.diff(boundaries)

    is_short = lengths <= _MAX_VECTORIZED_WORD_LENGTH
    _merge_in_rounds(model, symbols, starts[is_short], lengths[is_short])
    for start, length in zip(starts[~is_short], lengths[~is_short], strict=True):
        _merge_by_queue(model, symbols[start : start + length])
    return _symbols_to_token_ids(model, symbols, offsets)


def _merge_in_rounds(
    model: PieceModel, result: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> None:
    """Apply BPE merges in place to the given words of ``result``. Removed symbols are set to -1."""
    positions = concat_ranges(starts, lengths)
    symbols = result[positions]
    # Rank and resulting token id for merging each symbol with the next one in its word.
    ranks, merged_ids = _look_up_merges(model, symbols, np.roll(symbols, -1))
    ranks[lengths_to_offsets(lengths)[1:] - 1] = NO_MERGE

    while len(symbols):
        offsets = lengths_to_offsets(lengths)
        best_keys = np.minimum.reduceat(
            pair_keys(ranks, np.arange(len(ranks))), offsets[:-1]
        )
        has_merge = best_keys >> 32 != NO_MERGE
        merge_idx = best_keys[has_merge] & 0xFFFFFFFF
        result[positions[merge_idx]] = symbols[merge_idx] = merged_ids[merge_idx]
        result[positions[merge_idx + 1]] = -1

        prev_idx = merge_idx[merge_idx > offsets[:-1][has_merge]] - 1
        ranks[prev_idx], merged_ids[prev_idx] = _look_up_merges(
            model, symbols[prev_idx], symbols[prev_idx + 1]
        )
        ranks[merge_idx] = NO_MERGE
        inner_idx = merge_idx[merge_idx + 2 < offsets[1:][has_merge]]
        ranks[inner_idx], merged_ids[inner_idx] = _look_up_merges(
            model, symbols[inner_idx], symbols[inner_idx + 2]
        )

        is_active = np.repeat(has_merge, lengths)
        is_active[merge_idx + 1] = False
        active_idx = np.flatnonzero(is_active)
        positions = positions[active_idx]
        symbols = symbols[active_idx]
        ranks = ranks[active_idx]
        merged_ids = merged_ids[active_idx]
        lengths = lengths[has_merge] - 1


def _merge_by_queue(model: PieceModel, word: np.ndarray) -> None:
    """Apply the same merges as ``_merge_in_rounds`` to one long word, using a priority queue."""
    length = len(word)
    next_idx = list(range(1, length + 1))
    prev_idx = list(range(-1, length))
    queue: list[tuple[int, ...]] = []

    def enqueue_pair(left: int, right: int) -> None:
        if 0 <= left and right < length:
            pair = int(word[left]), int(word[right])
            key = pair[0] << 32 | pair[1]
            pair_idx = model.pairs.searchsorted(key)
            if pair_idx < len(model.pairs) and model.pairs[pair_idx] == key:
                heapq.heappush(
                    queue,
                    (
                        int(model.pair_ranks[pair_idx]),
                        left,
                        right,
                        *pair,
                        int(pair_idx),
                    ),
                )

    for position in range(length):
        enqueue_pair(position, position + 1)
    while queue:
        _, left, right, left_symbol, right_symbol, pair_idx = heapq.heappop(queue)
        if word[left] == left_symbol and word[right] == right_symbol:
            word[left], word[right] = model.pair_ids[pair_idx], -1
            next_idx[left] = next_idx[right]
            prev_idx[next_idx[left]] = left
            enqueue_pair(prev_idx[left], left)
            enqueue_pair(left, next_idx[left])


def _symbols_to_token_ids(
    model: PieceModel, symbols: np.ndarray, offsets: np.ndarray
) -> pa.ListArray:
    """Return each word's ids, skipping removed symbols. Unknown characters use byte fallback."""
    is_unknown = symbols >= model.size
    code_points = (symbols[is_unknown] - model.size).astype("<u4")
    counts = (symbols >= 0).astype(np.int64)
    counts[is_unknown] = 1 + np.searchsorted(
        [0x80, 0x800, 0x10000], code_points, side="right"
    )
    ids = np.repeat(symbols, counts).astype(np.int32)
    utf8_bytes = code_points.tobytes().decode("utf-32-le").encode()
    ids[ids >= model.size] = model.byte_ids[np.frombuffer(utf8_bytes, np.uint8)]
    return pa.ListArray.from_arrays(
        lengths_to_offsets(counts)[offsets].astype(np.int32), ids
    )


def _look_up_merges(
    model: PieceModel, left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, ...]:
    indices, found = _look_up(model.pairs, pair_keys(left, right))
    return np.where(found, model.pair_ranks[indices], NO_MERGE), model.pair_ids[indices]


def _look_up(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Binary-search a sorted table, returning each key's index and a mask of the keys found."""
    indices = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return indices, table[indices] == keys
