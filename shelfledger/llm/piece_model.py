"""Load a SentencePiece BPE model into lookup tables for vectorised encoding and decoding."""

from __future__ import annotations

import os
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from shelfledger.llm.ragged import lengths_to_offsets

DEFAULT_MODEL_FILE = "piece_bpe_32k.model"
# SentencePiece's whitespace marker.
SPACE_MARK = "▁"
NO_MERGE = np.iinfo(np.int32).max

_NUM_CODE_POINTS = 0x110000
_Piece = ModelProto.SentencePiece


class UnsupportedModelError(ValueError):
    """Raised when a model needs an unsupported feature and would produce incorrect token ids."""


@dataclass(frozen=True)
class PieceModel:
    """Lookup tables for a BPE model.

    A symbol is a piece id, or ``size`` plus the code point for an out-of-vocabulary character.
    Table sizes are bounded by the vocabulary size times the maximum piece length.
    """

    size: int
    # Sorted code points of the single-character pieces, and their token ids.
    characters: np.ndarray
    character_ids: np.ndarray
    # Sorted pair keys of the code points that are adjacent in at least one piece.
    neighbours: np.ndarray
    # Sorted keys of mergeable symbol pairs, with each merged piece's score rank and token id.
    pairs: np.ndarray
    pair_ranks: np.ndarray
    pair_ids: np.ndarray
    # Byte fallback token id for each byte value.
    byte_ids: np.ndarray
    # Decoded bytes for each id, and whether they have a leading space to strip at the start of a text.
    surfaces: np.ndarray
    surface_offsets: np.ndarray
    starts_word: np.ndarray


def pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right


def load_piece_model(path: str | None = None) -> PieceModel:
    """Load a model file on the driver. Defaults to ``$TOKENIZER_DIR/piece_bpe_32k.model``."""
    model_file = (
        Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_FILE)
    )
    proto = ModelProto.FromString(model_file.read_bytes())
    _require_supported(proto)

    vocab_size = len(proto.pieces)
    vocab = {
        piece.piece.replace(SPACE_MARK, " "): id_
        for id_, piece in enumerate(proto.pieces)
        if piece.type == _Piece.NORMAL
    }
    symbols = {char: vocab_size + ord(char) for text in vocab for char in text} | vocab
    # Equal scores must share a rank, because ties are broken by merging the leftmost pair first.
    _, ranks = np.unique([-piece.score for piece in proto.pieces], return_inverse=True)
    left, right, merged_ids = _sorted_columns(
        (symbols[text[:split_idx]], symbols[text[split_idx:]], id_)
        for text, id_ in vocab.items()
        for split_idx in range(1, len(text))
        if text[:split_idx] in symbols and text[split_idx:] in symbols
    )
    char_pieces = _sorted_columns(
        (ord(text), id_) for text, id_ in vocab.items() if len(text) == 1
    )
    bigrams = _sorted_columns(
        {pair for text in vocab for pair in pairwise(map(ord, text))}
    )
    surfaces = [
        _decode_piece(piece, proto.trainer_spec.unk_surface) for piece in proto.pieces
    ]
    byte_ids = [
        id_ for id_, piece in enumerate(proto.pieces) if piece.type == _Piece.BYTE
    ]
    return PieceModel(
        size=vocab_size,
        characters=char_pieces[0],
        character_ids=char_pieces[1],
        neighbours=pair_keys(*bigrams),
        pairs=pair_keys(left, right),
        pair_ranks=ranks[merged_ids].astype(np.int32),
        pair_ids=merged_ids,
        byte_ids=np.array(sorted(byte_ids, key=surfaces.__getitem__), np.int32),
        surfaces=np.frombuffer(b"".join(surfaces), np.uint8),
        surface_offsets=lengths_to_offsets(
            np.array([len(surface) for surface in surfaces])
        ),
        starts_word=np.array(
            [piece.piece.startswith(SPACE_MARK) for piece in proto.pieces]
        ),
    )


def _sorted_columns(rows) -> np.ndarray:
    return np.ascontiguousarray(np.array(sorted(rows), np.int32).T)


def _decode_piece(piece: _Piece, unk_surface: str) -> bytes:
    if piece.type == _Piece.BYTE:
        return bytes([int(piece.piece.strip("<>"), 16)])
    if piece.type == _Piece.UNKNOWN:
        return unk_surface.encode()
    return (
        b""
        if piece.type == _Piece.CONTROL
        else piece.piece.replace(SPACE_MARK, " ").encode()
    )


def _require_supported(proto: ModelProto) -> None:
    trainer = proto.trainer_spec
    normalizer = proto.normalizer_spec
    piece_types = {piece.type for piece in proto.pieces}
    checks = {
        "is not a BPE model": trainer.model_type != TrainerSpec.BPE,
        "has no byte fallback": not trainer.byte_fallback,
        "rewrites characters": normalizer.precompiled_charsmap
        or proto.denormalizer_spec.precompiled_charsmap,
        "collapses white space": normalizer.remove_extra_whitespaces,
        "adds no leading space": not normalizer.add_dummy_prefix,
        "has user-defined or unused pieces": piece_types
        & {_Piece.USER_DEFINED, _Piece.UNUSED},
        "has pieces that span words": any(
            SPACE_MARK in piece.piece.lstrip(SPACE_MARK) for piece in proto.pieces
        ),
    }
    if errors := [message for message, failed in checks.items() if failed]:
        raise UnsupportedModelError(f"the model {' and '.join(errors)}")
