"""Array representation of a SentencePiece vocabulary."""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece

from weekledger.llm.arrays import RaggedArray
from weekledger.llm.merges import BpeMerges
from weekledger.llm.texts import Pretokens, code_points

# SentencePiece's space marker, and the penalty it subtracts from the lowest piece score for an unknown character.
_SPACE_MARKER = "▁"
_UNKNOWN_PENALTY = 10.0


class Vocabulary(NamedTuple):
    """The normal pieces with their ids and scores, the 256 byte fallback ids, and the decoded bytes for each id.

    The best segmentation maximizes the sum of unigram scores, with ties broken by the longest last piece. BPE models
    also have ``merges``, which exclude pairs of adjacent pieces that BPE would never produce.
    """

    pieces: RaggedArray
    ids: np.ndarray
    scores: np.ndarray
    byte_ids: np.ndarray
    spellings: pa.Array
    merges: BpeMerges | None

    @property
    def longest(self) -> int:
        return int(self.pieces.lengths.max())

    @property
    def unknown_score(self) -> float:
        return float(self.scores.min()) - _UNKNOWN_PENALTY


def load_vocabulary(model_file: str) -> Vocabulary:
    """Load a model that has byte fallback and no pieces spanning word boundaries. Normalization rules are ignored.

    BPE models are detected by their integer scores, which are negated ranks.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    normal_pieces, byte_ids, piece_bytes = {}, {}, []
    for piece_id in range(model.get_piece_size()):
        piece = model.id_to_piece(piece_id).replace(_SPACE_MARKER, " ")
        if model.is_byte(piece_id):
            piece_bytes.append(bytes.fromhex(piece[3:5]))
            byte_ids[piece_bytes[-1][0]] = piece_id
        elif model.is_control(piece_id) or model.is_unused(piece_id):
            piece_bytes.append(b"")
        elif model.is_unknown(piece_id):
            piece_bytes.append("�".encode())
        else:
            piece_bytes.append(piece.encode())
            normal_pieces[piece_id] = piece
    if len(byte_ids) != 256 or any(
        re.search("[^ ] ", piece) for piece in normal_pieces.values()
    ):
        raise ValueError(
            f"{model_file} lacks byte fallback, or has pieces that reach across words"
        )
    scores = [model.get_score(piece_id) for piece_id in normal_pieces]
    return Vocabulary(
        pieces=code_points(pa.array(list(normal_pieces.values()))),
        ids=np.array(list(normal_pieces), dtype=np.int32),
        scores=np.array(scores),
        byte_ids=np.array([byte_ids[byte] for byte in range(256)], dtype=np.int32),
        spellings=pa.array(piece_bytes, pa.large_binary()),
        merges=(
            BpeMerges.of(list(normal_pieces.values()), scores)
            if all(map(float.is_integer, scores))
            else None
        ),
    )


def pretokenize_with_prefix_space(texts: pa.Array) -> Pretokens:
    """Prepend a space to each non-empty text, as SentencePiece does, then split it into pre-tokens."""
    return Pretokens.of(
        pc.if_else(
            pc.equal(texts, ""), texts, pc.binary_replace_slice(texts, 0, 0, " ")
        )
    )


def utf8_lengths(codepoints: np.ndarray) -> np.ndarray:
    return 1 + np.searchsorted([0x80, 0x800, 0x10000], codepoints, side="right")
