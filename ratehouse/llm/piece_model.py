"""Parser for the pieces, scores and settings in a SentencePiece model file (Kudo and Richardson, EMNLP 2018)."""

from __future__ import annotations

import math
import os
import struct
from collections import defaultdict
from dataclasses import dataclass
from enum import IntEnum

# Model file loaded from the TOKENIZER_DIR directory when no path is given.
DEFAULT_MODEL_FILE = "piece_bpe_32k.model"

# The character that represents a space inside pieces.
SPACE_MARKER = "▁"

_UNIGRAM, _BPE = 1, 2


class PieceType(IntEnum):
    """Piece types, numbered as in the SentencePiece protobuf schema."""

    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece model with pieces indexed by id. Scores are log-probabilities, or merge priorities for BPE."""

    pieces: tuple[str, ...]
    scores: tuple[float, ...]
    kinds: tuple[int, ...]
    is_bpe: bool
    adds_prefix: bool
    squeezes_spaces: bool
    character_map: bytes

    @classmethod
    def load(cls, path: str | None = None) -> PieceModel:
        """Load a unigram or BPE model from a local file. The model is serialised with the tasks that use it."""
        with open(
            path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_FILE), "rb"
        ) as file:
            return cls.parse(file.read())

    @classmethod
    def parse(cls, content: bytes) -> PieceModel:
        """Parse a serialised model. Raise ValueError for unsupported features rather than encode text incorrectly."""
        model = _parse_fields(content)
        entries = [_parse_last_values(entry) for entry in model[1]]
        trainer_spec = _parse_last_values(b"".join(model[2]))
        normaliser_spec = _parse_last_values(b"".join(model[3]))
        piece_types = tuple(entry.get(3, PieceType.NORMAL.value) for entry in entries)
        feature_checks = {
            "a type other than unigram or BPE": trainer_spec.get(3, _UNIGRAM)
            not in (_UNIGRAM, _BPE),
            "a denormaliser": _parse_last_values(b"".join(model[5])).get(2),
            "unmarked or trailing spaces": not normaliser_spec.get(5, True)
            or trainer_spec.get(24),
            "user-defined or unused pieces": {PieceType.USER_DEFINED, PieceType.UNUSED}
            & set(piece_types),
        }
        if unsupported := [
            feature for feature, is_used in feature_checks.items() if is_used
        ]:
            raise ValueError(f"models with {', '.join(unsupported)} are not supported")
        return cls(
            pieces=tuple(entry[1].decode() for entry in entries),
            scores=tuple(entry.get(2, 0.0) for entry in entries),
            kinds=piece_types,
            is_bpe=trainer_spec.get(3) == _BPE,
            adds_prefix=bool(normaliser_spec.get(3, True)),
            squeezes_spaces=bool(normaliser_spec.get(4, True)),
            character_map=normaliser_spec.get(2, b""),
        )

    def ids(self, piece_type: PieceType) -> dict[str, int]:
        """Return a piece-to-id mapping for pieces of the given type."""
        return {
            piece: piece_id
            for piece_id, piece in enumerate(self.pieces)
            if self.kinds[piece_id] == piece_type
        }

    def log_probabilities(self) -> list[float]:
        """Return each piece's unigram log-probability. BPE models only rank pieces, so Zipf's law is used instead."""
        if not self.is_bpe:
            return list(self.scores)
        ranked_ids = sorted(
            self.ids(PieceType.NORMAL).values(),
            key=lambda piece_id: -self.scores[piece_id],
        )
        harmonic_sum = sum(1 / rank for rank in range(1, len(ranked_ids) + 1))
        log_prob_by_id = {
            piece_id: -math.log(rank * harmonic_sum)
            for rank, piece_id in enumerate(ranked_ids, start=1)
        }
        return [
            log_prob_by_id.get(piece_id, 0.0) for piece_id in range(len(self.pieces))
        ]


def _parse_last_values(message: bytes) -> dict:
    return {
        field_number: values[-1]
        for field_number, values in _parse_fields(message).items()
    }


def _parse_fields(message: bytes) -> dict[int, list]:
    """Parse a protobuf message into values by field number. Model files hold only integers, floats and byte strings."""
    fields, offset = defaultdict(list), 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        if tag & 7 == 5:
            (value,), offset = struct.unpack_from("<f", message, offset), offset + 4
        else:
            value, offset = _read_varint(message, offset)
            if tag & 7 == 2:
                value, offset = message[offset : offset + value], offset + value
        fields[tag >> 3].append(value)
    return fields


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while message[offset] & 0x80:
        value = value | (message[offset] & 0x7F) << shift
        shift = shift + 7
        offset = offset + 1
    return value | message[offset] << shift, offset + 1
