"""Parse the vocabulary from a SentencePiece model file (a serialized protocol buffer)."""

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from enum import IntEnum

# Protobuf field numbers for the ModelProto, SentencePiece and TrainerSpec messages, respectively.
_PIECE, _TRAINER = 1, 2
_TEXT, _SCORE, _KIND = 1, 2, 3
_ALGORITHM = 3


class PieceType(IntEnum):
    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


class Algorithm(IntEnum):
    UNIGRAM = 1
    BPE = 2


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece vocabulary, stored as three parallel lists indexed by piece id."""

    texts: list[str]
    scores: list[float]
    kinds: list[PieceType]
    algorithm: Algorithm

    @classmethod
    def parse(cls, serialized: bytes) -> "PieceModel":
        """Parse a serialized SentencePiece model.

        Raises ``ValueError`` for word and character models, and for user-defined or unused pieces.
        """
        fields = list(_fields(serialized))
        pieces = [dict(_fields(value)) for number, value in fields if number == _PIECE]
        trainer = dict(
            _fields(b"".join(value for number, value in fields if number == _TRAINER))
        )
        kinds = [PieceType(piece.get(_KIND, PieceType.NORMAL)) for piece in pieces]
        if PieceType.USER_DEFINED in kinds or PieceType.UNUSED in kinds:
            raise ValueError(
                "models with user-defined or unused pieces are not supported"
            )
        return cls(
            texts=[piece[_TEXT].decode() for piece in pieces],
            scores=[
                struct.unpack("<f", piece.get(_SCORE, bytes(4)))[0] for piece in pieces
            ],
            kinds=kinds,
            algorithm=Algorithm(trainer.get(_ALGORITHM, Algorithm.UNIGRAM)),
        )

    def ids_of(self, kind: PieceType) -> dict[str, int]:
        """Return a mapping from text to id for the pieces of the given type."""
        pieces = enumerate(zip(self.texts, self.kinds))
        return {
            text: piece_id
            for piece_id, (text, piece_kind) in pieces
            if piece_kind == kind
        }


def _read_varint(data: bytes, pos: int) -> tuple[int, int]:
    value = shift = 0
    while data[pos] & 0x80:
        value |= (data[pos] & 0x7F) << shift
        pos, shift = pos + 1, shift + 7
    return value | data[pos] << shift, pos + 1


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and raw value of each field in a protobuf message."""
    pos = 0
    while pos < len(message):
        tag, pos = _read_varint(message, pos)
        number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, pos = _read_varint(message, pos)
        else:
            size, pos = (
                _read_varint(message, pos)
                if wire_type == 2
                else ({1: 8, 5: 4}[wire_type], pos)
            )
            value, pos = message[pos : pos + size], pos + size
        yield number, value
