"""Load the vocabulary from a SentencePiece model file."""

import os
import struct
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from pathlib import Path

import sentencepiece

DEFAULT_FILE = "piece_bpe_32k.model"

_SPACE = "\u2581"
# Field numbers and enum values from the SentencePiece protobuf schema.
_PIECES, _TRAINER, _NORMALISER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_ALGORITHM, _UNIGRAM, _BPE = 3, 1, 2
_CHARACTER_MAP, _LEADING_SPACE, _SQUEEZE_SPACES = 2, 3, 4
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece vocabulary, with ``pieces``, ``scores`` and ``kinds`` indexed by token id.

    Pieces are stored as decoded UTF-8 bytes, with the space marker replaced by a plain space.
    ``normaliser`` holds the serialised model if normalisation involves more than a leading space.
    """

    pieces: tuple[bytes, ...]
    scores: tuple[float, ...]
    kinds: tuple[int, ...]
    is_bpe: bool
    adds_leading_space: bool
    normaliser: bytes | None = None

    @classmethod
    def load(cls, path: str | None = None) -> "PieceModel":
        """Load a local model file, defaulting to ``DEFAULT_FILE`` in ``$TOKENIZER_DIR``.

        Unigram and BPE models are supported, unless they have user-defined or unused pieces.
        """
        model_proto = Path(
            path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
        ).read_bytes()
        fields = list(_iter_protobuf_fields(model_proto))
        entries = [
            dict(_iter_protobuf_fields(value))
            for field_number, value in fields
            if field_number == _PIECES
        ]
        trainer_spec, normaliser_spec = (
            dict(_iter_protobuf_fields(dict(fields)[n]))
            for n in (_TRAINER, _NORMALISER)
        )
        algorithm = trainer_spec.get(_ALGORITHM, _UNIGRAM)
        kinds = tuple(entry.get(_KIND, NORMAL) for entry in entries)
        if algorithm not in (_UNIGRAM, _BPE) or {USER_DEFINED, UNUSED} & set(kinds):
            raise ValueError(
                "Expected a unigram or BPE model with ordinary pieces only."
            )
        needs_normaliser = normaliser_spec.get(_CHARACTER_MAP) or normaliser_spec.get(
            _SQUEEZE_SPACES, True
        )
        return cls(
            pieces=tuple(
                map(_decode_piece, (entry[_TEXT].decode() for entry in entries), kinds)
            ),
            scores=tuple(
                struct.unpack("<f", entry.get(_SCORE, bytes(4)))[0] for entry in entries
            ),
            kinds=kinds,
            is_bpe=algorithm == _BPE,
            adds_leading_space=bool(normaliser_spec.get(_LEADING_SPACE, True)),
            normaliser=model_proto if needs_normaliser else None,
        )

    def ids_of_kind(self, kind: int) -> dict[bytes, int]:
        """Return a mapping from piece to token id for all pieces of the given kind."""
        return {
            self.pieces[id_]: id_
            for id_, piece_kind in enumerate(self.kinds)
            if piece_kind == kind
        }

    def normalise(self, texts: Iterable[str]) -> list[bytes]:
        """Apply the model's normalisation and return each text as UTF-8 bytes with plain spaces."""
        if self.normaliser:
            processor = sentencepiece.SentencePieceProcessor(
                model_proto=self.normaliser
            )
            texts = map(processor.normalize, texts)
        elif self.adds_leading_space:
            texts = (text and " " + text for text in texts)
        return [text.replace(_SPACE, " ").encode() for text in texts]


def _decode_piece(piece: str, kind: int) -> bytes:
    if kind == BYTE:
        return bytes.fromhex(piece[3:5])
    return {NORMAL: piece.replace(_SPACE, " "), UNKNOWN: "\ufffd", CONTROL: ""}[
        kind
    ].encode()


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and raw value of each field in a protobuf message."""
    position = 0

    def read_varint() -> int:
        nonlocal position
        value = shift = 0
        while True:
            byte = message[position]
            value, shift, position = (
                value | (byte & 0x7F) << shift,
                shift + 7,
                position + 1,
            )
            if byte < 0x80:
                return value

    while position < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            length = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            position += length
            yield field_number, message[position - length : position]
