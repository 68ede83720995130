"""Load the vocabulary and settings from a SentencePiece model file."""

from collections.abc import Iterator
from functools import cached_property
from pathlib import Path

import sentencepiece

WORD_BOUNDARY_MARKER = "▁"

# Field numbers and enum values from the public SentencePiece protobuf schema.
_PIECE, _TRAINER, _NORMALISER = 1, 2, 3
_PIECE_TYPE = _MODEL_TYPE = _ADDS_PREFIX = 3
_SPACE_AS_SUFFIX = 24
_UNIGRAM, _BPE = 1, 2
_NORMAL = 1
_USER_DEFINED = 4
_UNUSED = 5
_BYTE = 6


class PieceModel:
    """A unigram or BPE model with no unused pieces. Word boundary markers are stored as plain spaces.

    `surfaces` maps each id to its bytes, and `ids` maps each piece that can be matched in a text to its id.
    `user_defined` holds the ids of user-defined pieces, such as markup or chat turn delimiters.
    """

    def __init__(self, model_file: str) -> None:
        self._proto = Path(model_file).read_bytes()
        fields = list(_iter_protobuf_fields(self._proto))
        trainer_spec, normalizer_spec = (
            dict(_iter_protobuf_fields(dict(fields).get(number, b"")))
            for number in (_TRAINER, _NORMALISER)
        )
        piece_types = [
            dict(_iter_protobuf_fields(piece)).get(_PIECE_TYPE, _NORMAL)
            for number, piece in fields
            if number == _PIECE
        ]
        model_type = trainer_spec.get(_MODEL_TYPE, _UNIGRAM)
        if model_type not in (_UNIGRAM, _BPE) or trainer_spec.get(_SPACE_AS_SUFFIX):
            raise ValueError(
                f"{model_file} is no unigram or BPE model with word marks in front"
            )
        if _UNUSED in piece_types:
            raise ValueError(f"{model_file} has unused pieces")

        processor = sentencepiece.SentencePieceProcessor(model_proto=self._proto)
        self.is_bpe = model_type == _BPE
        self.adds_prefix = bool(normalizer_spec.get(_ADDS_PREFIX, True))
        self.unknown_id = processor.unk_id()
        self.scores = processor.get_score(list(range(len(piece_types))))
        self.user_defined = {
            piece_id
            for piece_id, piece_type in enumerate(piece_types)
            if piece_type == _USER_DEFINED
        }
        self.surfaces = []
        self.ids = {}
        self.byte_ids = {}
        for piece_id, (piece, piece_type) in enumerate(
            zip(processor.id_to_piece(list(range(len(piece_types)))), piece_types)
        ):
            if piece_type in (_NORMAL, _USER_DEFINED):
                surface = piece.replace(WORD_BOUNDARY_MARKER, " ").encode()
                self.ids[surface] = piece_id
            elif piece_type == _BYTE:
                surface = bytes.fromhex(piece[3:-1])
                self.byte_ids[surface[0]] = piece_id
            else:
                surface = processor.decode([piece_id]).encode()
            self.surfaces.append(surface)

    def normalise(self, content: bytes) -> bytes:
        """Apply the model's text normalization. Invalid UTF-8 bytes are replaced with U+FFFD."""
        return self._normaliser.normalize(content).replace(
            WORD_BOUNDARY_MARKER.encode(), b" "
        )

    def spell(self, character: bytes) -> list[int]:
        """Encode an out-of-vocabulary character using byte fallback if available, or the unknown id otherwise."""
        if not self.byte_ids:
            return [self.unknown_id]
        return [
            self.byte_ids[byte]
            for byte in character.replace(b" ", WORD_BOUNDARY_MARKER.encode())
        ]

    @cached_property
    def _normaliser(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self._proto)


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield (field number, value) pairs from a protobuf message.

    This is needed because the sentencepiece library does not expose the model type.
    """
    position = 0
    while position < len(message):
        tag, position = _read_varint(message, position)
        if tag & 7 == 0:
            value, position = _read_varint(message, position)
        else:
            size, position = (
                _read_varint(message, position)
                if tag & 7 == 2
                else ({1: 8, 5: 4}[tag & 7], position)
            )
            value = message[position : position + size]
            position = position + size
        yield tag >> 3, value


def _read_varint(message: bytes, position: int) -> tuple[int, int]:
    value = shift = 0
    while message[position] & 0x80:
        value = value | (message[position] & 0x7F) << shift
        shift = shift + 7
        position = position + 1
    return value | message[position] << shift, position + 1
