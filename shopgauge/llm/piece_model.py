"""Parse a SentencePiece model file and convert it to a Hugging Face tokenizer."""

import struct
from collections import defaultdict
from dataclasses import dataclass
from enum import IntEnum
from typing import NamedTuple

from tokenizers import Regex, Tokenizer, decoders, models, normalizers, pre_tokenizers

SPACE_MARKER = "\u2581"

# Field numbers and model types of the public sentencepiece_model.proto.
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE = 3
_MARKER_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_UNKNOWN_SURFACE = 44
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_TRIM_SPACES = 4
_ESCAPE_SPACES = 5
_UNIGRAM, _BPE = 1, 2

# Append to a model file to disable normalization: protobuf uses the last value of a duplicate field.
IDENTITY_NORMALIZER_SPEC = bytes([_NORMALIZER << 3 | 2, 6]) + bytes(
    [_CHARACTER_MAP << 3 | 2, 0, _DUMMY_PREFIX << 3, 0, _TRIM_SPACES << 3, 0]
)


class PieceType(IntEnum):
    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


class Piece(NamedTuple):
    text: str
    score: float
    kind: PieceType


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while offset < len(message):
        value |= (message[offset] & 0x7F) << shift
        offset, shift = offset + 1, shift + 7
        if message[offset - 1] < 0x80:
            return value, offset
    raise ValueError("the model file is cut short")


def _parse_fields(message: bytes) -> dict[int, list]:
    """Parse a protobuf message into values by field number: ints for varints, otherwise bytes."""
    fields, offset = defaultdict(list), 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        field_number, wire_type = divmod(tag, 8)
        if wire_type not in (0, 1, 2, 5):
            raise ValueError("not a SentencePiece model file")
        if wire_type == 0:
            value, offset = _read_varint(message, offset)
        else:
            size, offset = (
                _read_varint(message, offset)
                if wire_type == 2
                else ({1: 8, 5: 4}[wire_type], offset)
            )
            value = message[offset : offset + size]
            offset = offset + size
        fields[field_number].append(value)
    if offset > len(message):
        raise ValueError("the model file is cut short")
    return fields


def _parse_singular_fields(*messages: bytes) -> dict:
    return {
        number: values[-1]
        for number, values in _parse_fields(b"".join(messages)).items()
    }


def _parse_piece(message: bytes) -> Piece:
    fields = _parse_singular_fields(message)
    (score,) = struct.unpack("<f", fields.get(_SCORE, bytes(4)))
    return Piece(
        fields[_TEXT].decode(), score, PieceType(fields.get(_KIND, PieceType.NORMAL))
    )


@dataclass(frozen=True)
class PieceModel:
    """SentencePiece vocabulary and encoding settings. A piece's ID is its index in `pieces`."""

    pieces: list[Piece]
    unigram: bool
    byte_fallback: bool
    unknown_surface: str
    character_map: bytes
    dummy_prefix: bool
    trim_spaces: bool

    @classmethod
    def parse(cls, content: bytes) -> "PieceModel":
        """Parse a model, raising ValueError unless it is unigram or BPE with word-start markers."""
        fields = _parse_fields(content)
        trainer = _parse_singular_fields(*fields[_TRAINER])
        normalizer = _parse_singular_fields(*fields[_NORMALIZER])
        model_type = trainer.get(_MODEL_TYPE, _UNIGRAM)
        if not fields[_PIECES] or model_type not in (_UNIGRAM, _BPE):
            raise ValueError("only unigram and BPE models are supported")
        if trainer.get(_MARKER_AS_SUFFIX) or not normalizer.get(_ESCAPE_SPACES, True):
            raise ValueError(
                "only models that put a marker before each word are supported"
            )
        return cls(
            pieces=[_parse_piece(message) for message in fields[_PIECES]],
            unigram=model_type == _UNIGRAM,
            byte_fallback=bool(trainer.get(_BYTE_FALLBACK)),
            unknown_surface=trainer.get(_UNKNOWN_SURFACE, " \u2047 ".encode()).decode(),
            character_map=normalizer.get(_CHARACTER_MAP, b""),
            dummy_prefix=bool(normalizer.get(_DUMMY_PREFIX, True)),
            trim_spaces=bool(normalizer.get(_TRIM_SPACES, True)),
        )

    def normalizer(self) -> normalizers.Normalizer:
        """Build the normalizer applied to the full text before tokenization."""
        steps = (
            [normalizers.Precompiled(self.character_map)] if self.character_map else []
        )
        if self.trim_spaces:
            steps.append(normalizers.Replace(Regex(" {2,}"), " "))
            steps.append(normalizers.Replace(Regex(r"\A | \z"), ""))
        if self.dummy_prefix:
            steps.append(normalizers.Prepend(" "))
        return normalizers.Sequence(steps)

    def _names(self) -> list[str]:
        """Return tokens by ID. Reserved tokens get a space prefix, which escaped text never matches."""
        reserved = (PieceType.UNKNOWN, PieceType.CONTROL, PieceType.UNUSED)
        return [
            f" {text}" if kind in reserved else text for text, _, kind in self.pieces
        ]

    def _merges(self) -> list[tuple[str, str]]:
        """Return all valid BPE merges in descending score order.

        SentencePiece breaks ties by merging the leftmost pair, so longer left pieces rank first.
        """
        scores = {
            text: score for text, score, kind in self.pieces if kind == PieceType.NORMAL
        }
        splits = ((text[:i], text[i:]) for text in scores for i in range(1, len(text)))
        merges = [
            (left, right)
            for left, right in splits
            if left in scores and right in scores
        ]
        return sorted(merges, key=lambda pair: (-scores["".join(pair)], -len(pair[0])))

    def _model(self, tokens: list[str], unk_id: int) -> models.Model:
        if not self.unigram:
            return models.BPE(
                {token: token_id for token_id, token in enumerate(tokens)},
                self._merges(),
                unk_token=tokens[unk_id],
                fuse_unk=True,
                byte_fallback=self.byte_fallback,
            )
        # Penalize byte tokens so that literal text like "<0x41>" scores higher as six characters.
        byte_score = 7 * min(score for _, score, _ in self.pieces) - 1
        scores = [
            byte_score if kind == PieceType.BYTE else score
            for _, score, kind in self.pieces
        ]
        return models.Unigram(list(zip(tokens, scores)), unk_id, self.byte_fallback)

    def tokenizer(self) -> Tokenizer:
        """Build a tokenizer with this model's token IDs. Apply `normalizer` to its input first."""
        tokens = self._names()
        tokens_by_type = defaultdict(list)
        for token, piece in zip(tokens, self.pieces):
            tokens_by_type[piece.kind].append(token)
        (unk_token,) = tokens_by_type[PieceType.UNKNOWN]

        tokenizer = Tokenizer(self._model(tokens, tokens.index(unk_token)))
        tokenizer.pre_tokenizer = pre_tokenizers.Metaspace(
            SPACE_MARKER, "never", split=False
        )
        tokenizer.add_tokens(tokens_by_type[PieceType.USER_DEFINED])
        tokenizer.add_special_tokens(tokens_by_type[PieceType.CONTROL])
        tokenizer.encode_special_tokens = True
        steps = [
            decoders.ByteFallback(),
            decoders.Fuse(),
            decoders.Replace(unk_token, self.unknown_surface),
            decoders.Strip(SPACE_MARKER, left=int(self.dummy_prefix)),
            decoders.Metaspace(SPACE_MARKER, "never"),
        ]
        tokenizer.decoder = decoders.Sequence(steps)
        return tokenizer
