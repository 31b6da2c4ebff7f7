"""Parse a SentencePiece model file and convert it to a `tokenizers` tokenizer."""

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from enum import IntEnum
from io import BytesIO
from typing import NamedTuple

from tokenizers import Regex, Tokenizer, decoders, models, normalizers, pre_tokenizers

# The marker that represents a space inside pieces.
METASPACE = "▁"

# Field numbers from SentencePiece's public `sentencepiece_model.proto`, one message per line.
_PIECES, _TRAINER, _NORMALISER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_ALGORITHM = 3
_SPACE_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_UNKNOWN_SURFACE = 44
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_TRIM_SPACES = 4
_ESCAPE_SPACES = 5


class TokenizerAlgorithm(IntEnum):
    """The subword segmentation algorithm of a model."""

    UNIGRAM = 1
    BPE = 2


class PieceType(IntEnum):
    """The type of a vocabulary piece."""

    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


class Piece(NamedTuple):
    """A vocabulary entry. Its token id is its index in the vocabulary."""

    text: str
    score: float
    kind: PieceType

    @property
    def name(self) -> str:
        """The token string. Pieces that must never match input get a leading space, as normalised text has no spaces."""
        return (
            f" {self.text}"
            if self.kind in (PieceType.UNKNOWN, PieceType.CONTROL, PieceType.UNUSED)
            else self.text
        )


@dataclass(frozen=True)
class PieceModel:
    """The vocabulary and settings from a model file that determine encoding and decoding."""

    pieces: tuple[Piece, ...]
    algorithm: TokenizerAlgorithm
    byte_fallback: bool
    unknown_surface: str
    character_map: bytes
    dummy_prefix: bool
    trim_spaces: bool

    @classmethod
    def parse(cls, data: bytes) -> "PieceModel":
        """Parse a model file. Raises `ValueError` unless it is a unigram or BPE model that prefixes words with the space marker."""
        fields = list(_iter_protobuf_fields(data))
        trainer_spec, normaliser_spec = (
            dict(_iter_protobuf_fields(dict(fields).get(field_number, b"")))
            for field_number in (_TRAINER, _NORMALISER)
        )
        if trainer_spec.get(_SPACE_AS_SUFFIX) or not normaliser_spec.get(
            _ESCAPE_SPACES, True
        ):
            raise ValueError(
                "Only models that put the space marker before a word are supported"
            )
        pieces = (
            dict(_iter_protobuf_fields(value))
            for field_number, value in fields
            if field_number == _PIECES
        )
        return cls(
            tuple(
                Piece(
                    p[_TEXT].decode(),
                    p.get(_SCORE, 0.0),
                    PieceType(p.get(_KIND, PieceType.NORMAL)),
                )
                for p in pieces
            ),
            algorithm=TokenizerAlgorithm(
                trainer_spec.get(_ALGORITHM, TokenizerAlgorithm.UNIGRAM)
            ),
            byte_fallback=bool(trainer_spec.get(_BYTE_FALLBACK, False)),
            unknown_surface=trainer_spec.get(_UNKNOWN_SURFACE, " ⁇ ".encode()).decode(),
            character_map=normaliser_spec.get(_CHARACTER_MAP, b""),
            dummy_prefix=bool(normaliser_spec.get(_DUMMY_PREFIX, True)),
            trim_spaces=bool(normaliser_spec.get(_TRIM_SPACES, True)),
        )

    def ids(self, *kinds: PieceType) -> list[int]:
        """Return the token ids of all pieces of the given types."""
        return [
            token_id
            for token_id, piece in enumerate(self.pieces)
            if piece.kind in kinds
        ]

    def spelling(self, piece: Piece) -> bytes:
        """Return the bytes that a piece decodes to, leaving space markers in place."""
        if piece.kind == PieceType.BYTE:
            return bytes([int(piece.text.strip("<>"), 16)])
        return (
            {PieceType.CONTROL: "", PieceType.UNKNOWN: self.unknown_surface}
            .get(piece.kind, piece.text)
            .encode()
        )

    @property
    def encodes_words_alone(self) -> bool:
        """Whether encoding each word independently is guaranteed to give the same ids as encoding the full text."""
        spans_words = any(
            METASPACE in piece.text.lstrip(METASPACE) for piece in self.pieces
        )
        has_marker = any(piece.text == METASPACE for piece in self.pieces)
        return (
            self.dummy_prefix and has_marker and not (self.character_map or spans_words)
        )

    def tokenizer(self) -> Tokenizer:
        """Build a tokenizer with the same token ids. Control piece strings in the input are treated as plain text."""
        tokenizer = Tokenizer(
            self._unigram()
            if self.algorithm == TokenizerAlgorithm.UNIGRAM
            else self._bpe()
        )
        steps = (
            [normalizers.Precompiled(self.character_map)] if self.character_map else []
        )
        if self.trim_spaces:
            steps.append(
                normalizers.Replace(Regex(rf"\A +|(?<= ) +|[ {METASPACE}]+\z"), "")
            )
        if self.dummy_prefix:
            steps.append(normalizers.Prepend(METASPACE))
        tokenizer.normalizer = normalizers.Sequence(
            [*steps, normalizers.Replace(" ", METASPACE)]
        )
        if user_defined := sorted(
            (self.pieces[i].text for i in self.ids(PieceType.USER_DEFINED)),
            key=len,
            reverse=True,
        ):
            escaped = (
                "".join(rf"\x{{{ord(character):x}}}" for character in text)
                for text in user_defined
            )
            # Spans between user-defined pieces are also looked up directly, so they must not match a byte piece's name.
            patterns = ["|".join(escaped), r"\A<(?=0x\h\h>\z)"]
            splits = [
                pre_tokenizers.Split(Regex(pattern), "isolated") for pattern in patterns
            ]
            tokenizer.pre_tokenizer = pre_tokenizers.Sequence(splits)

        tokenizer.decoder = decoders.Sequence(
            [
                decoders.Replace(self._unknown_name, self.unknown_surface),
                decoders.ByteFallback(),
                decoders.Fuse(),
                decoders.Strip(METASPACE, left=int(self.dummy_prefix)),
                decoders.Replace(METASPACE, " "),
            ]
        )
        return tokenizer

    @property
    def _unknown_name(self) -> str:
        return self.pieces[self.ids(PieceType.UNKNOWN)[0]].name

    def _unigram(self) -> models.Unigram:
        """Build the unigram model, scoring each byte piece below any other segmentation of its name."""
        penalty_score = 10 * min(-1.0, *(piece.score for piece in self.pieces))
        scores = [
            (piece.name, penalty_score if piece.kind == PieceType.BYTE else piece.score)
            for piece in self.pieces
        ]
        return models.Unigram(
            scores, self.ids(PieceType.UNKNOWN)[0], self.byte_fallback
        )

    def _bpe(self) -> models.BPE:
        """Build the BPE model, ranking merges by piece score.

        SentencePiece breaks score ties by applying the leftmost merge, so the first piece of a run keeps
        growing. Ranking tied merges by descending length of their left part reproduces this.
        """
        normal_scores = {
            text: score for text, score, kind in self.pieces if kind == PieceType.NORMAL
        }
        candidate_merges = (
            (text[:split_at], text[split_at:])
            for text in normal_scores
            for split_at in range(1, len(text))
        )
        merges = [
            (left, right)
            for left, right in candidate_merges
            if left in normal_scores and right in normal_scores
        ]
        merges.sort(key=lambda merge: (-normal_scores["".join(merge)], -len(merge[0])))
        return models.BPE(
            {piece.name: token_id for token_id, piece in enumerate(self.pieces)},
            merges,
            unk_token=self._unknown_name,
            fuse_unk=True,
            byte_fallback=self.byte_fallback,
            ignore_merges=bool(self.ids(PieceType.USER_DEFINED)),
        )


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | float | bytes]]:
    """Yield the field number and value of each field in a protobuf message."""
    stream = BytesIO(message)

    def read_bytes(count: int) -> bytes:
        if count > len(message) - stream.tell():
            raise ValueError("The model file is cut off")
        return stream.read(count)

    def read_varint() -> int:
        byte = read_bytes(1)[0]
        return byte if byte < 0x80 else byte - 0x80 + (read_varint() << 7)

    readers = {
        0: read_varint,
        1: lambda: read_bytes(8),
        2: lambda: read_bytes(read_varint()),
        5: lambda: struct.unpack("<f", read_bytes(4))[0],
    }
    while stream.tell() < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type not in readers:
            raise ValueError("This is not a SentencePiece model file")
        yield field_number, readers[wire_type]()
