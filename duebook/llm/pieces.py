"""Batched, multithreaded SentencePiece encoding and decoding using the `tokenizers` library.

The model file is read once on the driver and serialised with the tasks. If the model encodes words
independently, each task caches the token ids of distinct words. The time saved pays for validating every full text's
ids against the `sentencepiece` library and for a round-trip check. No shuffle is required.
"""

import os
import re
from array import array
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from duebook.llm.columns import with_struct_fields
from duebook.llm.piece_model import METASPACE, PieceType, PieceModel
from duebook.llm.tasks import as_text, limit_arrow_batch_size, texts_to_bytes

# A task clears its encoding cache once the estimated size exceeds this limit.
MAX_CACHE_BYTES = 96_000_000
_BYTES_PER_CACHE_ENTRY = 150
_SEGMENT_BATCH_SIZE = 16_384
_WORDS_PER_LINE = 32

# Matches the first space after a word, unless it ends the text. The next word's space marker replaces it.
_WORD_SEPARATOR_PATTERN = re.compile(rf" (?<=[^ {METASPACE}] )(?!\Z)")


@dataclass(frozen=True)
class Codec:
    """A serialisable form of a SentencePiece model for use on executors."""

    model_file: bytes
    tokenizer_json: str
    by_word: bool
    dummy_prefix: bool
    spellings: pa.Array
    starts_word: np.ndarray
    control_ids: frozenset[int]
    threads: int

    @classmethod
    def load(cls, path: str | Path, threads: int = 2) -> "Codec":
        """Load and convert the model at `path`. `threads` is the number of threads per task."""
        data = Path(path).read_bytes()
        model = PieceModel.parse(data)
        return cls(
            model_file=data,
            tokenizer_json=model.tokenizer().to_str(),
            by_word=model.encodes_words_alone,
            dummy_prefix=model.dummy_prefix,
            spellings=pa.array(list(map(model.spelling, model.pieces)), pa.binary()),
            starts_word=np.array(
                [piece.text.startswith(METASPACE) for piece in model.pieces]
            ),
            control_ids=frozenset(model.ids(PieceType.CONTROL)),
            threads=threads,
        )

    def spell(self, token_ids: pa.ListArray) -> list[bytes]:
        """Decode each list of in-vocabulary token ids to bytes by direct vocabulary lookup."""
        pieces = pa.ListArray.from_arrays(
            token_ids.offsets, self.spellings.take(token_ids.values)
        )
        marker = METASPACE.encode()
        joined = pc.binary_join(pieces, b"").to_pylist()
        return [
            data.removeprefix(marker * self.dummy_prefix).replace(marker, b" ")
            for data in joined
        ]

    def tokenizer(self) -> Tokenizer:
        """Deserialise the tokenizer. `tokenizers` sizes its thread pool once per process, on first use."""
        os.environ.setdefault("RAYON_NUM_THREADS", str(self.threads))
        return Tokenizer.from_str(self.tokenizer_json)


def encode(docs: DataFrame, codec: Codec) -> DataFrame:
    """Tokenize each `text` without BOS or EOS tokens, adding `token_ids`, `n_tokens` and two validation flags.

    `parity` is true if the `sentencepiece` library gives the same ids for the full text, and `round_trip` if they decode
    back to it. Round trips fail when normalisation changes the text, and a literal `▁` always decodes to a space. Null
    text is treated as empty and has no tokens. Rows are encoded independently and never truncated. Empty input gives empty output.
    """
    limit_arrow_batch_size(docs.sparkSession)

    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _Encoder(codec)
        return (
            encoder.encode(list(map(as_text, texts_to_bytes(texts))))
            for texts in batches
        )

    return_schema = (
        "token_ids ARRAY<INT>, n_tokens BIGINT, parity BOOLEAN, round_trip BOOLEAN"
    )
    return with_struct_fields(
        docs, arrow_udf(encode_batches, return_schema)(col("text").cast("string"))
    )


def decode(df: DataFrame, codec: Codec, output_col: str = "text") -> DataFrame:
    """Decode each row's `token_ids` into `output_col`. Null, control and out-of-vocabulary ids are skipped."""
    limit_arrow_batch_size(df.sparkSession)

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = codec.tokenizer()
        is_decodable = (
            frozenset(range(tokenizer.get_vocab_size())) - codec.control_ids
        ).__contains__
        for batch in batches:
            decodable_ids = [
                list(filter(is_decodable, ids or ())) for ids in batch.to_pylist()
            ]
            yield pa.array(tokenizer.decode_batch(decodable_ids), pa.string())

    return df.withColumn(output_col, arrow_udf(decode_batches, "STRING")("token_ids"))


class _Encoder:
    """Encodes texts with a per-segment cache. A segment is a word if the model allows it, otherwise the full text."""

    def __init__(self, codec: Codec):
        self._codec = codec
        self._tokenizer = codec.tokenizer()
        self._original = SentencePieceProcessor(model_proto=codec.model_file)
        self._forget()

    def encode(self, texts: list[str]) -> pa.StructArray:
        if self._remembered_bytes > MAX_CACHE_BYTES:
            self._forget()
        segmented = [
            _WORD_SEPARATOR_PATTERN.split(text) if self._codec.by_word else [text]
            for text in texts
        ]
        for cache_misses in batched(
            set().union(*segmented).difference(self._ids), _SEGMENT_BATCH_SIZE
        ):
            self._learn(cache_misses)

        packed_ids = [
            b"".join(map(self._ids.__getitem__, segments)) for segments in segmented
        ]
        ids = np.frombuffer(b"".join(packed_ids), np.intc)
        token_counts = np.array(
            [len(data) // ids.itemsize for data in packed_ids], np.int64
        )
        token_ids = pa.ListArray.from_arrays(
            np.r_[0, token_counts.cumsum()].astype(np.int32), ids
        )
        reference_ids = self._original.encode(texts, num_threads=self._codec.threads)
        columns = {
            "token_ids": token_ids,
            "n_tokens": token_counts,
            "parity": [
                actual == _pack_token_ids(expected)
                for actual, expected in zip(packed_ids, reference_ids)
            ],
            "round_trip": [
                decoded == text.encode()
                for decoded, text in zip(self._codec.spell(token_ids), texts)
            ],
        }
        return pa.record_batch(columns).to_struct_array()

    def _learn(self, segments: Sequence[str]) -> None:
        plain_words = [
            word
            for word in segments
            if word and " " not in word and METASPACE not in word
        ]
        if plain_words and self._codec.by_word:
            self._learn_in_lines(plain_words)
        if uncached := [segment for segment in segments if segment not in self._ids]:
            self._remember(
                uncached, list(map(_pack_token_ids, self._convert(uncached)))
            )

    def _learn_in_lines(self, words: Sequence[str]) -> None:
        """Encode and cache words, joined into lines because the per-call overhead exceeds the cost of encoding a word."""
        lines = list(map(" ".join, batched(words, _WORDS_PER_LINE)))
        ids = np.fromiter(chain.from_iterable(self._convert(lines)), np.intc)
        data = ids.tobytes()
        word_offsets = (
            np.flatnonzero(self._codec.starts_word[ids]) * ids.itemsize
        ).tolist()
        self._remember(
            words,
            [data[start:stop] for start, stop in pairwise([*word_offsets, len(data)])],
        )

    def _convert(self, texts: list[str]) -> Iterator[list[int]]:
        return (
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        )

    def _remember(self, segments: Sequence[str], packed_ids: Sequence[bytes]) -> None:
        self._ids.update(zip(segments, packed_ids, strict=True))
        self._remembered_bytes += (
            _BYTES_PER_CACHE_ENTRY * len(segments)
            + sum(map(len, segments))
            + sum(map(len, packed_ids))
        )

    def _forget(self) -> None:
        self._ids: dict[str, bytes] = {}
        self._remembered_bytes = 0


def _pack_token_ids(ids: list[int]) -> bytes:
    return array("i", ids).tobytes()
