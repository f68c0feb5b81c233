"""SentencePiece encoding and decoding with the tokenizers library, verified against sentencepiece.

The model file is read once and broadcast, so executors do not need a local copy. Each worker
rebuilds the model and passes batches to the library, which processes them on multiple threads.
"""

from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from shopgauge.llm.piece_model import SPACE_MARKER, IDENTITY_NORMALIZER_SPEC, PieceModel
from shopgauge.llm.rows import text_or_empty, with_struct_fields
from shopgauge.llm.tasks import map_slices, cache_per_worker, iter_slices
from shopgauge.llm.word_cache import (
    TOKEN_IDS_TYPE,
    WordCache,
    split_into_words,
    concat_word_ids,
    set_tokenizer_threads,
)

_CHECKED_IDS_TYPE = pa.struct({"ids": TOKEN_IDS_TYPE, "disputed": pa.bool_()})
_TEXT_AT_ONCE, _CACHE_BYTES = 2 << 20, 24 << 20


def _words(texts: list[str]) -> tuple[pa.StringArray, np.ndarray]:
    """Split texts into line feeds and words with leading spaces; also return per-text offsets."""
    utf8_texts = [text.replace(SPACE_MARKER, " ").encode() for text in texts]
    offsets = np.cumsum([0, *map(len, utf8_texts)])
    data = np.frombuffer(b"".join(utf8_texts), np.uint8)
    is_space = data == ord(" ")
    is_line_feed = data == ord("\n")
    return split_into_words(
        data,
        is_space[1:] & ~is_space[:-1] | is_line_feed[1:] | is_line_feed[:-1],
        offsets,
    )


class PieceCodec:
    """Batch encoder and decoder for a SentencePiece model."""

    def __init__(self, model_bytes: bytes, threads: int = 1) -> None:
        set_tokenizer_threads(threads)
        model = PieceModel.parse(model_bytes)
        self._normalizer = model.normalizer()
        self._tokenizer = model.tokenizer()
        self._original = SentencePieceProcessor(model_proto=model_bytes)
        self._original_pieces = SentencePieceProcessor(
            model_proto=model_bytes + IDENTITY_NORMALIZER_SPEC, num_threads=threads
        )
        # Words can be encoded independently unless a piece or a run of unknown pieces spans two words.
        words, _ = _words([piece.text for piece in model.pieces])
        self._by_word = model.byte_fallback and len(words) == len(model.pieces)
        self._cache = WordCache(self._encode_checked, _CHECKED_IDS_TYPE, _CACHE_BYTES)

    def _encode_checked(self, normalized_texts: list[str]) -> pa.StructArray:
        encodings = self._tokenizer.encode_batch_fast(
            normalized_texts, add_special_tokens=False
        )
        id_pairs = zip(
            (encoding.ids for encoding in encodings),
            self._original_pieces.encode(normalized_texts),
        )
        return pa.array(
            [(actual, actual != expected) for actual, expected in id_pairs],
            _CHECKED_IDS_TYPE,
        )

    def encode(self, texts: list[str]) -> tuple[pa.ListArray, list[bool]]:
        """Return each text's ids and whether its normalization and tokenization match sentencepiece."""
        normalized_texts = [self._normalizer.normalize_str(text) for text in texts]
        if self._by_word:
            words, offsets = _words(normalized_texts)
            encoded = self._cache.look_up(words)
        else:
            encoded, offsets = self._encode_checked(normalized_texts), np.arange(
                len(texts) + 1
            )
        mismatches = np.flatnonzero(
            encoded.field("disputed").to_numpy(zero_copy_only=False)
        )
        parity = [
            not num_mismatches
            and self._original.normalize(text) == normalized.replace(" ", SPACE_MARKER)
            for text, normalized, num_mismatches in zip(
                texts, normalized_texts, np.diff(mismatches.searchsorted(offsets))
            )
        ]
        return concat_word_ids(encoded.field("ids"), offsets), parity

    def decode(self, sequences: pa.ListArray) -> list[str]:
        texts = []
        for row_slice in iter_slices(sequences):
            ids = [
                sequence.values.to_numpy().tolist() for sequence in sequences[row_slice]
            ]
            texts += self._tokenizer.decode_batch(ids, skip_special_tokens=True)
        return texts

    def encode_and_verify(self, texts: pa.Array) -> pa.StructArray:
        # Arrow would otherwise retain memory freed by earlier calls, over 100 MB per worker.
        pa.default_memory_pool().release_unused()
        input_texts = texts.to_pylist()
        ids, parity = self.encode(input_texts)
        round_trip = [
            decoded == text for decoded, text in zip(self.decode(ids), input_texts)
        ]
        return pa.StructArray.from_arrays(
            [ids, ids.value_lengths().cast(pa.int64()), parity, round_trip],
            ["ids", "n_tokens", "parity", "round_trip"],
        )


def _read_model_file(path: str) -> tuple[bytes, int]:
    """Read and validate a model file, returning its bytes and vocabulary size."""
    model_bytes = Path(path).read_bytes()
    return model_bytes, len(PieceModel.parse(model_bytes).pieces)


def encode(docs: DataFrame, model_path: str, threads: int = 2) -> DataFrame:
    """Add each text's `ids`, `n_tokens` and two validation flags, without a shuffle.

    `parity` is true if the sentencepiece library produces the same ids. `round_trip` is true if
    the ids decode to the exact input, which fails if normalization changes the text or it contains
    the word marker U+2581. Null and empty texts have no ids and pass both checks. No BOS or EOS
    token is added, and control token names are treated as ordinary text.
    """
    spark = docs.sparkSession
    get_codec = cache_per_worker(
        spark, PieceCodec, _read_model_file(model_path)[0], threads
    )
    return_type = "ids array<int>, n_tokens long, parity boolean, round_trip boolean"
    encoded = map_slices(
        spark,
        lambda texts: get_codec().encode_and_verify(texts),
        text_or_empty(),
        return_type,
        _TEXT_AT_ONCE,
    )
    return with_struct_fields(docs, encoded)


def decode(df: DataFrame, model_path: str, threads: int = 2) -> DataFrame:
    """Decode each row's `ids` into a `text` column.

    Control tokens are skipped, and invalid UTF-8 decodes to U+FFFD. The text is null if the array
    is null or contains a null or out-of-vocabulary id.
    """
    spark = df.sparkSession
    model_bytes, vocab_size = _read_model_file(model_path)
    get_codec = cache_per_worker(spark, PieceCodec, model_bytes, threads)
    is_valid = F.forall("ids", lambda token_id: token_id.between(0, vocab_size - 1))
    ids = F.when(is_valid, F.col("ids")).otherwise(F.array())
    text = map_slices(
        spark, lambda sequences: get_codec().decode(sequences), ids, "string"
    )
    return df.withColumn("text", F.when(is_valid, text))
