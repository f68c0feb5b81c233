"""Store token ids in seekable Zstandard files that support random access by document.

A dataset is a directory of token files plus a Parquet `manifest` listing them in document id order.
Each document is one frame of little-endian ids: 16-bit if the vocabulary fits, otherwise 32-bit.
Each file's JSON metadata (`note`) lists its document ids.

Every task attempt writes to unique file names, and Spark commits the manifest last. A lost
executor can therefore leave an orphaned file, but the manifest never references it.
"""

import json
import uuid
import zlib
from collections.abc import Callable, Collection, Iterator, Sequence
from functools import partial
from itertools import chain
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer

from shopgauge import files
from shopgauge.llm.rows import text_or_empty
from shopgauge.llm.seekable import FrameReader, FrameWriter
from shopgauge.llm.tasks import Batches, cache_per_worker, ship_package, iter_slices
from shopgauge.llm.word_cache import (
    TOKEN_IDS_TYPE,
    WordCache,
    split_into_words,
    concat_word_ids,
    set_tokenizer_threads,
)
from shopgauge.operators.ranks import with_rows_before

_MANIFEST_SCHEMA = pa.schema(
    {
        "position": pa.int64(),
        "name": pa.string(),
        "first_id": pa.int64(),
        "last_id": pa.int64(),
        "n_tokens": pa.int64(),
    }
)
_DOCUMENT_SCHEMA = pa.schema(
    dict.fromkeys(["doc_id", "start", "ids_crc32"], pa.int64())
    | {"ids": TOKEN_IDS_TYPE}
)
_FILES_PER_TASK = 1 << 20
_DOCUMENTS_PER_FILE = 1 << 20
_TOKENS_PER_BATCH = 1 << 20
_TEXT_BATCH_BYTES = 6 << 20
_WORDS_PER_LINE = 256
_PROBE_TEXT = "It's  one,\ttwo.\n\n3 4 (e.g. c++ and a-b/c!) "
# Byte class lookup: 1 for an ASCII letter, 2 for punctuation that ends a word after a letter.
_BYTE_CLASSES = bytes(
    (chr(n) in ascii_letters) + 2 * (chr(n) in "!#$%&*,.:;?") for n in range(256)
)


def _words(texts: list[bytes]) -> tuple[pa.StringArray, np.ndarray]:
    """Split texts before each space or newline, and between a word and trailing punctuation."""
    content = b"".join(texts).replace(b"\n", b" ")
    data, classes = (
        np.frombuffer(b, np.uint8) for b in (content, content.translate(_BYTE_CLASSES))
    )
    is_boundary = (data[1:] == ord(" ")) | (classes[:-1] == 1) & (classes[1:] == 2)
    return split_into_words(data, is_boundary, np.cumsum([0, *map(len, texts)]))


class TextEncoder:
    """Encode texts as token ids. With `by_word`, cache the encoding of each distinct word."""

    def __init__(self, tokenizer_json: str, by_word: bool) -> None:
        set_tokenizer_threads(1)
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cache = WordCache(self._encode_words, TOKEN_IDS_TYPE) if by_word else None

    def _encode_words(self, words: list[str]) -> pa.ListArray:
        """Encode words joined into lines, which is twice as fast, then split tokens by offset."""
        ids, token_offsets = [], []
        for start in range(0, len(words), _WORDS_PER_LINE):
            line = [word.lstrip(" ") for word in words[start : start + _WORDS_PER_LINE]]
            encoded = self._tokenizer.encode(" ".join(line), add_special_tokens=False)
            word_starts = np.cumsum([0, *(len(word) + 1 for word in line[:-1])])
            token_offsets.append(
                len(ids)
                + np.searchsorted([pos for pos, _ in encoded.offsets], word_starts)
            )
            ids += encoded.ids
        return pa.ListArray.from_arrays(
            np.hstack([*token_offsets, len(ids)]), pa.array(ids, pa.int32())
        )

    def __call__(self, texts: pa.Array) -> Iterator[Sequence[int]]:
        if self._cache is None:
            encode = partial(self._tokenizer.encode, add_special_tokens=False)
            return (encode(text).ids for text in texts.to_pylist())
        words, offsets = _words(texts.cast(pa.binary()).to_pylist())
        return (
            ids.values.to_numpy()
            for ids in concat_word_ids(self._cache.look_up(words), offsets)
        )


def _supports_per_word_encoding(tokenizer: Tokenizer) -> bool:
    def encode(text: str) -> list[int]:
        return tokenizer.encode(text, add_special_tokens=False).ids

    words, _ = _words([_PROBE_TEXT.encode()])
    return encode(_PROBE_TEXT) == [
        token_id for word in words.to_pylist() for token_id in encode(word)
    ]


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def _encode_documents(encoder: TextEncoder, batches: Batches) -> Iterator[tuple]:
    for batch in batches:
        for row_slice in iter_slices(batch["text"], _TEXT_BATCH_BYTES):
            yield from zip(
                batch["doc_id"][row_slice].to_pylist(),
                encoder(batch["text"][row_slice]),
            )


def _write_token_files(
    uri: str,
    encoder: Callable,
    end_id: int,
    id_bytes: int,
    file_tokens: int,
    batches: Batches,
) -> Batches:
    """Write one sorted partition of documents and yield a manifest row per file."""
    file_system, directory = _resolve_filesystem(uri)
    file_system.create_dir(directory)
    partition_id = TaskContext.get().partitionId()
    documents = _encode_documents(encoder(), batches)
    for file_index, first_doc in enumerate(documents):
        file_name = f"tokens-{partition_id:06}-{file_index:04}-{uuid.uuid4().hex}.zst"
        doc_ids, token_count = [], 0
        with file_system.open_output_stream(
            f"{directory}/{file_name}", None, 1 << 20
        ) as stream:
            writer = FrameWriter(stream, level=1)
            for doc_id, ids in chain([first_doc], documents):
                writer.add(np.append(ids, end_id).astype(f"<u{id_bytes}").tobytes())
                doc_ids.append(doc_id)
                token_count += len(ids) + 1
                if token_count >= file_tokens or len(doc_ids) >= _DOCUMENTS_PER_FILE:
                    break
            writer.finish(
                json.dumps({"id_bytes": id_bytes, "doc_ids": doc_ids}).encode()
            )
        row = (
            partition_id * _FILES_PER_TASK + file_index,
            file_name,
            doc_ids[0],
            doc_ids[-1],
            token_count,
        )
        yield pa.record_batch([[value] for value in row], _MANIFEST_SCHEMA)


def write_tokens(
    docs: DataFrame,
    dataset_path: str,
    tokenizer_path: str,
    end_id: int,
    by_word: bool = False,
    file_tokens: int = 1 << 27,
) -> None:
    """Write a new dataset of each document's token ids followed by `end_id`, sorted by `doc_id`.

    `tokenizer_path` is a `tokenizers` JSON file; no special tokens are added. `by_word` is several
    times faster, but requires a tokenizer that drops whitespace and splits on punctuation.
    Null or empty text encodes to just `end_id`. No rows are dropped: null document ids sort first,
    and duplicate ids are ordered by text. Fails if `dataset_path` already contains a dataset.
    """
    spark = docs.sparkSession
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    if by_word and not _supports_per_word_encoding(tokenizer):
        raise ValueError("this tokenizer gives other ids when it works word by word")
    id_bytes = 2 if max(end_id, *tokenizer.get_vocab().values()) < 1 << 16 else 4
    encoder = cache_per_worker(spark, TextEncoder, tokenizer_json, by_word)
    uri = files.qualify_path(spark, dataset_path)
    write_partition = partial(
        _write_token_files, uri, encoder, end_id, id_bytes, file_tokens
    )
    (
        docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(write_partition, from_arrow_schema(_MANIFEST_SCHEMA))
        .write.parquet(f"{dataset_path}/manifest")
    )


def read_token_file(
    file: pa.NativeFile, wanted: Collection[int] | None = None
) -> Iterator[tuple]:
    """Yield (document id, token offset in the file, token ids), filtered to `wanted` if given.

    Raises `CorruptFileError` if the seek table or any frame being read is corrupt.
    """
    reader = FrameReader(file)
    metadata = json.loads(reader.note)
    token_offsets = (np.cumsum(reader.sizes) - reader.sizes) // metadata["id_bytes"]
    for frame_index, doc_id in enumerate(metadata["doc_ids"]):
        if wanted is None or doc_id in wanted:
            ids = np.frombuffer(reader.read(frame_index), f"<u{metadata['id_bytes']}")
            yield doc_id, int(token_offsets[frame_index]), ids.astype("<i4")


def _read_token_files(
    uri: str, wanted: frozenset[int] | None, batches: Batches
) -> Batches:
    file_system, directory = _resolve_filesystem(uri)
    rows, token_count = [], 0
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        with file_system.open_input_file(f"{directory}/{entry['name']}") as file:
            for doc_id, start, ids in read_token_file(file, wanted):
                rows.append(
                    (doc_id, entry["rows_before"] + start, zlib.crc32(ids), ids)
                )
                token_count += len(ids)
                if token_count >= _TOKENS_PER_BATCH:
                    yield pa.record_batch(list(zip(*rows)), _DOCUMENT_SCHEMA)
                    rows, token_count = [], 0
    if rows:
        yield pa.record_batch(list(zip(*rows)), _DOCUMENT_SCHEMA)


def read_tokens(
    spark: SparkSession, dataset_path: str, doc_ids: Collection[int] | None = None
) -> DataFrame:
    """Read each document's `doc_id`, token `ids` and `start` (its token offset in the dataset).

    `ids_crc32` is a checksum of the ids as little-endian 32-bit integers, regardless of stored width.
    If `doc_ids` is given, prune files by id range and decompress only the matching frames.
    """
    ship_package(spark)
    manifest = spark.read.schema(from_arrow_schema(_MANIFEST_SCHEMA)).parquet(
        f"{dataset_path}/manifest"
    )
    token_counts = manifest.selectExpr("*", "TRUE AS whole", "n_tokens AS value_rows")
    entries = with_rows_before(
        token_counts, ["whole"], "position", 1024 * _FILES_PER_TASK
    )
    requested_ids = None if doc_ids is None else frozenset(doc_ids)
    if requested_ids is not None:
        ids_col = F.from_json(F.lit(json.dumps(list(requested_ids))), "array<long>")
        entries = entries.where(
            F.exists(
                ids_col,
                lambda doc_id: doc_id.between(
                    F.coalesce("first_id", doc_id), F.col("last_id")
                ),
            )
        )
    return (
        entries.select("name", "rows_before")
        .repartition(max(1, manifest.count()))
        .mapInArrow(
            partial(
                _read_token_files,
                files.qualify_path(spark, dataset_path),
                requested_ids,
            ),
            from_arrow_schema(_DOCUMENT_SCHEMA),
        )
    )
