import io
import struct
import zlib
from itertools import accumulate

import pyarrow as pa
import pytest
import zstandard
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from shopgauge.llm import queries
from shopgauge.llm.seekable import CorruptFileError, FrameReader, FrameWriter
from shopgauge.llm.token_files import read_tokens, write_tokens
from shopgauge.llm.word_cache import WordCache
from tests.llm.support import EDGE_CASE_ROWS, documents, generate_text, sample_rows
from tests.support import assert_same_rows, sample_tables

_CONTENTS = [b"first " * 50, b"", generate_text(1, 500).encode()]


def _build_seekable_file() -> bytes:
    stream = io.BytesIO()
    writer = FrameWriter(stream)
    for content in _CONTENTS:
        writer.add(content)
    writer.finish(b"a note")
    return stream.getvalue()


def _reference_encode(
    rows: list[tuple], tokenizer_path: str, end_id: int
) -> list[tuple]:
    tokenizer = Tokenizer.from_file(tokenizer_path)
    sorted_rows = sorted(
        rows, key=lambda row: (row[0] is not None, row[0], (row[1] or "").encode())
    )
    ids = [
        tokenizer.encode(t or "", add_special_tokens=False).ids + [end_id]
        for _, t in sorted_rows
    ]
    return list(
        zip(
            (doc_id for doc_id, _ in sorted_rows),
            accumulate(map(len, ids), initial=0),
            ids,
        )
    )


def test_seekable_file_is_readable_by_standard_zstd_reader():
    reader = zstandard.ZstdDecompressor().stream_reader(
        _build_seekable_file(), read_across_frames=True
    )
    assert reader.read() == b"".join(_CONTENTS)


def test_corruption_is_detected_and_isolated_to_one_frame():
    original = _build_seekable_file()
    for offset in range(len(original)):
        # Flip one bit to simulate corruption.
        corrupted = (
            original[:offset] + bytes([original[offset] ^ 4]) + original[offset + 1 :]
        )
        try:
            reader = FrameReader(pa.BufferReader(corrupted))
        except CorruptFileError:
            continue
        assert reader.note == b"a note"
        corrupt_frame_count = 0
        for frame_index, content in enumerate(_CONTENTS):
            try:
                assert reader.read(frame_index) == content
            except CorruptFileError:
                corrupt_frame_count += 1
        assert corrupt_frame_count <= 1
    with pytest.raises(CorruptFileError):
        FrameReader(pa.BufferReader(original[:5]))


@pytest.mark.parametrize("size", [0, 60, 1 << 20])
def test_lookup_results_are_independent_of_cache_size(size):
    cache = WordCache(
        lambda words: pa.array(map(len, words), pa.int64()), pa.int64(), size
    )
    for seed in range(6):
        words = generate_text(seed, 40 * seed).split()
        assert cache.look_up(pa.array(words, pa.string())).to_pylist() == list(
            map(len, words)
        )


@pytest.mark.parametrize(
    "name, by_word, end_id",
    [("word_bpe_49k.json", True, 1), ("byte_bpe_50k.json", False, 70_000)],
)
def test_tokens_round_trip_with_full_scan_and_id_lookup(
    spark, tmp_path, name, by_word, end_id
):
    rows = EDGE_CASE_ROWS + [(i, generate_text(i, i)) for i in range(99, 0, -1)]
    tokenizer_path = queries.resolve_tokenizer_path(name)
    docs_df = documents(spark, rows, "ids", "start")
    output_dir = f"{tmp_path}/tokens"
    write_tokens(docs_df, output_dir, tokenizer_path, end_id, by_word, file_tokens=2000)
    (tmp_path / "tokens/tokens-000000-0000-of-a-lost-task.zst").write_bytes(
        b"unfinished"
    )

    expected = _reference_encode(rows, tokenizer_path, end_id)
    assert len(list(tmp_path.glob("tokens/*.zst"))) > 5
    assert_same_rows(read_tokens(spark, output_dir).drop("ids_crc32"), expected)
    requested_ids = [-5, 42, 500, 9007]
    subset_df = read_tokens(spark, output_dir, requested_ids).drop("ids_crc32")
    assert_same_rows(subset_df, [row for row in expected if row[0] in requested_ids])
    with pytest.raises(AnalysisException):
        write_tokens(docs_df, output_dir, tokenizer_path, end_id)


def test_by_word_mode_rejects_tokenizer_that_encodes_spaces(spark, tmp_path):
    tokenizer_path = queries.resolve_tokenizer_path("byte_bpe_50k.json")
    with pytest.raises(ValueError):
        write_tokens(
            documents(spark, []), str(tmp_path), tokenizer_path, 1, by_word=True
        )


def test_empty_input_writes_empty_dataset(spark, tmp_path):
    tokenizer_path = queries.resolve_tokenizer_path(queries.WORD_TOKENIZER)
    write_tokens(documents(spark, []), str(tmp_path), tokenizer_path, 1)
    assert read_tokens(spark, str(tmp_path)).collect() == []


def test_stored_tokens_query_returns_metadata_for_every_document(spark):
    tokenizer_path = queries.resolve_tokenizer_path(queries.WORD_TOKENIZER)
    expected = [
        (doc_id, start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        for doc_id, start, ids in _reference_encode(
            sample_rows("sf0.01"), tokenizer_path, 1
        )
    ]
    assert_same_rows(queries.stored_tokens(spark, sample_tables("sf0.01")), expected)
