"""Cross-document substring deduplication using suffix arrays built column by column.

Column-wise construction takes one step per byte of the longest string, so documents are split
into short overlapping chunks (see `anchors`). Chunks that may contain identical windows are
grouped into one collection, and each task indexes one small collection at a time (see `bwt`).
Suffixes that share a full window are adjacent in the index, which identifies the first document
containing each window.

Only first occurrences are reported; every other window of a shared chunk is a duplicate. This
allows copies of a passage to be deduplicated within each batch before the shuffle.
"""

import zlib
from collections.abc import Iterator
from functools import partial
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from shopgauge.functions.sql import named
from shopgauge.llm.anchors import (
    WINDOWS_PER_CHUNK,
    LOCATION_DTYPE,
    TEXT_BATCH_BYTES,
    pack,
    shared_pieces,
    unpack,
)
from shopgauge.llm.bwt import build_suffix_index
from shopgauge.llm.rows import bytes_or_empty
from shopgauge.llm.tasks import Batches, concat_ranges, find_runs, slice_by_length
from shopgauge.operators.joins import join_summary
from shopgauge.session import materialize_as_parquet

_CHUNKS_PER_BUCKET = 1 << 18
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
_RESULT_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "kept": pa.binary(), "removed": _SPANS_TYPE}
)


class _Pieces(NamedTuple):
    """Chunk locations (`LOCATION_DTYPE` records), each with the index of its bytes in `strings`."""

    places: np.ndarray
    numbers: np.ndarray
    strings: pa.BinaryArray

    def earliest(self) -> "_Pieces":
        """Each distinct string once, with its places in the first document that has it."""
        encoded = self.strings.dictionary_encode()
        doc_ids = self.places["doc_id"].copy()
        string_ids = encoded.indices.to_numpy()[self.numbers]
        min_doc_ids = np.full(len(encoded.dictionary), doc_ids.max())
        np.minimum.at(min_doc_ids, string_ids, doc_ids)
        keep_indices = np.flatnonzero(doc_ids == min_doc_ids[string_ids])
        return _Pieces(
            self.places.take(keep_indices), string_ids[keep_indices], encoded.dictionary
        )

    def as_windows(self, window: int) -> "_Pieces":
        """Explode into one chunk per window, using the window's hash as its anchor."""
        strings = self.strings.to_pylist()
        window_counts = self.places["windows"].astype(np.int64)
        counts = np.array([len(chunk) - window + 1 for chunk in strings])
        windows = [
            chunk[i : i + window] for chunk, n in zip(strings, counts) for i in range(n)
        ]
        string_ids = concat_ranges(
            (np.cumsum(counts) - counts)[self.numbers], window_counts
        )
        locations = np.repeat(self.places, window_counts)
        locations["start"], locations["windows"] = (
            concat_ranges(self.places["start"], window_counts),
            1,
        )
        locations["anchor"] = np.fromiter(map(zlib.crc32, windows), np.uint32)[
            string_ids
        ]
        return _Pieces(locations, string_ids, pa.array(windows))

    def packed(self, buckets: int) -> pa.RecordBatch:
        """Serialize to one compressed row per bucket, storing each string only at its first location."""
        bucket_ids = self.places["anchor"].astype(np.int64) % buckets
        order = np.argsort(bucket_ids * len(self.strings) + self.numbers)
        locations = self.places.take(order)
        string_ids = self.numbers[order]
        run_starts, run_lengths = find_runs(string_ids)
        locations["count"][run_starts] = run_lengths
        bucket_starts, _ = find_runs(bucket_ids[order])
        strings = self.strings.take(string_ids[run_starts]).to_numpy(
            zero_copy_only=False
        )
        strings_by_bucket = np.split(
            strings, np.searchsorted(run_starts, bucket_starts[1:])
        )
        return pa.record_batch(
            {
                "bucket": bucket_ids[order[bucket_starts]],
                "places": [
                    pack(group) for group in np.split(locations, bucket_starts[1:])
                ],
                "strings": [
                    zstandard.compress(b"".join(group), 3)
                    for group in strings_by_bucket
                ],
            }
        )

    @classmethod
    def unpacked(cls, bucket: pa.Table, window: int) -> "_Pieces":
        locations = unpack(bucket["places"])
        is_run_start = locations["count"] > 0
        ends = np.cumsum(
            locations["windows"][is_run_start].astype(np.int64) + window - 1
        )
        content = b"".join(map(zstandard.decompress, bucket["strings"].to_pylist()))
        buffers = [None, pa.py_buffer(np.append(0, ends)), pa.py_buffer(content)]
        strings = pa.Array.from_buffers(pa.large_binary(), len(ends), buffers)
        return cls(locations, np.cumsum(is_run_start) - 1, strings)


def _compress(texts: pa.Array) -> pa.Array:
    return pa.array(
        map(zstandard.ZstdCompressor(1).compress, texts.to_pylist()), pa.binary()
    )


def _decompress_batches(
    batches: Batches,
) -> Iterator[tuple[list[bytes], list[pa.Array]]]:
    """Yield the decompressed texts and remaining columns, one slice of rows at a time."""
    for batch in batches:
        # In a reused worker, Arrow may still hold memory freed by an earlier stage.
        pa.default_memory_pool().release_unused()
        frames = batch["text"].to_pylist()
        other_columns = batch.drop_columns("text")
        for row_slice in slice_by_length(
            list(map(zstandard.frame_content_size, frames)), TEXT_BATCH_BYTES // 2
        ):
            texts = map(zstandard.ZstdDecompressor().decompress, frames[row_slice])
            yield list(texts), other_columns[row_slice].columns


def _emit_shared_chunks(window: int, buckets: int, batches: Batches) -> Batches:
    """Emit the bytes of shared chunks, bucketed by anchor.

    A hot anchor falls in a common phrase that each document may continue differently. Its chunks
    would not fit in one collection, so they are split into windows and bucketed individually.
    """
    for texts, (doc_ids, variants, *chunk_columns) in _decompress_batches(batches):
        row_indices = chunk_columns[0].value_parent_indices().to_numpy()
        starts, window_counts, anchors, hot_flags = (
            np.asarray(column.flatten()) for column in chunk_columns
        )
        locations = np.zeros(len(row_indices), LOCATION_DTYPE)
        locations["doc_id"], locations["variant"] = doc_ids.take(
            row_indices
        ), variants.take(row_indices)
        locations["start"], locations["windows"], locations["anchor"] = (
            starts,
            window_counts,
            anchors,
        )
        spans = np.column_stack(
            [row_indices, starts, starts + window_counts + window - 1]
        )
        for is_hot in np.unique(hot_flags):
            indices = np.flatnonzero(hot_flags == is_hot)
            strings = [
                texts[row][start:end]
                for row, start, end in zip(*spans[indices].T.tolist())
            ]
            chunks = _Pieces(
                locations.take(indices), np.arange(len(indices)), pa.array(strings)
            )
            if is_hot:
                chunks = chunks.earliest().as_windows(window)
            yield chunks.earliest().packed(buckets)


def find_first_occurrences(
    chunks: list[bytes], doc_ids: np.ndarray, window: int
) -> np.ndarray:
    """Return a bitmask per chunk, marking the windows that no chunk with a smaller doc id contains."""
    _, lcp, chunk_ids, offsets = build_suffix_index(chunks, window)
    run_starts, run_lengths = find_runs(np.cumsum(lcp < window))
    suffix_doc_ids = doc_ids[chunk_ids]
    is_first = suffix_doc_ids == np.repeat(
        np.minimum.reduceat(suffix_doc_ids, run_starts), run_lengths
    )
    return np.bincount(chunk_ids[is_first], 1 << offsets[is_first], len(chunks)).astype(
        np.int32
    )


def _mark_first_occurrences(
    window: int, collection_pieces: int, bucket: pa.Table
) -> pa.Table:
    """Return the locations of chunks with first occurrences, flagged in the `marks` bitmask."""
    locations, string_ids, strings = _Pieces.unpacked(bucket, window).earliest()
    distinct_chunks = np.empty(len(strings), LOCATION_DTYPE)
    distinct_chunks[string_ids] = locations
    bitmasks = ((1 << distinct_chunks["windows"].astype(np.int64)) - 1).astype(np.int32)

    # A string with a unique anchor cannot share a window with any other string.
    anchor_order = np.argsort(distinct_chunks["anchor"])
    _, sizes = find_runs(distinct_chunks["anchor"][anchor_order])
    candidates = anchor_order[np.repeat(sizes > 1, sizes)]
    sizes = sizes[sizes > 1]
    starts = np.cumsum(sizes) - sizes
    for indices in np.split(
        candidates, starts[find_runs(starts // collection_pieces)[0]]
    )[1:]:
        collection = strings.take(indices).to_pylist()
        bitmasks[indices] = find_first_occurrences(
            collection, distinct_chunks["doc_id"][indices], window
        )

    columns = {name: locations[name] for name in ("doc_id", "variant", "start")}
    return pa.table(columns | {"marks": bitmasks[string_ids]}).filter(
        bitmasks[string_ids] != 0
    )


def _find_duplicate_spans(
    text_length: int, window: int, *match_arrays: np.ndarray
) -> list[list[int]]:
    """Return the byte spans covered by shared-chunk windows not marked as first occurrences."""
    shared_starts, window_counts, first_starts, bitmasks = match_arrays
    if not len(shared_starts):
        return []
    is_duplicate = np.zeros(text_length, bool)
    is_duplicate[concat_ranges(shared_starts, window_counts.astype(np.int64))] = True
    chunk_ids, offsets = np.nonzero(
        bitmasks[:, None] >> np.arange(WINDOWS_PER_CHUNK, dtype=np.int32) & 1
    )
    is_duplicate[first_starts[chunk_ids] + offsets] = False
    starts = np.flatnonzero(is_duplicate)
    is_gap = np.diff(starts, prepend=-window - 1, append=text_length + 1) > window
    return np.column_stack([starts[is_gap[:-1]], starts[is_gap[1:]] + window]).tolist()


def _remove_duplicate_spans(window: int, batches: Batches) -> Batches:
    for texts, (doc_ids, *match_columns) in _decompress_batches(batches):
        deduped_texts, removed_spans = [], []
        for text, *match_lists in zip(texts, *match_columns):
            spans = _find_duplicate_spans(
                len(text), window, *(field.values.to_numpy() for field in match_lists)
            )
            bounds = [0, *chain.from_iterable(spans), len(text)]
            deduped_texts.append(
                b"".join(
                    text[start:end] for start, end in zip(bounds[::2], bounds[1::2])
                )
            )
            removed_spans.append([tuple(span) for span in spans])
        yield pa.record_batch([doc_ids, deduped_texts, removed_spans], _RESULT_SCHEMA)


def _filter_by_variant(array_column: str, *fields: str) -> list[str]:
    """Build SQL that extracts `fields` from a per-`doc_id` array, filtered to the row's variant."""
    entries = (
        f"filter(coalesce({array_column}, array()), entry -> entry.variant = variant)"
    )
    return [f"{entries}.{field} AS {array_column}_{field}" for field in fields]


def _with_variants(texts: DataFrame) -> DataFrame:
    """Add a `variant` column that distinguishes texts sharing an id; it is 0 for unique ids."""
    duplicate_ids = (
        texts.groupBy("doc_id").agg(*named(reused="count(*) > 1")).where("reused")
    )
    flagged = join_summary(
        texts, materialize_as_parquet(duplicate_ids, "reused-ids"), ["doc_id"], "left"
    )
    return flagged.selectExpr("doc_id", "if(reused, hash(text), 0) AS variant", "text")


def remove_duplicate_substrings(
    docs: DataFrame, window: int = 50, collection_pieces: int = 2048, crowd: int = 16384
) -> DataFrame:
    """Return each row's `doc_id`, remaining UTF-8 bytes (`kept`) and `removed` byte spans.

    A byte is removed if it falls within `window` consecutive bytes that also occur in the original
    text of a document with a smaller id. Spans have a `start` and an exclusive `end`, and may split
    a multibyte character. Null texts are treated as empty, and texts shorter than the window are
    unchanged. Rows with the same id are not deduplicated against each other, and rows with a null
    id are excluded from matching. `collection_pieces` (chunks per collection) and `crowd` (the
    threshold for splitting a hot anchor) only affect performance.
    """
    inputs = docs.select(F.col("doc_id").cast("long"), bytes_or_empty().alias("text"))
    texts = _with_variants(inputs.where("doc_id IS NOT NULL"))
    chunks = materialize_as_parquet(shared_pieces(texts, window), "shared-pieces")
    hot_anchors = (
        chunks.where(f"count > {crowd}")
        .selectExpr("anchor", "TRUE AS crowded")
        .distinct()
    )
    chunk_expr = (
        "struct(variant, start, windows, anchor, crowded IS NOT NULL AS crowded)"
    )
    chunks_by_doc = (
        join_summary(
            chunks,
            materialize_as_parquet(hot_anchors, "crowded-anchors"),
            ["anchor"],
            "left",
        )
        .groupBy("doc_id")
        .agg(*named(shared=f"collect_list({chunk_expr})"))
    )
    # Both consumers of these rows reuse one shuffle, where compression halves the text size.
    compressed_text = F.arrow_udf(_compress, "binary")("text")
    docs_with_chunks = texts.withColumn("text", compressed_text).join(
        chunks_by_doc, "doc_id", "left"
    )

    emit_chunks = partial(
        _emit_shared_chunks, window, chunks.count() // _CHUNKS_PER_BUCKET + 1
    )
    first_occurrences = (
        docs_with_chunks.selectExpr(
            *texts.columns,
            *_filter_by_variant("shared", "start", "windows", "anchor", "crowded"),
        )
        .mapInArrow(emit_chunks, "bucket long, places binary, strings binary")
        .groupBy("bucket")
        .applyInArrow(
            lambda bucket: _mark_first_occurrences(window, collection_pieces, bucket),
            "doc_id long, variant int, start int, marks int",
        )
        .groupBy("doc_id")
        .agg(*named(firsts="collect_list(struct(variant, start, marks))"))
    )
    match_exprs = [
        *_filter_by_variant("shared", "start", "windows"),
        *_filter_by_variant("firsts", "start", "marks"),
    ]
    deduped_docs = (
        docs_with_chunks.join(first_occurrences, "doc_id", "left")
        .selectExpr("doc_id", "text", *match_exprs)
        .mapInArrow(
            partial(_remove_duplicate_spans, window), from_arrow_schema(_RESULT_SCHEMA)
        )
    )
    null_id_docs = inputs.where("doc_id IS NULL")
    return deduped_docs.unionByName(
        null_id_docs.selectExpr("doc_id", "text AS kept", "array() AS removed")
    )
