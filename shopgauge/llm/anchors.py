"""Split texts into short chunks so that identical byte windows fall in chunks with the same anchor.

A window's anchor is the minimum hash of its fixed-length substrings: the minimizer of
Roberts et al., "Reducing Storage Requirements for Biological Sequence Comparison" (2004). It
depends only on the window's content, and adjacent windows usually share it. A chunk is a run of
windows with the same anchor. If an anchor is unique to one document, so are all of its windows.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from shopgauge.llm.hashing import mixed, hash_substrings
from shopgauge.llm.tasks import (
    Batches,
    concat_ranges,
    find_runs,
    ship_package,
    iter_slices,
)

# Maximum windows per chunk, so that any subset of them fits in a 32-bit bitmask.
WINDOWS_PER_CHUNK = 31
TEXT_BATCH_BYTES = 8 << 20
# A chunk's location. `count` is the number of chunks that the record represents; it is 0 if
# another record represents this one.
LOCATION_DTYPE = np.dtype(
    {
        "names": ["doc_id", "variant", "start", "anchor", "count", "windows"],
        "formats": ["<i8", "<i4", "<i4", "<i4", "<i4", "i1"],
    }
)

_SEGMENT_SIZE = 1 << 15
_TEXT_BYTES_PER_BUCKET = 16 << 20


def compute_window_anchors(data: np.ndarray, window: int) -> np.ndarray:
    """Compute the anchor (minimizer) of each sliding window over `data`."""
    # Longer n-grams produce more chunks; shorter ones produce more false-positive matches.
    ngram_size = max(1, 2 * window // 5)
    min_hashes = hash_substrings(
        data, slice(None, -ngram_size), slice(ngram_size, None)
    )
    covered = 1
    while step := min(covered, window - ngram_size + 1 - covered):
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        covered += step
    return min_hashes


def _iter_anchor_runs(
    texts: list[bytes], window: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield text index, start, length and anchor arrays for runs of windows sharing an anchor."""
    for text_idx, text in enumerate(texts):
        data = np.frombuffer(text, np.uint8)
        for offset in range(0, len(data) - window + 1, _SEGMENT_SIZE):
            anchors = compute_window_anchors(
                data[offset : offset + _SEGMENT_SIZE + window - 1], window
            )
            starts, lengths = find_runs(anchors)
            yield np.full(len(starts), text_idx), offset + starts, lengths, anchors[
                starts
            ]


def pack(locations: np.ndarray) -> bytes:
    """Byte-shuffle and compress location records, so only the anchors take significant space."""
    return zstandard.compress(
        locations.view(np.uint8).reshape(len(locations), -1).T.tobytes(), 1
    )


def unpack(packed: pa.ChunkedArray) -> np.ndarray:
    buffers = (
        np.frombuffer(zstandard.decompress(blob), np.uint8)
        for blob in packed.to_pylist()
    )
    return (
        np.hstack([buffer.reshape(LOCATION_DTYPE.itemsize, -1) for buffer in buffers])
        .T.ravel()
        .view(LOCATION_DTYPE)
    )


def _run_id_bounds(
    doc_ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> Iterator[np.ndarray]:
    """Return each run's minimum and maximum doc id, repeated for every element of the run."""
    return (
        np.repeat(ufunc.reduceat(doc_ids, starts), lengths)
        for ufunc in (np.minimum, np.maximum)
    )


def _bucket_locations(
    batch: pa.RecordBatch, anchor_runs: list[tuple], buckets: int
) -> pa.RecordBatch:
    """Bucket chunk locations by anchor and serialize them, without the chunk contents."""
    text_idx, starts, lengths, anchors = map(np.concatenate, zip(*anchor_runs))
    anchor_order = np.argsort(anchors)
    chunks_per_run = -(-lengths[anchor_order] // WINDOWS_PER_CHUNK)
    run_idx = np.repeat(anchor_order, chunks_per_run)
    chunk_offsets = (
        concat_ranges(np.zeros_like(chunks_per_run), chunks_per_run) * WINDOWS_PER_CHUNK
    )
    anchors = mixed(anchors[run_idx])
    doc_ids = batch["doc_id"].to_numpy()[text_idx[run_idx]]

    # Two documents suffice to show that an anchor is shared, so their chunks act as representatives.
    # The anchor's other chunks are salted across buckets to avoid skew from very common passages.
    group_starts, group_sizes = find_runs(anchors)
    min_ids, max_ids = _run_id_bounds(doc_ids, group_starts, group_sizes)
    representatives = np.flatnonzero((doc_ids == min_ids) | (doc_ids == max_ids))
    counts = np.zeros(len(run_idx), np.int32)
    counts[representatives] = 1
    representative_starts, representative_counts = find_runs(anchors[representatives])
    counts[representatives[representative_starts]] += (
        group_sizes - representative_counts
    )
    bucket_ids = (
        (anchors & 0xFFFFFFFF).astype(np.int64) + (counts == 0) * run_idx
    ) % buckets

    # Sort by position within each bucket so that ids and start offsets compress well.
    order = np.argsort(bucket_ids * len(starts) + run_idx)
    run_idx = run_idx[order]
    chunk_offsets = chunk_offsets[order]
    locations = np.empty(len(run_idx), LOCATION_DTYPE)
    locations["doc_id"], locations["variant"] = (
        doc_ids[order],
        batch["variant"].to_numpy()[text_idx[run_idx]],
    )
    locations["start"], locations["anchor"] = (
        starts[run_idx] + chunk_offsets,
        anchors[order] >> 32,
    )
    locations["count"] = counts[order]
    locations["windows"] = np.minimum(
        lengths[run_idx] - chunk_offsets, WINDOWS_PER_CHUNK
    )
    bucket_starts, _ = find_runs(bucket_ids[order])
    packed = [pack(records) for records in np.split(locations, bucket_starts[1:])]
    return pa.record_batch(
        {"bucket": bucket_ids[order[bucket_starts]], "places": packed}
    )


def _emit_chunk_locations(window: int, buckets: int, batches: Batches) -> Batches:
    for batch in batches:
        for row_slice in iter_slices(batch["text"], TEXT_BATCH_BYTES):
            if anchor_runs := list(
                _iter_anchor_runs(batch["text"][row_slice].to_pylist(), window)
            ):
                yield _bucket_locations(batch[row_slice], anchor_runs, buckets)


def _filter_shared_chunks(bucket: pa.Table) -> pa.Table:
    locations = unpack(bucket["places"])
    is_shared = locations["count"] == 0
    representatives = np.flatnonzero(~is_shared)
    representatives = representatives[np.argsort(locations["anchor"][representatives])]
    group_starts, group_sizes = find_runs(locations["anchor"][representatives])
    is_shared[representatives] = np.less(
        *_run_id_bounds(locations["doc_id"][representatives], group_starts, group_sizes)
    )
    anchor_counts = np.zeros(len(locations), np.int64)
    anchor_counts[representatives[group_starts]] = np.add.reduceat(
        locations["count"][representatives], group_starts, dtype=np.int64
    )
    columns = {name: locations[name] for name in LOCATION_DTYPE.names} | {
        "count": anchor_counts
    }
    return pa.table({name: values[is_shared] for name, values in columns.items()})


def shared_pieces(texts_df: DataFrame, window: int) -> DataFrame:
    """Return the `start` and number of `windows` of chunks whose `anchor` is in multiple documents.

    `texts_df` must have non-null `doc_id`, `variant` and binary `text` columns. Each occurrence of
    a window shared by two documents falls in exactly one returned chunk; hash collisions only add
    false positives. One chunk per anchor carries that anchor's total chunk `count`.
    """
    ship_package(texts_df.sparkSession)
    total_bytes = texts_df.selectExpr("coalesce(sum(length(text)), 0)").first()[0]
    emit_locations = partial(
        _emit_chunk_locations, window, total_bytes // _TEXT_BYTES_PER_BUCKET + 1
    )
    output_schema = (
        "doc_id long, variant int, start int, anchor int, count long, windows byte"
    )
    # Sort so that a retried task sees the same batches and assigns each chunk to the same bucket.
    return (
        texts_df.sortWithinPartitions("doc_id", "variant")
        .mapInArrow(emit_locations, "bucket long, places binary")
        .groupBy("bucket")
        .applyInArrow(_filter_shared_chunks, output_schema)
    )
