"""SimHash near-duplicate detection with exact, tiled fingerprint comparison.

A tile holds fingerprints with the same popcount. The Hamming distance between two fingerprints is
at least the difference in their popcounts, so tiles whose popcounts differ by more than the radius
are never paired. All other tile pairs are compared exhaustively using XOR and popcount.

To keep the work proportional to corpus size, tiles are built within buckets. Fingerprints within
the radius match on at least one of several bands of bits, and so share that band's bucket.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from shopgauge.functions.sql import named
from shopgauge.llm.rows import bytes_or_empty, to_keyed_rows, row_key
from shopgauge.llm.tasks import Batches, map_elements
from shopgauge.operators.graphs import connected_components
from shopgauge.operators.joins import join_summary
from shopgauge.session import materialize, materialize_as_parquet

_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 15
_PAIR_BATCH_SIZE = 1 << 16
_EDGE_BATCH_SIZE = 1 << 20
_EDGE_SCHEMA = "one long, other long"


@dataclass(frozen=True)
class SimHashConfig:
    """Near-duplicate criteria. The last three fields affect only performance, never the result."""

    shingle_words: int = 4
    radius: int = 4
    tile_rows: int = 4096
    bucket_rows: int = 16384
    min_band_blocks: int = 1

    def band_masks(self, num_buckets: int) -> list[int]:
        """Return each band's bitmask as a signed 64-bit integer.

        With the bits split into `radius + n` blocks, fingerprints within the radius match on at
        least n blocks, so every combination of n blocks is a band. n is the smallest value that
        gives a band enough distinct values to fill `num_buckets`.
        """
        candidate_counts = (
            n for n in range(1, 8) if 2 ** (64 * n / (self.radius + n)) >= num_buckets
        )
        blocks_per_band = max(self.min_band_blocks, next(candidate_counts, 8))
        num_blocks = self.radius + blocks_per_band
        return [
            int(
                np.packbits(np.isin(np.arange(64) % num_blocks, band_blocks)).view(
                    np.int64
                )[0]
            )
            for band_blocks in combinations(range(num_blocks), blocks_per_band)
        ]


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Return the SimHash as a signed integer: the bits set in over half of the shingle hashes."""
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = map(xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), np.uint64)):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(batch)
    return int(np.packbits(2 * bit_counts > num_shingles).view(np.int64)[0])


def _union_components(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> None:
    """Union each edge's components in place, leaving every node pointing directly at its root."""
    while (unmerged := roots[src] != roots[dst]).any():
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def _stars(nodes: np.ndarray, roots: np.ndarray) -> np.ndarray:
    """Return an edge from each non-root node to its root, as a 2 x N array of endpoints."""
    edges = np.stack([nodes, nodes[roots]])
    return edges[:, edges[0] != edges[1]]


def compare_tiles(left: np.ndarray, right: np.ndarray, radius: int) -> np.ndarray:
    """Return edges that transitively connect all pairs within `radius`, at most one per fingerprint."""
    roots = np.arange(len(left) + len(right))
    batch_rows = max(1, _PAIR_BATCH_SIZE // len(right))
    for start in range(0, len(left), batch_rows):
        differing_bits = (left[start : start + batch_rows, None] ^ right).view(
            np.uint64
        )
        matches = np.flatnonzero(np.bitwise_count(differing_bits) <= radius)
        if len(matches):
            _union_components(
                roots, start + matches // len(right), len(left) + matches % len(right)
            )
    return _stars(np.concatenate([left, right]), roots)


def _to_star_edges(edge_arrays: list[np.ndarray]) -> pa.RecordBatch:
    nodes, endpoints = np.unique(np.hstack(edge_arrays).ravel(), return_inverse=True)
    roots = np.arange(len(nodes))
    _union_components(roots, *endpoints.reshape(2, -1))
    return pa.record_batch(list(_stars(nodes, roots)), ["one", "other"])


def _contract_edges(edge_arrays: Iterable[np.ndarray]) -> Batches:
    """Contract edges into star graphs with the same components, in batches that fit in memory."""
    buffer, num_edges = [], 0
    for edges in edge_arrays:
        if edges.size:
            buffer.append(edges)
            num_edges += edges.shape[1]
        if num_edges >= _EDGE_BATCH_SIZE:
            yield _to_star_edges(buffer)
            buffer, num_edges = [], 0
    if buffer:
        yield _to_star_edges(buffer)


def _compare_tile_pairs(radius: int, batches: Batches) -> Batches:
    return _contract_edges(
        compare_tiles(left.values.to_numpy(), right.values.to_numpy(), radius)
        for batch in batches
        for left, right in zip(*batch.columns)
    )


def _contract_edge_batches(batches: Batches) -> Batches:
    return _contract_edges(
        np.stack([column.to_numpy() for column in batch.columns]) for batch in batches
    )


def build_tile_pairs(fingerprints: DataFrame, config: SimHashConfig) -> DataFrame:
    """Return the candidate tile pairs to compare, given distinct `fingerprint` values.

    If a bucket has too many fingerprints with one popcount, as happens with heavily duplicated
    text, they are split into multiple tiles, each with its own join key to limit skew.
    """
    num_buckets = fingerprints.count() // config.bucket_rows + 1
    bucket_exprs = ", ".join(
        f"{band * num_buckets} + pmod(xxhash64(fingerprint & {mask}L), {num_buckets})"
        for band, mask in enumerate(config.band_masks(num_buckets))
    )
    bucketed = fingerprints.selectExpr(
        "fingerprint",
        "bit_count(fingerprint) AS ones",
        f"explode(array({bucket_exprs})) AS bucket",
    )
    group_keys = ["bucket", "ones"]
    tile_counts = bucketed.groupBy(*group_keys).agg(
        *named(tiles=f"ceil(count(*) / {config.tile_rows})")
    )
    tile_counts = materialize_as_parquet(tile_counts.hint("rebalance"), "tile-counts")
    tiles = (
        join_summary(bucketed, tile_counts, group_keys)
        .groupBy(*group_keys, *named(tile="pmod(xxhash64(fingerprint), tiles)"))
        .agg(*named(members="collect_list(fingerprint)"))
    )
    probe_tiles = tiles.selectExpr(
        "bucket",
        "struct(ones, tile) AS origin",
        "members AS visitors",
        f"explode(sequence(ones, ones + {config.radius})) AS ones",
    )
    return (
        join_summary(probe_tiles, tile_counts, group_keys)
        .withColumn("tile", F.expr("explode(sequence(0, tiles - 1))"))
        .where("origin <= struct(ones, tile)")
        .join(tiles.hint("merge"), [*group_keys, "tile"])
        .select("visitors", "members")
    )


def cluster_fingerprints(
    fingerprints: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Label each distinct `fingerprint` with the smallest one in its connected component, as `group`."""
    compare = partial(_compare_tile_pairs, config.radius)
    edges = materialize(
        build_tile_pairs(fingerprints, config).mapInArrow(compare, _EDGE_SCHEMA)
    )
    # Most edges are duplicated across bands. Contracting them in memory saves passes over the graph.
    contracted = edges.coalesce(edges.count() // _EDGE_BATCH_SIZE + 1).mapInArrow(
        _contract_edge_batches, _EDGE_SCHEMA
    )
    components = connected_components(contracted, "one", "other")
    return fingerprints.join(components, F.expr("fingerprint = node"), "left").select(
        *fingerprints.columns, *named(group="coalesce(component, fingerprint)")
    )


def _with_canonical_key(docs: DataFrame, config: SimHashConfig) -> DataFrame:
    """Return each row's `key`, `fingerprint` and its cluster's canonical document key (`first`)."""
    compute_fingerprint = partial(fingerprint, shingle_words=config.shingle_words)
    fingerprint_column = map_elements(
        docs.sparkSession, compute_fingerprint, bytes_or_empty(), "long"
    ).alias("fingerprint")
    hashed_docs = materialize_as_parquet(
        docs.select(row_key(), fingerprint_column), "fingerprints"
    )
    min_key_expr = "min(struct(key.doc_id IS NULL AS unnamed, key))"
    fingerprints = materialize_as_parquet(
        hashed_docs.groupBy("fingerprint").agg(*named(earliest=min_key_expr)),
        "distinct",
    )
    clustered = cluster_fingerprints(fingerprints, config)
    canonical_keys = clustered.groupBy("group").agg(*named(first="min(earliest).key"))
    canonical_by_fingerprint = join_summary(
        clustered, canonical_keys, ["group"]
    ).select("fingerprint", "first")
    return join_summary(hashed_docs, canonical_by_fingerprint, ["fingerprint"])


def find_near_duplicates(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return each row's `doc_id`, 64-bit `fingerprint` and `component_id`.

    `component_id` is the smallest id in the row's connected component, and is null only if all of
    those ids are null. Shingles are word n-grams, split on ASCII whitespace with A-Z lowercased. A
    text with too few words forms a single shingle. Null and blank texts have fingerprint 0, which
    is matched like any other.
    """
    return _with_canonical_key(docs, config).selectExpr(
        "key.doc_id", "fingerprint", "first.doc_id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Keep one row with the smallest id per `find_near_duplicates` cluster, even if ids repeat."""
    canonical_keys = (
        _with_canonical_key(docs, config).where("key = first").select("key")
    )
    return (
        to_keyed_rows(docs)
        .join(canonical_keys, "key", "left_semi")
        .dropDuplicates(["key"])
        .select("row.*")
    )
