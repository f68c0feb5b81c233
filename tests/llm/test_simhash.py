import random
import re

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from shopgauge.llm import queries, simhash
from shopgauge.llm.simhash import SimHashConfig
from tests.llm.support import EDGE_CASE_ROWS, documents, generate_text, sample_rows
from tests.support import assert_same_rows, sample_tables


def _reference_simhash(text: str | None) -> int:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def _find_connected_components(
    fingerprints: list[int], max_distance: int = 4
) -> dict[int, set[int]]:
    """Map each fingerprint to its connected component using all-pairs Hamming distances."""
    components = {fp: {fp} for fp in fingerprints}
    for left in components:
        for right in components:
            if ((left ^ right) % 2**64).bit_count() <= max_distance and components[
                left
            ] is not components[right]:
                merged = components[left] | components[right]
                components.update(dict.fromkeys(merged, merged))
    return components


def _expected_rows(rows: list[tuple]) -> list[tuple]:
    hashed_rows = [(doc_id, _reference_simhash(text)) for doc_id, text in rows]
    components = _find_connected_components([fp for _, fp in hashed_rows])
    rows_with_id = [(doc_id, fp) for doc_id, fp in hashed_rows if doc_id is not None]
    return [
        (
            doc_id,
            fp,
            min(
                (i for i, other_fp in rows_with_id if other_fp in components[fp]),
                default=None,
            ),
        )
        for doc_id, fp in hashed_rows
    ]


def _clustered_fingerprints() -> list[int]:
    """Generate chains with steps within or just over the Hamming radius, plus a dense cluster."""
    rng, fingerprints = random.Random(5), set()
    for _ in range(12):
        fp = rng.getrandbits(64)
        for _ in range(25):
            fp ^= sum(
                1 << b for b in rng.sample(range(64), rng.choice([1, 4, 4, 4, 5]))
            )
            fingerprints.add(fp)
    fingerprints |= {
        fp ^ sum(1 << b for b in rng.sample(range(64), 3)) for _ in range(300)
    }
    return (
        np.array([*fingerprints, 0, 15, 2**64 - 1], np.uint64).view(np.int64).tolist()
    )


def test_simhash_groups_query_matches_brute_force(spark):
    expected = [
        (i, f"{fp:016x}", canonical_id)
        for i, fp, canonical_id in _expected_rows(sample_rows("sf0.001"))
    ]
    assert_same_rows(queries.simhash_groups(spark, sample_tables("sf0.001")), expected)


@pytest.mark.parametrize(
    "settings",
    [
        SimHashConfig(),
        SimHashConfig(tile_rows=16, bucket_rows=50),
        SimHashConfig(bucket_rows=5, min_band_blocks=2),
    ],
)
def test_clusters_are_independent_of_tiling(spark, settings):
    fingerprints = _clustered_fingerprints()
    fingerprints_df = spark.createDataFrame(pa.table({"fingerprint": fingerprints}))
    expected = [
        (fp, min(component))
        for fp, component in _find_connected_components(fingerprints).items()
    ]
    assert_same_rows(simhash.cluster_fingerprints(fingerprints_df, settings), expected)


@pytest.mark.parametrize("buckets, bands", [(1, 5), (10**6, 15), (10**8, 35)])
def test_near_duplicates_share_a_band_at_every_scale(buckets, bands):
    masks = SimHashConfig().band_masks(buckets)
    rng = random.Random(buckets)
    assert len(masks) == bands
    for _ in range(2000):
        differing_bits = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert not all(differing_bits & mask for mask in masks)


def test_tile_pairs_have_bounded_size_and_popcount_difference(spark):
    fingerprints_df = spark.createDataFrame(
        pa.table({"fingerprint": _clustered_fingerprints()})
    )
    for pair in simhash.build_tile_pairs(
        fingerprints_df, SimHashConfig(tile_rows=16)
    ).collect():
        left, right = ({(fp % 2**64).bit_count() for fp in tile} for tile in pair)
        assert len(left) == len(right) == 1 and 0 <= max(right) - max(left) <= 4
        assert max(map(len, pair)) <= 40


def test_clusters_and_deduplicates_edge_case_rows(spark):
    rows = EDGE_CASE_ROWS + [
        (1, generate_text(1, 900)),
        (2, generate_text(1, 900).upper()),
        (None, generate_text(2, 9)),
    ]
    docs_df = documents(spark, rows, "key", "first", "row")
    expected = _expected_rows(rows)
    actual = [
        (i, fp % 2**64, canonical_id)
        for i, fp, canonical_id in simhash.find_near_duplicates(docs_df).collect()
    ]
    assert_same_rows(actual, expected)

    deduped_df = simhash.drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    canonical_rows = {
        row
        for row, (doc_id, _, canonical_id) in zip(rows, expected)
        if doc_id == canonical_id
    }
    assert_same_rows(deduped_df.select("doc_id", "text"), canonical_rows)


def test_empty_input_returns_no_rows(spark):
    assert simhash.drop_near_duplicates(documents(spark, [])).collect() == []
