"""A BM25 inverted index, weighted in Spark and searched with block-max WAND.

The search follows Ding and Suel, "Faster Top-k Document Retrieval Using Block-Max Indexes"
(2011), with a fixed score threshold instead of top-k. Blocks are ranges of unit IDs shared by
all terms, so cursor updates can be vectorized across queries.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from shopgauge.functions.sql import literal, named
from shopgauge.llm.tasks import concat_ranges, find_runs
from shopgauge.operators.joins import join_summary

# Tolerance for floating-point differences caused by summation order.
_SCORE_TOLERANCE = 1e-9


def build_weighted_postings(
    units: DataFrame, k1: float = 1.2, b: float = 0.75
) -> DataFrame:
    """Return the normalized BM25 weight (`share`) for each `unit` and each `term` in its `words`.

    A query's weights sum to its BM25 score divided by the unit's maximum possible score, so the
    same threshold works for short and long units.
    """
    num_units, mean_length = units.selectExpr(
        "count(*)", "coalesce(avg(size(words)), 1D)"
    ).first()
    postings = (
        units.selectExpr("unit", "size(words) AS length", "explode(words) AS term")
        .groupBy("unit", "length", "term")
        .agg(*named(uses="count(*)"))
    )
    term_idf = postings.groupBy("term").agg(
        *named(idf=f"ln(1 + ({num_units} - count(*) + 0.5D) / (count(*) + 0.5D))")
    )
    length_norm = (
        f"{literal(k1)} * (1 - {literal(b)} * (1 - length / {literal(mean_length)}))"
    )
    weights = join_summary(postings, term_idf, ["term"]).selectExpr(
        "unit",
        "term",
        f"idf * uses * {literal(k1 + 1)} / (uses + {length_norm}) AS weight",
    )
    return weights.selectExpr(
        "unit", "term", "weight / sum(weight) OVER (PARTITION BY unit) AS share"
    )


class BlockMaxIndex:
    """Inverted index sorted by term and unit. Each entry holds one term's postings in one block."""

    def __init__(
        self,
        terms: np.ndarray,
        units: np.ndarray,
        weights: np.ndarray,
        block_size: int = 16,
    ) -> None:
        term_ids, unique_terms = pd.factorize(terms)
        self.vocabulary = pd.Index(unique_terms)
        self._block_units = block_size
        self._end = int(units.max(initial=0)) // block_size + 1

        # End each posting list with a sentinel past the last block to stop its cursors.
        vocab_ids = np.arange(len(self.vocabulary))
        term_ids = np.concatenate([term_ids, vocab_ids])
        units = np.concatenate([units, np.full_like(vocab_ids, self._end * block_size)])
        order = np.lexsort((units, term_ids))
        self._units = units[order]
        self._shares = np.concatenate([weights, np.zeros(len(vocab_ids))])[order]

        entry_keys = term_ids[order] * (self._end + 1) + self._units // block_size
        self._first_posting, self._postings = find_runs(entry_keys)
        self._places = entry_keys[self._first_posting]
        self._blocks = self._places % (self._end + 1)
        self._block_max = np.maximum.reduceat(self._shares, self._first_posting)
        self._first_entry, entry_counts = find_runs(self._places // (self._end + 1))
        self._list_max = np.repeat(
            np.maximum.reduceat(self._block_max, self._first_entry), entry_counts
        )

    def search(
        self, query_ids: np.ndarray, term_ids: np.ndarray, threshold: float
    ) -> Iterator[tuple[int, int, float]]:
        """Yield each (query, unit, score) that scores at least `threshold`, which must be positive.

        The input arrays pair query IDs with indices into `vocabulary`. Pairs are deduplicated.
        """
        threshold -= _SCORE_TOLERANCE
        pairs = np.sort(query_ids << 32 | term_ids)
        pairs = pairs[find_runs(pairs)[0]]
        query_ids = pairs >> 32
        cursors = self._first_entry[pairs & 0xFFFFFFFF]
        while len(cursors):
            order = np.argsort(
                query_ids * self._end + self._blocks[cursors], kind="stable"
            )
            cursors = cursors[order]
            blocks = self._blocks[cursors]
            starts, lengths = find_runs(query_ids)

            # The pivot is the first block where the cumulative upper bound meets the threshold.
            bounds = self._list_max[cursors]
            cum_bounds = np.cumsum(bounds)
            meets_threshold = cum_bounds >= np.repeat(
                cum_bounds[starts] - bounds[starts] + threshold, lengths
            )
            pivots = np.minimum.reduceat(
                np.where(meets_threshold, blocks, self._end), starts
            )
            pivots = np.repeat(pivots, lengths)
            is_active = pivots < self._end
            lagging = np.flatnonzero(is_active & (blocks < pivots))
            target_keys = self._places[cursors[lagging]] + (
                pivots[lagging] - blocks[lagging]
            )
            cursors[lagging] = np.searchsorted(self._places, target_keys)

            # Score the pivot block only if the sum of its block maxima also meets the threshold.
            on_pivot = is_active & (self._blocks[cursors] == pivots)
            block_bounds = np.add.reduceat(self._block_max[cursors] * on_pivot, starts)
            candidates = np.flatnonzero(
                on_pivot & np.repeat(block_bounds >= threshold, lengths)
            )
            yield from self._score(
                query_ids[candidates], cursors[candidates], threshold
            )

            cursors += on_pivot
            remaining = np.flatnonzero(is_active & (self._blocks[cursors] < self._end))
            query_ids = query_ids[remaining]
            cursors = cursors[remaining]

    def _score(
        self, query_ids: np.ndarray, entries: np.ndarray, threshold: float
    ) -> Iterator[tuple[int, int, float]]:
        """Compute exact scores for one block per query and return hits that meet `threshold`."""
        starts, lengths = find_runs(query_ids)
        sizes = self._postings[entries]
        postings = concat_ranges(self._first_posting[entries], sizes)
        rows = np.repeat(np.arange(len(starts)), lengths)
        offsets = np.repeat((rows - self._blocks[entries]) * self._block_units, sizes)
        scores = np.bincount(self._units[postings] + offsets, self._shares[postings])
        hits = np.flatnonzero(scores >= threshold)
        hit_starts = starts[hits // self._block_units]
        units = (
            self._blocks[entries[hit_starts]] * self._block_units
            + hits % self._block_units
        )
        return zip(
            query_ids[hit_starts].tolist(), units.tolist(), scores[hits].tolist()
        )
