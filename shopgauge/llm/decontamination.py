"""Benchmark decontamination using BM25 retrieval and word overlap verification.

Benchmark items are indexed in chunks ("units") of at most half a passage. Documents are split into
passages with 50% overlap, so a copied unit is always fully contained in one passage, and each
passage is used as a query. A partial quotation can score arbitrarily low, so a second index
retrieves the remaining candidates by shared word n-grams. The indexes are broadcast to avoid
shuffling document text.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopgauge.frames import union_by_name
from shopgauge.functions.sql import named
from shopgauge.llm.bm25 import BlockMaxIndex, build_weighted_postings
from shopgauge.llm.hashing import hash_substrings, hash_tokens
from shopgauge.llm.rows import to_keyed_rows, row_key, text_or_empty, join_results
from shopgauge.llm.tasks import map_elements, map_slices, concat_ranges, find_runs
from shopgauge.session import materialize_as_parquet

_PASSAGE_BATCH_SIZE = 1024
_EVIDENCE_SCHEMA = "score double, question_overlap double, answer_overlap double"


@dataclass(frozen=True)
class MatchConfig:
    """Retrieval and verification settings for leak detection."""

    passage_words: int = 128
    # Minimum BM25 score to retrieve a unit, as a fraction of its self-match score.
    min_score: float = 0.5
    # N-gram size. A word overlaps if it is part of an n-gram that also occurs in the document.
    run_words: int = 5
    # A leak covers this fraction of a section and at least `min_words` words (all, if shorter).
    min_overlap: float = 0.5
    min_words: int = 8
    # A verbatim match of this many consecutive words is a leak regardless of the overlap ratio.
    verbatim_words: int = 13
    # Minimum length for a question or answer to be its own section. The full item is always one.
    section_words: int = 13
    # Approximate word count per broadcast index. Larger benchmarks take multiple passes.
    index_words: int = 2_000_000

    def sections(self, question_length: int, total_length: int) -> set[tuple[int, int]]:
        """Return the word ranges of an item to check for leaks."""
        parts = {(0, question_length), (question_length, total_length)}
        return {(0, total_length)} | {
            (a, b) for a, b in parts if b - a >= self.section_words
        }

    def needed(self, length: int) -> float:
        """Return the minimum overlap, in words, for a section of this length to count as leaked."""
        return max(self.min_overlap * length, min(self.min_words, length))


def words_of(text: str) -> np.ndarray:
    """Hash each word, ignoring case and punctuation."""
    return hash_tokens(text.casefold(), punctuation=False).view(np.int64)


def to_qa_pairs(items: DataFrame) -> DataFrame:
    """Convert `text`-only items to question-answer pairs, with the last sentence as the answer."""
    prefix = F.regexp_extract(text_or_empty(), r"(?s)^.*[.?!]\s(?=\s*\S)", 0)
    return items.select(
        "item_id",
        F.when(prefix == "", text_or_empty()).otherwise(prefix).alias("question"),
        F.when(prefix != "", F.substr(text_or_empty(), F.length(prefix) + 1)).alias(
            "answer"
        ),
    )


def _split_item(parts: list[str], matching: MatchConfig) -> list[np.ndarray]:
    """Split a question and answer into index units, each an array of word hashes."""
    question, answer = map(words_of, parts)
    words = np.concatenate([question, answer])
    if len(words) < matching.run_words:
        return []
    sections = matching.sections(len(question), len(words))
    if min(len(question), len(answer)) >= matching.section_words:
        sections.remove((0, len(words)))
    units = []
    for start, end in sorted(sections):
        num_units = math.ceil((end - start) / (matching.passage_words // 2))
        boundaries = np.linspace(start, end, num_units + 1).round().astype(int)
        units += [words[a:b] for a, b in pairwise(boundaries)]
    return units


def _with_units(items: DataFrame, matching: MatchConfig) -> DataFrame:
    """Deduplicate items and return their `item_id`, `parts`, `item` hash key and `units`."""
    parts = F.array(text_or_empty("question"), text_or_empty("answer")).alias("parts")
    split_item = partial(_split_item, matching=matching)
    units = map_elements(
        items.sparkSession, split_item, F.col("parts"), "array<array<long>>"
    )
    distinct_items = items.select("item_id", parts).distinct()
    return distinct_items.withColumns(
        {"item": F.xxhash64("item_id", "parts"), "units": units}
    )


def _merge_hit_regions(
    hits: list[tuple[int, float]], width: int, margin: int
) -> list[list]:
    """Pad passages by `margin` and merge overlapping or adjacent ones into [start, end, max score]."""
    regions = []
    for offset, score in sorted(hits):
        if not regions or offset - margin > regions[-1][1]:
            regions.append([max(0, offset - margin), 0, 0.0])
        regions[-1][1:] = offset + width + margin, max(score, regions[-1][2])
    return regions


def _iter_ngrams(words: list, n: int) -> Iterator[tuple]:
    return zip(*(words[offset:] for offset in range(n)))


def _verify_leak(
    question: list, answer: list, context: list, matching: MatchConfig
) -> tuple | None:
    """Return the question and answer overlap ratios with `context`, or None if there is no leak."""
    words = question + answer
    overlap_mask = np.zeros(len(words), bool)
    for start, end in {
        (0, len(words)),
        (0, len(question)),
        (len(question), len(words)),
    }:
        ngram_size = min(matching.run_words, end - start)
        context_ngrams = set(_iter_ngrams(context, ngram_size))
        for i, ngram in enumerate(_iter_ngrams(words[start:end], ngram_size), start):
            if ngram in context_ngrams:
                overlap_mask[i : i + ngram_size] = True
    sections = matching.sections(len(question), len(words))
    if all(
        np.count_nonzero(overlap_mask[a:b]) < matching.needed(b - a)
        for a, b in sections
    ):
        verbatim_ngrams = set(_iter_ngrams(context, matching.verbatim_words))
        if verbatim_ngrams.isdisjoint(_iter_ngrams(words, matching.verbatim_words)):
            return None
    part_masks = np.split(overlap_mask, [len(question)])
    return tuple(mask.mean() if len(mask) else None for mask in part_masks)


class _NgramIndex:
    """Inverted index of item n-grams, giving an upper bound on each item's overlap with a document."""

    def __init__(self, parts: list[list[str]], matching: MatchConfig) -> None:
        self._run = min(matching.run_words, matching.verbatim_words)
        items, thresholds = [], []
        for question, answer in (map(words_of, qa_pair) for qa_pair in parts):
            items.append(np.concatenate([question, answer]))
            sections = matching.sections(len(question), len(items[-1]))
            required = min(matching.needed(end - start) for start, end in sections)
            # A part shorter than the n-gram size can overlap without matching any n-gram.
            slack = sum(
                len(part)
                for part in (question, answer)
                if len(part) < matching.run_words
            )
            too_short = len(items[-1]) < matching.run_words
            thresholds.append(
                math.inf
                if too_short
                else min(required - slack, matching.verbatim_words)
            )
        self._least = np.array(thresholds)
        hashes, item_indices, offsets = self._runs_of(items)
        order = np.argsort(hashes, kind="stable")
        self._first, self._uses = find_runs(hashes[order])
        self._known = pd.Index(hashes[order][self._first])
        self._items = item_indices[order]
        self._offsets = offsets[order]

    def _runs_of(
        self, texts: list[np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the hash, text index and word offset of every n-gram."""
        lengths = np.array([len(words) for words in texts], np.int64)
        counts = np.maximum(0, lengths - self._run + 1)
        text_starts = np.cumsum(lengths) - lengths
        text_indices = np.repeat(np.arange(len(texts)), counts)
        starts = concat_ranges(text_starts, counts)
        words = np.concatenate([np.empty(0, np.int64), *texts]).view(np.uint64)
        hashes = hash_substrings(words, slice(None, -self._run), slice(self._run, None))
        return hashes[starts], text_indices, starts - text_starts[text_indices]

    def search(self, docs: list[np.ndarray]) -> Iterator[tuple[int, int, np.ndarray]]:
        """Yield (document, item, n-gram offsets) for pairs with enough shared n-grams for a leak."""
        hashes, doc_indices, offsets = self._runs_of(docs)
        ngram_ids = self._known.get_indexer(hashes)
        hits = np.flatnonzero(ngram_ids >= 0)
        for first, count in zip(*find_runs(doc_indices[hits])):
            doc_hits = hits[first : first + count]
            unique_ids = np.unique(ngram_ids[doc_hits])
            postings = concat_ranges(self._first[unique_ids], self._uses[unique_ids])
            positions = self._items[postings] << 32 | self._offsets[postings]
            order = np.argsort(positions)
            positions = positions[order]
            posting_ngrams = np.repeat(unique_ids, self._uses[unique_ids])[order]
            added_coverage = np.minimum(
                np.diff(positions, prepend=-self._run), self._run
            )
            starts, sizes = find_runs(positions >> 32)
            items = positions[starts] >> 32
            for i in np.flatnonzero(
                np.add.reduceat(added_coverage, starts) >= self._least[items]
            ):
                matched = np.isin(
                    ngram_ids[doc_hits],
                    posting_ngrams[starts[i] : starts[i] + sizes[i]],
                )
                yield doc_indices[doc_hits[0]], items[i], offsets[doc_hits[matched]]


class _LeakSearcher:
    """Retrieves candidate leaks from the BM25 and n-gram indexes and verifies them against the items."""

    def __init__(
        self,
        items: pa.Table,
        units: pa.Table,
        postings: pa.Table,
        matching: MatchConfig,
    ) -> None:
        # Units of similar length have similar weights, so sorting keeps the block-max bounds tight.
        units = units.sort_by([("length", "ascending"), ("unit", "ascending")])
        unit_indices = pc.index_in(postings["unit"], units["unit"]).to_numpy()
        terms = postings["term"].to_numpy()
        weights = postings["share"].to_numpy()
        self.index = BlockMaxIndex(terms, unit_indices, weights)
        self.item_of_unit = pc.index_in(units["item"], items["item"]).to_numpy()
        self.item_ids = items["item_id"].to_pylist()
        self.parts = items["parts"].to_pylist()
        self.run_index = _NgramIndex(self.parts, matching)
        self.matching = matching
        item_indices = self.item_of_unit[unit_indices]
        order = np.lexsort((terms, item_indices))
        self.postings = terms[order], unit_indices[order], weights[order]
        self.first_posting = np.searchsorted(
            item_indices[order], np.arange(len(self.parts) + 1)
        )

    def _scores(
        self, item: int, words: np.ndarray, offsets: set[int]
    ) -> Iterator[tuple]:
        """Yield each passage offset with its highest score across the item's units."""
        item_slice = slice(*self.first_posting[item : item + 2])
        terms, units, weights = (column[item_slice] for column in self.postings)
        units = pd.factorize(units)[0]
        for offset in offsets:
            in_passage = np.isin(
                terms, words[offset : offset + self.matching.passage_words]
            )
            yield offset, round(
                float(np.bincount(units, weights * in_passage).max()), 6
            )

    def _retrieve(
        self, docs: list[np.ndarray]
    ) -> Iterator[tuple[int, int, int, float]]:
        """Yield (document, passage offset, unit, score) for every BM25 hit."""
        width = self.matching.passage_words
        term_ids = self.index.vocabulary.get_indexer(np.concatenate(docs))
        lengths = np.array([len(words) for words in docs])
        passage_counts = np.maximum(1, (lengths - 1) // (width // 2))
        doc_indices = np.repeat(np.arange(len(docs)), passage_counts)
        offsets = concat_ranges(np.zeros_like(passage_counts), passage_counts) * (
            width // 2
        )
        starts = (np.cumsum(lengths) - lengths)[doc_indices] + offsets
        sizes = np.minimum(width, lengths[doc_indices] - offsets)
        for batch_start in range(0, len(doc_indices), _PASSAGE_BATCH_SIZE):
            batch = np.arange(
                batch_start, min(batch_start + _PASSAGE_BATCH_SIZE, len(doc_indices))
            )
            terms = term_ids[concat_ranges(starts[batch], sizes[batch])]
            in_vocab = np.flatnonzero(terms >= 0)
            queries = np.repeat(batch, sizes[batch])[in_vocab]
            for passage, *hit in self.index.search(
                queries, terms[in_vocab], self.matching.min_score
            ):
                yield doc_indices[passage], offsets[passage], *hit

    def __call__(self, texts: pa.Array) -> list[list[tuple]]:
        docs = [words_of(text) for text in texts.to_pylist()]
        hits = defaultdict(list)
        leaks = [[] for _ in docs]
        for doc, offset, unit, score in self._retrieve(docs):
            hits[doc, self.item_of_unit[unit]].append((offset, round(score, 6)))
        stride = self.matching.passage_words // 2
        for doc, item, starts in self.run_index.search(docs):
            offsets = set((starts // stride * stride).tolist()) - {
                pos for pos, _ in hits[doc, item]
            }
            hits[doc, item] += self._scores(item, docs[doc], offsets)
        for (doc, item), passages in hits.items():
            question, answer = (words_of(part).tolist() for part in self.parts[item])
            # A long item may extend past either end of the matched passage.
            margin = len(question) + len(answer)
            for start, end, score in _merge_hit_regions(
                passages, self.matching.passage_words, margin
            ):
                context = docs[doc][start:end].tolist()
                if overlaps := _verify_leak(question, answer, context, self.matching):
                    leaks[doc].append((self.item_ids[item], score, *overlaps))
        return leaks


def _search_documents(
    docs: DataFrame, searcher: _LeakSearcher, id_type: str
) -> DataFrame:
    spark = docs.sparkSession
    searcher_bc = spark.sparkContext.broadcast(searcher)
    return_type = f"array<struct<item_id {id_type}, {_EVIDENCE_SCHEMA}>>"
    leaks = map_slices(
        spark, lambda texts: searcher_bc.value(texts), text_or_empty(), return_type
    )
    return docs.select(row_key(), leaks.alias("found")).selectExpr(
        "key", "inline(found)"
    )


def _find_leaks(docs: DataFrame, items: DataFrame, matching: MatchConfig) -> DataFrame:
    """Return the maximum score and overlaps per document `key` and leaked `item_id`."""
    chunked_items = materialize_as_parquet(_with_units(items, matching), "test-items")
    units = chunked_items.selectExpr(
        "item", "posexplode(units) AS (number, words)"
    ).selectExpr(
        "item", "xxhash64(item, number) AS unit", "size(words) AS length", "words"
    )
    postings = materialize_as_parquet(build_weighted_postings(units), "test-postings")
    num_shards = (
        units.selectExpr("coalesce(sum(length), 0)").first()[0] // matching.index_words
        + 1
    )
    leak_dfs = []
    for shard in range(num_shards):
        predicate = f"pmod(item, {num_shards}) = {shard}"
        shard_units = units.where(predicate).drop("words")
        tables = (
            chunked_items.where(predicate).drop("units"),
            shard_units,
            postings.join(shard_units, "unit", "left_semi"),
        )
        searcher = _LeakSearcher(*(table.toArrow() for table in tables), matching)
        leak_dfs.append(
            _search_documents(docs, searcher, dict(items.dtypes)["item_id"])
        )
    max_exprs = {
        name: f"max({name})" for name in ("score", "question_overlap", "answer_overlap")
    }
    return union_by_name(leak_dfs).groupBy("key", "item_id").agg(*named(**max_exprs))


def flag_leaks(
    docs: DataFrame, items: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Add a `contaminated` flag and a `leaks` array, sorted by item, to each document.

    `items` must have `item_id`, `question` and `answer` columns. Each leak contains the `item_id`,
    the retrieval `score`, and the `question_overlap` and `answer_overlap` ratios (0 to 1, or null
    for a part with no words). Null and empty texts are never flagged. Items shorter than
    `run_words` words are indistinguishable from ordinary text and never match. Duplicate items
    are counted once.
    """
    leak_struct = "struct(item_id, score, question_overlap, answer_overlap)"
    leaks_per_doc = (
        _find_leaks(docs, items, matching)
        .groupBy("key")
        .agg(
            *named(
                contaminated="TRUE", leaks=f"sort_array(collect_list({leak_struct}))"
            )
        )
    )
    return join_results(
        docs, materialize_as_parquet(leaks_per_doc, "leaks")
    ).withColumns(
        {
            "contaminated": F.col("leaks").isNotNull(),
            "leaks": F.coalesce("leaks", F.array()),
        }
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the documents that `flag_leaks` would flag, preserving the input columns."""
    contaminated_keys = materialize_as_parquet(
        _find_leaks(docs, items, matching).select("key"), "leaks"
    )
    return (
        to_keyed_rows(docs).join(contaminated_keys, "key", "left_anti").select("row.*")
    )
