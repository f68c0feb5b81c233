"""Document quality filtering based on heuristic metrics and similarity to trusted text.

Similarity is the importance weight from Xie et al., "Data Selection for Language Models via
Importance Resampling" (2023): a log-likelihood ratio between two multinomials over hashed
n-grams. Here it is normalized by text length and compared with a fixed threshold, so every
document is classified deterministically.
"""

from collections import Counter
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopgauge.functions.sql import named
from shopgauge.llm.hashing import mixed, hash_tokens
from shopgauge.llm.rows import text_or_empty, with_struct_fields
from shopgauge.llm.tasks import Batches, map_elements, ship_package, iter_slices

_WHITE_SPACE = b" \t\n\v\f\r"
_SYMBOLS = b"#*$%&|<>"
_METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
    " log_ratio double"
)


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds a document must meet to pass the quality filter."""

    min_words: int = 50
    max_repeat_percent: int = 50
    # In nats per n-gram. A text equally likely under the target and corpus models scores 0.
    min_log_ratio: float = -0.25


def ngram_buckets(text: str, buckets: int) -> np.ndarray:
    """Return the hash bucket of each unigram and bigram. Punctuation sequences count as tokens."""
    unigrams = hash_tokens(text, punctuation=True)
    hashes = np.concatenate([unigrams, mixed(unigrams[:-1]) + unigrams[1:]])
    return (((hashes >> 32) * buckets) >> 32).astype(np.intp)


def _count_ngrams(buckets: int, batches: Batches) -> Batches:
    counts = np.zeros(buckets, np.int64)
    for batch in batches:
        for row_slice in iter_slices(batch["text"]):
            bucket_ids = [
                ngram_buckets(text, buckets)
                for text in batch["text"][row_slice].to_pylist()
            ]
            counts += np.bincount(np.concatenate(bucket_ids), minlength=buckets)
    nonempty_buckets = np.flatnonzero(counts)
    yield pa.record_batch(
        {"bucket": nonempty_buckets, "ngrams": counts[nonempty_buckets]}
    )


def ngram_counts(docs: DataFrame, buckets: int) -> np.ndarray:
    """Count n-grams per hash bucket across all documents, pre-aggregating within each task."""
    ship_package(docs.sparkSession)
    totals = (
        docs.select(text_or_empty().alias("text"))
        .mapInArrow(partial(_count_ngrams, buckets), "bucket long, ngrams long")
        .groupBy("bucket")
        .agg(*named(ngrams="sum(ngrams)"))
    )
    counts = np.zeros(buckets)
    for bucket, count in totals.collect():
        counts[bucket] = count
    return counts


def fit_log_ratios(
    corpus: DataFrame, target: DataFrame, buckets: int = 1 << 14, smoothing: float = 4.0
) -> np.ndarray:
    """Estimate log(probability in `target` / probability in `corpus`) for each bucket.

    Adds `smoothing` pseudocounts per bucket to the target and a proportional amount to the corpus,
    so unobserved buckets have a log ratio of 0. Returns all zeros if either input has no text.
    """
    target_counts = ngram_counts(target, buckets)
    corpus_counts = ngram_counts(corpus, buckets)
    if not (target_counts.any() and corpus_counts.any()):
        return np.zeros(buckets)
    expected_counts = corpus_counts * target_counts.sum() / corpus_counts.sum()
    return np.log((target_counts + smoothing) / (expected_counts + smoothing))


def select_trusted_documents(
    docs: DataFrame, labels: DataFrame, max_ids: int = 1_000_000
) -> DataFrame:
    """Select documents labelled `quality` 1 and not `toxic` as the target set for fitting.

    The IDs are broadcast to avoid shuffling document text, so they are capped at `max_ids`.
    Larger label sets are downsampled by a hash of the ID.
    """
    trusted_ids = labels.where("quality = 1 AND NOT toxic <=> 1").select("doc_id")
    sampled_ids = trusted_ids.where(
        f"pmod(xxhash64(doc_id), {max(trusted_ids.count(), 1)}) < {max_ids}"
    )
    capped_ids = sampled_ids.orderBy(F.xxhash64("doc_id")).limit(max_ids)
    return docs.join(F.broadcast(capped_ids), "doc_id", "left_semi")


def _count_repeated_words(words: list[bytes]) -> int:
    trigrams = list(zip(words, words[1:], words[2:]))
    repeated = {trigram for trigram, count in Counter(trigrams).items() if count > 1}
    starts = (
        [i for i, trigram in enumerate(trigrams) if trigram in repeated]
        if repeated
        else []
    )
    return len({start + offset for start in starts for offset in range(3)})


def _compute_metrics(text: str, log_ratios: np.ndarray) -> tuple:
    encoded = text.encode()
    words = encoded.split()
    lines = [line for line in encoded.split(b"\n") if line.strip()]
    buckets = ngram_buckets(text, len(log_ratios))
    return (
        len(words),
        len(text) - len(encoded) + len(encoded.translate(None, _WHITE_SPACE)),
        len(encoded) - len(encoded.translate(None, _SYMBOLS)),
        len(lines) - len(set(lines)),
        _count_repeated_words(words),
        log_ratios[buckets].mean() if len(buckets) else 0.0,
    )


def assess_quality(
    docs: DataFrame,
    log_ratios: np.ndarray,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Add quality metrics and a `kept` flag to each document, without a shuffle.

    Words are split on ASCII whitespace. The metrics are `n_words`, `word_chars` (code points in
    words), `n_symbols`, `n_dup_lines` (non-blank lines that duplicate an earlier line),
    `n_repeat_words` (words covered by a repeated trigram) and `log_ratio` (the mean over the
    text's n-grams). `base_failed` flags texts that are too short or too repetitive. Null and empty
    texts score 0 on every metric and so fail as too short. Identical texts get identical results,
    and the log ratio threshold is inclusive.
    """
    spark = docs.sparkSession
    model_bc = spark.sparkContext.broadcast(log_ratios)
    metrics = map_elements(
        spark,
        lambda text: _compute_metrics(text, model_bc.value),
        text_or_empty(),
        _METRICS_SCHEMA,
    )
    is_repetitive = 100 * F.col(
        "n_repeat_words"
    ) > thresholds.max_repeat_percent * F.col("n_words")
    return (
        with_struct_fields(docs, metrics)
        .withColumn(
            "base_failed", (F.col("n_words") < thresholds.min_words) | is_repetitive
        )
        .withColumn(
            "kept",
            ~F.col("base_failed") & (F.col("log_ratio") >= thresholds.min_log_ratio),
        )
    )


def drop_low_quality(
    docs: DataFrame,
    log_ratios: np.ndarray,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return the documents that pass `assess_quality`, preserving the input columns."""
    packed = docs.select("text", F.struct("*").alias("row"))
    return assess_quality(packed, log_ratios, thresholds).where("kept").select("row.*")
