import re
from collections import Counter

import numpy as np
import pytest

from shopgauge.llm import quality, queries
from tests.llm.support import EDGE_CASE_ROWS, documents, generate_text, sample_rows
from tests.support import assert_same_rows, sample_tables

_METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def _reference_quality_metrics(text: str) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    trigrams = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)]
    trigram_counts = Counter(trigrams)
    repeated_word_count = sum(
        any(trigram_counts[trigram] > 1 for trigram in trigrams[max(0, i - 2) : i + 1])
        for i in range(len(words))
    )
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        sum(line in lines[:i] for i, line in enumerate(lines)),
        repeated_word_count,
        len(words) < 50 or 2 * repeated_word_count > len(words),
    )


def test_quality_metrics_match_reference(spark):
    repeated_text = f"{generate_text(1, 15)} " * 2
    rows = EDGE_CASE_ROWS + [
        (1, "a a a a"),
        (2, "x <y>\n\n \n \nx <y>\nx <y>\r\n#$"),
        (3, repeated_text + generate_text(2, 30)),
        (4, repeated_text + generate_text(2, 29)),
        (5, generate_text(3, 49)),
        (6, generate_text(3, 50)),
    ]
    assessed_df = quality.assess_quality(
        documents(spark, rows, "KEPT", "row", "result"), np.zeros(16)
    )
    expected = [
        (doc_id, *_reference_quality_metrics(text or "")) for doc_id, text in rows
    ]
    assert_same_rows(assessed_df.select("doc_id", *_METRIC_COLUMNS), expected)
    assert assessed_df.where(
        "kept = base_failed OR row != 'extra' OR result != 'extra'"
    ).isEmpty()


def test_score_is_mean_multinomial_log_ratio(spark):
    def extract_ngrams(text):
        tokens = re.findall(r"\w+|[^\w\s]+", text)
        return tokens + list(zip(tokens, tokens[1:]))

    rows = [
        (1, "red fish, blue fish"),
        (2, "old fish new fish"),
        (3, "buy!! now!! buy!! fish"),
    ]
    raw_counts, trusted_counts = (
        Counter(g for _, t in corpus for g in extract_ngrams(t))
        for corpus in (rows, rows[:2])
    )
    scale = trusted_counts.total() / raw_counts.total()
    expected = [
        (
            doc_id,
            np.mean(
                [
                    np.log((trusted_counts[g] + 1) / (raw_counts[g] * scale + 1))
                    for g in extract_ngrams(text)
                ]
            ),
        )
        for doc_id, text in rows
    ]
    docs_df = documents(spark, rows)
    log_ratios = quality.fit_log_ratios(
        docs_df, documents(spark, rows[:2]), 1 << 20, smoothing=1
    )
    assert_same_rows(
        quality.assess_quality(docs_df, log_ratios).select("doc_id", "log_ratio"),
        expected,
    )


@pytest.mark.parametrize("size", ["sf0.001", "sf0.1"])
def test_classifies_held_out_documents_with_high_recall(spark, size):
    docs_df, labels_df = (
        queries.read_table(spark, sample_tables(size), name)
        for name in ("documents", "labels")
    )
    trusted_df = quality.select_trusted_documents(
        docs_df, labels_df.where("doc_id % 2 = 0")
    )
    assessed_df = quality.assess_quality(
        docs_df, quality.fit_log_ratios(docs_df, trusted_df)
    )
    kept_by_id = dict(
        assessed_df.where("NOT base_failed").select("doc_id", "kept").collect()
    )
    label_rows = sample_rows(size, "labels", ("doc_id", "quality"))
    for label in (0, 1):
        predictions = [
            kept_by_id[i]
            for i, true_label in label_rows
            if i % 2 and true_label == label and i in kept_by_id
        ]
        assert np.mean(np.array(predictions) == label) >= 0.97


def test_trusted_documents_are_limited_to_max_ids(spark):
    docs_df = documents(spark, [(i, "text") for i in range(200)])
    labels_df = docs_df.selectExpr("doc_id", "1 AS quality", "INT(NULL) AS toxic")
    assert quality.select_trusted_documents(docs_df, labels_df).count() == 200
    assert (
        20
        < quality.select_trusted_documents(docs_df, labels_df, max_ids=50).count()
        <= 50
    )


@pytest.mark.parametrize(
    "rows", [[], EDGE_CASE_ROWS[:4] + [(1, generate_text(1, 60))]], ids=["empty", "odd"]
)
def test_applies_only_base_rules_without_trusted_documents(spark, rows):
    docs_df = documents(spark, rows, "kept")
    filtered_df = quality.drop_low_quality(
        docs_df, quality.fit_log_ratios(docs_df, documents(spark, []))
    )
    assert_same_rows(filtered_df, [(*row, "extra") for row in rows[4:]])
