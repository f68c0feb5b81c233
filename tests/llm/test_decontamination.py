import math
from collections import Counter

import numpy as np
import pytest

from shopgauge.llm import decontamination, queries
from shopgauge.llm.bm25 import BlockMaxIndex, build_weighted_postings
from shopgauge.llm.decontamination import MatchConfig
from tests.llm.support import EDGE_CASE_ROWS, documents, generate_text, sample_rows
from tests.support import assert_same_rows, sample_tables

_ITEM_SCHEMA = "item_id long, question string, answer string"


@pytest.mark.parametrize("block_units", [1, 4, 16, 500])
@pytest.mark.parametrize("threshold", [0.1, 0.5, 1.0])
def test_block_max_search_matches_exhaustive_scoring(block_units, threshold):
    rng = np.random.default_rng(3)
    frequency = 1 / np.arange(1, 301) ** 0.8
    weights = (
        (rng.random((150, 300)) < frequency) * rng.random((150, 300)) / frequency**0.3
    )
    weights /= weights.sum(axis=1, keepdims=True)
    query_matrix = np.vstack([rng.random((200, 300)) < 2 * frequency, weights[:20] > 0])
    units, terms = np.nonzero(weights)
    index = BlockMaxIndex(terms, units, weights[units, terms], block_units)

    query_ids, query_terms = np.nonzero(query_matrix)
    term_ids = index.vocabulary.get_indexer(query_terms)
    duplicated_inputs = (
        np.tile(ids[term_ids >= 0], 2) for ids in (query_ids, term_ids)
    )
    scores = query_matrix @ weights.T
    expected = [
        (q, u, scores[q, u])
        for q, u in np.argwhere(scores >= threshold - 1e-9).tolist()
    ]
    assert len(expected) >= 20
    assert_same_rows(index.search(*duplicated_inputs, threshold), expected)


def test_normalized_weights_match_bm25_formula(spark):
    units = {1: [7, 7, 8], 2: [8, 9], 3: [5, 6, 7, 8, 8, 8, 9]}
    doc_freq = Counter(term for words in units.values() for term in set(words))
    expected = []
    for unit, words in units.items():
        length_norm = 1.2 * (0.25 + 0.75 * len(words) / 4)
        weights = {
            term: math.log(4 / (doc_freq[term] + 0.5))
            * term_freq
            * 2.2
            / (term_freq + length_norm)
            for term, term_freq in Counter(words).items()
        }
        expected += [
            (unit, term, weight / sum(weights.values()))
            for term, weight in weights.items()
        ]
    units_df = spark.createDataFrame(
        list(units.items()), "unit long, words array<long>"
    )
    assert_same_rows(build_weighted_postings(units_df), expected)


@pytest.mark.parametrize("matching", [MatchConfig(), MatchConfig(index_words=200)])
def test_detects_leaks_regardless_of_position_or_formatting(spark, matching):
    question = generate_text(1, 40)
    answer = generate_text(2, 20)
    essay = generate_text(3, 400)
    items = [
        (1, question, answer),
        (1, question, answer),
        (2, essay, None),
        (3, None, "ka?"),
    ]
    edited_words = question.split()
    edited_words[10] = edited_words[25] = "changed"
    rows = [
        (n, f"{generate_text(n, n)} {question} {answer} {generate_text(7, 99)}")
        for n in range(10, 200, 7)
    ]
    expected = [(doc_id, 1, 1.0, 1.0) for doc_id, _ in rows]
    rows += EDGE_CASE_ROWS + [
        (1, f"{generate_text(4, 30_000)} {question.upper().replace(' ', '!! | ')}"),
        (2, f"{generate_text(5, 50)} {answer}"),
        (3, " ".join(edited_words)),
        (4, " ".join(essay.split()[100:])),
        (5, " ".join(sorted(question.split()))),
        (6, " ".join(question.split()[:10])),
    ]
    expected += [
        (1, 1, 1.0, 0.0),
        (2, 1, 0.0, 1.0),
        (3, 1, 0.95, 0.0),
        (4, 2, 0.75, None),
    ]

    docs = documents(spark, rows, "key", "leaks")
    items = spark.createDataFrame(items, _ITEM_SCHEMA)
    flagged_df = decontamination.flag_leaks(docs, items, matching)
    assert flagged_df.count() == len(rows)
    assert_same_rows(
        flagged_df.selectExpr("doc_id", "inline(leaks)").drop("score"), expected
    )
    contaminated_ids = {row[0] for row in expected}
    clean_rows = [
        (*row, "extra", "extra") for row in rows if row[0] not in contaminated_ids
    ]
    assert_same_rows(
        decontamination.drop_contaminated(docs, items, matching), clean_rows
    )


def test_flags_exact_ngram_overlap_regardless_of_item_length(spark):
    essay = generate_text(3, 400).split()
    items = spark.createDataFrame([(1, " ".join(essay), None)], _ITEM_SCHEMA)
    rows = [
        (
            n,
            f"{generate_text(4, 700)} {' '.join(essay[50 : 50 + n])} {generate_text(5, 90)}",
        )
        for n in (12, 13, 199)
    ]
    flagged_df = decontamination.flag_leaks(documents(spark, rows), items)
    leaks = (
        flagged_df.selectExpr("doc_id", "inline(leaks)")
        .where("score > 0")
        .drop("score")
    )
    assert_same_rows(leaks, [(n, 1, n / 400, None) for n in (13, 199)])


def test_flags_half_item_overlap_even_with_common_words(spark):
    common_prefix = generate_text(1, 10)
    items = [
        (n, f"{common_prefix} {generate_text(n, 10)}", None) for n in range(10, 30)
    ]
    docs = documents(
        spark, [(1, f"{generate_text(2, 300)} {common_prefix} {generate_text(3, 50)}")]
    )
    flagged_df = decontamination.flag_leaks(
        docs, spark.createDataFrame(items, _ITEM_SCHEMA)
    )
    leaks = flagged_df.first().leaks
    assert [leak.item_id for leak in leaks] == list(range(10, 30))
    assert all(leak.score < MatchConfig().min_score for leak in leaks)


def test_verifies_very_long_item_in_full(spark):
    items = spark.createDataFrame(
        [(1, EDGE_CASE_ROWS[5][1], "none"), (None, None, None)], _ITEM_SCHEMA
    )
    flagged_df = decontamination.flag_leaks(documents(spark, EDGE_CASE_ROWS), items)
    assert_same_rows(
        flagged_df.selectExpr("doc_id", "inline(leaks)"), [(9006, 1, 1.0, 1.0, 0.0)]
    )


def test_to_qa_pairs_uses_last_sentence_as_answer(spark):
    texts = [(1, "One. Two?\nThree four. "), (2, "Just one."), (3, None)]
    items = decontamination.to_qa_pairs(
        spark.createDataFrame(texts, "item_id long, text string")
    )
    expected = [
        (1, "One. Two?\n", "Three four. "),
        (2, "Just one.", None),
        (3, "", None),
    ]
    assert_same_rows(items, expected)


def test_query_flags_exactly_the_documents_containing_an_item(spark):
    def normalize_text(text):
        return " ".join(
            "".join(c if c.isalnum() else " " for c in text.casefold()).split()
        )

    items = [
        normalize_text(text)
        for _, text in sample_rows("sf0.01", "benchmark", ("item_id", "text"))
    ]
    texts = [(doc_id, normalize_text(text)) for doc_id, text in sample_rows("sf0.01")]
    expected = [(doc_id, any(item in text for item in items)) for doc_id, text in texts]
    result_df = queries.benchmark_leaks(spark, sample_tables("sf0.01"))
    assert any(is_contaminated for _, is_contaminated in expected)
    assert_same_rows(result_df.select("doc_id", "contaminated"), expected)


def test_empty_tables_produce_no_leaks(spark):
    items = spark.createDataFrame([(1, generate_text(1, 20), None)], _ITEM_SCHEMA)
    assert decontamination.flag_leaks(documents(spark, []), items).collect() == []
    docs = documents(spark, EDGE_CASE_ROWS)
    assert decontamination.drop_contaminated(docs, items.where("FALSE")).count() == len(
        EDGE_CASE_ROWS
    )
