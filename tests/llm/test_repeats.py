import random
import re
from os.path import commonprefix

import duckdb
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shopgauge.llm import queries, queries_sql
from shopgauge.llm.bwt import build_suffix_index
from shopgauge.llm.repeats import remove_duplicate_substrings
from tests.llm.support import EDGE_CASE_ROWS, documents, generate_text
from tests.support import assert_same_rows, sample_tables

_BYTE_STRINGS = st.binary(max_size=6) | st.text("ab", max_size=12).map(str.encode)


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(_BYTE_STRINGS, min_size=1, max_size=8), st.integers(0, 5))
def test_suffix_index_matches_naive_suffix_sort(strings, min_length):
    suffixes = sorted(
        (text[offset:], string_index, offset)
        for string_index, text in enumerate(strings)
        for offset in range(len(text) + 1)
    )
    previous_suffixes = [b"", *(suffix for suffix, *_ in suffixes)]
    expected = [
        (
            strings[n][offset - 1] + 1 if offset else 0,
            len(commonprefix([previous, suffix])),
            n,
            offset,
        )
        for previous, (suffix, n, offset) in zip(previous_suffixes, suffixes)
        if len(suffix) >= min_length
    ]
    assert list(zip(*build_suffix_index(strings, min_length))) == expected


def _reference_remove_repeats(rows: list[tuple], window: int) -> list[tuple]:
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_ids = {}
    for doc_id, text in sorted(row for row in texts if row[0] is not None):
        for start in range(len(text) - window + 1):
            first_doc_ids.setdefault(text[start : start + window], doc_id)
    result = []
    for doc_id, text in texts:
        duplicate_mask = bytearray(len(text))
        for start in range(len(text) - window + 1):
            if (
                doc_id is not None
                and first_doc_ids[text[start : start + window]] < doc_id
            ):
                duplicate_mask[start : start + window] = b"\1" * window
        deduped_text = bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )
        result.append(
            (
                doc_id,
                deduped_text,
                [run.span() for run in re.finditer(b"\1+", duplicate_mask)],
            )
        )
    return result


def _assert_matches_reference(
    spark, rows: list[tuple], window: int = 50, **kwargs
) -> None:
    result = remove_duplicate_substrings(
        documents(spark, rows, "variant", "kept"), window, **kwargs
    ).collect()
    actual = [
        (doc_id, deduped_text, list(map(tuple, spans)))
        for doc_id, deduped_text, spans in result
    ]
    assert_same_rows(actual, _reference_remove_repeats(rows, window))


def test_edge_cases_match_reference(spark):
    block = "".join(random.Random(0).choices("abcdefgh", k=200))
    rows = [
        (1, block + " twice in the first document " + block),
        (2, f"<{block[:49]}>"),
        (3, f"<{block[:50]}>"),
        (4, block[:50] + block[100:150] + "|" + block[60:120]),
        (5, "x" * 30 + block[170:]),
        (6, "é" + block[150:] + "!"),
        (7, "ab" * 40_000),
        (8, "ba" * 50_000),
        (9, "z" * 1000),
        (10, "z" * 49),
        (11, "z" * 50),
        (9999, EDGE_CASE_ROWS[5][1][30_000:90_000]),
    ]
    _assert_matches_reference(spark, rows + EDGE_CASE_ROWS)


@pytest.mark.parametrize("window", [1, 13, 80])
def test_random_small_alphabet_texts_match_reference(spark, window):
    rng = random.Random(window)
    parts = ["a", "b", "é", "ab" * 30]
    rows = [(rng.randrange(60), "".join(rng.choices(parts, k=n))) for n in range(80)]
    _assert_matches_reference(spark, rows, window, collection_pieces=64, crowd=40)


def test_high_frequency_phrases_match_reference(spark):
    short_phrase = generate_text(1, 7)
    long_phrase = generate_text(2, 30)
    rows = [
        (
            i,
            f"{generate_text(i, 9)} {short_phrase} {generate_text(-i - 999, 3)} {long_phrase}",
        )
        for i in range(10, 150)
    ]
    duplicates = [(i, rows[7][1]) for i in range(400, 600)]
    _assert_matches_reference(spark, rows + duplicates, collection_pieces=256, crowd=20)


def test_empty_input_returns_no_rows(spark):
    _assert_matches_reference(spark, [])


def test_repeated_passages_query_matches_sql(spark):
    data_dir = sample_tables("sf0.001")
    connection = duckdb.connect()
    connection.execute(f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'")
    expected = connection.sql(queries_sql.REPEATED_PASSAGES).fetchall()
    assert_same_rows(queries.repeated_passages(spark, data_dir), expected)
