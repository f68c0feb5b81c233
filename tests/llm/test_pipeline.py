import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from shopgauge.llm import queries
from tests.llm.support import EDGE_CASE_ROWS, documents, generate_text
from tests.support import assert_same_rows

_BENCHMARK_TEXT = generate_text(500, 30)


@pytest.fixture
def folder(spark, tmp_path) -> str:
    labels = spark.range(100, 160).selectExpr(
        "id AS doc_id", "1 AS quality", "0 AS toxic"
    )
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    items = documents(spark, [(1, _BENCHMARK_TEXT)]).withColumnRenamed(
        "doc_id", "item_id"
    )
    items.write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_pipeline_applies_every_stage(spark, folder):
    clean_rows = [(i, generate_text(i, 600)) for i in range(100, 200)]
    # The token is a fake test credential.
    secret_template = generate_text(1, 80) + " token = {} " + generate_text(2, 20)
    rejected_rows = [
        (201, generate_text(3, 20)),
        (202, generate_text(4, 400).replace(" ", " | ")),
        (203, clean_rows[0][1] + " more"),
        (204, f"{generate_text(5, 90)} {_BENCHMARK_TEXT}"),
        (205, None),
    ]
    docs = documents(
        spark,
        clean_rows + rejected_rows + [(200, secret_template.format("madeUp123"))],
        "source",
    )
    docs.selectExpr("*", "length(text) AS n_chars").write.parquet(
        f"{folder}/documents.parquet"
    )

    reference_tokenizer = SentencePieceProcessor(
        model_file=queries.resolve_tokenizer_path(queries.PIECE_MODEL)
    )
    texts = clean_rows + [(200, secret_template.format("[REDACTED]"))]
    expected = [
        (doc_id, "extra", len(text), reference_tokenizer.encode(text))
        for doc_id, text in texts
    ]
    result_df = corpus_pipeline.run(spark, folder)
    assert_same_rows(result_df.select("doc_id", "source", "n_chars", "ids"), expected)


@pytest.mark.parametrize(
    "stage, kept", [*zip(dict(corpus_pipeline.STAGES), [6, 6, 11, 11, 11])]
)
def test_each_stage_handles_edge_cases_and_empty_tables(spark, folder, stage, kept):
    run_stage = dict(corpus_pipeline.STAGES)[stage]
    for rows, expected_count in ((EDGE_CASE_ROWS, kept), ([], 0)):
        docs = documents(spark, rows, "key", "row", "kept", "fingerprint", "secrets")
        result_df = run_stage(spark, docs, folder)
        assert len(result_df.collect()) == expected_count
        assert run_stage is corpus_pipeline.encode or result_df.dtypes == docs.dtypes
