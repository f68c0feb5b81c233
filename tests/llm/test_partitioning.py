"""Check that results are independent of input order and partitioning, so retries are safe."""

import pytest

from shopgauge.llm import queries
from tests.llm.support import EDGE_CASE_ROWS, documents, generate_text, sample_rows
from tests.support import assert_same_rows, configured, sample_tables

_SMALL_PARTITIONS_CONFIG = {
    "spark.sql.shuffle.partitions": "5",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
}


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory) -> list[str]:
    """Write the same tables with one partition and with several, and return both folders."""
    tables = {
        name: queries.read_table(spark, sample_tables("sf0.001"), name)
        for name in ("labels", "benchmark", "pages", "conversations")
    }
    long_docs = [
        (doc_id, f"{generate_text(1, 5000)} " * 150) for doc_id in (7001, 7002)
    ]
    tables["documents"] = documents(
        spark, sample_rows("sf0.001") + EDGE_CASE_ROWS + long_docs
    )
    folders = [str(tmp_path_factory.mktemp("corpus")) for _ in range(2)]
    for folder, num_partitions in zip(folders, (1, 4)):
        for name, df in tables.items():
            df.repartition(num_partitions).write.parquet(f"{folder}/{name}.parquet")
    return folders


@pytest.mark.parametrize(
    "query",
    [
        queries.shuffled_shards,
        queries.repeated_passages,
        queries.simhash_groups,
        queries.benchmark_leaks,
        queries.secret_spans,
        queries.stored_tokens,
        queries.quality_verdicts,
        queries.page_texts,
        queries.chat_perspectives,
    ],
)
def test_results_unchanged_with_small_batches_and_broadcast_disabled(
    spark, folders, query
):
    expected = query(spark, folders[0]).collect()
    with configured(spark, _SMALL_PARTITIONS_CONFIG):
        assert_same_rows(query(spark, folders[1]), expected)
