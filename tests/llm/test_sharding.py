import random
import zlib
from collections import defaultdict
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from shopgauge.llm import queries
from shopgauge.llm.sharding import fisher_yates, shuffle_into_shards, write_shards
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_no_python_udfs,
    documents,
    sample_rows,
)
from tests.support import assert_same_rows, sample_tables


def _assert_balanced_and_contiguous(rows: list, num_shards: int) -> None:
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert set(slots_by_shard) <= set(range(num_shards))
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert np.ptp([len(slots_by_shard[shard]) for shard in range(num_shards)]) <= 1


def test_fisher_yates_expression_matches_reference(spark):
    rng = random.Random(2)
    cases = [
        list(d) for n in range(7) for d in product(*(range(i + 1) for i in range(n)))
    ]
    cases += [[rng.randint(0, i) for i in range(n)] for n in (64, 65, 3000)]
    cases += [[0] * 100, [0, *range(128)]]
    draws_df = spark.createDataFrame(
        pa.table({"draws": pa.array(cases, pa.list_(pa.int32()))})
    )
    for draws, positions in draws_df.select(
        "draws", fisher_yates(F.col("draws"))
    ).collect():
        items = list(range(len(draws)))
        for step, swap_index in enumerate(draws):
            items[step], items[swap_index] = items[swap_index], items[step]
        assert positions == np.argsort(items).tolist()


def test_shuffle_order_is_random_and_depends_only_on_seed(spark):
    def get_shuffled_ids(df, seed):
        sharded_rows = shuffle_into_shards(df, 7, seed, bucket_bytes=50_000).collect()
        _assert_balanced_and_contiguous(sharded_rows, 7)
        return [
            row.doc_id
            for row in sorted(sharded_rows, key=lambda row: (row.shard, row.slot))
        ]

    docs_df = documents(
        spark, [(i, "a copy" if i % 3 else f"text {i}") for i in range(3000)]
    )
    shuffled_ids = get_shuffled_ids(docs_df, 1)
    assert sorted(shuffled_ids) == list(range(3000))
    assert abs(np.corrcoef(shuffled_ids, range(3000))[0, 1]) < 0.06
    assert 0.47 < np.mean(np.diff(shuffled_ids) > 0) < 0.53
    assert get_shuffled_ids(docs_df.repartition(5, "text"), 1) == shuffled_ids
    assert get_shuffled_ids(docs_df, 2) != shuffled_ids


def test_null_id_rows_are_distributed_across_shards(spark):
    docs_df = documents(
        spark, [(i if i % 3 else None, f"text {i}") for i in range(3000)]
    )
    null_id_df = shuffle_into_shards(docs_df, 5, bucket_bytes=50_000).where(
        "doc_id IS NULL"
    )
    assert all(
        150 < count < 250 for _, count in null_id_df.groupBy("shard").count().collect()
    )


def test_duplicate_rows_are_distributed_across_shards(spark):
    rows = [(f"{i}", "text") if i % 3 else ("same", None) for i in range(3000)]
    rows += [(None, "same")] * 2
    df = spark.createDataFrame(rows, "a string, b string")
    sharded_rows = shuffle_into_shards(df, 5, bucket_bytes=50_000).collect()
    _assert_balanced_and_contiguous(sharded_rows, 5)
    assert_same_rows([row[:2] for row in sharded_rows], rows)
    counts = np.bincount(
        [row.shard for row in sharded_rows if row.a == "same"], minlength=5
    )
    assert all(150 < count < 250 for count in counts)
    assert_same_rows(
        shuffle_into_shards(df.repartition(3), 5, bucket_bytes=50_000), sharded_rows
    )


def test_rejects_nondeterministic_input(spark):
    nondeterministic_df = spark.range(1000).selectExpr(
        "reflect('java.lang.Math', 'random') AS text"
    )
    with pytest.raises(PySparkException, match="changed between the two passes"):
        shuffle_into_shards(nondeterministic_df, 2, bucket_bytes=10_000).collect()


@pytest.mark.parametrize("rows", [[], EDGE_CASE_ROWS], ids=["empty", "odd"])
def test_every_row_is_written_once(spark, tmp_path, rows):
    docs_df = documents(spark, rows, "Shard", "bucket").withColumn(
        "tags", F.expr("map(1, text)")
    )
    sharded_df = shuffle_into_shards(docs_df, 24)
    assert_no_python_udfs(sharded_df)
    written_df = write_shards(sharded_df, f"{tmp_path}/shards")
    _assert_balanced_and_contiguous(written_df.collect(), 24)
    assert_same_rows(written_df.drop("shard", "slot"), docs_df.drop("shard"))


def test_shard_file_names_sort_in_slot_order(spark, tmp_path):
    docs_df = documents(spark, [(i, "text") for i in range(2000)])
    write_shards(
        shuffle_into_shards(docs_df, 2, bucket_bytes=20_000), f"{tmp_path}/shards"
    )
    files = sorted(tmp_path.glob("shards/shard=1/*.parquet"))
    slots = [slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()]
    assert len(files) > 1 and slots == list(range(1000))


def test_shuffled_shards_query_returns_metadata_for_every_document(spark):
    actual = queries.shuffled_shards(spark, sample_tables("sf0.01")).collect()
    _assert_balanced_and_contiguous(actual, 24)
    encoded_rows = [(doc_id, text.encode()) for doc_id, text in sample_rows("sf0.01")]
    expected = [
        (doc_id, len(text) + 8, zlib.crc32(text), "rows")
        for doc_id, text in encoded_rows
    ]
    assert_same_rows([row[:4] for row in actual], expected)
