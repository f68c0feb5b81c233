"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.support import executed_plan, sample_tables

_SYLLABLES = "ka lo mi ne ru sa té vo wi zu ob ül an ek ix".split()


def generate_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


# Nulls, blanks, special characters, a long text, a duplicate row, a duplicate ID and a null ID.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n\v\f\r "),
    (9004, "Word"),
    (
        9005,
        "\ufeffÉcole\u00a0İ ß 漢字かな 🙂 e\u0301 \x00 \u2028 ΟΔΟΣ\r\n\n<s> <|endoftext|> it's",
    ),
    (9006, generate_text(9006, 40_000)),
    (9007, generate_text(9007, 70)),
    (9007, generate_text(9007, 70)),
    (9007, generate_text(9008, 70)),
    (None, generate_text(9007, 70)),
    (-5, generate_text(9008, 70)),
]


def documents(
    spark: SparkSession, rows: Iterable[tuple], *extra_columns: str
) -> DataFrame:
    """Build a (`doc_id`, `text`) DataFrame, with string `extra_columns` to test name collisions."""
    rows = list(rows)
    columns = {
        "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
        "text": pa.array([text for _, text in rows], pa.string()),
    }
    columns |= {
        name: pa.array(["extra"] * len(rows), pa.string()) for name in extra_columns
    }
    return spark.createDataFrame(pa.table(columns))


def sample_rows(
    scale_factor: str, table: str = "documents", columns=("doc_id", "text")
) -> list[tuple]:
    arrow_table = pq.read_table(
        f"{sample_tables(scale_factor)}/{table}.parquet", columns=list(columns)
    )
    return list(zip(*arrow_table.to_pydict().values()))


def assert_no_python_udfs(df: DataFrame) -> None:
    plan = executed_plan(df)
    assert not any(node in plan for node in ("EvalPython", "InPandas", "InArrow"))
