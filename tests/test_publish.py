"""Tests for publishing: reruns, failures, interruptions, logs, result files and the database."""

import uuid
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from shopgauge.frames import create_literal_df
from shopgauge.layouts import delivery_layout
from shopgauge.queries.report_steps import metrics_of_run
from shopgauge.queries.reports import export_result_files
from shopgauge.sources.schemas import SchemaMismatch
from shopgauge.sources.tables import Tables
from tests.example import EXAMPLE_TABLES, RUN_DATE
from tests.support import assert_same_rows, write_tables


def _read_run_logs(root: Path) -> list[str]:
    paths = sorted(
        root.glob("logs/runs/[!.]*.log"), key=lambda path: path.stat().st_mtime_ns
    )
    return [path.read_text() for path in paths]


def _list_report_files(root: Path) -> set[Path]:
    return set(root.glob("*_report/stat_date=*/[!.]*.parquet"))


@pytest.fixture(scope="module")
def example(spark, example_tables) -> Tables:
    return Tables.from_folder(spark, example_tables)


def test_missing_or_mistyped_column_raises_schema_mismatch(spark, example, tmp_path):
    example.shops.drop("mayjor").write.parquet(f"{tmp_path}/shops.parquet")
    with pytest.raises(SchemaMismatch, match="shops: mayjor is missing"):
        Tables.from_folder(spark, str(tmp_path)).open("shops")
    with pytest.raises(SchemaMismatch, match="mayjor is string, not bigint"):
        example.replacing(
            shops=example.shops.selectExpr("shop_id", "'shoes' AS mayjor")
        )


def test_string_date_column_is_accepted(example):
    string_dates_df = example.item_reviews.withColumn("dt", F.expr("STRING(dt)"))
    assert_same_rows(
        example.replacing(item_reviews=string_dates_df).item_reviews,
        example.item_reviews,
    )


def test_unknown_segments_are_exported_with_distinct_keys(spark, tmp_path):
    shops = [
        {"shop_id": shop_id, "mayjor": code}
        for shop_id, code in ((1, 8), (2, 99), (9, None))
    ]
    data_dir = write_tables(tmp_path, **EXAMPLE_TABLES | {"shops": shops})
    exported_df = export_result_files(spark, data_dir)
    assert exported_df.count() == metrics_of_run(spark, data_dir).count()
    keys = {row.metric_key for row in exported_df.collect()}
    assert {"rating+未知:8", "rating+未知:99", "rating+未知:NULL"} <= keys


def _write_result_files(root: Path, *contents: str) -> str:
    partition_dir = root / "files" / f"run_date={RUN_DATE}"
    partition_dir.mkdir(parents=True)
    for index, content in enumerate(contents):
        (partition_dir / f"run-{index}").write_bytes(content.encode())
    return str(partition_dir.parent)


def _make_delivery_rows(
    spark: SparkSession, *ids_and_orders: tuple[int, int | None]
) -> DataFrame:
    return create_literal_df(spark, "id, orders", ids_and_orders).selectExpr(
        "BIGINT(id) AS id",
        "date_from_unix_date(id) AS stat_date",
        *(
            f"CAST(orders AS {field.type}) AS {field.name}"
            for field in delivery_layout().fields
        ),
    )
