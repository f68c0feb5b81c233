"""Tests for keyed tables, the scan quarantine sink and the warehouse load."""

import re
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from shopgauge.days import Days
from shopgauge.frames import create_literal_df
from shopgauge.layouts import DAY_KEY
from shopgauge.operators.metrics import get_latest_metrics
from shopgauge.operators.shipping import get_reported_orders
from shopgauge.operators.tracking import validate_scans
from shopgauge.sinks.quarantine import ScanQuarantineSink
from shopgauge.sinks.tables import KeyedTable
from shopgauge.sinks.warehouse import load_warehouse
from shopgauge.sources.schemas import REPORT_SOURCES, SCHEMAS
from shopgauge.sources.tables import Tables
from tests.example import EXAMPLE_TABLES, PAY_DAY
from tests.support import assert_same_rows, to_epoch_seconds, executed_plan

_SCHEMA = DAY_KEY | {"a": "bigint", "b": "bigint"}


def _days(spark: SparkSession, *rows: tuple) -> DataFrame:
    """Create a DataFrame of (id, a, b) rows with `stat_date` set to day `id` of 2015."""
    return create_literal_df(spark, "id, a, b", rows).selectExpr(
        "*", "date_add(DATE '2014-12-31', id) AS stat_date"
    )


@pytest.fixture(params=[False, True], ids=["daily", "monthly"])
def table(request, spark, tmp_path) -> KeyedTable:
    keyed_table = KeyedTable(spark, f"{tmp_path}/table", _SCHEMA, monthly=request.param)
    keyed_table.replace_days(_days(spark, (1, 10, 11), (2, 20, 21), (40, 30, 31)))
    return keyed_table


def _assert_table_rows(table: KeyedTable, *expected_rows: tuple) -> None:
    assert_same_rows(table.read().select("id", "a", "b"), expected_rows)


def test_replace_days_preserves_other_days(spark, table):
    table.replace_days(_days(spark, (2, None, 0), (3, 1, 1)))
    _assert_table_rows(table, (1, 10, 11), (2, None, 0), (3, 1, 1), (40, 30, 31))


def test_insert_missing_rejects_existing_keys(spark, table, caplog):
    input_df = _days(spark, (2, 0, 0), (3, 1, 1))
    assert [row.id for row in table.insert_missing(input_df).collect()] == [2]
    table.insert_missing(input_df)
    assert "id [2, 3]" in caplog.text
    _assert_table_rows(table, (1, 10, 11), (2, 20, 21), (3, 1, 1), (40, 30, 31))


def test_insert_missing_preserves_existing_files(spark, table):
    existing_files = set(Path(table.path).rglob("*.parquet"))
    table.insert_missing(_days(spark, (3, 1, 1)))
    assert existing_files < set(Path(table.path).rglob("*.parquet"))
    with pytest.raises(PySparkException, match="several rows"):
        table.insert_missing(_days(spark, (4, 0, 5), (4, 0, 6)))
    assert table.read().count() == 4


def test_update_sets_only_specified_columns_of_existing_rows(spark, table):
    table.update(_days(spark, (1, 0, None), (3, 0, 0), (100, 0, 0)), ["b"])
    _assert_table_rows(table, (1, 10, None), (2, 20, 21), (40, 30, 31))


def test_upsert_inserts_missing_rows_with_nulls_in_unspecified_columns(spark, table):
    table.upsert(_days(spark, (1, 0, 5), (3, 0, 6)), ["b"])
    _assert_table_rows(table, (1, 10, 5), (2, 20, 21), (3, None, 6), (40, 30, 31))


def test_rejected_write_leaves_table_unchanged(spark, table):
    with pytest.raises(ValueError, match="value columns"):
        table.update(_days(spark, (1, 0, 0)), ["id"])
    with pytest.raises(PySparkException, match="several rows"):
        table.upsert(_days(spark, (1, 0, 5), (1, 0, 6), (40, 0, 0)), ["b"])
    _assert_table_rows(table, (1, 10, 11), (2, 20, 21), (40, 30, 31))


def test_sync_rewrites_only_changed_partitions(spark, table):
    (february_file,) = Path(table.path).glob("*=2015-02-*/[!.]*.parquet")
    table.sync(_days(spark, (1, 10, 11), (2, 20, None), (40, 30, 31)))
    assert february_file.exists()
    _assert_table_rows(table, (1, 10, 11), (2, 20, None), (40, 30, 31))


def test_invalid_scans_are_quarantined_unchanged(spark, tables_of, tmp_path):
    scan_time = "2015-01-24 09:30:00"
    # Synthetic invalid scans, each with the first rejection reason that applies.
    invalid_scans = [
        (None, None, None, "no_waybill"),
        ("W1", "zt", None, "no_time"),
        ("W1", "zt", "", "too_early"),
        ("W1", "xx", "pending", "bad_time"),
        ("W1", None, scan_time, "unknown_carrier"),
    ]
    rows = [
        dict(zip(SCHEMAS["tracking_scans"], row))
        for row in [*invalid_scans, ("", "zt", f"{scan_time}.0")]
    ]
    tables = tables_of(tracking_scans=rows, carriers=EXAMPLE_TABLES["carriers"] * 2)
    sink = ScanQuarantineSink(spark, str(tmp_path))
    sink.write(validate_scans(tables.tracking_scans, tables.carriers))
    assert_same_rows(sink.accepted(), [("", "zt", to_epoch_seconds(scan_time))])
    assert_same_rows(sink.quarantined(), invalid_scans)


def test_warehouse_load_preserves_rows_and_supports_partition_pruning(
    spark, example_tables, tmp_path
):
    sources = Tables.from_folder(spark, example_tables)
    for _ in range(2):
        warehouse = load_warehouse(sources, "example", str(tmp_path))
    for name in REPORT_SOURCES:
        assert_same_rows(warehouse.open(name), sources.open(name))

    pay_day = date.fromisoformat(PAY_DAY)
    plan = executed_plan(
        get_reported_orders(warehouse.sales_orders, Days(pay_day, pay_day))
    )
    assert re.search(r"PartitionFilters: .*>= 2015-01-18.*<= 2015-01-27", plan)
    assert re.search(
        r"PushedFilters: .*\(pay_time,1422057600\).*\(pay_time,1422144000\)", plan
    )

    remapped_tables = Tables.from_catalog(spark, "nowhere", {"shops": "example.shops"})
    assert_same_rows(remapped_tables.shops, sources.shops)
