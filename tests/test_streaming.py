"""Tests for streaming jobs: late and duplicate rows, restarts, and batch replays."""

import uuid
from collections.abc import Callable
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from shopgauge.operators.ratings import segment_ratings
from shopgauge.operators.refunds import count_payouts
from shopgauge.operators.reviews import count_item_reviews
from shopgauge.operators.sales import dispatch_windows
from shopgauge.operators.tracking import parcel_scans
from shopgauge.queries.reports import delivery_report
from shopgauge.rules import STANDARD
from shopgauge.sources.tables import Tables
from shopgauge.streaming.current_orders import CurrentOrdersTable
from shopgauge.streaming.delivery_close import DeliveryReportFinalizer
from shopgauge.streaming.early_refunds import live_early_refunds
from shopgauge.streaming.jobs import (
    StreamJob,
    read_feed_tables,
    union_feeds,
    state_partitions_config,
)
from shopgauge.streaming.live_jobs import LIVE_JOBS
from shopgauge.streaming.pickup_alerts import PickupAlerts
from shopgauge.streaming.scans import ingest_distinct_scans, live_parcel_scans
from shopgauge.streaming.tables import (
    CompactionConfig,
    MergeOnReadTable,
    aggregate_by_key,
)
from tests.example import EXAMPLE_TABLES, hours_after_payment
from tests.support import assert_same_rows, format_timestamp, configured, write_rows


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    with configured(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


class FeedWriter:
    """Writes test rows as Parquet files to the streaming source directories."""

    def __init__(self, spark: SparkSession, root: Path) -> None:
        self._root = root
        self.tables = read_feed_tables(spark, str(root))

    def deliver(self, **tables: list[dict]) -> None:
        for name, rows in tables.items():
            write_rows(self._root / name / f"{uuid.uuid4().hex}.parquet", name, rows)


@pytest.fixture
def feeds(spark, tmp_path) -> FeedWriter:
    return FeedWriter(spark, tmp_path / "feeds")


def _crash_and_restart(job: StreamJob) -> None:
    """Fail the job between writing and committing a batch, then restart to replay the batch."""

    def store_and_crash(batch_df: DataFrame, batch_id: int) -> None:
        job.store_batch(batch_df, batch_id)
        raise OSError("power cut")

    with pytest.raises(StreamingQueryException, match="power cut"):
        replace(job, store_batch=store_and_crash).catch_up()
    job.catch_up()


def _expected_early_refunds(tables: Tables) -> DataFrame:
    return (
        tables.sales_orders.join(tables.refunds, "order_id")
        .where(
            "order_type = 1000 AND pay_time > 0 AND refund_type = 1 AND rid IS NOT NULL"
        )
        .selectExpr(
            "order_id", "rid", "pay_time", "apply_time", "apply_time - pay_time AS wait"
        )
        .where("wait BETWEEN 0 AND 259200")
        .distinct()
    )


# Maps each job to its input feeds and the batch query that computes its expected result.
_BATCH_EQUIVALENTS = {
    "review-counts": (["item_reviews"], lambda t: count_item_reviews(t.item_reviews)),
    "segment-ratings": (
        ["order_reviews"],
        lambda t: segment_ratings(t.order_reviews, t.shops),
    ),
    "refund-payouts": (["refunds"], lambda t: count_payouts(t.refunds, t.exemptions)),
    "dispatch-windows": (["sales_orders"], lambda t: dispatch_windows(t.sales_orders)),
    "distinct-scans": (["tracking_scans"], lambda t: t.tracking_scans.distinct()),
    "parcel-scans": (
        ["tracking_scans"],
        lambda t: parcel_scans(t.tracking_scans).drop("valid_scans"),
    ),
    "early-refunds": (["sales_orders", "refunds"], _expected_early_refunds),
}


@pytest.mark.parametrize("name", _BATCH_EQUIVALENTS)
def test_stream_matches_batch_result_after_crash_recovery(
    spark, rough_tables, feeds, tmp_path, name
):
    tables, (feed_names, batch_query) = (
        Tables.from_folder(spark, rough_tables),
        _BATCH_EQUIVALENTS[name],
    )
    rows_by_feed = {
        feed: tables.open(feed).toArrow().to_pylist() for feed in feed_names
    }

    original_conf = spark.conf.getAll
    feeds.deliver(**{feed: rows[::2] for feed, rows in rows_by_feed.items()})
    job = LIVE_JOBS[name](feeds.tables, tables, f"{tmp_path}/job", STANDARD)
    job.catch_up()
    feeds.deliver(**{feed: rows[1::2] for feed, rows in rows_by_feed.items()})
    _crash_and_restart(job)

    assert_same_rows(job.result(), batch_query(tables))
    assert spark.conf.getAll == original_conf


def test_running_job_limits_batch_size_and_uses_rocksdb_state_store(
    spark, feeds, tmp_path
):
    for _ in range(2):
        feeds.deliver(tracking_scans=EXAMPLE_TABLES["tracking_scans"])
    scans_df = read_feed_tables(
        spark, f"{tmp_path}/feeds", max_bytes_per_batch=1
    ).tracking_scans
    job = ingest_distinct_scans(scans_df, f"{tmp_path}/job")
    query = job.start(every="0 seconds")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    batches = [progress for progress in query.recentProgress if progress.numInputRows]
    assert len(batches) == 2
    assert any(
        "rocksdb" in metric for metric in batches[0].stateOperators[0].customMetrics
    )
    assert job.result().count() == len(EXAMPLE_TABLES["tracking_scans"])


def test_merge_on_read_table_is_consistent_across_compactions_and_replays(
    spark, tmp_path
):
    schema = {"k": "int", "n": "bigint"}
    sum_by_key = aggregate_by_key(["k"], n="sum(n)")
    table = MergeOnReadTable(
        spark, str(tmp_path), schema, sum_by_key, compaction=CompactionConfig(fan_in=2)
    )
    for batch_id in (0, 1, 1, 2, 3, 4, 4, 5):
        table.merge(
            spark.sql(f"SELECT explode(array(1, 2)) AS k, {2**batch_id}L AS n"),
            batch_id,
        )
    assert_same_rows(table.read(), [(1, 63), (2, 63)])
    assert_same_rows(table.read(before=3), [(1, 7), (2, 7)])
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 2

    interrupted_compaction = tmp_path / "level-1" / "group-1" / "batch=2"
    (interrupted_compaction / "_SUCCESS").unlink()
    assert_same_rows(table.read(), [(1, 63), (2, 63)])


def _make_scan(waybill: str, hours: int) -> dict:
    scan_time = format_timestamp(hours_after_payment(hours))
    return {"express_id": waybill, "express_code": "zt", "express_time": scan_time}


def test_late_scans_retract_and_raise_alerts(tables_of, feeds, tmp_path):
    alerts = PickupAlerts(tables_of(**EXAMPLE_TABLES).carriers, f"{tmp_path}/job")
    deadline = hours_after_payment(72)
    scans = [_make_scan("W2", 10), _make_scan("W3", 90), _make_scan("W4", 10)]
    feeds.deliver(sales_orders=EXAMPLE_TABLES["sales_orders"][:3], tracking_scans=scans)
    job = alerts.job(feeds.tables.sales_orders, feeds.tables.tracking_scans)
    job.catch_up()
    late_pickup_alert = (3, deadline, hours_after_payment(90))
    assert alerts.standing(clock=deadline).isEmpty()
    assert_same_rows(
        alerts.standing(clock=deadline + 1), [(1, deadline, None), late_pickup_alert]
    )

    late_scans = [_make_scan("W1", 72), _make_scan("W2", -5), _make_scan("W3", 95)]
    feeds.deliver(
        sales_orders=EXAMPLE_TABLES["sales_orders"][3:4], tracking_scans=late_scans
    )
    _crash_and_restart(job)
    assert_same_rows(
        job.result(), [(2, deadline, hours_after_payment(-5)), late_pickup_alert]
    )


def _sum_stage_metric(
    spark: SparkSession, metric_name: str, action: Callable[[], object]
) -> int:
    """Run `action` and sum the given metric across its Spark stages."""
    sc, tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(tag)
    try:
        action()
    finally:
        sc.removeJobTag(tag)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    job_ids = sc._jsc.sc().statusTracker().getJobIdsForTag(tag)
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in sc.statusTracker().getJobInfo(job_id).stageIds
    }
    status_store = sc._jsc.sc().statusStore()
    return sum(
        getattr(status_store.lastStageAttempt(stage_id), metric_name)()
        for stage_id in stage_ids
    )


def test_small_batch_avoids_full_scan_of_stored_state(spark, tables_of, tmp_path):
    tables = tables_of(**EXAMPLE_TABLES)
    pay_time = hours_after_payment(0)

    def make_batch(ids_df: DataFrame, scan_filter: str) -> DataFrame:
        """Create orders for the given IDs, plus scans for those matching `scan_filter`."""
        waybills_df = ids_df.selectExpr("id AS order_id", "STRING(id) AS express_id")
        orders_df = waybills_df.selectExpr(
            "*",
            "1000 AS order_type",
            f"{pay_time}L AS pay_time",
            "'中通' AS express_company",
        )
        scans_df = waybills_df.where(scan_filter).selectExpr(
            "express_id",
            "'zt' AS express_code",
            f"'{format_timestamp(pay_time + 1)}' AS express_time",
        )
        orders_df = orders_df.unionByName(
            tables.sales_orders.where("FALSE"), allowMissingColumns=True
        )
        return union_feeds(sales_orders=orders_df, tracking_scans=scans_df)

    alerts = PickupAlerts(
        tables.carriers, str(tmp_path), compaction=CompactionConfig(2, 1000)
    )
    alerts.store_batch(make_batch(spark.range(30_000), "order_id NOT IN (7, 8)"), 0)
    alerts.store_batch(make_batch(spark.range(30_000, 60_000), "TRUE"), 1)
    small_batch_df = make_batch(spark.range(7, 8), "TRUE")
    assert (
        0
        < _sum_stage_metric(
            spark, "inputRecords", lambda: alerts.store_batch(small_batch_df, 2)
        )
        < 6000
    )
    assert_same_rows(alerts.standing().select("order_id"), [(8,)])


def test_rows_are_deduplicated_before_shuffle(spark, feeds, tmp_path):
    order = EXAMPLE_TABLES["sales_orders"][3]
    refund = EXAMPLE_TABLES["refunds"][-3]
    feeds.deliver(sales_orders=[order] * 30_000, refunds=[refund | {"rid": 1}] * 30_000)
    job = live_early_refunds(
        feeds.tables.sales_orders, feeds.tables.refunds, f"{tmp_path}/job"
    )
    assert 0 < _sum_stage_metric(spark, "shuffleWriteRecords", job.catch_up) < 30
    assert job.result().count() == 1


def test_delivery_report_can_read_parcel_job_output(
    spark, rough_tables, feeds, tmp_path
):
    scans = Tables.from_folder(spark, rough_tables).tracking_scans.toArrow().to_pylist()
    for scan_batch in (scans[::2], scans[1::2]):
        feeds.deliver(tracking_scans=scan_batch)
        live_parcel_scans(feeds.tables.tracking_scans, f"{tmp_path}/job").catch_up()

    dir_without_scans = tmp_path / "tables"
    dir_without_scans.mkdir()
    for name in ("sales_orders", "carriers", "refunds"):
        (dir_without_scans / f"{name}.parquet").symlink_to(
            f"{rough_tables}/{name}.parquet"
        )
    report_df = delivery_report(
        spark, str(dir_without_scans), parcel_job=f"{tmp_path}/job"
    )
    assert_same_rows(report_df, delivery_report(spark, rough_tables))
    with pytest.raises(FileNotFoundError):
        delivery_report(spark, rough_tables, parcel_job=f"{tmp_path}/elsewhere")


def test_job_settings_do_not_leak_into_caller_session(
    spark, feeds, tmp_path, monkeypatch
):
    conf_key = "spark.sql.shuffle.partitions"
    captured_conf = {}
    original_start = DataStreamWriter.start

    def capture_caller_conf_and_start(writer: DataStreamWriter):
        captured_conf["caller"] = spark.conf.get(conf_key)
        return original_start(writer)

    def capture_job_conf(batch_df: DataFrame, _: int) -> None:
        captured_conf["job"] = batch_df.sparkSession.conf.get(conf_key)
        captured_conf["zone"] = batch_df.sparkSession.conf.get(
            "spark.sql.session.timeZone"
        )

    monkeypatch.setattr(DataStreamWriter, "start", capture_caller_conf_and_start)
    feeds.deliver(refunds=EXAMPLE_TABLES["refunds"])
    job = StreamJob(feeds.tables.refunds, f"{tmp_path}/job", capture_job_conf, None)
    with configured(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        replace(job, settings=state_partitions_config(5)).catch_up()
    assert captured_conf == {"caller": "2", "job": "5", "zone": "Asia/Tokyo"}


def _with_arrival_time(hours: int, *rows: dict) -> list[dict]:
    return [row | {"arrival_time": hours_after_payment(hours)} for row in rows]


def test_order_moves_to_new_partition_and_ignores_stale_updates(spark, feeds, tmp_path):
    def make_order(order_id: int | None, send_time: int, dt: str | None) -> dict:
        return {"order_id": order_id, "send_time": send_time, "dt": dt}

    orders_table = CurrentOrdersTable(spark, f"{tmp_path}/job")
    day = date(2015, 1, 24)
    initial_orders = [
        make_order(1, 0, "2016-01-24"),
        make_order(2, 9, f"{day}"),
        make_order(3, 0, None),
    ]
    feeds.deliver(
        order_feed=_with_arrival_time(
            0,
            *initial_orders,
            make_order(4, 0, "2015-01-01"),
            make_order(None, 0, None),
        )
    )
    job = orders_table.job(feeds.tables.order_feed)
    job.catch_up()
    (unchanged_file,) = tmp_path.glob(
        "job/sales_orders.parquet/dt=2015-01-01/*.parquet"
    )

    updates = [
        make_order(1, 7, f"{day}"),
        make_order(2, 0, None),
        make_order(3, 8, f"{day}"),
    ]
    feeds.deliver(order_feed=_with_arrival_time(1, *updates))
    _crash_and_restart(job)
    sales_orders_df = Tables.from_folder(spark, f"{tmp_path}/job").sales_orders
    assert_same_rows(
        sales_orders_df.select("order_id", "send_time", "dt"),
        [(1, 7, day), (2, 9, day), (3, 8, day), (4, 0, date(2015, 1, 1))],
    )
    assert unchanged_file.exists() and orders_table.set_aside.read().count() == 1


def test_pay_day_is_finalized_once_after_all_feeds_reach_cutoff(
    tables_of, feeds, tmp_path
):
    finalizer = DeliveryReportFinalizer(
        tables_of(**EXAMPLE_TABLES).carriers, f"{tmp_path}/job"
    )
    order = EXAMPLE_TABLES["sales_orders"][0]
    next_year_fields = {"order_id": 50, "dt": "2016-01-24"}
    feeds.deliver(
        order_feed=_with_arrival_time(
            -30, order | next_year_fields | {"pay_time": hours_after_payment(8760)}
        ),
        scan_feed=_with_arrival_time(-30, _make_scan("W3", 8760)),
        refund_feed=_with_arrival_time(-30, next_year_fields | {"refund_type": 1}),
    )
    job = finalizer.job(
        *feeds.tables.open_all("order_feed", "scan_feed", "refund_feed")
    )
    job.catch_up()

    # The order and scan feeds reach the run date, but the idle refund feed does not.
    feeds.deliver(
        order_feed=_with_arrival_time(1, *EXAMPLE_TABLES["sales_orders"])
        + _with_arrival_time(90, {})
        + _with_arrival_time(99, {}),
        scan_feed=[
            *_with_arrival_time(1, *EXAMPLE_TABLES["tracking_scans"]),
            *_with_arrival_time(91, _make_scan("W3", 90)),
            *_with_arrival_time(99, _make_scan("W3", 80)),
        ],
    )
    job.catch_up()
    assert job.result().isEmpty() and finalizer.late_rows.read().isEmpty()

    feeds.deliver(
        refund_feed=[
            *_with_arrival_time(95, *EXAMPLE_TABLES["refunds"]),
            *_with_arrival_time(96, {}),
        ]
    )
    _crash_and_restart(job)
    expected_report = [(1422057600, date(2015, 1, 24), 5, 4, 2, 2.1, 2.25, 2, 2)]
    assert_same_rows(job.result(), expected_report)

    feeds.deliver(
        order_feed=_with_arrival_time(100, order | {"order_id": 7}),
        scan_feed=_with_arrival_time(100, _make_scan("W4", 30), _make_scan("W50", 91)),
    )
    job.catch_up()
    assert_same_rows(job.result(), expected_report)
    assert_same_rows(
        finalizer.late_rows.read().select("feed", "order_id", "express_id"),
        [("order_feed", 7, "W1"), ("scan_feed", None, "W3"), ("scan_feed", None, "W4")],
    )
