"""Tests for large-scale operators, using brute-force reference results and skewed keys."""

import math
import random
import re
import statistics
from dataclasses import replace
from datetime import date, timedelta
from itertools import accumulate, pairwise, product

import pytest
from pyspark.sql import DataFrame

from shopgauge.days import Days
from shopgauge.frames import create_single_column_df, create_literal_df
from shopgauge.functions.ratings import SCORES
from shopgauge.functions.shipping import PLACEHOLDER_WAYBILL
from shopgauge.functions.sql import literal, named
from shopgauge.layouts import report_layouts
from shopgauge.operators import joins, tracking
from shopgauge.operators.audits import profile_key
from shopgauge.operators.cohorts import sum_refunds_per_day, sum_sales_per_day
from shopgauge.operators.graphs import connected_components, shortest_distances
from shopgauge.operators.joins import join_summary, prefilter
from shopgauge.operators.ranks import median_expr, with_rows_before
from shopgauge.operators.ratings import rank_in_segment, segment_ratings
from shopgauge.operators.reviews import get_worst_reviewed_products
from shopgauge.operators.tracking import attach_first_scan, find_stalled_parcels
from shopgauge.plans.audits import audit_keys
from shopgauge.plans.metrics import compute_run_metrics
from shopgauge.queries.reviews import category_reviews_daily
from shopgauge.queries.shipping import shipping_sla_daily
from shopgauge.rules import HOUR, STANDARD
from shopgauge.session import materialize
from shopgauge.sources.tables import Tables
from tests.support import (
    assert_same_rows,
    format_timestamp,
    configured,
    to_epoch_seconds,
    executed_plan,
    rows_per_shuffle,
)

# Lower Spark's thresholds so that small test datasets are planned like large ones.
_LARGE_SCALE_CONFIG = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
}


def test_hot_key_triggers_skew_join_between_two_aggregations(spark):
    df = spark.range(90_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS payload"
    )
    summary_df = df.groupBy("key").count()
    with configured(spark, _LARGE_SCALE_CONFIG):
        joined_df = join_summary(df, summary_df, ["key"], "left")
        per_key_df = joined_df.groupBy("key").agg(
            *named(pairs="sum(count)", payload="max(payload)")
        )
        totals_df = per_key_df.selectExpr("sum(pairs)", "max(payload)")
        assert totals_df.collect()[0][0] == 30_000**2 + 60_000
        assert "skew=true" in executed_plan(totals_df)


def test_placeholder_waybill_triggers_skew_join(spark):
    ids_df = spark.range(90_000, numPartitions=8)
    waybill_expr = f"if(id % 3 = 0, '{PLACEHOLDER_WAYBILL}', STRING(id)) AS express_id"
    orders_df = ids_df.selectExpr(
        "xxhash64(id) AS order_id", waybill_expr, "'中通' AS express_company"
    )
    scans_df = ids_df.selectExpr(
        waybill_expr, "'zt' AS express_code", "'2015-01-24 09:30:00' AS express_time"
    )
    carriers_df = create_literal_df(
        spark, "express_code, express_company", [("zt", "中通快递")]
    )
    with configured(spark, _LARGE_SCALE_CONFIG):
        tracked_df = attach_first_scan(orders_df, scans_df, carriers_df)
        totals_df = tracked_df.selectExpr("count(first_scan)", "max(order_id)")
        assert totals_df.collect()[0][0] == 90_000
        assert "skew=true" in executed_plan(totals_df)


def test_duplicate_keys_in_all_tables_are_weighted_without_join_explosion(spark):
    num_copies, day = 20_000, date(2015, 1, 27)

    def make_duplicate_rows(**columns: object) -> DataFrame:
        return spark.range(num_copies).select(
            *named(**{k: literal(v) for k, v in columns.items()})
        )

    refunds_df = make_duplicate_rows(
        rid=1,
        mid=1,
        order_id=1,
        select_reason_id=1,
        refund_status=41,
        refund_price_apply=2,
        refund_price_deal=0,
        dt=day,
    )
    actual_df = sum_refunds_per_day(
        refunds_df,
        exemptions=make_duplicate_rows(refund_id=1, type=1, is_valid=1),
        order_lines=make_duplicate_rows(mid=1, amount=1, dt=day),
        sales_orders=make_duplicate_rows(
            order_id=1, pay_time=to_epoch_seconds(f"{day} 12:00:00"), dt=day
        ),
    )
    expected = [
        (day + timedelta(n), "nofault", num_copies**4, 2 * num_copies**3)
        for n in range(90)
    ]
    assert_same_rows(actual_df, expected)


@pytest.mark.parametrize("query", [shipping_sla_daily, category_reviews_daily])
def test_long_date_range_uses_bitmap_prefilter(spark, example_tables, query):
    year = Days(date(2014, 2, 1), date(2015, 1, 31))
    assert "bitmap_word" in executed_plan(query(spark, example_tables, year))


def test_reviews_are_aggregated_before_joining_shops(spark, example_tables):
    tables = Tables.from_folder(spark, example_tables)
    with configured(spark, _LARGE_SCALE_CONFIG):
        plan = executed_plan(segment_ratings(tables.order_reviews, tables.shops))
    exchanges = re.findall(r"\) Exchange\nInput .*", plan)
    assert exchanges and not any("attitude#" in exchange for exchange in exchanges)


@pytest.mark.parametrize(
    ("words", "most_kept"), [(joins.BITMAP_WORDS, 1_010), (2, 100_000)]
)
def test_prefilter_has_no_false_negatives_even_with_saturated_bitmap(
    spark, monkeypatch, words, most_kept
):
    monkeypatch.setattr(joins, "BITMAP_WORDS", words)
    df = spark.range(100_000)
    candidate_ids = [
        row.id for row in prefilter(df, df.where("id % 100 = 0"), "id").collect()
    ]
    assert set(candidate_ids) >= set(range(0, 100_000, 100))
    assert len(set(candidate_ids)) == len(candidate_ids) <= most_kept


def test_prefilter_matches_int_and_bigint_keys(spark):
    int_keys_df = spark.range(10).selectExpr("INT(id) AS id")
    assert prefilter(spark.range(10), int_keys_df, "id").count() == 10


def test_top_n_limit_is_applied_before_category_shuffle(spark, example_tables):
    tables = Tables.from_folder(spark, example_tables)
    plan = executed_plan(
        get_worst_reviewed_products(
            tables.item_reviews, tables.goods, tables.categories
        )
    )
    assert "row_number(), 10, Partial" in plan
    assert "goods_img" not in plan


def test_run_pushes_down_filters_prunes_columns_and_broadcasts_only_bitmaps(
    spark, example_tables
):
    tables = Tables.from_folder(spark, example_tables)
    with configured(spark, _LARGE_SCALE_CONFIG):
        plan = executed_plan(
            compute_run_metrics(tables, [date(2015, 1, 28)], report_layouts())
        )
    assert "GreaterThanOrEqual(finish_time,1422316800)" in plan
    assert "GreaterThanOrEqual(dt,2014-10-20)" in plan
    assert not re.search(
        "goods_price|Cartesian|NestedLoop|EvalPython|SinglePartition", plan
    )
    broadcasts = re.findall(r"\) BroadcastExchange\nInput .*", plan)
    assert broadcasts and all("bitmap_word" in broadcast for broadcast in broadcasts)


def test_single_day_sales_shuffle_orders_and_lines_once_each(spark, example_tables):
    tables = Tables.from_folder(spark, example_tables)
    day = date(2015, 1, 27)
    with configured(spark, _LARGE_SCALE_CONFIG):
        plan = executed_plan(
            sum_sales_per_day(tables.sales_orders, tables.order_lines, Days(day, day))
        )
    assert plan.count("hashpartitioning(order_id") == 2


def test_key_audit_shuffles_most_rows_only_once(spark, tables_of):
    orders = [{"order_id": n % 4990, "pay_time": n % 4} for n in range(5000)]
    scans = [
        {"express_id": f"W{n // 20}", "express_time": format_timestamp(n)}
        for n in range(4000)
    ]
    tables = tables_of(sales_orders=orders, tracking_scans=scans)
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        order_id_count, scan_count, *other_counts = rows_per_shuffle(audit_keys(tables))
    assert (order_id_count, scan_count) == (4990, 4000)
    assert sum(other_counts) < 500


@pytest.mark.parametrize("mostly_unique", [False, True])
@pytest.mark.parametrize("words", [joins.BITMAP_WORDS, 1])
def test_key_profile_is_exact_with_duplicates_conflicts_and_nulls(
    spark, monkeypatch, mostly_unique, words
):
    monkeypatch.setattr(joins, "BITMAP_WORDS", words)
    unique_rows = [(key, "x", "y") for key in range(100, 300)]
    duplicate_rows = [(1, None, None)] * 3 + [(2, "x", "y")] * 2
    conflicting_rows = [
        (2, "X", "y"),
        (3, "x", None),
        (3, None, "x"),
        (4, "", "y"),
        (4, None, "y"),
    ]
    null_key_rows = [(None, None, None)] * 4 + [(None, "x", "y")]
    df = create_literal_df(
        spark,
        "k, a, b",
        unique_rows + duplicate_rows + conflicting_rows + null_key_rows,
    )
    expected = {
        "TRUE": (215, 5, 204, 6, 3, 3),
        "k IS NULL": (5, 5, 0, 3, 0, 0),
        "a = 'x' AND NOT k <=> 2": (202, 1, 201, 0, 0, 1),
        "FALSE": (0, 0, 0, 0, 0, 0),
    }
    for predicate, counts in expected.items():
        assert_same_rows(profile_key(df.where(predicate), "k", mostly_unique), [counts])


def test_materialized_rows_are_unchanged_after_cache_eviction(spark):
    random_df = (
        spark.range(100)
        .repartition(4)
        .selectExpr("reflect('java.lang.Math', 'random')")
    )
    materialized_df = materialize(random_df)
    expected = materialized_df.collect()
    for rdd in spark._jsc.getPersistentRDDs().values():
        rdd.unpersist(True)
    assert materialized_df.collect() == expected


def test_bucketed_median_is_exact(spark):
    rng = random.Random(1)
    sizes = {"odd": 301, "even": 300, "single": 1, None: 2}
    values = {
        group: [rng.randint(-40, 40) for _ in range(n)] for group, n in sizes.items()
    }
    rows = [(group, value) for group, samples in values.items() for value in samples]
    histogram_df = (
        create_literal_df(spark, "g, v", rows)
        .groupBy("g", "v")
        .agg(*named(value_rows="count(*)"))
    )
    actual_df = (
        with_rows_before(histogram_df, ["g"], "v", 7)
        .groupBy("g")
        .agg(*named(m=median_expr("v")))
    )
    assert dict(actual_df.collect()) == {
        g: statistics.median(samples) for g, samples in values.items()
    }


def test_shops_tie_despite_floating_point_error(tables_of):
    def make_reviews(shop_id: int, *score_totals: int) -> list[dict]:
        """Return ten reviews for a shop whose score columns sum to `score_totals`."""
        scores = [[(total + n) // 10 for total in score_totals] for n in range(10)]
        return [
            {"shop_id": shop_id, "status": 0, **dict(zip(SCORES, values))}
            for values in scores
        ]

    reviews = [
        *make_reviews(1, 41, 42, 43, 47),
        *make_reviews(2, 41, 43, 42, 47),
        *make_reviews(3, 50, 0, 50, 50),
    ]
    shops = [{"shop_id": shop_id} for shop_id in (1, 2, 3, 4)]
    tables = tables_of(
        order_reviews=[*reviews, *make_reviews(4, 10, 10, 10, 10)], shops=shops
    )
    ranked = (
        rank_in_segment(tables.order_reviews, tables.shops).orderBy("shop_id").collect()
    )
    assert ranked[0].overall != ranked[1].overall
    assert [row.place for row in ranked] == [2, 2, 1, 4]


def test_parcel_is_stalled_only_when_scan_gap_exceeds_deadline(tables_of):
    deadline = 72 * HOUR
    start = to_epoch_seconds("2015-01-01 05:00:00")
    offsets_by_waybill = {
        "on the limit": [0, deadline, 2 * deadline],
        "tied": [0, 0, 10, deadline + 11, 2 * deadline + 12],
        PLACEHOLDER_WAYBILL: [0, 9 * deadline],
    }
    scans = [
        {
            "express_id": waybill,
            "express_code": "zt",
            "express_time": format_timestamp(start + offset),
        }
        for waybill, offsets in offsets_by_waybill.items()
        for offset in offsets
    ]
    stalled_df = find_stalled_parcels(tables_of(tracking_scans=scans).tracking_scans)
    assert_same_rows(
        stalled_df, [("tied", "zt", 4, 2 * deadline + 12, deadline + 1, start + 10)]
    )


def _make_scans(
    waybill: str | None, carrier_code: str | None, times: list[int]
) -> list[dict]:
    return [
        {
            "express_id": waybill,
            "express_code": carrier_code,
            "express_time": format_timestamp(t),
        }
        for t in times
    ]


def test_shuffles_one_row_per_parcel_and_reshuffles_only_stalled_parcels(tables_of):
    scan_times = [
        to_epoch_seconds("2015-01-01 05:00:00") + n * 48 * HOUR for n in range(6)
    ]
    scans = [
        scan for n in range(500) for scan in _make_scans(f"W{n}", "zt", scan_times)
    ]
    tables = tables_of(
        tracking_scans=scans + _make_scans("stalled", "zt", scan_times[::2])
    )
    parcel_count, *other_counts = rows_per_shuffle(
        find_stalled_parcels(tables.tracking_scans)
    )
    assert (parcel_count, other_counts[-1]) == (501, 1)


def test_only_skewed_parcels_are_split_into_time_buckets(tables_of):
    start = to_epoch_seconds("2015-01-01 05:00:00")
    skewed_scans = _make_scans("hot", "zt", [*range(start, start + 600), start + 900])
    tables = tables_of(
        tracking_scans=skewed_scans + _make_scans("calm", "zt", [start, start + 60])
    )
    stalled_df = find_stalled_parcels(
        tables.tracking_scans, replace(STANDARD, deadline_seconds=60)
    )
    assert rows_per_shuffle(stalled_df)[:2] == [12, 11]
    assert_same_rows(stalled_df, [("hot", "zt", 601, 900, 301, start + 599)])


@pytest.mark.parametrize("buckets", [tracking.WAYBILL_BUCKETS, 32, 1])
def test_stalled_parcels_match_brute_force_with_and_without_splitting(
    tables_of, monkeypatch, buckets
):
    monkeypatch.setattr(tracking, "WAYBILL_BUCKETS", buckets)
    rng = random.Random(4)
    start = to_epoch_seconds("2015-01-01 05:00:00")
    deadline = 60
    # Synthetic timestamps that are intentionally invalid.
    invalid_times = [None, "", "soon", "2015-02-30 00:00:00", "1970-01-01 00:00:00"]
    waybills = [None, "", PLACEHOLDER_WAYBILL, *(f"W{n}" for n in range(140))]
    scans, expected = [], []
    for waybill, carrier_code in product(waybills, ["zt", "", None]):
        intervals = rng.choices(
            [0, 1, deadline, deadline + 1, 3 * deadline], k=rng.randrange(8)
        )
        times = [start + offset for offset in accumulate(intervals)]
        (base_scan,) = _make_scans(waybill, carrier_code, [start])
        scans += [base_scan | {"express_time": rng.choice(invalid_times)}]
        scans += _make_scans(waybill, carrier_code, times)
        gaps = [
            (next_time - prev_time, prev_time)
            for prev_time, next_time in pairwise(times)
        ]
        max_gap, gap_start = max(gaps, key=lambda gap: gap[0], default=(0, None))
        if (
            max_gap > deadline
            and waybill not in (None, PLACEHOLDER_WAYBILL)
            and carrier_code is not None
        ):
            expected.append(
                (
                    waybill,
                    carrier_code,
                    len(set(times)),
                    times[-1] - times[0],
                    max_gap,
                    gap_start,
                )
            )
    rng.shuffle(scans)
    rules = replace(STANDARD, deadline_seconds=deadline)
    actual_df = find_stalled_parcels(
        tables_of(tracking_scans=scans).tracking_scans, rules
    )
    assert_same_rows(actual_df, expected)
    assert find_stalled_parcels(tables_of().tracking_scans, rules).isEmpty()


def test_connected_components_on_long_chain_star_and_self_loop(spark):
    chain = random.Random(2).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(200, 400)),
        (900, 900),
    ]
    actual_df = connected_components(
        create_literal_df(spark, "a, b", edges * 2), "a", "b"
    )
    expected = dict.fromkeys(chain, 0) | dict.fromkeys([500, *range(200, 400)], 200)
    assert_same_rows(actual_df, expected.items())


def test_shortest_distances_match_brute_force(spark):
    rng = random.Random(3)
    edges = [
        (rng.randrange(60), rng.randrange(60), rng.randrange(4)) for _ in range(110)
    ]
    origins = [0, 1, 99]
    expected = {(origin, origin): 0 for origin in origins}
    for _, origin, (src, dst, weight) in product(range(60), origins, edges):
        candidate_distance = expected.get((origin, src), math.inf) + weight
        if candidate_distance < expected.get((origin, dst), math.inf):
            expected[origin, dst] = candidate_distance
    actual_df = shortest_distances(
        create_single_column_df(spark, "origin", origins),
        create_literal_df(spark, "tail, head, length", edges),
    )
    assert_same_rows(
        actual_df, [(*pair, distance) for pair, distance in expected.items()]
    )
