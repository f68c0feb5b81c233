"""Tests comparing the review, refund and delivery reports with hand-calculated values."""

from datetime import date
from decimal import Decimal

import pytest

from shopgauge.days import ALL_DAYS, Days
from shopgauge.functions.ratings import RATINGS, REVIEW_COUNTS
from shopgauge.layouts import (
    ReportLayout,
    delivery_layout,
    refund_layout,
    report_layouts,
    review_layout,
)
from shopgauge.operators.cohorts import sum_sales_per_day
from shopgauge.operators.shipping import due_orders, find_late_dispatches
from shopgauge.plans.reports import build_report_rows
from shopgauge.rules import DAY, HOUR, STANDARD, Rules
from shopgauge.sources.tables import Tables
from tests.example import EXAMPLE_TABLES, PAID_AT, PAY_DAY, RUN_DATE
from tests.support import assert_same_rows, format_timestamp, to_epoch_seconds

_REFUND_CLASSES = ("fault", "shipping", "description", "quality", "nofault")


def _report(tables: Tables, layout: ReportLayout, rules: Rules = STANDARD) -> dict:
    (row,) = build_report_rows(tables, layout, [RUN_DATE], rules).collect()
    return row.asDict()


@pytest.fixture
def example(spark, example_tables) -> Tables:
    return Tables.from_folder(spark, example_tables, verify=False)


def test_review_report(example):
    row = _report(example, review_layout())

    def get_ratings(prefix: str) -> list:
        return [row[f"{prefix}_{rating}"] for rating in RATINGS]

    assert (len(row), row["id"], row["stat_date"]) == (
        53,
        1422316800,
        date(2015, 1, 27),
    )
    assert [row[column] for column in REVIEW_COUNTS] == [3, 5, 4, 3]
    assert (row["reviews_womens_clothing"], row["positive_womens_clothing"]) == (3, 2)
    assert (row["reviews_womens_shoes"], row["positive_womens_shoes"]) == (2, 0)
    assert get_ratings("site") == [4, 3, 4, 2, 3.25]
    assert get_ratings("clothing") == [4, 4, 4, 2, 3.5]
    assert get_ratings("shoes") == [4, None, 4, 1, 3]
    assert get_ratings("bags") == [0, 0, 0, 0, 0]


def test_refund_report(example):
    row = _report(example, refund_layout())
    expected = {
        "requested_units": [271, 9, 2, 260, 176],
        "completed_units": [527, 521, 2, 4, 176],
        "requested_money": [2710, 90, 20, 2600, 1760],
        "completed_money": [5225, 5210, 15, None, 1760],
        "units_90d": [519, 513, 2, 4, 176],
        "money_90d": [5145, 5130, 15, None, 1760],
    }
    assert {
        metric: [row[f"{metric}_{kind}"] for kind in _REFUND_CLASSES]
        for metric in expected
    } == expected
    assert (len(row), row["units_90d_sold"], row["money_90d_sold"]) == (34, 1023, 20000)


def test_delivery_report(example):
    row = _report(example, delivery_layout())
    assert list(row.values()) == [
        1422057600,
        date(2015, 1, 24),
        5,
        4,
        2,
        2.1,
        2.25,
        2,
        2,
    ]


def test_empty_input_yields_zero_counts_and_null_sums(spark):
    review, refund, delivery = (
        _report(Tables.empty(spark), layout) for layout in report_layouts()
    )
    assert list(review.values())[2:] == [0] * 46 + [None] * 5
    assert list(refund.values())[2:] == [None] * 32
    assert list(delivery.values())[2:] == [0, 0, 0, None, None, 0, 0]


def test_rules_configure_deadline_and_time_zone(example):
    strict_rules = Rules(deadline_seconds=24 * HOUR)
    assert (
        _report(example, delivery_layout(strict_rules), strict_rules)[
            "send_intime_orders"
        ]
        == 2
    )

    # Scan times are parsed as local time, so they shift eight hours earlier; the payment date is unchanged.
    shanghai_rules = Rules(zone="Asia/Shanghai")
    row = _report(example, delivery_layout(shanghai_rules), shanghai_rules)
    assert row["id"] == to_epoch_seconds("2015-01-23 16:00:00")
    assert row["express_time_avg"] == pytest.approx((28 + 64) / 2 / 24)


def test_rules_configure_refund_causes_and_cohort_window(example):
    rules = Rules(fault_codes={"slow": (1, 22), "wrong": (2,)}, cohort_days=7)
    row = _report(example, refund_layout(rules), rules)
    assert (row["requested_units_slow"], row["requested_units_wrong"]) == (9, 32)
    assert (row["units_7d_fault"], row["units_7d_nofault"]) == (545, 150)


def test_monetary_sums_are_exact_beyond_double_precision(tables_of):
    price = Decimal("9999999999999999.99")
    order = {"pay_time": PAID_AT, "dt": PAY_DAY, "total_price": price}
    row = _report(tables_of(sales_orders=[order] * 3), refund_layout())
    assert row["money_90d_sold"] == 3 * price


@pytest.mark.parametrize("whole_history", [False, True])
def test_cohort_window_boundaries(tables_of, whole_history):
    def make_order_and_line(
        units: int, paid_at: str, order_date: str, line_date: str
    ) -> tuple[dict, dict]:
        return (
            {
                "order_id": units,
                "pay_time": to_epoch_seconds(paid_at),
                "dt": order_date,
                "total_price": units,
            },
            {"order_id": units, "amount": units, "dt": line_date},
        )

    orders, lines = zip(
        make_order_and_line(1, "2014-10-30 00:00:00", "2014-10-20", "2014-10-20"),
        make_order_and_line(2, "2014-10-29 23:59:59", "2014-10-29", "2014-10-29"),
        make_order_and_line(4, "2014-10-30 00:00:00", "2014-10-19", "2014-10-30"),
        make_order_and_line(8, "2015-01-27 23:59:59", "2015-01-27", "2015-01-28"),
        make_order_and_line(16, "2015-01-28 00:00:00", "2015-01-27", "2015-01-27"),
        make_order_and_line(32, "2014-12-01 00:00:00", "2014-12-01", "2014-10-19"),
    )
    tables = tables_of(sales_orders=orders, order_lines=lines)
    day = date(2015, 1, 27)
    days = ALL_DAYS if whole_history else Days(day, day)
    sales_df = sum_sales_per_day(tables.sales_orders, tables.order_lines, days)
    assert_same_rows(sales_df.where(f"stat_date = '{day}'"), [(day, 3, 1, 41)])


def test_carrier_with_two_codes_is_double_counted_only_in_averages(tables_of):
    second_scan = {
        "express_id": "W1",
        "express_code": "z2",
        "express_time": format_timestamp(PAID_AT + DAY),
    }
    overrides = {
        "carriers": [
            *EXAMPLE_TABLES["carriers"],
            {"express_code": "z2", "express_company": "中通快递"},
        ],
        "tracking_scans": [*EXAMPLE_TABLES["tracking_scans"], second_scan],
    }
    row = _report(tables_of(**EXAMPLE_TABLES | overrides), delivery_layout())
    assert (
        row["all_orders"],
        row["express_intime_orders"],
        row["bad_express_num"],
    ) == (5, 2, 3)
    assert row["send_time_avg"] == pytest.approx((24 + 24 + 72 + 96 + 48 + 12) / 6 / 24)


def test_order_remains_due_when_cancellation_has_no_timestamp(tables_of):
    cancellation = {"order_id": 4, "refund_type": 1, "dt": PAY_DAY}
    tables = tables_of(
        **EXAMPLE_TABLES | {"refunds": [*EXAMPLE_TABLES["refunds"], cancellation]}
    )
    late_df = find_late_dispatches(due_orders(tables.sales_orders, tables.refunds))
    assert_same_rows(
        late_df.select("order_id", "finding"), [(3, "late"), (4, "unsent")]
    )
