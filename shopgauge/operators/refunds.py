"""Refund metrics by fault class and by request or payout date."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from shopgauge.days import ALL_DAYS, Days
from shopgauge.functions.refunds import (
    EXEMPTION_IN_FORCE,
    FAULT,
    PAID_OUT,
    REASON_COLUMN,
    REFUND_MULTIPLICITY,
    matches_refund_class,
    refund_cause,
    refund_class,
    reported_classes,
    seller_at_fault,
    settled_amount,
)
from shopgauge.functions.sql import literal, money_sum, named, value_if
from shopgauge.functions.times import to_local_date
from shopgauge.operators.joins import join_summary, semi_join_summary, prefilter
from shopgauge.rules import STANDARD, Rules

REQUESTED = "requested"
COMPLETED = "completed"


def _count_exemptions(exemptions: DataFrame) -> DataFrame:
    return (
        exemptions.where(EXEMPTION_IN_FORCE)
        .groupBy(*named(rid="refund_id"))
        .agg(*named(exemption_rows="count(*)"))
    )


def with_exemptions(refunds: DataFrame, exemptions: DataFrame) -> DataFrame:
    """Add `exemption_rows`, the refund's active exemption count, or null if it has none."""
    return join_summary(refunds, _count_exemptions(exemptions), ["rid"], "left")


def exclude_exempt(refunds: DataFrame, exemptions: DataFrame) -> DataFrame:
    """Return refunds that have no active seller exemption."""
    return join_summary(refunds, _count_exemptions(exemptions), ["rid"], "left_anti")


def _sum_line_units(order_lines: DataFrame) -> DataFrame:
    return order_lines.groupBy("mid").agg(*named(units="sum(amount)"))


def get_fault_refunded_orders(
    refunds: DataFrame, exemptions: DataFrame, rules: Rules = STANDARD
) -> DataFrame:
    """Return each distinct `order_id` with a seller-fault payout, flagged `fault_refunded`."""
    fault_refunds = refunds.where(f"{PAID_OUT} AND {refund_cause(rules)} IS NOT NULL")
    orders = exclude_exempt(fault_refunds, exemptions).select("order_id").distinct()
    return orders.selectExpr("order_id", "TRUE AS fault_refunded")


def refund_details(
    refunds: DataFrame,
    exemptions: DataFrame,
    order_lines: DataFrame,
    rules: Rules = STANDARD,
) -> DataFrame:
    """Return each refund row with its cause, exemption count, class, units and settled amount."""
    units = semi_join_summary(_sum_line_units(order_lines), refunds, ["mid"])
    return join_summary(
        with_exemptions(refunds, exemptions), units, ["mid"], "left"
    ).selectExpr(
        "rid",
        "mid",
        "order_id",
        "dt",
        "refund_status",
        f"{refund_cause(rules)} AS cause",
        "coalesce(exemption_rows, 0) AS exemption_rows",
        f"if({seller_at_fault(rules)}, {literal(FAULT)}, {refund_class(rules)}) AS refund_class",
        "units",
        f"{settled_amount()} AS settled",
    )


class Period(NamedTuple):
    """A refund reporting basis, with SQL expressions for its row filter, date and amount."""

    name: str
    counts: str
    day: str
    money: str


def request_period(days: Days) -> Period:
    return Period(REQUESTED, days.holds("dt"), "dt", "refund_price_apply")


def payout_period(days: Days, rules: Rules) -> Period:
    payout_filter = f"({PAID_OUT} AND finish_time > 0 AND {days.holds_epoch('finish_time', rules.zone)})"
    return Period(
        COMPLETED,
        payout_filter,
        to_local_date("finish_time", rules.zone),
        settled_amount(),
    )


def _select_events(refunds: DataFrame, period: Period) -> DataFrame:
    return refunds.where(period.counts).selectExpr(
        f"{literal(period.name)} AS period",
        f"{period.day} AS stat_date",
        "rid",
        "mid",
        REASON_COLUMN,
        f"{period.money} AS money",
    )


def requests(refunds: DataFrame, days: Days = ALL_DAYS) -> DataFrame:
    """Return refund events of any status, with their request date and requested amount."""
    return _select_events(refunds, request_period(days))


def payouts(
    refunds: DataFrame, days: Days = ALL_DAYS, rules: Rules = STANDARD
) -> DataFrame:
    """Return refund events by payout date with settled amounts, regardless of request date."""
    return _select_events(refunds, payout_period(days, rules))


def compute_event_totals(
    events: DataFrame,
    exemptions: DataFrame,
    order_lines: DataFrame,
    days: Days = ALL_DAYS,
    rules: Rules = STANDARD,
) -> DataFrame:
    """Sum units and amounts of the `requests` or `payouts` for `days` by period, day and class.

    An exempt refund is counted once per exemption. Unclassified refunds are kept with a null class.
    """
    if days.is_bounded:
        order_lines = prefilter(order_lines, events, "mid")
    per_line = (
        with_exemptions(events, exemptions)
        .groupBy("mid", "period", "stat_date", *named(refund_class=refund_class(rules)))
        .agg(
            *named(
                times=f"sum({REFUND_MULTIPLICITY})",
                money=f"sum(money * {REFUND_MULTIPLICITY})",
            )
        )
    )
    return (
        per_line.join(_sum_line_units(order_lines), "mid", "left")
        .groupBy("period", "stat_date", "refund_class")
        .agg(*named(units="sum(units * times)", money="sum(money)"))
    )


def count_payouts(
    refunds: DataFrame, exemptions: DataFrame, rules: Rules = STANDARD
) -> DataFrame:
    """Return the payout count and total amount for each day and class present in the data."""
    return (
        with_exemptions(payouts(refunds, rules=rules), exemptions)
        .selectExpr(
            "*", "stat_date AS finish_day", f"{refund_class(rules)} AS refund_class"
        )
        .where("refund_class IS NOT NULL")
        .groupBy("finish_day", "refund_class")
        .agg(
            *named(
                payouts=f"sum({REFUND_MULTIPLICITY})",
                money=money_sum(f"money * {REFUND_MULTIPLICITY}"),
            )
        )
    )


def fill_missing_classes(
    totals: DataFrame, keys: Sequence[str], rules: Rules = STANDARD
) -> DataFrame:
    """Return one row per key and reported class, with null totals where there are no refunds."""
    class_literals = ", ".join(map(literal, reported_classes(rules)))
    matches_class = matches_refund_class("found", "refund_class")
    return (
        totals.withColumnRenamed("refund_class", "found")
        .selectExpr("*", f"explode(array({class_literals})) AS refund_class")
        .groupBy(*keys, "refund_class")
        .agg(
            *named(
                units=f"sum({value_if(matches_class, 'units')})",
                money=money_sum(value_if(matches_class, "money")),
            )
        )
    )
