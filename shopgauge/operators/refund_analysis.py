"""Analysis of refund sources, resolution times and final costs."""

from pyspark.sql import DataFrame

from shopgauge.frames import union_by_name
from shopgauge.functions.refunds import (
    IS_EXEMPT,
    PAID_OUT,
    REASON_COLUMN,
    seller_at_fault,
    settled_amount,
)
from shopgauge.functions.shipping import PAID
from shopgauge.functions.sql import MONEY, named, value_if, safe_divide
from shopgauge.functions.times import delay, to_local_date
from shopgauge.operators.catalog import get_top_level_categories
from shopgauge.operators.joins import join_summary
from shopgauge.operators.refunds import with_exemptions
from shopgauge.rules import DAY, STANDARD, WEEK, Rules

_MONTH = "trunc(dt, 'month')"


def compute_category_refund_rates(
    order_lines: DataFrame,
    refunds: DataFrame,
    exemptions: DataFrame,
    goods: DataFrame,
    categories: DataFrame,
    rules: Rules = STANDARD,
) -> DataFrame:
    """Compute sold, refunded and seller-fault units and fault rate by month and top-level category."""
    refunded_lines = (
        with_exemptions(refunds.where(PAID_OUT), exemptions)
        .groupBy("mid")
        .agg(*named(at_fault=f"bool_or({seller_at_fault(rules)})"))
    )
    aggregates = {
        "units": "sum(amount)",
        "refunded_units": f"sum({value_if('at_fault IS NOT NULL', 'amount')})",
        "fault_units": f"sum({value_if('at_fault', 'amount')})",
    }
    per_product = (
        join_summary(
            order_lines.where("dt IS NOT NULL"), refunded_lines, ["mid"], "left"
        )
        .groupBy("goods_id", *named(month=_MONTH))
        .agg(*named(**aggregates))
    )
    return (
        per_product.join(
            get_top_level_categories(goods, categories), "goods_id", "left"
        )
        .groupBy("month", "catalog1")
        .agg(*named(**{column: f"coalesce(sum({column}), 0)" for column in aggregates}))
        .selectExpr("*", f"{safe_divide('fault_units', 'units')} AS fault_rate")
    )


def summarize_by_reason(refunds: DataFrame, exemptions: DataFrame) -> DataFrame:
    """Count requests per month and reason, with the cost and duration of those paid out."""
    duration = value_if(
        f"{PAID_OUT} AND apply_time > 0", delay("apply_time", "finish_time")
    )
    return (
        with_exemptions(refunds.where("dt IS NOT NULL"), exemptions)
        .groupBy(*named(month=_MONTH), REASON_COLUMN)
        .agg(
            *named(
                requests="count(*)",
                exempt=f"count_if({IS_EXEMPT})",
                succeeded=f"count_if({PAID_OUT})",
                arbitrated=f"count_if({PAID_OUT} AND refund_price_deal != 0)",
                asked=f"sum({value_if(PAID_OUT, 'refund_price_apply')})",
                settled=f"sum({value_if(PAID_OUT, settled_amount())})",
                mean_days=f"avg({duration}) / {DAY}",
            )
        )
    )


def _compute_backlog_deltas(refunds: DataFrame, rules: Rules) -> DataFrame:
    """Compute each request's backlog deltas on the days it opens, turns a week old and closes."""
    requests = (
        refunds.where("rid IS NOT NULL")
        .groupBy("rid")
        .agg(
            *named(
                opened=to_local_date(
                    f"min({value_if('apply_time > 0', 'apply_time')})", rules.zone
                ),
                closed=to_local_date(
                    f"max({value_if('finish_time > 0', 'finish_time')})", rules.zone
                ),
                asked="coalesce(max(refund_price_apply), 0)",
            )
        )
        .where("opened IS NOT NULL AND (closed IS NULL OR closed > opened)")
        .selectExpr("*", "if(closed <= date_add(opened, 7), 0, 1) AS ages")
    )
    return requests.selectExpr("""stack(3,
            opened, 1, asked, 0,
            date_add(opened, 7), 0, NULL, ages,
            closed, -1, -asked, -ages
        ) AS (stat_date, requests, money, aged)""")


def compute_backlog(refunds: DataFrame, rules: Rules = STANDARD) -> DataFrame:
    """Compute the open requests at the end of each filing day, and how many are over a week old.

    Deltas are aggregated to one row per calendar day before the running total is computed.
    """
    filing_days = refunds.selectExpr("dt AS stat_date", "1 AS filed")
    daily_deltas = (
        union_by_name([_compute_backlog_deltas(refunds, rules), filing_days])
        .where("stat_date IS NOT NULL")
        .groupBy("stat_date")
        .agg(
            *named(
                **{
                    name: f"sum({name})"
                    for name in ("requests", "money", "aged", "filed")
                }
            )
        )
    )

    def running_total_expr(column: str) -> str:
        return f"coalesce(sum({column}) OVER (ORDER BY stat_date), 0)"

    return (
        daily_deltas.selectExpr(
            "stat_date",
            f"{running_total_expr('requests')} AS open_requests",
            f"CAST({running_total_expr('money')} AS {MONEY}) AS open_money",
            f"{running_total_expr('aged')} AS over_7_days",
            "filed",
        )
        .where("filed > 0")
        .drop("filed")
    )


def compute_cohort_curve(
    sales_orders: DataFrame,
    refunds: DataFrame,
    weeks: int = 13,
    rules: Rules = STANDARD,
) -> DataFrame:
    """Compute the share of each week's paid orders refunded within 1, 2, ... `weeks` weeks."""
    orders = (
        sales_orders.where(f"{PAID} AND order_id IS NOT NULL")
        .groupBy("order_id")
        .agg(*named(paid="min(pay_time)"))
        .selectExpr(
            "*", f"trunc({to_local_date('paid', rules.zone)}, 'week') AS pay_week"
        )
    )
    refunded_orders = (
        join_summary(refunds.where(PAID_OUT), orders, ["order_id"])
        .where("finish_time >= paid")
        .groupBy("order_id", "pay_week")
        .agg(*named(full_weeks=f"min(finish_time - paid) DIV {WEEK}"))
    )
    histogram = (
        union_by_name(
            [
                orders.select("pay_week"),
                refunded_orders.select("pay_week", "full_weeks"),
            ]
        )
        .groupBy("pay_week", "full_weeks")
        .agg(*named(counted="count(*)"))
    )
    return (
        histogram.selectExpr("*", f"explode(sequence(1, {weeks})) AS weeks")
        .groupBy("pay_week", "weeks")
        .agg(
            *named(
                orders="sum(if(full_weeks IS NULL, counted, 0))",
                refunded_orders="sum(if(full_weeks < weeks, counted, 0))",
            )
        )
        .selectExpr("*", "refunded_orders / orders AS refunded_share")
    )


def find_over_refunded_orders(sales_orders: DataFrame, refunds: DataFrame) -> DataFrame:
    """Return orders whose deduplicated payouts sum to more than the order price."""
    payouts = refunds.where(
        f"{PAID_OUT} AND rid IS NOT NULL AND {settled_amount()} IS NOT NULL"
    )
    refund_totals = (
        payouts.groupBy("order_id", "rid")
        .agg(*named(settled=f"max({settled_amount()})"))
        .groupBy("order_id")
        .agg(*named(payouts="count(*)", refunded="sum(settled)"))
    )
    prices = sales_orders.groupBy("order_id").agg(
        *named(total_price="max(total_price)")
    )
    return (
        refund_totals.join(prices, "order_id")
        .where("refunded > total_price")
        .selectExpr(
            "order_id",
            "payouts",
            "total_price",
            "refunded",
            f"CAST(refunded - total_price AS {MONEY}) AS excess",
        )
    )
