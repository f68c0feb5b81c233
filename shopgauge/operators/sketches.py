"""Approximate aggregations using bounded-size sketches to avoid shuffling every key."""

from pyspark.sql import DataFrame

from shopgauge.days import ALL_DAYS, Days
from shopgauge.functions.shipping import meets_shipping_sla
from shopgauge.functions.sql import named, is_in, value_if
from shopgauge.operators.reviews import filter_visible
from shopgauge.operators.shipping import paid_orders
from shopgauge.rules import STANDARD, Rules

# A HyperLogLog sketch of 2**14 registers takes 16 KiB and has a standard error of 0.8%.
SKETCH_BITS = 14
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

PRODUCT_SUMMARY_SCHEMA = {"dt": "date", "reviews": "bigint", "products": "binary"}


def _hll_sketch_expr(expr: str) -> str:
    return f"hll_sketch_agg({expr}, {SKETCH_BITS})"


def _hll_estimate_expr(sketch: str) -> str:
    """Build a SQL expression for a sketch's approximate distinct count.

    An unmerged sketch's estimate depends on insertion order. Merging the sketch with itself
    makes the estimate depend only on the set of values.
    """
    return f"hll_sketch_estimate(hll_union({sketch}, {sketch}))"


def estimate_dispatch_counts(
    sales_orders: DataFrame, rules: Rules = STANDARD
) -> DataFrame:
    """Estimate distinct orders, on-time orders and shops with sales per payment date."""
    distinct_exprs = {
        "orders": "order_id",
        "intime_orders": value_if(meets_shipping_sla("send_time", rules), "order_id"),
        "shops": "shop_id",
    }
    return (
        paid_orders(sales_orders, rules=rules)
        .groupBy("pay_day")
        .agg(
            *named(
                order_rows="count(*)",
                **{
                    name: _hll_estimate_expr(_hll_sketch_expr(expr))
                    for name, expr in distinct_exprs.items()
                },
            )
        )
    )


def estimate_dispatch_percentiles(
    sales_orders: DataFrame, rules: Rules = STANDARD
) -> DataFrame:
    """Estimate median and tail payment-to-dispatch latency in seconds per payment date."""
    probabilities = ", ".join(map(str, QUANTILES.values()))
    percentiles_expr = f"percentile_approx(send_time - pay_time, array({probabilities}), {QUANTILE_ACCURACY})"
    return (
        paid_orders(sales_orders.where("send_time > pay_time"), rules=rules)
        .groupBy("pay_day")
        .agg(*named(sent_rows="count(*)", delays=percentiles_expr))
        .selectExpr(
            "pay_day",
            "sent_rows",
            *(f"delays[{i}] AS {name}" for i, name in enumerate(QUANTILES)),
        )
    )


def build_product_summaries(
    item_reviews: DataFrame, days: Days = ALL_DAYS
) -> DataFrame:
    """Build one `PRODUCT_SUMMARY_SCHEMA` row per day with a review count and product ID sketch."""
    return (
        filter_visible(item_reviews, days)
        .where("goods_id IS NOT NULL")
        .groupBy("dt")
        .agg(*named(reviews="count(*)", products=_hll_sketch_expr("goods_id")))
    )


def reviewed_products(summaries: DataFrame, rules: Rules = STANDARD) -> DataFrame:
    """Compute rolling review counts and daily and rolling distinct products from daily sketches."""
    window_suffix = f"{rules.cohort_days}d"
    return (
        summaries.selectExpr("*", f"{_hll_estimate_expr('products')} AS own_products")
        .selectExpr("*", f"explode(sequence(0, {rules.cohort_days - 1})) AS age")
        .groupBy(*named(dt="date_add(dt, age)"))
        .agg(
            *named(
                **{
                    f"reviews_{window_suffix}": "sum(reviews)",
                    "products_day": f"max({value_if('age = 0', 'own_products')})",
                    f"products_{window_suffix}": _hll_estimate_expr(
                        "hll_union_agg(products)"
                    ),
                }
            )
        )
        .where("products_day IS NOT NULL")
    )


def find_hot_keys(df: DataFrame, key: str, min_support: float = 0.005) -> DataFrame:
    """Return counts for `key` values that account for at least `min_support` of its non-null rows.

    The first pass finds up to 2 / `min_support` frequent-item candidates, with no false negatives.
    The second pass counts only those candidates, so neither pass shuffles the long tail.
    """
    values = df.where(f"{key} IS NOT NULL").select(key)
    candidates = values.freqItems([key], min_support / 2).first()[0]
    return (
        values.groupBy(*named(candidate=value_if(is_in(key, candidates), key)))
        .agg(*named(key_rows="count(*)"))
        .agg(
            *named(
                found="collect_list(struct(candidate, key_rows))",
                total_rows="sum(key_rows)",
            )
        )
        .selectExpr("inline(found)", "total_rows")
        .where(f"candidate IS NOT NULL AND key_rows >= total_rows * {min_support}")
        .selectExpr("CAST(candidate AS STRING) AS key_value", "key_rows", "total_rows")
    )
