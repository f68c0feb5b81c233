"""Estimate shop and carrier effects on the shipping score.

A score is modelled as the global mean plus a shop effect plus a carrier effect, with a ridge
penalty on all effects. Given the carrier effects, each shop effect follows from its own reviews.
Eliminating the shop effects leaves one equation per carrier code. Spark aggregates the terms over
all shops, so only the coefficients of those equations are collected to the driver.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Row

from shopgauge.frames import create_empty_df, union_by_name
from shopgauge.functions.ratings import VISIBLE
from shopgauge.functions.sql import literal, named
from shopgauge.operators.joins import join_summary
from shopgauge.session import materialize

_EFFECTS_SCHEMA = {
    "kind": "string",
    "member": "string",
    "reviews": "bigint",
    "mean_fast": "double",
    "adjusted_fast": "double",
}


def _aggregate_by_shop(
    order_reviews: DataFrame, tracked_orders: DataFrame
) -> DataFrame:
    """Aggregate review counts and star totals per shop, with a per-carrier breakdown in `cells`."""
    order_carriers = (
        tracked_orders.where("express_code IS NOT NULL")
        .groupBy("order_id")
        .agg(*named(code="min(express_code)"))
    )
    scored_reviews = order_reviews.where(
        f"{VISIBLE} AND fast > 0 AND shop_id IS NOT NULL"
    )
    return (
        join_summary(scored_reviews, order_carriers, ["order_id"])
        .groupBy("shop_id", "code")
        .agg(*named(cell_reviews="count(*)", cell_stars="sum(fast)"))
        .groupBy("shop_id")
        .agg(
            *named(
                reviews="sum(cell_reviews)",
                stars="sum(cell_stars)",
                cells="collect_list(struct(code, cell_reviews, cell_stars))",
            )
        )
    )


def _lookup_by_code(codes: Sequence[str], values: np.ndarray, code_expr: str) -> str:
    """Build a SQL expression that looks up the value for a carrier code, defaulting to 0."""
    entries = (
        f"{literal(code)}, {literal(value)}"
        for code, value in zip(codes, values)
        if value
    )
    return f"coalesce(try_element_at(map({', '.join(entries)}), {code_expr}), 0D)"


def _carrier_contribution(codes: Sequence[str], effects: np.ndarray) -> str:
    """Build a SQL expression that sums the carrier effects over a shop's reviews."""
    effect_expr = _lookup_by_code(codes, effects, "cell.code")
    return f"aggregate(cells, 0D, (total, cell) -> total + cell.cell_reviews * {effect_expr})"


def _solve_carrier_effects(
    shops: DataFrame, carrier_totals: Sequence[Row], global_mean: float, penalty: float
) -> np.ndarray:
    """Solve the normal equations for the carrier effects after eliminating the shop effects."""
    share_expr = f"own.cell_reviews / (reviews + {literal(penalty)})"
    shop_corrections = (
        shops.selectExpr("reviews", "cells", "explode(cells) AS own")
        .selectExpr("own.code AS equation", f"{share_expr} AS share", "inline(cells)")
        .groupBy("equation", "code")
        .agg(
            *named(reviews="sum(share * cell_reviews)", stars="sum(share * cell_stars)")
        )
    )
    index_by_code = {row.code: i for i, row in enumerate(carrier_totals)}
    coefficients = np.diag([float(row.reviews + penalty) for row in carrier_totals])
    rhs = np.array([row.stars - global_mean * row.reviews for row in carrier_totals])
    for equation, code, reviews, stars in shop_corrections.collect():
        coefficients[index_by_code[equation], index_by_code[code]] -= reviews
        rhs[index_by_code[equation]] -= stars - global_mean * reviews
    return np.linalg.solve(coefficients, rhs)


def estimate_shipping_score_effects(
    order_reviews: DataFrame, tracked_orders: DataFrame, penalty: float = 10.0
) -> DataFrame:
    """Return the raw and adjusted mean shipping score for each shop and carrier.

    Shop scores are adjusted for carrier effects, and vice versa. `tracked_orders` contains orders
    with the `express_code` of the carrier that scanned them.
    """
    shops = materialize(_aggregate_by_shop(order_reviews, tracked_orders))
    carriers = (
        shops.selectExpr("inline(cells)")
        .groupBy("code")
        .agg(*named(reviews="sum(cell_reviews)", stars="sum(cell_stars)"))
    )
    if not (carrier_totals := carriers.collect()):
        return create_empty_df(shops.sparkSession, _EFFECTS_SCHEMA)
    codes = [row.code for row in carrier_totals]
    global_mean = sum(row.stars for row in carrier_totals) / sum(
        row.reviews for row in carrier_totals
    )
    effects = _solve_carrier_effects(shops, carrier_totals, global_mean, penalty)
    residual_expr = f"stars - {literal(global_mean)} * reviews - {_carrier_contribution(codes, effects)}"

    def select_scores(
        df: DataFrame, kind: str, id_col: str, effect_expr: str
    ) -> DataFrame:
        return df.selectExpr(
            f"'{kind}' AS kind",
            f"STRING({id_col}) AS member",
            "reviews",
            "stars / reviews AS mean_fast",
            f"{literal(global_mean)} + {effect_expr} AS adjusted_fast",
        )

    return union_by_name(
        [
            select_scores(
                shops,
                "shop",
                "shop_id",
                f"({residual_expr}) / (reviews + {literal(penalty)})",
            ),
            select_scores(
                carriers, "carrier", "code", _lookup_by_code(codes, effects, "code")
            ),
        ]
    )
