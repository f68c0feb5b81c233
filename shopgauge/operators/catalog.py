"""Products and their categories."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopgauge.functions.sql import named

CATEGORY_LEVELS = ("catalog1", "catalog2", "catalog3")


def _with_category_levels(goods: DataFrame, categories: DataFrame) -> DataFrame:
    return goods.join(categories, F.expr("sort_id = goods_catalog"), "left")


def goods_categories(goods: DataFrame, categories: DataFrame) -> DataFrame:
    """Return the distinct listings of each product with their three category levels.

    Rows that differ only in price are deduplicated; a different image, shelf flag or category path
    is a separate listing. Levels are null where the category is unknown.
    """
    return (
        _with_category_levels(goods, categories)
        .selectExpr("goods_id", *CATEGORY_LEVELS, "goods_on_shelf", "goods_img")
        .distinct()
    )


def count_listings(
    goods: DataFrame, categories: DataFrame, levels: Sequence[str]
) -> DataFrame:
    """Count `listings` grouped by product and the given category levels."""
    return (
        goods_categories(goods, categories)
        .groupBy("goods_id", *levels)
        .agg(*named(listings="count(*)"))
    )


def get_top_level_categories(goods: DataFrame, categories: DataFrame) -> DataFrame:
    """Return distinct product and top-level category pairs, including null categories."""
    return (
        _with_category_levels(goods, categories)
        .select("goods_id", "catalog1")
        .distinct()
    )
