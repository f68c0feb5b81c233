"""DuckDB SQL equivalents of the queries in `queries.reviews`."""

RATED_ORDER_REVIEWS = "(SELECT * FROM order_reviews WHERE status = 0 AND fast <> 0)"

SCORE_MEANS = ", ".join(
    f"avg({score}) FILTER ({score} > 0) AS {score}"
    for score in ("fast", "accord", "quality", "attitude")
)
OVERALL_SCORE = "(fast + coalesce(accord, 0) + quality + attitude) / (3 + (accord IS NOT NULL)::INT)"

# Map segment codes 0 to 7 to their labels, with a fallback for unknown codes.
SEGMENT_LABEL = """
    CASE WHEN mayjor BETWEEN 0 AND 7
         THEN ['未设定', '衣服', '鞋子', '包包', '配饰', '家居', '美妆', '综合'][mayjor + 1]
         ELSE '未知' END
"""

REVIEW_COUNTS_DAILY = """
    SELECT dt,
           count(*) FILTER (of_item AND level <> 0 AND quality <> 0) AS reviews_rated,
           count(*) FILTER (of_item) AS reviews_total,
           count(*) FILTER (fast <> 0) AS order_reviews_total,
           count(*) FILTER (level >= 4) AS reviews_positive
    FROM (SELECT true AS of_item, * FROM item_reviews
          UNION ALL BY NAME SELECT false AS of_item, * FROM order_reviews)
    WHERE status = 0 AND dt IS NOT NULL
    GROUP BY dt
"""

GOODS_CATEGORY_DIMENSION = """
    SELECT goods_id, catalog1, catalog2, catalog3, goods_on_shelf, goods_img
    FROM goods LEFT JOIN categories ON sort_id = goods_catalog
    GROUP BY ALL
"""

_REVIEWS_WITH_CATEGORIES = f"""(
    SELECT * FROM item_reviews LEFT JOIN ({GOODS_CATEGORY_DIMENSION}) USING (goods_id)
    WHERE status = 0
)"""

CATEGORY_REVIEWS_DAILY = f"""
    SELECT dt, catalog1, count(*) AS reviews, count(*) FILTER (level >= 4) AS positive
    FROM {_REVIEWS_WITH_CATEGORIES} WHERE dt IS NOT NULL GROUP BY dt, catalog1
"""

TOP_REVIEW_CATEGORIES = f"""
    SELECT dt,
           (row_number() OVER (PARTITION BY dt ORDER BY reviews DESC, catalog1 NULLS FIRST))::INT
               AS place,
           catalog1, reviews, reviews / sum(reviews) OVER (PARTITION BY dt) AS share
    FROM ({CATEGORY_REVIEWS_DAILY}) QUALIFY place <= 20
"""

CATEGORY_REVIEW_ROLLUP = f"""
    SELECT *, positive / reviews AS positive_rate FROM (
        SELECT depth, if(depth >= 1, catalog1, NULL) AS catalog1,
               if(depth >= 2, catalog2, NULL) AS catalog2,
               if(depth >= 3, catalog3, NULL) AS catalog3,
               count(*) AS reviews, count(*) FILTER (level >= 4) AS positive
        FROM (SELECT *, unnest([0, 1, 2, 3]) AS depth FROM {_REVIEWS_WITH_CATEGORIES})
        GROUP BY 1, 2, 3, 4)
"""

WORST_PRODUCTS_BY_CATEGORY = f"""
    SELECT catalog1,
           (row_number() OVER (PARTITION BY catalog1 ORDER BY unfavourable DESC, rated, goods_id))
               ::INT AS place,
           goods_id, rated, unfavourable, unfavourable / rated AS unfavourable_rate
    FROM (SELECT catalog1, goods_id, count(*) AS rated, count(*) FILTER (level < 4) AS unfavourable
          FROM item_reviews
          JOIN (SELECT DISTINCT goods_id, catalog1 FROM ({GOODS_CATEGORY_DIMENSION}))
              USING (goods_id)
          WHERE status = 0 AND level > 0 AND catalog1 IS NOT NULL
          GROUP BY ALL HAVING unfavourable > 0)
    QUALIFY place <= 10
"""

SEGMENT_RATINGS_DAILY = f"""
    SELECT *, {OVERALL_SCORE} AS overall FROM (
        SELECT dt, '全站' AS segment, NULL::BIGINT AS mayjor, count(*) AS reviews, {SCORE_MEANS}
        FROM {RATED_ORDER_REVIEWS} GROUP BY dt
        UNION ALL
        SELECT dt, {SEGMENT_LABEL}, mayjor, count(*), {SCORE_MEANS}
        FROM {RATED_ORDER_REVIEWS} JOIN shops USING (shop_id) GROUP BY dt, mayjor)
    WHERE dt IS NOT NULL
"""

SHOP_RATINGS = f"""
    SELECT *, {OVERALL_SCORE} AS overall FROM (
        SELECT shop_id, count(*) AS reviews, {SCORE_MEANS}
        FROM {RATED_ORDER_REVIEWS} WHERE shop_id IS NOT NULL GROUP BY shop_id)
"""

SHOP_RATINGS_ROLLING_90D = f"""
    SELECT *, {OVERALL_SCORE} AS overall FROM (
        SELECT d.shop_id, d.dt, count(*) AS reviews, {SCORE_MEANS}
        FROM (SELECT DISTINCT shop_id, dt FROM {RATED_ORDER_REVIEWS}) d
        JOIN {RATED_ORDER_REVIEWS} r ON r.shop_id = d.shop_id AND r.dt BETWEEN d.dt - 89 AND d.dt
        GROUP BY d.shop_id, d.dt)
"""

SHOP_RANK_IN_SEGMENT = f"""
    WITH members AS (
        SELECT DISTINCT mayjor, shop_id, reviews, overall
        FROM shops JOIN ({SHOP_RATINGS}) USING (shop_id) WHERE overall IS NOT NULL)
    SELECT own.mayjor, own.shop_id, own.reviews, own.overall,
           1 + count(*) FILTER (peer.overall - own.overall > 1e-9) AS place,
           count(*) AS segment_shops, avg(peer.overall) AS segment_overall
    FROM members own JOIN members peer ON own.mayjor IS NOT DISTINCT FROM peer.mayjor
    GROUP BY 1, 2, 3, 4
"""

RATING_BY_DISPATCH_DELAY = f"""
    SELECT delay_days, reviews, fast, attitude FROM (
        SELECT (waited + 86399) // 86400 AS delay_days, count(*) AS reviews, {SCORE_MEANS}
        FROM {RATED_ORDER_REVIEWS} LEFT JOIN (
            SELECT order_id, min(send_time - pay_time) AS waited FROM sales_orders
            WHERE pay_time > 0 AND send_time > pay_time GROUP BY order_id) USING (order_id)
        GROUP BY 1)
"""

CHECK_METRIC_KEYS = f"""
    WITH present AS (
        SELECT dt, 'category' AS kind, catalog1 AS dimension FROM ({CATEGORY_REVIEWS_DAILY})
        UNION SELECT dt, 'segment', segment FROM ({SEGMENT_RATINGS_DAILY}) WHERE segment <> '全站'),
    days AS (SELECT dt FROM ({REVIEW_COUNTS_DAILY})),
    expected AS (
        SELECT dt, 'category', unnest(['女包', '女装', '女鞋', '家居', '美妆', '配饰']) FROM days
        UNION SELECT dt, 'segment', unnest(['衣服', '鞋子', '包包', '配饰', '美妆', '家居']) FROM days)
    SELECT *, 'unexpected' AS finding FROM (FROM present EXCEPT FROM expected)
    UNION ALL SELECT *, 'missing' FROM (FROM expected EXCEPT FROM present)
"""
