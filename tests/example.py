"""A synthetic marketplace dataset small enough to calculate the expected reports by hand."""

from datetime import date

from shopgauge.rules import HOUR
from tests.support import format_timestamp, to_epoch_seconds

RUN_DATE = date(2015, 1, 28)
YESTERDAY, PAY_DAY = "2015-01-27", "2015-01-24"
PAID_AT = to_epoch_seconds(f"{PAY_DAY} 12:00:00")


def hours_after_payment(hours: int) -> int:
    return PAID_AT + hours * HOUR


def _make_rows(columns: str, *rows: tuple, **defaults) -> list[dict]:
    return [defaults | dict(zip(columns.split(), row, strict=True)) for row in rows]


def _make_order(order_id: int, sent: int | None, carrier: str = "中通") -> dict:
    return {
        "order_id": order_id,
        "order_type": 1000,
        "pay_time": PAID_AT,
        "send_time": 0 if sent is None else hours_after_payment(sent),
        "express_id": f"W{order_id}",
        "express_company": carrier,
        "dt": PAY_DAY,
    }


def _make_cancellation(order_id: int, hours: int) -> dict:
    requested_at = hours_after_payment(hours)
    day = format_timestamp(requested_at)[:10]
    return {
        "order_id": order_id,
        "refund_type": 1,
        "apply_time": requested_at,
        "dt": day,
    }


def _make_refund(refund_id: int, reason: int | None, **overrides) -> dict:
    """Build a refund on order 100. Quantities are powers of two, so a bad sum identifies the row."""
    return {
        "rid": refund_id,
        "mid": refund_id,
        "order_id": 100,
        "select_reason_id": reason,
        "refund_status": 41,
        "finish_time": to_epoch_seconds(f"{YESTERDAY} 12:00:00"),
        "refund_price_apply": 10 * 2 ** (refund_id - 1),
        "refund_price_deal": 0,
        "dt": YESTERDAY,
    } | overrides


EXAMPLE_TABLES = {
    "item_reviews": _make_rows(
        "goods_id level quality status dt",
        (1, 5, 5, 0, YESTERDAY),
        (1, 4, 0, 0, YESTERDAY),
        (2, 3, 3, 0, YESTERDAY),
        (9, 5, 4, 0, YESTERDAY),
        (1, 0, 0, 0, YESTERDAY),
        (1, 5, 5, 1, YESTERDAY),
        (1, 5, 5, 0, "2015-01-26"),
    ),
    # Product 1 is listed at two prices, product 2 has two images, and product 9 is missing.
    "goods": _make_rows(
        "goods_id sort_id goods_price goods_img",
        (1, 10, 5, "a.jpg"),
        (1, 10, 6, "a.jpg"),
        (2, 20, 7, "b.jpg"),
        (2, 20, 7, "c.jpg"),
    ),
    "categories": _make_rows("goods_catalog catalog1", (10, "女装"), (20, "女鞋")),
    "order_reviews": _make_rows(
        "shop_id fast accord quality attitude",
        (1, 5, 4, 3, 0),
        (1, 3, 0, 5, 2),
        (2, 4, 0, 4, 1),
        (2, 0, 5, 5, 5),
        (9, 4, 2, 4, 3),
        status=0,
        dt=YESTERDAY,
    ),
    "shops": _make_rows("shop_id mayjor", (1, 1), (2, 2)),
    "sales_orders": [
        _make_order(1, sent=24),
        _make_order(2, sent=72),
        _make_order(3, sent=96),
        _make_order(4, sent=None),
        _make_order(5, sent=48),
        _make_order(6, sent=12, carrier="百世汇通"),
        _make_order(100, sent=None) | {"order_type": 2000, "total_price": 20000},
    ],
    "tracking_scans": _make_rows(
        "express_id express_code express_time",
        ("W1", "zt", format_timestamp(hours_after_payment(36))),
        ("W1", "zt", format_timestamp(hours_after_payment(48))),
        ("W2", "zt", format_timestamp(hours_after_payment(72)) + ".0"),
        ("W3", "zt", "0000-00-00 00:00:00"),
        ("W5", "zt", format_timestamp(hours_after_payment(-1))),
        ("W6", "ht", format_timestamp(hours_after_payment(24))),
    ),
    "carriers": _make_rows(
        "express_code express_company", ("zt", "中通快递"), ("ht", "汇通快运")
    ),
    "order_lines": [
        {"mid": line_id, "order_id": 100, "amount": 2 ** (line_id - 1), "dt": PAY_DAY}
        for line_id in range(1, 11)
    ],
    "refunds": [
        _make_refund(1, reason=1),
        _make_refund(2, reason=47, refund_price_deal=15),
        _make_refund(3, reason=25, refund_price_deal=None),
        _make_refund(4, reason=101),
        _make_refund(5, reason=201),
        _make_refund(6, reason=2),
        _make_refund(7, reason=3),
        _make_refund(8, reason=None),
        _make_refund(9, reason=43, refund_status=10, finish_time=0),
        _make_refund(10, reason=22, dt="2015-01-25"),
        _make_cancellation(4, hours=1),
        _make_cancellation(5, hours=1),
        _make_cancellation(5, hours=80),
    ],
    "exemptions": _make_rows(
        "refund_id type is_valid", (7, 1, 1), (7, 1, 1), (9, 2, 1), (9, 1, 0)
    ),
}
