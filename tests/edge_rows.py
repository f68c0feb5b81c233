"""Synthetic rows with duplicate keys and boundary values for every business rule."""

import random
from datetime import UTC, date, datetime, timedelta

from shopgauge.days import start_of_day_epoch
from shopgauge.rules import DAY, WEEK
from shopgauge.sources.schemas import SCHEMAS

_RUN_DATE = date(2015, 1, 28)
_DAYS = [
    _RUN_DATE - timedelta(n) for n in (0, 1, 1, 2, 4, 4, 5, 10, 11, 90, 91, 100, 101)
]
_NOONS = [start_of_day_epoch(day, "UTC") + DAY // 2 for day in _DAYS[2:]]
_MIDNIGHTS = [
    start_of_day_epoch(day, "UTC") + offset for day in _DAYS for offset in (-1, 0)
]
_DEADLINE_BOUNDARIES = [
    noon + delay + offset
    for noon in _NOONS
    for delay in (0, 3 * DAY)
    for offset in (-1, 0, 1)
]
_TIMESTAMPS = [0, -5, *_MIDNIGHTS, *_DEADLINE_BOUNDARIES, _NOONS[-1] + WEEK]

_IDS = [*range(-1, 40)]
_AMOUNTS = [0, 0, -3, 0.01, 7.5, 99999.99]
_RATINGS = [-1, 0, 1, 3, 4, 5, 10]
_WAYBILLS = ["", "000000000000", " w1", *(f"w{n}" for n in range(40))]
_CARRIER_CODES = ["", "e1", "e2", "e3"]
_CARRIERS = ["", "中通快递", "中通快递", "EMS", "汇通快运汇通快运"]
_CATEGORY_NAMES = ["女装", "女装 ", "家居", "", "NULL", "a+b", "tab\there"]

_VALUES_BY_COLUMN = {
    "order_type": [1000, 1000, 1000, 2000],
    "pay_time": [0, -5, *_MIDNIGHTS, *_NOONS * 5],
    "express_id": _WAYBILLS,
    "express_code": _CARRIER_CODES,
    "express_company": [*_CARRIERS, "发中通", "eyb", "百世汇通", "到付\n中通"],
    "express_time": [
        "2000-01-01 00:00:00.0",
        "2015-01-24 24:00:00",
        "2015-1-24 10:00:00",
        *(
            f"{datetime.fromtimestamp(timestamp, UTC):%Y-%m-%d %H:%M:%S}"
            for timestamp in _TIMESTAMPS
        ),
    ],
    "dt": _DAYS,
    "amount": [-1, 0, 1, 2, 50],
    "select_reason_id": [
        -199,
        -99,
        -1,
        0,
        1,
        2,
        25,
        47,
        100,
        101,
        147,
        149,
        199,
        200,
        201,
    ],
    "refund_status": [41, 41, 41, 10],
    "refund_type": [1, 2, 2, 3],
    "type": [1, 2],
    "is_valid": [0, 1],
    "status": [0, 0, 0, 1],
    "goods_on_shelf": [0, 1],
    "goods_img": ["a", "A"],
    "mayjor": [-1, 0, 1, 6, 7, 8],
    **dict.fromkeys(
        ["order_id", "mid", "rid", "refund_id", "goods_id", "shop_id"], _IDS
    ),
    **dict.fromkeys(["sort_id", "goods_catalog"], _IDS[:12]),
    **dict.fromkeys(["send_time", "apply_time", "finish_time"], _TIMESTAMPS),
    **dict.fromkeys(["total_price", "goods_price"], _AMOUNTS),
    **dict.fromkeys(["refund_price_apply", "refund_price_deal"], _AMOUNTS),
    **dict.fromkeys(["level", "quality", "fast", "accord", "attitude"], _RATINGS),
    **dict.fromkeys(["catalog1", "catalog2", "catalog3"], _CATEGORY_NAMES),
}
_ROW_COUNTS = {
    "carriers": 12,
    "categories": 16,
    "shops": 50,
    "exemptions": 60,
    "goods": 70,
}


def generate_edge_rows(table: str, seed: int = 0) -> list[dict]:
    rng = random.Random(f"{table} {seed}")
    return [
        {
            column: rng.choice(_VALUES_BY_COLUMN[column])
            for column in SCHEMAS[table]
            if rng.random() > 0.08
        }
        for _ in range(_ROW_COUNTS.get(table, 300))
    ]
