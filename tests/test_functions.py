"""Tests for row-level expressions."""

import re
from datetime import UTC, datetime
from functools import reduce
from itertools import product
from zoneinfo import ZoneInfo

import pytest

from shopgauge.frames import create_single_column_df
from shopgauge.functions.ratings import segment_label
from shopgauge.functions.refunds import REASON_COLUMN, refund_cause, settled_amount
from shopgauge.functions.shipping import normalize_carrier, scan_time
from shopgauge.functions.times import format_epoch, parse_epoch, within_deadline
from shopgauge.rules import CARRIER_RULES, CarrierRule
from tests.support import to_epoch_seconds


def _evaluate(spark, column: str, values, expression: str) -> dict:
    return dict(
        create_single_column_df(spark, column, values)
        .selectExpr(column, expression)
        .collect()
    )


def _apply_carrier_rules(name: str, rules) -> str:
    return reduce(
        lambda text, rule: re.sub(rule.pattern, rule.official, text), rules, name
    )


def test_string_literals_round_trip_through_sql_parser(spark):
    texts = ["it's", "back\\slash", "${spark.master}", "line\nbreak", "100%_", "中通"]
    assert [
        row.text for row in create_single_column_df(spark, "text", texts).collect()
    ] == texts


def test_normalizes_known_carrier_name_variants(spark):
    expected = {
        "韵达": "韵达快运",
        "邮政EMS": "包裹/平邮",
        "国内小包": "包裹/平邮",
        "申通e物流": "申通快递",
        "优速": "优速物流",
        "龙邦速递": "龙邦物流",
        "快捷快递": "快捷速递",
        "ems快递": "EMS",
        "e|s": "EMS",
        "EYB": "EMS",
        "eyb1": "eyb1",
        "中通转圆通": "中通快递",
        "百世快递": "汇通快运",
        "百世汇通": "汇通快运汇通快运",
        "到付\r\n顺丰 陆运": "到付\r\n顺丰速运",
        "韵达\r到付\u2028圆通 1": "韵达快运\r到付\u2028圆通快递",
        "": "",
        None: None,
    }
    assert _evaluate(spark, "name", expected, normalize_carrier("name")) == expected


@pytest.mark.parametrize(
    "rules",
    [CARRIER_RULES, (*CARRIER_RULES, CarrierRule("快运", "freight"))],
    ids=["standard", "a later rule rewrites official names"],
)
def test_carrier_fast_path_matches_applying_all_rules(spark, rules):
    fragments = [
        "",
        "韵达",
        "国内小包",
        "Ems",
        "eyb",
        "申通",
        "汇通",
        "百世",
        "通",
        "快捷",
        " ",
        "\n",
    ]
    names = {"".join(parts) for parts in product(fragments, repeat=3)}
    actual = _evaluate(spark, "name", names, normalize_carrier("name", rules))
    assert actual == {name: _apply_carrier_rules(name, rules) for name in names}


def test_scan_time_parses_only_valid_recent_timestamps(spark):
    valid = {
        text: to_epoch_seconds(text[:19])
        for text in ("2015-01-24 09:30:00.0", "2000-01-01 00:00:01")
    }
    # Synthetic timestamps that are intentionally invalid.
    invalid = [
        "2000-01-01 00:00:00",
        "0000-00-00 00:00:00",
        "2015-02-30 10:00:00",
        "2015-01-24 24:00:00",
        "2015-01-24 09:30:60",
        "2015-01-24T09:30:00",
        "2015-1-24 9:30:00.0",
        "2015/01/24 09:30",
        "2015-01-25",
        "２０１５-01-24 09:30:00",
        "pending",
        "",
        None,
    ]
    expected = valid | dict.fromkeys(invalid)
    assert _evaluate(spark, "express_time", expected, scan_time("UTC")) == expected


@pytest.mark.parametrize("zone", ["UTC", "Asia/Shanghai", "America/New_York"])
def test_formatting_and_parsing_ignore_session_time_zone(spark, zone):
    time_in_session_dst_gap = datetime(2015, 3, 8, 2, 30, tzinfo=UTC)
    timestamps = [
        int(time_in_session_dst_gap.timestamp()),
        to_epoch_seconds("2014-07-01 23:59:59"),
    ]
    formatted = {
        t: f"{datetime.fromtimestamp(t, ZoneInfo(zone)):%Y-%m-%d %H:%M:%S}"
        for t in timestamps
    }
    assert _evaluate(spark, "t", timestamps, format_epoch("t", zone)) == formatted
    parsed = _evaluate(spark, "text", formatted.values(), parse_epoch("text", zone))
    assert list(parsed.values()) == timestamps


def test_within_deadline_excludes_start_and_includes_end(spark):
    expected = {-1: False, 0: False, 1: True, 259200: True, 259201: False, None: None}
    assert (
        _evaluate(spark, "t", expected, within_deadline("0", "t", 259200)) == expected
    )


def test_refund_cause_uses_signed_remainder_of_low_reason_codes(spark):
    expected = {
        1: "shipping",
        147: "description",
        49: "quality",
        201: None,
        -99: None,
        None: None,
    }
    assert _evaluate(spark, REASON_COLUMN, expected, refund_cause()) == expected
    assert _evaluate(
        spark, REASON_COLUMN, expected, refund_cause(whole_reason=True)
    ) == expected | {147: None}


def test_settled_amount_preserves_null_arbitrated_amount(spark):
    expected = {0: 20, 15: 15, None: None}
    assert _evaluate(spark, "deal", expected, settled_amount("20", "deal")) == expected


def test_unmapped_segments_are_labeled_unknown(spark):
    expected = {0: "未设定", 6: "美妆", 8: "未知", None: "未知"}
    assert _evaluate(spark, "code", expected, segment_label("code")) == expected
