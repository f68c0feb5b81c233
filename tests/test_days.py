"""Tests for run dates, date ranges and the checkpoint directory."""

from datetime import UTC, date, datetime
from unittest.mock import MagicMock

import pytest

from shopgauge.days import ALL_DAYS, Days, parse_run_date
from shopgauge.frames import create_single_column_df
from shopgauge.functions.sql import literal
from shopgauge.functions.times import day_id, to_local_date
from shopgauge.rules import HOUR, Rules
from shopgauge.session import new_checkpoint_path, get_checkpoint_dir
from tests.support import assert_same_rows, to_epoch_seconds


def test_run_date_defaults_to_today_in_given_time_zone():
    east_date = parse_run_date(None, "Pacific/Kiritimati")
    west_date = parse_run_date(None, "Etc/GMT+12")
    assert west_date <= datetime.now(UTC).date() <= east_date
    assert west_date < east_date


@pytest.mark.parametrize(
    "value", ["2015-02-30", "yesterday", "", 20150128, datetime(2015, 1, 28)]
)
def test_invalid_run_date_is_rejected(value):
    with pytest.raises(ValueError, match="YYYY-MM-DD"):
        parse_run_date(value)


def test_reversed_range_and_unknown_zone_are_rejected():
    with pytest.raises(ValueError, match="after"):
        Days(date(2015, 1, 2), date(2015, 1, 1))
    with pytest.raises(ValueError, match="time zone"):
        Rules(zone="Mars/Olympus")


def test_trailing_window_includes_end_date():
    day = Days(date(2015, 1, 28), date(2015, 1, 28)).earlier(1)
    assert day.trailing(90) == Days(date(2014, 10, 30), date(2015, 1, 27))
    assert ALL_DAYS.trailing(90) == ALL_DAYS


@pytest.mark.parametrize(
    ("zone", "day", "begins", "hours"),
    [
        ("UTC", date(2015, 1, 27), "2015-01-27 00:00:00", 24),
        ("Asia/Shanghai", date(2015, 1, 27), "2015-01-26 16:00:00", 24),
        ("America/New_York", date(2014, 11, 2), "2014-11-02 04:00:00", 25),
    ],
)
def test_local_day_spans_midnight_to_midnight(spark, zone, day, begins, hours):
    start = to_epoch_seconds(begins)
    end = to_epoch_seconds(begins) + hours * HOUR - 1
    timestamps_df = create_single_column_df(
        spark, "t", [start - 1, start, end, end + 1]
    )
    for condition in (
        Days(day, day).holds_epoch("t", zone),
        f"{to_local_date('t', zone)} = '{day}'",
    ):
        assert_same_rows(timestamps_df.where(condition), [(start,), (end,)])
    assert timestamps_df.selectExpr(day_id(literal(day), zone)).first()[0] == start


def _mock_session(master: str, checkpoint_dir: str | None) -> MagicMock:
    spark = MagicMock()
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = None
    spark.conf.get.return_value = checkpoint_dir
    return spark


def test_cluster_uses_configured_checkpoint_dir():
    assert new_checkpoint_path(
        _mock_session("yarn", "hdfs:///shared/"), "x"
    ).startswith("hdfs:///shared/x-")


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_configured_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(_mock_session(master, None))


def test_local_mode_uses_temporary_checkpoint_dir():
    spark = _mock_session("local[2]", None)
    checkpoint_dir = get_checkpoint_dir(spark)
    spark.sparkContext.setCheckpointDir.assert_called_once_with(checkpoint_dir)
