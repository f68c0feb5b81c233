"""Schemas and column-to-metric mappings for the three daily reports."""

from dataclasses import dataclass
from datetime import date, timedelta

from shopgauge.frames import Schema
from shopgauge.functions.ratings import (
    RATINGS,
    REVIEW_COUNTS,
    SEGMENT_LABELS,
    UNKNOWN_SEGMENT,
    WHOLE_SITE,
)
from shopgauge.functions.refunds import FAULT, NO_FAULT
from shopgauge.rules import STANDARD, Rules

# Report rows are keyed by date and by the start of that date in epoch seconds.
DAY_KEY = {"id": "bigint", "stat_date": "date"}

_MEASURE_TYPES = {"units": "bigint", "money": "decimal(28,2)"}


@dataclass(frozen=True)
class CellPosition:
    """The location of a value in a result file: its line and its position within that line."""

    line: str
    label: str | None = None
    position: int = 1

    @property
    def key(self) -> str:
        return self.line if self.label is None else f"{self.line}+{self.label}"


@dataclass(frozen=True)
class ReportField:
    """A report value column, populated from a site-wide or per-dimension metric.

    `on_quiet_day` is a site-wide metric's default for days with no rows: 0 for counts, else null.
    """

    name: str
    type: str
    cell: CellPosition
    metric: str
    dimension: str | None = None
    on_quiet_day: int | None = None

    @property
    def key(self) -> tuple[str, str | None]:
        return self.metric, self.dimension

    @property
    def is_site_wide(self) -> bool:
        return self.dimension is None


@dataclass(frozen=True)
class ReportLayout:
    """A report: its value columns in order, and how many days before the run date it describes."""

    name: str
    lag_days: int
    fields: tuple[ReportField, ...]

    @property
    def table(self) -> str:
        return f"{self.name}_report"

    @property
    def schema(self) -> Schema:
        return DAY_KEY | {field.name: field.type for field in self.fields}

    def stat_date(self, run_date: date) -> date:
        """Return the date that this report covers when run on `run_date`."""
        return run_date - timedelta(self.lag_days)


def _count_field(name: str, cell: CellPosition) -> ReportField:
    return ReportField(name, "bigint", cell, metric=name, on_quiet_day=0)


def _mean_field(name: str, cell: CellPosition) -> ReportField:
    return ReportField(name, "double", cell, metric=name)


def _rating_fields(
    prefix: str, label: str, metric_prefix: str, dimension: str | None = None
) -> list[ReportField]:
    return [
        ReportField(
            f"{prefix}_{name}",
            "double",
            CellPosition("rating", label, n),
            f"{metric_prefix}_{name}",
            dimension,
        )
        for n, name in enumerate(RATINGS, start=1)
    ]


def review_layout(rules: Rules = STANDARD) -> ReportLayout:
    """Build the review layout: overall and category counts, then segment and site-wide ratings."""
    fields = [_count_field(name, CellPosition(name)) for name in REVIEW_COUNTS]
    fields += [
        ReportField(
            f"{count}_{suffix}",
            "bigint",
            CellPosition(count, category),
            f"category_{count}",
            category,
        )
        for count in ("reviews", "positive")
        for suffix, category in rules.report_categories.items()
    ]
    for prefix, code in rules.report_segments.items():
        fields += _rating_fields(
            prefix, SEGMENT_LABELS.get(code, UNKNOWN_SEGMENT), "segment", str(code)
        )
    fields += _rating_fields("site", WHOLE_SITE, "site")
    return ReportLayout("review", 1, tuple(fields))


def refund_layout(rules: Rules = STANDARD) -> ReportLayout:
    """Build the refund layout: fault and no-fault totals per period and measure, then by cause."""
    daily = {
        f"{period}_{measure}": dtype
        for measure, dtype in _MEASURE_TYPES.items()
        for period in ("requested", "completed")
    }
    cohort = {
        f"{measure}_{rules.cohort_days}d": dtype
        for measure, dtype in _MEASURE_TYPES.items()
    }
    sections = [
        (daily, (FAULT, NO_FAULT)),
        (cohort, (FAULT, NO_FAULT, "sold")),
        (daily | cohort, tuple(rules.fault_codes)),
    ]
    columns = {
        f"{series}_{suffix}": dtype
        for types, suffixes in sections
        for series, dtype in types.items()
        for suffix in suffixes
    }
    fields = [
        ReportField(name, dtype, CellPosition(name), metric=name)
        for name, dtype in columns.items()
    ]
    return ReportLayout("refund", 1, tuple(fields))


def delivery_layout(rules: Rules = STANDARD) -> ReportLayout:
    """Build the delivery layout: SLA compliance, then mean delays and tracking anomalies."""
    fields = (
        _count_field("all_orders", CellPosition("shipping_sla", position=1)),
        _count_field("send_intime_orders", CellPosition("shipping_sla", position=2)),
        _count_field("express_intime_orders", CellPosition("shipping_sla", position=3)),
        _mean_field("send_time_avg", CellPosition("shipping_latency", position=1)),
        _mean_field("express_time_avg", CellPosition("shipping_latency", position=2)),
        _count_field("non_express_num", CellPosition("shipping_latency", position=3)),
        _count_field("bad_express_num", CellPosition("shipping_latency", position=4)),
    )
    return ReportLayout("delivery", rules.delivery_lag_days, fields)


def report_layouts(rules: Rules = STANDARD) -> tuple[ReportLayout, ...]:
    """Return all report layouts in publication order."""
    return review_layout(rules), refund_layout(rules), delivery_layout(rules)
