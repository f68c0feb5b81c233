"""Business rules for the reports: deadlines, lookback windows, fault codes and carrier names."""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field
from zoneinfo import ZoneInfo, ZoneInfoNotFoundError

HOUR = 3_600
DAY = 24 * HOUR
WEEK = 7 * DAY


@dataclass(frozen=True)
class CarrierRule:
    """Normalization rule for seller-entered carrier names that match the regex `mention`.

    The whole line is replaced with `official`, unless the regex `span` limits the text to replace.
    """

    mention: str
    official: str
    span: str | None = None

    @property
    def pattern(self) -> str:
        return self.span or f".*(?:{self.mention}).*"

    def applies_to(self, name: str) -> bool:
        return re.search(self.mention, name) is not None


# Map carrier name variants to official names. Each rule is applied to the previous rule's output.
CARRIER_RULES = (
    CarrierRule("韵达", "韵达快运"),
    CarrierRule("邮政|国内小包", "包裹/平邮"),
    CarrierRule("[e|E][m|M][s|S]|^[e|E][y|Y][b|B]$", "EMS"),
    CarrierRule("中通", "中通快递"),
    CarrierRule("圆通", "圆通快递"),
    CarrierRule("申通", "申通快递"),
    CarrierRule("汇通|百世", "汇通快运", span="[^百世]*汇通.*|.*百世[^汇通]*"),
    CarrierRule("顺丰", "顺丰速运"),
    CarrierRule("优速", "优速物流"),
    CarrierRule("龙邦", "龙邦物流"),
    CarrierRule("快捷", "快捷速递"),
)

# Seller-fault refund reason codes, grouped by cause.
FAULT_CODES = {
    "shipping": (1, 3, 22, 24, 42, 46),
    "description": (47,),
    "quality": (25, 43, 48, 49),
}

# Top-level categories shown in the review report: column suffix -> category name.
REPORT_CATEGORIES = {
    "womens_bags": "女包",
    "womens_clothing": "女装",
    "womens_shoes": "女鞋",
    "home": "家居",
    "beauty": "美妆",
    "accessories": "配饰",
}

# Shop segments shown in the review report: column prefix -> segment code.
REPORT_SEGMENTS = {
    "clothing": 1,
    "shoes": 2,
    "bags": 3,
    "accessories": 4,
    "beauty": 6,
    "home": 5,
}


@dataclass(frozen=True)
class Rules:
    """Report settings that can be configured per marketplace.

    Attributes:
        zone: Time zone for day boundaries and scan timestamps.
        deadline_seconds: Shipping SLA, measured from payment.
        cohort_days: Length of the trailing window for refund rates and shop ratings.
        cohort_filing_days: Days of orders and order lines, by partition date, read for that window.
        delivery_lag_days: Days between payment and the shipping report that covers it.
        delivery_filing_days: Days of orders, by partition date, read for the shipping report.
    """

    zone: str = "UTC"
    deadline_seconds: int = 72 * HOUR
    cohort_days: int = 90
    cohort_filing_days: int = 100
    delivery_lag_days: int = 4
    delivery_filing_days: int = 10
    carrier_rules: tuple[CarrierRule, ...] = CARRIER_RULES
    fault_codes: Mapping[str, tuple[int, ...]] = field(default_factory=FAULT_CODES.copy)
    report_categories: Mapping[str, str] = field(default_factory=REPORT_CATEGORIES.copy)
    report_segments: Mapping[str, int] = field(default_factory=REPORT_SEGMENTS.copy)

    def __post_init__(self) -> None:
        try:
            ZoneInfo(self.zone)
        except ZoneInfoNotFoundError:
            raise ValueError(f"unknown time zone: {self.zone!r}") from None

    @property
    def days_filed_before_payment(self) -> int:
        """Maximum days by which a reported order's partition date may precede its payment date."""
        return self.delivery_filing_days - self.delivery_lag_days

    @property
    def days_filed_after_payment(self) -> int:
        """Number of complete days between a payment date and its report run date."""
        return self.delivery_lag_days - 1


STANDARD = Rules()
