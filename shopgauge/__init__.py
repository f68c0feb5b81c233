"""Service-quality reporting for an online marketplace, on Apache Spark."""

from shopgauge.days import ALL_DAYS, Days
from shopgauge.rules import STANDARD, Rules
from shopgauge.sources.tables import Tables

__all__ = ["ALL_DAYS", "STANDARD", "Days", "Rules", "Tables"]
