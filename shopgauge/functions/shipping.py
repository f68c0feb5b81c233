"""Expressions for orders, waybills, tracking scans and carrier name normalization."""

from collections.abc import Sequence

from shopgauge.functions.sql import literal, value_if
from shopgauge.functions.times import parse_epoch, within_deadline
from shopgauge.rules import CARRIER_RULES, STANDARD, CarrierRule, Rules

PAID = "pay_time > 0"
PAID_STANDARD_ORDER = f"(order_type = 1000 AND {PAID})"

# Sentinel value that carriers send for an unreadable label.
PLACEHOLDER_WAYBILL = "000000000000"
VALID_WAYBILL = f"(express_id NOT IN ('', '{PLACEHOLDER_WAYBILL}'))"

# Carriers use zeros, 1970 or this timestamp as placeholders for unknown times.
MIN_SCAN_TIME = "2000-01-01 00:00:00"
VALID_SCAN_TIME = f"express_time > '{MIN_SCAN_TIME}'"

SENT_WITHOUT_SCAN = "(send_time > pay_time AND first_scan IS NULL)"
SCANNED_BEFORE_DISPATCH = "first_scan <= send_time"

# Line terminators, which `.` does not match in a regular expression.
_LINE_BREAKS = "\n\r\x85\u2028\u2029"


def meets_shipping_sla(event_time: str, rules: Rules = STANDARD) -> str:
    """Check whether `event_time` is within the shipping SLA, measured from payment."""
    return within_deadline("pay_time", event_time, rules.deadline_seconds)


def scan_time(zone: str) -> str:
    """Parse the scan time as epoch seconds; null for placeholder or malformed values."""
    return value_if(VALID_SCAN_TIME, parse_epoch("express_time", zone))


def normalize_carrier(name: str, rules: Sequence[CarrierRule] = CARRIER_RULES) -> str:
    """Normalize a free-text carrier name by applying each rule in order.

    Nearly all names are a single line that the first matching rule replaces entirely, so a
    substring search serves as a fast path. Only multiline names and partial rewrites fall back to
    the full regex chain, which is several times slower.
    """
    branches = [f"WHEN {_contains_any(name, _LINE_BREAKS)} THEN NULL"]
    for index, rule in enumerate(rules):
        later_rules = rules[index + 1 :]
        is_final = rule.span is None and not any(
            other.applies_to(rule.official) for other in later_rules
        )
        replacement = literal(rule.official if is_final else None)
        branches.append(f"WHEN {_matches_carrier_rule(name, rule)} THEN {replacement}")
    fallback = name
    for rule in rules:
        # Anchor whole-line patterns so the regex engine does not retry at every character.
        pattern = rule.pattern if rule.span else f"(?m:^){rule.pattern}"
        fallback = (
            f"regexp_replace({fallback}, {literal(pattern)}, {literal(rule.official)})"
        )
    return f"coalesce(CASE {' '.join(branches)} ELSE {name} END, {fallback})"


def _matches_carrier_rule(name: str, rule: CarrierRule) -> str:
    keywords = rule.mention.split("|")
    if all(keyword.isalnum() for keyword in keywords):
        return _contains_any(name, keywords)
    return f"{name} RLIKE {literal(rule.mention)}"


def _contains_any(text: str, substrings: Sequence[str]) -> str:
    return " OR ".join(
        f"contains({text}, {literal(substring)})" for substring in substrings
    )
