"""Expressions for refund amounts and fault classification."""

from shopgauge.functions.sql import literal, is_in, value_if
from shopgauge.rules import STANDARD, Rules

PAID_OUT = "refund_status = 41"
BEFORE_DELIVERY = "refund_type = 1"
# An exemption that applies to a refund (not a dispute) and has not been revoked.
EXEMPTION_IN_FORCE = "(type = 1 AND is_valid = 1)"

# These read the `exemption_rows` column that `operators.refunds.with_exemptions` adds.
IS_EXEMPT = "(exemption_rows IS NOT NULL)"
REFUND_MULTIPLICITY = "coalesce(exemption_rows, 1)"

FAULT = "fault"
NO_FAULT = "nofault"

REASON_COLUMN = "select_reason_id"
# Reason ids come in blocks of 100 that share suffixes; only the first two indicate seller fault.
REASON_BLOCK_SIZE = 100
FIRST_NO_FAULT_REASON = 200


def settled_amount(
    requested: str = "refund_price_apply", arbitrated: str = "refund_price_deal"
) -> str:
    """Return the arbitrated amount, falling back to the requested amount for 0 but not for null."""
    return f"CASE WHEN {arbitrated} = 0 THEN {requested} ELSE {arbitrated} END"


def reason_suffix(reason: str = REASON_COLUMN) -> str:
    """Return the reason's code within its block. Negative ids keep their sign and match no code."""
    return f"({reason} % {REASON_BLOCK_SIZE})"


def refund_cause(rules: Rules = STANDARD, *, whole_reason: bool = False) -> str:
    """Map the refund reason to a seller-fault cause, or null if none matches.

    With `whole_reason`, match on the full reason id instead of its suffix, as the trailing-window
    metrics require.
    """
    code = REASON_COLUMN if whole_reason else reason_suffix()
    branches = " ".join(
        f"WHEN {is_in(code, codes)} THEN {literal(cause)}"
        for cause, codes in rules.fault_codes.items()
    )
    return value_if(
        f"{REASON_COLUMN} < {FIRST_NO_FAULT_REASON}", f"CASE {branches} END"
    )


def refund_class(rules: Rules = STANDARD, *, whole_reason: bool = False) -> str:
    """Classify a refund as its fault cause, `nofault`, or null if it is excluded from reporting.

    Exempt refunds are `nofault` regardless of the reason. With `whole_reason`, a reason such as
    101 maps to neither a cause nor `nofault`.
    """
    is_no_fault = f"{IS_EXEMPT} OR ({REASON_COLUMN} IS NOT NULL AND {refund_cause(rules)} IS NULL)"
    cause = refund_cause(rules, whole_reason=whole_reason)
    return f"CASE WHEN {is_no_fault} THEN {literal(NO_FAULT)} ELSE {cause} END"


def seller_at_fault(rules: Rules = STANDARD, *, whole_reason: bool = False) -> str:
    """Check whether the refund has a fault cause and no exemption. Never evaluates to null."""
    return f"(NOT {IS_EXEMPT} AND {refund_cause(rules, whole_reason=whole_reason)} IS NOT NULL)"


def matches_refund_class(actual: str, reported: str) -> str:
    """Check whether a refund of class `actual` counts toward the `reported` class."""
    any_cause = f"{reported} = {literal(FAULT)} AND {actual} != {literal(NO_FAULT)}"
    return f"({actual} = {reported} OR ({any_cause}))"


def reported_classes(rules: Rules = STANDARD) -> tuple[str, ...]:
    """Return the classes that refund metrics are reported for; `fault` rolls up all causes."""
    return (FAULT, *rules.fault_codes, NO_FAULT)
