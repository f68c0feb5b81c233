"""Sales and refunds of the orders paid in a trailing window.

A day's cohort is the orders paid in the last 90 days and filed in the last 100; refunds and
order lines must also fall within such windows. Instead of repeating the joins for each day, every
row carries a validity span, `since` to `until`, and only the totals per span are exploded into
individual days. The number of passes over the data is therefore independent of the date range.

Rows sharing an order ID or line ID are first aggregated into one timeline: an array of
non-overlapping intervals (steps), each with the total for its days. Joins are then many-to-one,
which lets Spark split skewed keys, and a row matches at most one step for each day of its span.
"""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopgauge.days import ALL_DAYS, Days
from shopgauge.frames import union_by_name
from shopgauge.functions.refunds import (
    PAID_OUT,
    REFUND_MULTIPLICITY,
    matches_refund_class,
    refund_class,
    seller_at_fault,
    settled_amount,
)
from shopgauge.functions.sql import (
    MONEY,
    literal,
    money_sum_or_zero,
    named,
    value_if,
    safe_divide,
)
from shopgauge.functions.times import to_local_date
from shopgauge.operators.joins import join_summary, prefilter
from shopgauge.operators.refunds import (
    fill_missing_classes,
    payout_period,
    request_period,
    with_exemptions,
)
from shopgauge.rules import STANDARD, Rules

# Period label for a day's cohort refunds, as opposed to those requested or completed that day.
COHORT = "cohort"

_SPAN_COLUMNS = ("since", "until")


def _with_span(df: DataFrame, days: Days, windows: Mapping[str, int]) -> DataFrame:
    """Add the span of `days` during which every date in `windows` is within its lookback."""
    if days.is_single:
        # For a single day, the caller's own filters determine which rows are included.
        return df.selectExpr(
            "*", *(f"{literal(days.first)} AS {column}" for column in _SPAN_COLUMNS)
        )
    starts = ", ".join([*windows, literal(days.first)])
    expiries = [
        f"date_add({day}, {window_days - 1})" for day, window_days in windows.items()
    ]
    ends = ", ".join([*expiries, literal(days.last)])
    return df.selectExpr("*", f"greatest({starts}) AS since", f"least({ends}) AS until")


def _single_step_expr(total: str, since: str = "since", until: str = "until") -> str:
    return (
        f"array(struct({since} AS since, {until} AS until, BIGINT({total}) AS total))"
    )


def _spans_to_steps_expr(spans: str) -> str:
    """Build SQL that converts possibly overlapping spans to disjoint steps, keeping daily totals.

    Each span adds its total on its first day and subtracts it after its last. The prefix sums of
    these deltas use recursive doubling, since an array cannot be updated in place.
    """
    start_delta = "struct(span.since AS day, span.total AS total, 1 AS open)"
    end_delta = (
        "struct(date_add(span.until, 1) AS day, -span.total AS total, -1 AS open)"
    )
    deltas = f"sort_array(flatten(transform({spans}, span -> array({start_delta}, {end_delta}))))"
    prefix_sums = ", ".join(
        f"own.{name} + coalesce(get(sums, i - shiftleft(1, level)).{name}, 0) AS {name}"
        for name in ("total", "open")
    )
    step = "struct(own.day AS since, date_sub(get(sums, i + 1).day, 1) AS until, own.total)"
    return f"""if(size({spans}) < 2, {spans}, aggregate(
        sequence(0, INT(log2(size({spans}))) + 1),
        {deltas},
        (sums, level) -> transform(sums, (own, i) -> struct(own.day AS day, {prefix_sums})),
        sums -> filter(
            transform(sums, (own, i) -> {step}),
            (step, i) -> sums[i].open > 0 AND step.since <= step.until)))"""


def _build_timelines(
    df: DataFrame, days: Days, key: str, value: str, condition="TRUE"
) -> DataFrame:
    """Sum `value` per key into `steps` for rows matching `condition` and `overall` for all rows."""
    total = f"sum({value_if(condition, value)})"
    overall = f"sum({value})"
    if days.is_single:
        day = literal(days.first)
        return df.groupBy(key).agg(
            *named(steps=_single_step_expr(total, day, day), overall=overall)
        )
    span = value_if("total IS NOT NULL", "struct(since, until, total)")
    return (
        df.groupBy(key, *_SPAN_COLUMNS)
        .agg(*named(total=total, overall=overall))
        .repartition(key)
        .groupBy(key)
        .agg(*named(spans=f"collect_list({span})", overall="sum(overall)"))
        .selectExpr(key, f"{_spans_to_steps_expr('spans')} AS steps", "overall")
    )


def _split_spans_by_steps(df: DataFrame, steps: str, total_column: str) -> DataFrame:
    """Split each row's span at step boundaries, adding the step's total and index (`number`)."""
    intersection = {
        "since": F.greatest("since", "step.since"),
        "until": F.least("until", "step.until"),
    }
    return (
        df.drop("number")
        .selectExpr("*", f"posexplode({steps}) AS (number, step)")
        .where("since <= step.until AND step.since <= until")
        .withColumns(intersection | {total_column: F.col("step.total")})
        .drop("step")
    )


def _sum_per_day(
    df: DataFrame, days: Days, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    sums = named(**{measure: f"sum({measure})" for measure in measures})
    if days.is_single:
        daily_rows = df.withColumnRenamed("since", "stat_date")
    else:
        per_span = df.groupBy(*keys, *_SPAN_COLUMNS).agg(*sums)
        daily_rows = per_span.selectExpr(
            "*", "explode(sequence(since, until)) AS stat_date"
        )
    return daily_rows.groupBy("stat_date", *keys).agg(*sums)


def _filter_to_lookback(df: DataFrame, days: Days, window_days: int) -> DataFrame:
    return _with_span(
        df.where(days.trailing(window_days).holds("dt")), days, {"dt": window_days}
    )


def get_order_days(sales_orders: DataFrame, days: Days = ALL_DAYS) -> DataFrame:
    """Return each distinct `stat_date` on which an order was filed."""
    return sales_orders.where(days.holds("dt")).selectExpr("dt AS stat_date").distinct()


def get_cohort_orders(
    sales_orders: DataFrame, days: Days = ALL_DAYS, rules: Rules = STANDARD
) -> DataFrame:
    """Return order rows of any type with the span of `days` during which they are in the cohort."""
    payment_filter = days.trailing(rules.cohort_days).holds_epoch(
        "pay_time", rules.zone
    )
    filing_filter = days.trailing(rules.cohort_filing_days).holds("dt")
    windows = {
        to_local_date("pay_time", rules.zone): rules.cohort_days,
        "dt": rules.cohort_filing_days,
    }
    order_spans = _with_span(
        sales_orders.where(f"{payment_filter} AND {filing_filter}"), days, windows
    )
    return order_spans.where("since <= until")


def _build_order_timelines(
    sales_orders: DataFrame, days: Days, rules: Rules
) -> DataFrame:
    """Return each cohort order's row count over time as `order_steps`."""
    timelines = _build_timelines(
        get_cohort_orders(sales_orders, days, rules), days, "order_id", "1"
    )
    return timelines.selectExpr("order_id", "steps AS order_steps")


def _with_line_units(
    refunds: DataFrame, order_lines: DataFrame, days: Days, rules: Rules
) -> DataFrame:
    """Add the refunded line's units: `line_steps` within the lookback and `line_units` overall."""
    window_days = rules.cohort_filing_days
    lines = _with_span(order_lines, days, {"dt": window_days})
    in_lookback = days.trailing(window_days).holds("dt")
    timelines = _build_timelines(lines, days, "mid", "amount", in_lookback)
    return join_summary(refunds, timelines, ["mid"], "left").selectExpr(
        *refunds.columns,
        "filter(steps, step -> since <= step.until AND step.since <= until) AS line_steps",
        "overall AS line_units",
    )


def _prefilter_refunded_lines(
    order_lines: DataFrame, refunds: DataFrame, days: Days
) -> DataFrame:
    return prefilter(order_lines, refunds, "mid") if days.is_bounded else order_lines


def _compute_weighted_totals(refunds: DataFrame, *keys: str) -> DataFrame:
    """Compute weighted units and amounts per span from `money`, `line_steps` and `order_steps`."""
    split_refunds = _split_spans_by_steps(refunds, "order_steps", "order_rows")
    money_and_unit_steps = (
        f"concat({_single_step_expr('NULL')}, coalesce(line_steps, array()))"
    )
    weight = f"{REFUND_MULTIPLICITY} * order_rows"
    return _split_spans_by_steps(
        split_refunds, money_and_unit_steps, "units"
    ).selectExpr(
        *keys,
        *_SPAN_COLUMNS,
        f"units * {weight} AS units",
        f"{value_if('number = 0', f'money * {weight}')} AS money",
    )


def _build_refund_spans(
    refunds: DataFrame,
    exemptions: DataFrame,
    order_lines: DataFrame | None,
    sales_orders: DataFrame,
    days: Days,
    rules: Rules,
    only_class: str | None = None,
) -> DataFrame:
    payouts = _filter_to_lookback(refunds.where(PAID_OUT), days, rules.cohort_days)
    classified = with_exemptions(payouts, exemptions).selectExpr(
        "*",
        f"{refund_class(rules, whole_reason=True)} AS refund_class",
        f"{settled_amount()} AS money",
    )
    if only_class is not None:
        classified = classified.where(
            matches_refund_class("refund_class", literal(only_class))
        )
    if order_lines is None:
        with_lines = classified.selectExpr("*", "NULL AS line_steps")
    else:
        with_lines = _with_line_units(
            classified,
            _prefilter_refunded_lines(order_lines, payouts, days),
            days,
            rules,
        )
    with_orders = join_summary(
        with_lines, _build_order_timelines(sales_orders, days, rules), ["order_id"]
    )
    return _compute_weighted_totals(with_orders, "order_id", "refund_class")


def compute_cohort_refunds(
    refunds: DataFrame,
    exemptions: DataFrame,
    order_lines: DataFrame,
    sales_orders: DataFrame,
    days: Days = ALL_DAYS,
    rules: Rules = STANDARD,
) -> DataFrame:
    """Sum refunded units and amounts per cohort order, class and span, weighted by order row count.

    Units require a matching order line within the lookback; amounts are included regardless.
    """
    return (
        _build_refund_spans(refunds, exemptions, order_lines, sales_orders, days, rules)
        .groupBy("order_id", "refund_class", *_SPAN_COLUMNS)
        .agg(*named(units="sum(units)", money="sum(money)"))
    )


def sum_refunds_per_day(
    refunds: DataFrame,
    exemptions: DataFrame,
    order_lines: DataFrame | None,
    sales_orders: DataFrame,
    days: Days = ALL_DAYS,
    rules: Rules = STANDARD,
    only_class: str | None = None,
) -> DataFrame:
    """Sum the cohort's refunded units and amounts for each day and class present in the data.

    Without `order_lines` the units are null. `only_class` drops other refunds before the joins.
    """
    spans = _build_refund_spans(
        refunds, exemptions, order_lines, sales_orders, days, rules, only_class
    )
    return _sum_per_day(spans, days, ["refund_class"], ["units", "money"])


def sum_refunds_per_period(
    refunds: DataFrame,
    exemptions: DataFrame,
    order_lines: DataFrame,
    sales_orders: DataFrame,
    days: Days = ALL_DAYS,
    rules: Rules = STANDARD,
) -> DataFrame:
    """Sum daily refunds for each `period`: cohort, requests and payouts.

    Equivalent to `sum_refunds_per_day` plus `compute_event_totals` for requests and payouts. Each
    refund is joined to its exemptions, line and order once, before being exploded into periods.
    """

    def build_entry(
        condition: str, period: str, span: Sequence[str], *values: str
    ) -> str:
        fields = (
            "period",
            *_SPAN_COLUMNS,
            "refund_class",
            "money",
            "line_steps",
            "order_steps",
        )
        pairs = zip([literal(period), *span, *values], fields)
        return value_if(
            condition,
            f"struct({', '.join(f'{expr} AS {alias}' for expr, alias in pairs)})",
        )

    is_recent_payout = (
        f"({PAID_OUT} AND {days.trailing(rules.cohort_days).holds('dt')})"
    )
    cohort_values = refund_class(rules, whole_reason=True), settled_amount()
    entries = {
        is_recent_payout: build_entry(
            is_recent_payout,
            COHORT,
            _SPAN_COLUMNS,
            *cohort_values,
            "line_steps",
            "order_steps",
        )
    }
    for period, condition, day, amount in (
        request_period(days),
        payout_period(days, rules),
    ):
        steps = _single_step_expr("line_units", day, day), _single_step_expr(
            "1", day, day
        )
        entries[condition] = build_entry(
            condition, period, (day, day), refund_class(rules), amount, *steps
        )

    filtered_refunds = refunds.where(" OR ".join(entries))
    refund_spans = _with_span(
        with_exemptions(filtered_refunds, exemptions), days, {"dt": rules.cohort_days}
    )
    with_lines = _with_line_units(
        refund_spans,
        _prefilter_refunded_lines(order_lines, filtered_refunds, days),
        days,
        rules,
    )
    with_orders = join_summary(
        with_lines,
        _build_order_timelines(sales_orders, days, rules),
        ["order_id"],
        "left",
    )
    events = with_orders.selectExpr(
        "exemption_rows", f"inline(array({', '.join(entries.values())}))"
    )
    keys = ["period", "refund_class"]
    return _sum_per_day(
        _compute_weighted_totals(events, *keys), days, keys, ["units", "money"]
    )


def sum_sales_per_day(
    sales_orders: DataFrame,
    order_lines: DataFrame | None,
    days: Days = ALL_DAYS,
    rules: Rules = STANDARD,
) -> DataFrame:
    """Sum order rows, sales amounts and, given `order_lines`, units for each day with a cohort."""
    sales = get_cohort_orders(sales_orders, days, rules).selectExpr(
        *_SPAN_COLUMNS,
        "1 AS order_rows",
        "BIGINT(NULL) AS units",
        "total_price AS money",
    )
    if order_lines is not None:
        lines = _filter_to_lookback(order_lines, days, rules.cohort_filing_days)
        orders = _build_order_timelines(sales_orders, days, rules)
        if days.is_single:
            # Both sides have one row per order, and the join reuses the aggregations' partitioning.
            totals = lines.groupBy("order_id").agg(*named(amount="sum(amount)"))
            with_orders = _with_span(totals, days, {}).join(orders, "order_id")
        else:
            with_orders = join_summary(lines, orders, ["order_id"])
        split_lines = _split_spans_by_steps(with_orders, "order_steps", "times")
        sales = union_by_name(
            [sales, split_lines.selectExpr(*_SPAN_COLUMNS, "amount * times AS units")]
        )
    return _sum_per_day(sales, days, [], ["order_rows", "units", "money"])


def compute_rolling_refunds(
    refunds: DataFrame,
    exemptions: DataFrame,
    order_lines: DataFrame | None,
    sales_orders: DataFrame,
    days: Days = ALL_DAYS,
    rules: Rules = STANDARD,
    only_class: str | None = None,
) -> DataFrame:
    """Return `sum_refunds_per_day` for each order filing day, in all reported classes or one."""
    sources = refunds, exemptions, order_lines, sales_orders
    daily_refunds = sum_refunds_per_day(*sources, days, rules, only_class)
    per_order_day = get_order_days(sales_orders, days).join(
        daily_refunds, "stat_date", "left"
    )
    all_classes = fill_missing_classes(per_order_day, ["stat_date"], rules)
    return (
        all_classes
        if only_class is None
        else all_classes.where(F.col("refund_class") == only_class)
    )


def compute_rolling_sales(
    sales_orders: DataFrame,
    order_lines: DataFrame | None,
    days: Days = ALL_DAYS,
    rules: Rules = STANDARD,
) -> DataFrame:
    """Compute the cohort's sales for every day on which orders were filed."""
    return (
        get_order_days(sales_orders, days)
        .join(
            sum_sales_per_day(sales_orders, order_lines, days, rules),
            "stat_date",
            "left",
        )
        .selectExpr(
            "stat_date",
            "coalesce(order_rows, 0) AS order_rows",
            "units",
            f"CAST(money AS {MONEY}) AS money",
        )
    )


def compute_shop_refund_rates(
    sales_orders: DataFrame,
    refunds: DataFrame,
    exemptions: DataFrame,
    day: date,
    rules: Rules = STANDARD,
) -> DataFrame:
    """Compute sales, refunds, seller-fault refunds and their rates per shop for a day's cohort."""
    days = Days(day, day)
    payouts = _filter_to_lookback(refunds.where(PAID_OUT), days, rules.cohort_days)
    fault_amount = value_if(seller_at_fault(rules, whole_reason=True), settled_amount())
    per_order = (
        with_exemptions(payouts, exemptions)
        .groupBy("order_id")
        .agg(
            *named(
                refunded=f"sum({settled_amount()})",
                fault_refunded=f"sum({fault_amount})",
            )
        )
    )
    return (
        join_summary(
            get_cohort_orders(sales_orders, days, rules),
            per_order,
            ["order_id"],
            "left",
        )
        .groupBy("shop_id")
        .agg(
            *named(
                sold=money_sum_or_zero("total_price"),
                refunded=money_sum_or_zero("refunded"),
                fault_refunded=money_sum_or_zero("fault_refunded"),
            )
        )
        .selectExpr(
            "*",
            f"{safe_divide('refunded', 'sold')} AS refund_rate",
            f"{safe_divide('fault_refunded', 'sold')} AS fault_rate",
        )
    )
