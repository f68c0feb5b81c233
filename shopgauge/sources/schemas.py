"""Source table schemas. All columns are nullable, and keys are not guaranteed to be unique."""

from pyspark.sql import DataFrame

from shopgauge.frames import Schema

_PRICE_TYPE = "decimal(18,2)"

# Timestamps stored as bigint are epoch seconds; 0 means the event has not occurred.
REPORT_SOURCES: dict[str, Schema] = {
    "sales_orders": {
        "order_id": "bigint",
        "order_type": "int",
        "pay_time": "bigint",
        "send_time": "bigint",
        "total_price": _PRICE_TYPE,
        "express_id": "string",
        "express_company": "string",
        "dt": "date",
        "shop_id": "bigint",
    },
    "order_lines": {
        "mid": "bigint",
        "order_id": "bigint",
        "amount": "bigint",
        "dt": "date",
        "goods_id": "bigint",
    },
    "refunds": {
        "rid": "bigint",
        "mid": "bigint",
        "order_id": "bigint",
        "select_reason_id": "int",
        "refund_status": "int",
        "refund_type": "int",
        "apply_time": "bigint",
        "finish_time": "bigint",
        "refund_price_apply": _PRICE_TYPE,
        "refund_price_deal": _PRICE_TYPE,
        "dt": "date",
    },
    "exemptions": {"refund_id": "bigint", "type": "int", "is_valid": "int"},
    "tracking_scans": {
        "express_id": "string",
        "express_code": "string",
        "express_time": "string",
    },
    "carriers": {"express_code": "string", "express_company": "string"},
    "item_reviews": {
        "goods_id": "bigint",
        "level": "int",
        "quality": "int",
        "status": "int",
        "dt": "date",
    },
    "order_reviews": {
        "shop_id": "bigint",
        "fast": "int",
        "accord": "int",
        "quality": "int",
        "attitude": "int",
        "status": "int",
        "dt": "date",
        "order_id": "bigint",
    },
    "goods": {
        "goods_id": "bigint",
        "sort_id": "bigint",
        "goods_price": _PRICE_TYPE,
        "goods_on_shelf": "int",
        "goods_img": "string",
    },
    "categories": {
        "goods_catalog": "bigint",
        "catalog1": "string",
        "catalog2": "string",
        "catalog3": "string",
    },
    "shops": {"shop_id": "bigint", "mayjor": "bigint"},
}

# Maps each change feed to its source table. The platform adds a non-null arrival time in epoch
# seconds to every row and delivers each feed in arrival order.
FEEDS = {
    "order_feed": "sales_orders",
    "scan_feed": "tracking_scans",
    "refund_feed": "refunds",
}

SCHEMAS: dict[str, Schema] = {
    **REPORT_SOURCES,
    **{
        feed: REPORT_SOURCES[table] | {"arrival_time": "bigint"}
        for feed, table in FEEDS.items()
    },
    "script_files": {"path": "string", "text": "string"},
    "documents": {"doc_id": "bigint", "text": "string"},
}

# Foreign keys that the daily reports do not use. If missing, only analyses that need them fail.
_OPTIONAL_COLUMNS = {
    "sales_orders.shop_id",
    "order_lines.goods_id",
    "order_reviews.order_id",
}

_INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")
_COMPATIBLE_TYPES = {
    "int": _INTEGER_TYPES,
    "bigint": _INTEGER_TYPES,
    _PRICE_TYPE: ("decimal", "double", "float", *_INTEGER_TYPES),
    "date": ("date", "string"),
    "string": ("string",),
}


class SchemaMismatch(ValueError):
    """Raised when a source column is missing or has an incompatible type."""


def conform_to_schema(df: DataFrame, table: str) -> DataFrame:
    """Validate `df` against the schema of `table`, then select and cast its columns to match."""
    actual_types = {column.lower(): dtype for column, dtype in df.dtypes}
    select_exprs, errors = [], []
    for column, expected_type in SCHEMAS[table].items():
        if column not in actual_types:
            if f"{table}.{column}" not in _OPTIONAL_COLUMNS:
                errors.append(f"{column} is missing")
        elif actual_types[column] == expected_type:
            select_exprs.append(column)
        elif actual_types[column].split("(")[0] in _COMPATIBLE_TYPES[expected_type]:
            select_exprs.append(f"CAST({column} AS {expected_type}) AS {column}")
        else:
            errors.append(f"{column} is {actual_types[column]}, not {expected_type}")
    if errors:
        raise SchemaMismatch(f"{table}: {'; '.join(errors)}")
    return df if select_exprs == df.columns else df.selectExpr(*select_exprs)
