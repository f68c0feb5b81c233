"""Compare each SQL-expressible query with its reference SQL on tables with nulls and duplicates."""

import importlib
import inspect
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from tests.support import assert_matches_sql, executed_plan

_MODULES = (
    "audits drilldowns figures refunds report_steps reports reviews search shipping"
)

# Reference SQL constants use the uppercased query name, except for queries named after an action.
_SQL_NAMES = {
    "backfill_reports": "BACKFILLED_VALUES",
    "classify_refunds": "REFUND_DETAILS",
    "load_warehouse_tables": "WINDOW_SIZES",
    "normalize_carrier_names": "CARRIER_SPELLINGS",
    "publish_daily_reports": "PUBLISHED_VALUES",
    "publish_latest_reports": "LATEST_PUBLISHED_VALUES",
    "quarantine_bad_scans": "SCAN_VERDICT_COUNTS",
    "search_documents": "DOCUMENT_MATCHES",
    "upsert_report_in_stages": "REFUND_TOTALS",
}
_ROUND_TRIP_TESTED = {"export_result_files"}
_FORBIDDEN_PLAN_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")


def _discover_query_cases() -> Iterator[tuple[str, tuple[Callable, str]]]:
    for module_name in _MODULES.split():
        module = importlib.import_module(f"shopgauge.queries.{module_name}")
        sql_module = importlib.import_module(f"shopgauge.queries.{module_name}_sql")
        for name, query in inspect.getmembers(module, inspect.isfunction):
            is_query = query.__module__ == module.__name__ and not name.startswith("_")
            if is_query and name not in _ROUND_TRIP_TESTED:
                yield name, (
                    query,
                    getattr(sql_module, _SQL_NAMES.get(name, name.upper())),
                )


_CASES = dict(_discover_query_cases())


def _check(spark: SparkSession, data_dir: str, name: str) -> None:
    query, sql = _CASES[name]
    actual_df = query(spark, data_dir)
    assert_matches_sql(actual_df, sql, data_dir)
    plan = executed_plan(actual_df)
    assert not [node for node in _FORBIDDEN_PLAN_NODES if node in plan]


@pytest.fixture(scope="module")
def checks(request, spark, rough_tables) -> Iterator[dict[str, Future]]:
    """Run the selected checks in a thread pool, since one small query leaves most cores idle."""
    selected_items = [
        item for item in request.session.items if item.module is request.module
    ]
    with ThreadPoolExecutor(4) as pool:
        names = [item.callspec.params["name"] for item in selected_items]
        yield {name: pool.submit(_check, spark, rough_tables, name) for name in names}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", _CASES)
def test_query_matches_reference_sql(checks, name):
    checks[name].result()
