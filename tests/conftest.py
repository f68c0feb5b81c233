"""Shared fixtures for the Spark session and source tables."""

from collections.abc import Callable

import pytest
from pyspark.sql import SparkSession

from shopgauge.sources.tables import Tables
from tests.example import EXAMPLE_TABLES
from tests.support import (
    local_session,
    copy_with_dirty_data,
    sample_tables,
    write_tables,
)


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    return local_session()


@pytest.fixture(scope="session")
def rough_tables(tmp_path_factory) -> str:
    return copy_with_dirty_data(
        sample_tables("sf0.01"), tmp_path_factory.mktemp("rough")
    )


@pytest.fixture(scope="session")
def example_tables(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("example"), **EXAMPLE_TABLES)


@pytest.fixture
def tables_of(spark, tmp_path_factory) -> Callable[..., Tables]:
    """Return a factory that builds source tables from rows. Omitted tables are empty."""

    def build_tables(**rows_by_table) -> Tables:
        folder = write_tables(tmp_path_factory.mktemp("tables"), **rows_by_table)
        return Tables.from_folder(spark, folder, verify=False)

    return build_tables
