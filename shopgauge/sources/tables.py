"""Storage-independent access to a marketplace's source tables."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from shopgauge import files
from shopgauge.frames import Schema, to_ddl, create_empty_df
from shopgauge.session import map_concurrently
from shopgauge.sources.schemas import SCHEMAS, conform_to_schema


def read_if_exists(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read the Parquet table at `path`, or return an empty DataFrame if it does not exist."""
    if not files.exists(spark, path):
        return create_empty_df(spark, schema)
    return spark.read.schema(to_ddl(schema)).parquet(path)


class Tables:
    """Lazily loaded source tables, accessed as `tables.refunds` or `tables.open("refunds")`.

    `parcels` optionally provides each parcel's precomputed `first_scan`, which the shipping
    report reads instead of the full tracking history.
    """

    def __init__(
        self,
        spark: SparkSession,
        open_table: Callable[[str], DataFrame],
        parcels: DataFrame | None = None,
    ) -> None:
        self.spark, self.parcels = spark, parcels
        self.open = cache(open_table)

    @classmethod
    def from_folder(
        cls, spark: SparkSession, folder: str, *, verify: bool = True
    ) -> Tables:
        """Read tables from `<folder>/<name>.parquet`, each a file or a directory with any layout.

        Schema validation costs a small job per table. With `verify=False`, the declared schema is
        applied without validation, and columns missing from the files are read as null.
        """

        def open_table(name: str) -> DataFrame:
            path = f"{folder}/{name}.parquet"
            if verify:
                return conform_to_schema(spark.read.parquet(path), name)
            return spark.read.schema(to_ddl(SCHEMAS[name])).parquet(path)

        return cls(spark, open_table)

    @classmethod
    def from_catalog(
        cls,
        spark: SparkSession,
        namespace: str,
        overrides: Mapping[str, str] | None = None,
    ) -> Tables:
        """Read tables from `<namespace>.<name>`, or by the fully qualified names in `overrides`."""
        qualified_names = {name: f"{namespace}.{name}" for name in SCHEMAS} | dict(
            overrides or {}
        )
        return cls(
            spark,
            lambda name: conform_to_schema(spark.table(qualified_names[name]), name),
        )

    @classmethod
    def empty(cls, spark: SparkSession) -> Tables:
        """Create empty tables with the declared schemas."""
        return cls(spark, lambda name: create_empty_df(spark, SCHEMAS[name]))

    def replacing(self, **dfs: DataFrame) -> Tables:
        """Return a copy with the named tables replaced by the given DataFrames."""
        overrides = {name: conform_to_schema(df, name) for name, df in dfs.items()}
        return Tables(
            self.spark,
            lambda name: overrides[name] if name in overrides else self.open(name),
            self.parcels,
        )

    def with_parcels(self, parcels: DataFrame) -> Tables:
        return Tables(self.spark, self.open, parcels)

    def open_all(self, *names: str) -> list[DataFrame]:
        """Open several tables concurrently, since file listing and schema validation are slow."""
        return map_concurrently(self.spark, self.open, names)

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(f"no source table is called {name}")
        return self.open(name)
