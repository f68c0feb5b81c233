"""Load source tables into the catalog, partitioned by day for daily reporting."""

from shopgauge.functions.sql import literal
from shopgauge.session import map_concurrently
from shopgauge.sources.schemas import REPORT_SOURCES
from shopgauge.sources.tables import Tables


def load_warehouse(
    tables: Tables, namespace: str, location: str | None = None
) -> Tables:
    """Copy the report sources unchanged into `namespace`, overwriting any previous load.

    All sources are opened, and therefore validated, before any is written. Rebalancing writes
    one file for a low-volume day and splits a high-volume day across tasks according to its size.
    """
    spark = tables.spark
    sources = dict(zip(REPORT_SOURCES, tables.open_all(*REPORT_SOURCES)))
    location_clause = f" LOCATION {literal(location)}" if location else ""
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {namespace}{location_clause}")

    def load_table(name: str) -> None:
        df = sources[name]
        is_partitioned = "dt" in REPORT_SOURCES[name]
        writer = (
            df.hint("rebalance", "dt").write.partitionBy("dt")
            if is_partitioned
            else df.write
        )
        writer.format("parquet").mode("overwrite").saveAsTable(f"{namespace}.{name}")

    map_concurrently(spark, load_table, REPORT_SOURCES)
    return Tables.from_catalog(spark, namespace)
