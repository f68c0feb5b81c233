"""Parquet tables of daily metrics with partition-level updates."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shopgauge import files
from shopgauge.frames import Schema, repartition_across_cores, union_by_name
from shopgauge.functions.sql import named, is_in
from shopgauge.session import materialize
from shopgauge.sources.tables import read_if_exists

logger = logging.getLogger(__name__)

_MONTH_PARTITION_COLUMN = "stored_month"
_DUPLICATE_KEY_ERROR = "raise_error('several rows were offered for one key')"


def overwrite_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at `path` with `df` and return the written table."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class KeyedTable:
    """A table with one row per key and a bounded number of rows per day.

    Inserts are append-only. All other writes use Spark's dynamic partition overwrite, which
    replaces existing files only after all new files are written. A job that fails before that
    point leaves the table unchanged.

    Args:
        keys: The primary key columns. They must determine the row's date.
        day: The date column to partition by or, if `monthly`, any expression for a row's date.
        monthly: Partition by month, which suits tables written and read many days at a time.
            Daily partitions let jobs for different days run concurrently.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        keys: Sequence[str] = ("id", "stat_date"),
        day: str = "stat_date",
        *,
        monthly: bool = False,
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = dict(schema)
        self.keys = list(keys)
        self._monthly = monthly
        self._partition = _MONTH_PARTITION_COLUMN if monthly else day
        self._partition_of_row = f"trunc({day}, 'month')" if monthly else day
        self._values = [column for column in schema if column not in keys]

    def read(self) -> DataFrame:
        """Read the table, returning an empty DataFrame before the first write."""
        return self._stored().selectExpr(*self.schema)

    def replace_days(self, df: DataFrame) -> None:
        """Overwrite the days present in `df`, which must have one row per day."""
        if self._monthly:
            self.upsert(df, self._values)
        else:
            self._write(
                repartition_across_cores(self._typed(df, self.schema), self._partition)
            )

    def insert_missing(self, df: DataFrame) -> DataFrame:
        """Insert rows with new keys and return the keys rejected because they already exist."""
        existing_keys_df = self._stored().selectExpr(*self.keys, "TRUE AS taken")
        incoming_df = materialize(
            self._typed(df, self.schema).join(existing_keys_df, self.keys, "left")
        )
        window_columns = ", ".join(dict.fromkeys([self._partition, *self.keys]))
        (
            repartition_across_cores(
                incoming_df.where("taken IS NULL"), self._partition
            )
            .selectExpr("*", f"count(*) OVER (PARTITION BY {window_columns}) AS offers")
            .where(f"if(offers > 1, {_DUPLICATE_KEY_ERROR}, TRUE)")
            .selectExpr(*self._stored_schema)
            .write.mode("append")
            .partitionBy(self._partition)
            .parquet(self.path)
        )
        rejected_df = incoming_df.where("taken").selectExpr(*self.keys)
        if rejected_keys := sorted(row[0] for row in rejected_df.collect()):
            logger.warning(
                "%s already has rows with %s %s", self.path, self.keys[0], rejected_keys
            )
        return rejected_df

    def update(self, updates_df: DataFrame, columns: Sequence[str]) -> None:
        """Update `columns` in the rows whose keys match `updates_df`, ignoring unmatched keys."""
        self._merge(self._changes(updates_df, columns), columns, insert=False)

    def upsert(self, updates_df: DataFrame, columns: Sequence[str]) -> None:
        """Update `columns` for existing keys and insert new keys with other value columns null."""
        self._merge(self._changes(updates_df, columns), columns, insert=True)

    def sync(self, snapshot_df: DataFrame) -> None:
        """Given a full snapshot, overwrite only the partitions that contain changes.

        Partitions are rebuilt from `snapshot_df` alone, so this also repairs a table left
        incomplete by an interrupted write.
        """
        combined_df = self._stored_and_offered(
            self._stored(), self._typed(snapshot_df, self.schema)
        )
        self._write(
            combined_df.groupBy(*self._stored_schema)
            .agg(*named(offered="any(offered)", unchanged="count(*) > 1"))
            .selectExpr(
                "*",
                f"every(unchanged) OVER (PARTITION BY {self._partition}) AS settled",
            )
            .where("offered AND NOT settled")
            .drop("offered", "unchanged", "settled")
        )

    @property
    def _stored_schema(self) -> Schema:
        return self.schema | {self._partition: "date"}

    def _exists(self) -> bool:
        return files.exists(self.spark, self.path)

    def _stored(self) -> DataFrame:
        return read_if_exists(self.spark, self.path, self._stored_schema)

    def _typed(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        exprs = {
            column: f"CAST({column} AS {self.schema[column]})" for column in columns
        }
        exprs.setdefault(self._partition, self._partition_of_row)
        return df.selectExpr(*(f"{expr} AS {column}" for column, expr in exprs.items()))

    def _changes(self, updates_df: DataFrame, columns: Sequence[str]) -> DataFrame:
        if unknown_columns := [
            column for column in columns if column not in self._values
        ]:
            raise ValueError(
                f"{unknown_columns} are not among the value columns {self._values}"
            )
        typed_df = self._typed(updates_df, [*self.keys, *columns])
        return materialize(typed_df) if self._exists() else typed_df

    def _merge(
        self, updates_df: DataFrame, columns: Sequence[str], *, insert: bool
    ) -> None:
        existing_df = self._stored()
        if self._exists():
            affected_partitions = [
                row[0]
                for row in updates_df.select(self._partition).distinct().collect()
            ]
            existing_df = existing_df.where(is_in(self._partition, affected_partitions))
        value_exprs = {
            column: f"{'max_by' if column in columns else 'min_by'}({column}, offered)"
            for column in self._values
        }
        keep_condition = "TRUE" if insert else "NOT every(offered)"
        self._write(
            self._stored_and_offered(existing_df, updates_df)
            .groupBy(*dict.fromkeys([*self.keys, self._partition]))
            .agg(
                *named(
                    kept=f"if(count_if(offered) > 1, {_DUPLICATE_KEY_ERROR}, {keep_condition})",
                    **value_exprs,
                )
            )
            .where("kept")
            .selectExpr(*self._stored_schema)
        )

    def _stored_and_offered(
        self, existing_df: DataFrame, incoming_df: DataFrame
    ) -> DataFrame:
        old_df = existing_df.selectExpr("*", "FALSE AS offered")
        new_df = incoming_df.selectExpr("*", "TRUE AS offered")
        return repartition_across_cores(
            union_by_name([old_df, new_df]), self._partition
        )

    def _write(self, df: DataFrame) -> None:
        (
            df.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(self._partition)
            .parquet(self.path)
        )
