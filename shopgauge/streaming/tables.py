"""Incremental sinks for unbounded output. Each batch idempotently writes only its own rows."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopgauge import files
from shopgauge.frames import Schema, to_ddl, create_empty_df, union_by_name
from shopgauge.functions.sql import named, is_in
from shopgauge.operators.joins import join_summary, prefilter

Transform = Callable[[DataFrame], DataFrame]

# Width of the key hash in bits. Each compacted file holds the keys that share a hash prefix.
_KEY_BITS = 16


@dataclass(frozen=True)
class BatchAppendTable:
    """An append-only table with a subfolder per batch, which a replayed batch overwrites."""

    spark: SparkSession
    path: str
    schema: Schema

    def append(self, df: DataFrame, batch_id: int, *partition_by: str) -> None:
        writer = (
            df.selectExpr(*self.schema)
            .write.mode("overwrite")
            .partitionBy(*partition_by)
        )
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
        writer.parquet(self._folder(batch_id))

    def batch_ids(self) -> list[int]:
        """Return the IDs of committed batches in ascending order."""
        markers = files.matching(self.spark, f"{self._folder('*')}/_SUCCESS")
        return sorted(
            int(marker.split("/")[-2].removeprefix("batch=")) for marker in markers
        )

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches, or all committed batches by default."""
        folders = [
            self._folder(n)
            for n in (self.batch_ids() if batch_ids is None else batch_ids)
        ]
        if not folders:
            return create_empty_df(self.spark, self.schema)
        reader = self.spark.read.schema(to_ddl(self.schema)).option(
            "basePath", self.path
        )
        return reader.parquet(*folders).drop("batch")

    def _folder(self, batch_id: int | str) -> str:
        return f"{self.path}/batch={batch_id}"


def aggregate_by_key(keys: Sequence[str], **aggregations: str) -> Transform:
    """Return a transform that groups by `keys` and applies the named aggregate expressions."""
    return lambda df: df.groupBy(*keys).agg(*named(**aggregations))


@dataclass(frozen=True)
class CompactionConfig:
    """The number of folders merged per compaction and the target row count per output file."""

    fan_in: int = 16
    file_rows: int = 250_000


class MergeOnReadTable:
    """A merge-on-read table for keyed data that is too large to rewrite for each batch.

    A merge appends the batch's rows, and a read combines them with earlier rows. To keep reads
    fast, compaction is tiered: every `fan_in` batches are compacted into one segment (folder) at
    the next level, every `fan_in` of those into one at the level above, and so on. This keeps write
    amplification low. Without `combine`, rows simply accumulate.

    Compaction partitions the rows by a hash of `key`, so a lookup opens at most one file per key
    and segment, regardless of how long the history is.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        combine: Transform = lambda df: df,
        key: str | None = None,
        compaction: CompactionConfig = CompactionConfig(),
    ) -> None:
        self._spark = spark
        self._path = path
        self._schema = schema
        self._combine = combine
        self._key = key
        self._compaction = compaction
        self._fan_in = compaction.fan_in

    def merge(
        self, df: DataFrame, batch_id: int, retention_filter: str = "TRUE"
    ) -> DataFrame:
        """Merge `df` and return it as stored. Compaction drops rows failing `retention_filter`."""
        level, segment_id = 0, batch_id
        base_group = group = self._group(level, segment_id)
        group.append(df, segment_id)
        while (segment_id + 1) % self._fan_in == 0:
            level = level + 1
            segment_id = segment_id // self._fan_in
            full_group = group
            group = self._group(level, segment_id)
            self._compact(
                full_group.read().selectExpr(*self._schema),
                retention_filter,
                group,
                segment_id,
            )
        return base_group.read([batch_id])

    def read(self, before: float = math.inf) -> DataFrame:
        """Read the current snapshot, or the snapshot preceding the batch with ID `before`."""
        return self._combine(
            union_by_name(self._levels(before)).selectExpr(*self._schema)
        )

    def look_up(self, keys_df: DataFrame, before: float = math.inf) -> DataFrame:
        """Return the rows of `read` whose key is in `keys_df`, without shuffling the other rows."""
        levels, key = self._levels(before), self._key
        if any("prefix" in df.columns for df in levels):
            hashes = keys_df.selectExpr(self._prefix(_KEY_BITS)).distinct().collect()
            prefixes = {
                key_hash >> shift
                for (key_hash,) in hashes
                for shift in range(_KEY_BITS + 1)
            }
            partition_filter = F.expr(is_in("prefix", prefixes))
            levels = [
                df.where(partition_filter) if "prefix" in df.columns else df
                for df in levels
            ]
        candidates = prefilter(
            union_by_name(levels).selectExpr(*self._schema), keys_df, key
        )
        distinct_keys = keys_df.select(key).distinct()
        return join_summary(
            self._combine(candidates), distinct_keys, [key], "left_semi"
        )

    def _prefix(self, prefix_bits: int) -> str:
        """Return SQL for a sentinel 1 bit followed by the top `prefix_bits` bits of the key hash."""
        hash_expr = f"pmod(xxhash64({self._key}), {1 << _KEY_BITS})"
        return f"INT(shiftright({1 << _KEY_BITS} + {hash_expr}, {_KEY_BITS - prefix_bits})) AS prefix"

    def _compact(
        self,
        df: DataFrame,
        retention_filter: str,
        target: BatchAppendTable,
        segment_id: int,
    ) -> None:
        compacted_df = self._combine(df).where(retention_filter)
        if self._key is None:
            target.append(compacted_df, segment_id)
        else:
            prefix_bits = min(
                _KEY_BITS, (df.count() // self._compaction.file_rows).bit_length()
            )
            clustered_df = compacted_df.selectExpr("*", self._prefix(prefix_bits)).hint(
                "rebalance", "prefix"
            )
            target.append(clustered_df, segment_id, "prefix")

    def _levels(self, before: float) -> list[DataFrame]:
        """Return each level's rows, excluding batches already covered by a higher level."""
        level_dfs = [create_empty_df(self._spark, self._schema)]
        covered_batches = 0
        for level in reversed(
            range(len(files.matching(self._spark, f"{self._path}/level-*")))
        ):
            batches_per_segment = self._fan_in**level
            group = self._group(level, covered_batches // batches_per_segment)
            if segment_ids := [
                n for n in group.batch_ids() if (n + 1) * batches_per_segment <= before
            ]:
                level_dfs.append(group.read(segment_ids))
                covered_batches += len(segment_ids) * batches_per_segment
        return level_dfs

    def _group(self, level: int, segment_id: int) -> BatchAppendTable:
        """Return the compaction group that contains `segment_id` at the given level."""
        path = f"{self._path}/level-{level}/group-{segment_id // self._fan_in}"
        partition_schema = {"prefix": "int"} if level and self._key else {}
        return BatchAppendTable(self._spark, path, self._schema | partition_schema)
