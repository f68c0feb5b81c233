"""A seeded random order for a table of any size, cut into shards, with built-in functions only.

This is the two-pass external shuffle. The first pass scatters the records by a seeded hash into
buckets that fit in memory. The second puts each bucket through a Fisher-Yates shuffle. Laid end
to end, the buckets are a uniformly random permutation, and the shards are equal stretches of it.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopgauge.frames import repartition_across_cores, union_by_name
from shopgauge.functions.sql import named
from shopgauge.llm.arrays import iterate_with_doubling, let
from shopgauge.llm.rows import struct_fields_except
from shopgauge.operators.joins import join_summary
from shopgauge.operators.ranks import with_rows_before
from shopgauge.session import materialize_as_parquet

_BUCKETS_PER_TASK, _MAX_TASKS = 8, 100_000
_BUCKETS_PER_BAND = 4096
_COPIES_PER_BLOCK = 256
# What a record takes in memory while its bucket is shuffled, besides its values.
_RECORD_OVERHEAD = 512


def fisher_yates(draws: Column) -> Column:
    """Where each item ends up if step i = 0, 1, ... swaps places i and `draws[i]`, at most i.

    The result is exactly that of the loop, without copying the array for each swap. Step i puts
    item i on the place drawn. An item then lies still until a later step draws its place, which
    sends it to that step's own place. These chains of moves are followed by pointer doubling.
    """

    def visit(place: Column, step: Column, own: bool) -> Column:
        return F.struct(
            place.alias("place"), step.alias("step"), F.lit(own).alias("own")
        )

    def next_steps(visits: Column) -> Column:
        """The next step to touch each step's drawn place, followed by that for its own place."""

        def successor(this: Column, i: Column) -> Column:
            following = F.get(visits, i + 1)
            step = F.when(following["place"] == this["place"], following["step"])
            return F.struct(
                this["own"].alias("own"), this["step"].alias("step"), step.alias("to")
            )

        return F.sort_array(F.transform(visits, successor))["to"]

    def follow(drawn: Column, moves: Column) -> Column:
        onward = F.transform(
            drawn, lambda _, i: F.coalesce(moves[F.size(drawn) + i], i)
        )
        resting = iterate_with_doubling(
            onward, lambda ends, _: F.transform(ends, lambda end: ends[end])
        )
        return let(
            resting,
            lambda ends: F.transform(
                drawn, lambda at, i: F.coalesce(ends[moves[i]], at)
            ),
        )

    def shuffle(drawn: Column) -> Column:
        both = F.transform(
            drawn, lambda at, i: F.array(visit(at, i, False), visit(i, i, True))
        )
        moves = let(F.sort_array(F.flatten(both)), next_steps)
        return let(moves, lambda known: follow(drawn, known))

    return let(draws, shuffle)


def _shuffle_bucket(records: Column, seed: int) -> Column:
    """A bucket's rows in random order, whichever order they arrived in."""

    def draw(_: Column, step: Column) -> Column:
        return F.pmod(F.xxhash64(F.lit(seed), "bucket", step), step + 1).cast("int")

    arrivals = F.transform(
        records, lambda each, i: F.struct(each["lot"], i.alias("index"))
    )
    moves = F.zip_with(
        fisher_yates(F.transform(records, draw)),
        F.sort_array(arrivals)["index"],
        lambda place, index: F.struct(place.alias("place"), index.alias("index")),
    )
    return F.transform(F.sort_array(moves), lambda move: records[move["index"]]["row"])


def _serialize_fields(rows: DataFrame) -> list[Column]:
    """Each field of `row` as text or bytes, which can be measured and hashed whatever its type."""
    fields = ((F.col("row")[name], kind) for name, kind in rows.dtypes)
    return [
        field if kind == "binary" else field.cast("string") for field, kind in fields
    ]


def _salt_duplicate_rows(
    drawn: DataFrame, lots: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Both tables, with a new lot for each copy of a repeated row.

    Equal rows are reduced to a count and made again in blocks, so no task holds all the copies.
    """
    counts = lots.groupBy("lot").count()
    shared = materialize_as_parquet(
        counts.where("count > 1").select("lot"), "shared-lots"
    )
    if shared.isEmpty():
        return drawn, lots
    # Unequal rows can share a lot, as the hash skips nulls; and maps cannot be grouped by.
    distinct = (
        join_summary(drawn, shared, ["lot"])
        .groupBy("lot", F.sha2(F.to_json("row"), 256).alias("digest"))
        .agg(*named(row="first(row)", size="first(size)", copies="count(*)"))
    )
    blocks = materialize_as_parquet(distinct, "repeated-rows").selectExpr(
        "*", f"explode(sequence(0, copies - 1, {_COPIES_PER_BLOCK})) AS first"
    )
    numbers = f"explode(sequence(first, least(first + {_COPIES_PER_BLOCK}, copies) - 1)) AS copy"
    copies = (
        repartition_across_cores(
            blocks.withColumn("block", F.xxhash64("lot", "first")), "block"
        )
        .selectExpr("*", numbers)
        .withColumn("lot", F.xxhash64("lot", "digest", "copy"))
    )
    return tuple(
        union_by_name(
            [
                join_summary(each, shared, ["lot"], "left_anti"),
                copies.select(each.columns),
            ]
        )
        for each in (drawn, lots)
    )


def shuffle_into_shards(
    rows: DataFrame, shards: int, seed: int = 0, bucket_bytes: int = 4 << 20
) -> DataFrame:
    """Adds each row's `shard`, and its `slot` there, counted from 0 without gaps.

    The numbers of rows in the shards differ by one at most. The result depends on the rows and
    the arguments, not on how the input is ordered or partitioned, so a retried task repeats it.
    The hash covers all columns, so copies of a text and rows with one id or none scatter like any
    others. Rows that are equal in every column are all kept, and scatter by their copy number.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    values = _serialize_fields(rows)
    packed = rows.select(F.struct("*").alias("row"))
    lot = F.xxhash64(F.lit(seed), *values)
    size = sum(
        F.coalesce(F.octet_length(value), F.lit(0)).cast("long") for value in values
    )
    drawn = packed.withColumns({"lot": lot, "size": size + _RECORD_OVERHEAD})
    drawn, lots = _salt_duplicate_rows(
        drawn, materialize_as_parquet(drawn.select("lot", "size"), "lots")
    )
    total, total_bytes = lots.selectExpr("count(*)", "coalesce(sum(size), 1)").first()
    buckets = math.ceil(total_bytes / bucket_bytes)
    per_task = max(_BUCKETS_PER_TASK, math.ceil(buckets / _MAX_TASKS))

    bucket = f"pmod(lot, {buckets})"
    scattered = drawn.select(*named(bucket=bucket, record="struct(lot, row)"))
    counts = lots.groupBy(*named(bucket=bucket)).agg(
        *named(whole="TRUE", value_rows="count(*)")
    )
    offsets = with_rows_before(counts, ["whole"], "bucket", _BUCKETS_PER_BAND)

    # A bucket's offset travels with its records, so these are shuffled only once.
    changed = "raise_error('the rows changed between the two passes; store them first')"
    offset = f"if(count(record) = max(value_rows), max(rows_before), {changed})"
    gathered = (
        union_by_name(
            [scattered, offsets.select("bucket", "rows_before", "value_rows")]
        )
        .withColumn("task", F.expr(f"INT(bucket DIV {per_task})"))
        .repartitionById(math.ceil(buckets / per_task), "task")
        .groupBy("task", "bucket")
        .agg(*named(records="collect_list(record)", rows_before=offset))
    )
    placed = gathered.select(
        "rows_before",
        F.posexplode(_shuffle_bucket(F.col("records"), seed)).alias("place", "row"),
    )
    shard = f"(rows_before + place) * {shards} DIV {max(total, 1)}"
    slot = f"rows_before + place - ({shard} * {total} + {shards - 1}) DIV {shards}"
    return placed.select(
        *struct_fields_except("row", rows.columns, ["shard", "slot"]),
        *named(slot=slot, shard=f"INT({shard})"),
    )


def write_shards(sharded: DataFrame, folder: str) -> DataFrame:
    """Writes a new folder with one subfolder per shard that has rows, and returns it as a table.

    Each file holds consecutive slots in order, and a shard's files follow each other by number.
    """
    in_order = sharded.sortWithinPartitions("shard", "slot")
    in_order.write.partitionBy("shard").parquet(folder, compression="zstd")
    return sharded.sparkSession.read.schema(sharded.schema).parquet(folder)
