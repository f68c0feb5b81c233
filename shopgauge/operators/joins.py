"""Joins that tolerate skewed keys.

No source key is unique, so two raw tables are never joined: one side is first aggregated to a
summary with a bounded number of rows per key, and duplicate counts become weights. Spark decides
whether to broadcast the summary based on its size.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopgauge.functions.sql import named

# Maximum number of 64-bit words in the `prefilter` bitmap, regardless of the number of keys.
BITMAP_WORDS = 1 << 20


def join_summary(
    df: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join the raw rows of `df` to an aggregated `summary` so that Spark can split skewed keys.

    Adaptive query execution splits a skewed partition only if both sides come straight from a
    shuffle and no later step relies on the join's partitioning. Wrapping a key in an identity
    expression before and after the join ensures both, at the cost of reshuffling the summary.
    """
    key = keys[0]
    identity_expr = F.expr(f"greatest({key}, {key})")
    return df.join(summary.withColumn(key, identity_expr), list(keys), how).withColumn(
        key, identity_expr
    )


def semi_join_summary(
    summary: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter a large `summary`, grouped by `keys`, to the keys present in `lookup`.

    Unmatched rows are dropped in the partitions that aggregated them, before any further shuffle.
    """
    return summary.join(lookup.select(*keys).distinct(), list(keys))


def prefilter(df: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Drop most rows whose `key` is absent from `lookup`, without shuffling `df`.

    This keeps a long history out of the shuffle when only a few days are reported. Lookup keys
    are hashed into a bitmap of bounded size. As with a Bloom filter there are no false negatives,
    so the subsequent join stays exact even if the bitmap is saturated.
    """
    # Equal integers have the same hash only if their types have the same width.
    is_string = dict(df.dtypes)[key] == "string"
    key_hash = f"xxhash64({key})" if is_string else f"xxhash64(BIGINT({key}))"
    word_index = f"pmod(shiftright({key_hash}, 6), {BITMAP_WORDS})"
    bit_mask = f"shiftleft(1L, INT({key_hash} & 63))"
    bitmap = lookup.groupBy(*named(bitmap_word=word_index)).agg(
        *named(bitmap_bits=f"bit_or({bit_mask})")
    )
    is_set = F.expr(f"bitmap_word = {word_index} AND bitmap_bits & {bit_mask} != 0")
    return df.join(F.broadcast(bitmap), is_set, "left_semi")
