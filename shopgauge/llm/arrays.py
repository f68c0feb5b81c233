"""Array expressions missing from Spark, implemented with built-in functions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once even if lambdas in `body` reuse it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def iterate_with_doubling(
    values: Column, step: Callable[[Column, Column], Column]
) -> Column:
    """Repeatedly apply `step(array, stride)` for strides 1, 2, 4, ... up to the array size.

    Spark arrays are immutable, so updating one element at a time would take quadratic time.
    """

    def apply_steps(initial: Column) -> Column:
        max_exp = F.floor(F.log2(F.greatest(F.size(initial), F.lit(1)))).cast("int")
        strides = F.transform(
            F.sequence(F.lit(0), max_exp), lambda k: F.pow(2.0, k).cast("int")
        )
        return F.aggregate(strides, initial, step)

    return let(values, apply_steps)


def prefix_sums(values: Column) -> Column:
    """Return the inclusive prefix sums of a numeric array."""

    def add_shifted(sums: Column, stride: Column) -> Column:
        return F.transform(
            sums, lambda x, i: x + F.coalesce(F.get(sums, i - stride), F.lit(0))
        )

    return iterate_with_doubling(values, add_shifted)
