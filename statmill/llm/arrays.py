"""Array expressions that run in near-linear time, even for very long documents."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once even if `func` uses it per array element."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array in O(log n) passes."""

    def scan(array: Column) -> Column:
        passes = F.sequence(
            F.lit(0), F.floor(F.log2(F.greatest(F.size(array), F.lit(1)))).cast("int")
        )
        strides = F.transform(
            passes, lambda power: F.call_function("shiftleft", F.lit(1), power)
        )
        return F.aggregate(strides, array, scan_step)

    def scan_step(array: Column, stride: Column) -> Column:
        return F.transform(
            array,
            lambda x, i: F.when(i >= stride, combine(array[i - stride], x)).otherwise(
                x
            ),
        )

    return bind(values, scan)


def array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("bigint"), lambda acc, x: acc + x)


def indices_where(values: Column, predicate: Callable[[Column], Column]) -> Column:
    """Return the zero-based indices of the elements that satisfy the predicate."""
    indices = F.transform(values, lambda x, i: F.when(predicate(x), i))
    return F.filter(indices, lambda index: index.isNotNull())
