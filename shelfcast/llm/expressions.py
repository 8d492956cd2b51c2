"""Array column expressions shared by several operators."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_BLOCK_SIZE = 256


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once. Spark would re-evaluate it inside a lambda."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def total(values: Column) -> Column:
    """Return the sum of a numeric array as a double."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def running_totals(lengths: Column) -> Column:
    """Return the inclusive prefix sums of an integer array.

    Appending copies the array, so long arrays are summed in blocks to keep the runtime near linear.
    """

    def cumsum(values: Column, initial: Column) -> Column:
        return F.aggregate(
            values,
            F.array(initial),
            lambda acc, x: F.array_append(acc, F.element_at(acc, -1) + x),
        )

    def split_into_blocks(values: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.size(values), F.lit(1)), F.lit(_BLOCK_SIZE)
        )
        return F.transform(starts, lambda start: F.slice(values, start, _BLOCK_SIZE))

    def cumsum_blocks(blocks: Column) -> Column:
        block_sums = F.transform(blocks, lambda block: total(block).cast("int"))
        offsets = F.slice(cumsum(block_sums, F.lit(0)), 1, F.size(blocks))
        return F.flatten(
            F.zip_with(
                blocks,
                offsets,
                lambda block, offset: F.slice(cumsum(block, offset), 2, _BLOCK_SIZE),
            )
        )

    return let(let(lengths, split_into_blocks), cumsum_blocks)
