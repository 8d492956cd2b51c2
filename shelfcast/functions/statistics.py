"""Row-wise statistics and aggregate regression metrics."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def row_mean(cols: list[Column]) -> Column:
    """Return the row-wise mean of `cols`, ignoring nulls, or null if all values are null."""
    return F.try_divide(sum(map(F.zeroifnull, cols)), _count_non_null(cols))


def row_stddev(cols: list[Column]) -> Column:
    """Return the row-wise sample standard deviation of `cols`. Any nulls must come last.

    Returns null for fewer than two non-null values. Values are shifted by the first one to avoid
    catastrophic cancellation.
    """
    deltas = [F.zeroifnull(col - cols[0]).cast("double") for col in cols[1:]]
    count, total = _count_non_null(cols), sum(deltas)
    variance_numerator = count * sum(delta * delta for delta in deltas) - total * total
    return F.sqrt(F.try_divide(variance_numerator, count * (count - 1)))


def rmse(actual: Column, predicted: Column) -> Column:
    """Return the root mean squared error."""
    return F.sqrt(_mean_squared_error(actual, predicted))


def r_squared(actual: Column, predicted: Column) -> Column:
    """Return the coefficient of determination (1 - SSE/SST), or null for fewer than two rows.

    If the actual values are constant, the result is 1 for perfect predictions and 0 otherwise.
    """
    mse = _mean_squared_error(actual, predicted)
    variance = F.var_pop(actual)
    return (
        F.when(F.count(actual) < 2, None)
        .when(variance > 0, 1 - F.try_divide(mse, variance))
        .otherwise((mse == 0).cast("double"))
    )


def _count_non_null(cols: list[Column]) -> Column:
    return sum(col.isNotNull().cast("int") for col in cols)


def _mean_squared_error(actual: Column, predicted: Column) -> Column:
    error = (actual - predicted).cast("double")
    return F.avg(error * error)
