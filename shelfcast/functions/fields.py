"""Validation and casting for the eight sale fields, which branches send as strings.

Leading and trailing spaces are trimmed; case, other whitespace and Unicode form are preserved.
"""

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfcast.schemas import SALE_FIELDS

# Patterns that fields must match in full. Spark's casts alone would also accept "+4" or "2025-3".
FIELD_PATTERNS = {
    "units_sold": r"-?[0-9]{1,9}",
    "revenue": r"-?[0-9]{1,12}(\.[0-9]{1,2})?",
    "stock_remaining": r"-?[0-9]{1,9}",
    "sale_date": r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
}


def all_fields_valid() -> Column:
    """Return whether all eight string columns pass validation. The result is never null."""
    return reduce(operator.and_, map(_is_valid, SALE_FIELDS))


def cast_fields() -> list[Column]:
    """Trim the eight string columns of a valid row and cast them to their schema types."""
    return [
        F.trim(name).try_cast(dtype).alias(name) for name, dtype in SALE_FIELDS.items()
    ]


def validation_errors(*required_cols: str) -> Column:
    """Return a row's errors as an array of (`bad_field`, `reason`, `bad_value`) structs.

    `required_cols` must also be non-empty; their errors precede those of the eight sale fields.
    """
    return F.array_compact(
        F.array(*[_field_error(name) for name in (*required_cols, *SALE_FIELDS)])
    )


def _field_error(name: str) -> Column:
    error = F.struct(
        F.lit(name).alias("bad_field"),
        F.when(_trim_field(name) == "", "missing")
        .otherwise("malformed")
        .alias("reason"),
        F.col(name).cast("string").alias("bad_value"),
    )
    return F.when(~_is_valid(name), error)


def _is_valid(name: str) -> Column:
    text = _trim_field(name)
    if name not in FIELD_PATTERNS:
        return text != ""
    matches_pattern = text.rlike(rf"\A{FIELD_PATTERNS[name]}\z")
    if SALE_FIELDS[name] == "date":
        return matches_pattern & text.try_cast("date").isNotNull()
    return matches_pattern


def _trim_field(name: str) -> Column:
    return F.trim(F.coalesce(F.col(name).cast("string"), F.lit("")))
