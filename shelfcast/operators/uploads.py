"""Parse and validate branch CSV uploads: a header line, then one sale per line, without ids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions import fields
from shelfcast.functions.csv_text import split_fields, split_lines, unquote
from shelfcast.scaling.joins import look_up
from shelfcast.scaling.ordered_groups import OrderedGroups, running_sum
from shelfcast.scaling.scratch import materialize
from shelfcast.schemas import MONEY_TOTAL_TYPE, SALE_FIELDS


def checked_lines(uploads: DataFrame) -> DataFrame:
    """Parse the non-empty lines after each header into eight string fields and a `valid` flag.

    The header is line 1. Lines are validated independently, so a malformed line affects no others.
    """
    lines = (
        uploads.select(
            "file_id",
            "file_name",
            F.posexplode(split_lines(F.col("body"))).alias("index", "line"),
        )
        .filter((F.col("index") > 0) & (F.col("line") != ""))
        .withColumn("parts", split_fields(F.col("line")))
    )
    raw_fields = [
        unquote(F.get("parts", index)).alias(name)
        for index, name in enumerate(SALE_FIELDS)
    ]
    # `inline` blocks predicate pushdown, which would otherwise re-split the line for every field.
    parsed_fields = F.inline(
        F.array(F.struct(F.array_size("parts").alias("field_count"), *raw_fields))
    )
    line_number = (F.col("index") + 1).cast("bigint").alias("line_number")
    return lines.select(
        "file_id", "file_name", line_number, "line", parsed_fields
    ).withColumn(
        "valid",
        F.col("field_count").eqNullSafe(len(SALE_FIELDS)) & fields.all_fields_valid(),
    )


def uploaded_sales(lines: DataFrame) -> DataFrame:
    """Cast the valid `checked_lines` rows to sales. Duplicate lines and re-sent files are kept."""
    return lines.filter("valid").select("file_id", "line_number", *fields.cast_fields())


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the invalid `checked_lines` rows with their raw text and first validation error."""
    field_count = F.col("field_count")
    first_error = F.get(fields.validation_errors(), 0)
    return lines.filter(~F.col("valid")).select(
        "file_id",
        "file_name",
        "line_number",
        "line",
        F.when(field_count == len(SALE_FIELDS), first_error["bad_field"]).alias(
            "bad_field"
        ),
        F.when(field_count.isNull(), "broken_quotes")
        .when(field_count != len(SALE_FIELDS), "field_count")
        .otherwise(first_error["reason"])
        .alias("reason"),
    )


def upload_ledger(uploads: DataFrame, lines: DataFrame) -> DataFrame:
    """Compute load statistics for each upload from its `checked_lines`. Empty files get zeros."""
    is_valid = F.col("valid")
    file_stats = (
        lines.select("file_id", is_valid, *fields.cast_fields())
        .groupBy("file_id")
        .agg(
            F.count_if(is_valid).alias("loaded_lines"),
            F.count_if(~is_valid).alias("rejected_lines"),
            F.sum(F.when(is_valid, F.col("units_sold"))).alias("total_units"),
            F.sum(F.when(is_valid, F.col("revenue")))
            .cast(MONEY_TOTAL_TYPE)
            .alias("total_revenue"),
        )
    )
    return (
        uploads.select("file_id", "file_name")
        .join(file_stats, "file_id", "left")
        .fillna(0)
    )


def with_sale_ids(sales: DataFrame, uploads: DataFrame, *, after: int) -> DataFrame:
    """Assign unique ids above `after` to `uploaded_sales`, increasing by file, then `line_number`.

    Files are ordered by `arrival` if `uploads` has that column, then by `file_id`. Each file gets
    an id range sized to its highest line number, so only one row per file has to be sorted.
    """
    file_lengths = sales.groupBy("file_id").agg(F.max("line_number").alias("length"))
    order_cols = ["file_id"]
    if "arrival" in uploads.columns:
        order_cols = ["arrival", "file_id"]
        file_lengths = file_lengths.join(uploads.select(*order_cols), "file_id")
    offsets = OrderedGroups(materialize(file_lengths), [], order_cols).with_earlier(
        block_start=running_sum(F.col("length"))
    )
    with_offsets = look_up(
        sales, materialize(offsets.select("file_id", "block_start")), "file_id"
    )
    sale_id = F.col("block_start") + F.col("line_number") + after
    return with_offsets.withColumn("id", sale_id).drop("block_start")
