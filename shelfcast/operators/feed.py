"""Validation, deduplication and change detection for the raw sales feed from the branches."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions import fields
from shelfcast.functions.dates import month_start
from shelfcast.scaling.frames import union_by_name
from shelfcast.scaling.joins import broadcast_if_small
from shelfcast.scaling.scratch import materialize
from shelfcast.schemas import MONEY_TOTAL_TYPE, SALE_FIELDS


def validate_records(feed: DataFrame) -> DataFrame:
    """Add a `valid` flag if it is missing. Cache the result to avoid revalidating downstream."""
    if "valid" in feed.columns:
        return feed
    return feed.withColumn(
        "valid", F.col("sale_id").isNotNull() & fields.all_fields_valid()
    )


def conform_sales(feed: DataFrame) -> DataFrame:
    """Cast valid records to the sales schema and deduplicate by sale, keeping the highest feed_id.

    `sale_id` becomes `id` and `feed_id` becomes `last_feed_id`. Partial aggregation before the
    shuffle prevents skew, even when a sale has millions of duplicates.
    """
    valid_records = validate_records(feed).filter("valid")
    typed_records = valid_records.select(
        F.col("sale_id").alias("id"), "feed_id", *fields.cast_fields()
    )
    latest_records = typed_records.groupBy("id").agg(
        F.max_by(F.struct(*SALE_FIELDS), "feed_id").alias("sale"),
        F.max("feed_id").alias("last_feed_id"),
    )
    return latest_records.select("id", "sale.*", "last_feed_id")


def get_rejected_records(feed: DataFrame) -> DataFrame:
    """Return invalid raw records, deduplicated, with their first error and error count."""
    return (
        validate_records(feed)
        .filter(~F.col("valid"))
        .dropDuplicates(["feed_id"])
        .withColumn("faults", fields.validation_errors("sale_id"))
        .withColumn("first", F.get("faults", 0))
        .select(
            *feed.drop("valid").columns, "first.*", F.size("faults").alias("bad_fields")
        )
    )


def require_non_null_fields(sales: DataFrame) -> DataFrame:
    """Add lazy checks to typed `sales` that raise an error when a null id or field is read."""
    return sales.withColumns(
        {
            name: F.coalesce(name, F.raise_error(f"A sale has no {name}."))
            for name in ("id", *SALE_FIELDS)
        }
    )


@dataclass(frozen=True)
class FeedChanges:
    """Fact table upserts for `version`: each `new` sale paired with any `old` row with its id."""

    pairs: DataFrame
    version: int

    @classmethod
    def between(
        cls, existing: DataFrame, incoming: DataFrame, version: int
    ) -> FeedChanges:
        """Compare `conform_sales` output with the fact table, keeping new ids and newer records."""
        is_newer = F.coalesce(
            F.col("new.last_feed_id") > F.col("old.last_feed_id"), F.lit(True)
        )
        return cls(
            materialize(_join_existing_rows(existing, incoming).filter(is_newer)),
            version,
        )

    @property
    def added(self) -> DataFrame:
        """Rows to insert, for ids that are not yet in the fact table."""
        return self._fact_rows(F.col("old").isNull())

    @property
    def replacing(self) -> DataFrame:
        """Replacement rows for ids already in the fact table. Corrections have `updated_at` set."""
        return self._fact_rows(F.col("old").isNotNull())

    @property
    def displaced(self) -> DataFrame:
        """Existing upload and till rows whose ids collide with incoming sales."""
        return self.pairs.filter(F.col("old").isNotNull() & ~_is_correction()).select(
            "old.*"
        )

    @property
    def touched(self) -> DataFrame:
        """All affected rows: the incoming rows and the existing rows they replace."""
        return union_by_name(
            [self.pairs.select("new.*"), self.pairs.dropna().select("old.*")]
        )

    def _fact_rows(self, condition: Column) -> DataFrame:
        old = F.col("old")
        now = F.localtimestamp()
        is_correction = _is_correction()
        return self.pairs.filter(condition).select(
            "new.*",
            F.when(is_correction, old.created_at).otherwise(now).alias("created_at"),
            F.when(is_correction, now).alias("updated_at"),
            F.when(is_correction, old.first_version)
            .otherwise(self.version)
            .alias("first_version"),
        )


def compute_restatements(sales: DataFrame, feed: DataFrame) -> DataFrame:
    """Compute how merging `feed` changes each branch's monthly revenue, by change type.

    `revenue_after` is `revenue_before` plus the revenue of added sales, the net effect of
    corrections within the branch-month and sales moved in from another branch-month, minus sales
    moved out.
    """
    incoming = materialize(conform_sales(feed))
    replaced = sales.join(broadcast_if_small(incoming.select("id")), "id", "left_semi")

    def branch_month_key(sale: Column) -> Column:
        month = month_start(sale.sale_date).alias("month_start")
        return F.struct(sale.branch_id.alias("branch_id"), month)

    def build_entry(sale: Column, kind: str, amount: Column) -> Column:
        amount = amount.cast(MONEY_TOTAL_TYPE).alias("amount")
        return F.struct(
            branch_month_key(sale).alias("place"), F.lit(kind).alias("kind"), amount
        )

    def sum_amounts(kind: str) -> Column:
        return F.zeroifnull(F.sum(F.when(F.col("kind") == kind, F.col("amount")))).cast(
            MONEY_TOTAL_TYPE
        )

    old, new = F.col("old"), F.col("new")
    move_entries = F.array(
        build_entry(new, "moved_in", new.revenue),
        build_entry(old, "moved_out", old.revenue),
    )
    change_entries = (
        F.when(old.isNull(), F.array(build_entry(new, "added", new.revenue)))
        .when(
            branch_month_key(old) == branch_month_key(new),
            F.array(build_entry(new, "corrected", new.revenue - old.revenue)),
        )
        .otherwise(move_entries)
    )
    baseline_entries = F.array(
        build_entry(F.struct("branch_id", "sale_date"), "before", F.col("revenue"))
    )
    entries = _join_existing_rows(replaced, incoming).select(F.inline(change_entries))
    kinds = ("added", "corrected", "moved_in", "moved_out")
    revenue_after = sum(
        map(sum_amounts, kinds[:-1]), sum_amounts("before")
    ) - sum_amounts("moved_out")
    return (
        entries.union(sales.select(F.inline(baseline_entries)))
        .groupBy("place.branch_id", "place.month_start")
        .agg(
            sum_amounts("before").alias("revenue_before"),
            *(sum_amounts(kind).alias(f"{kind}_revenue") for kind in kinds),
            revenue_after.cast(MONEY_TOTAL_TYPE).alias("revenue_after"),
        )
    )


def merge_outcome() -> Column:
    """Return the feed merge outcome for a stored fact row: 'updated', 'inserted' or 'kept'."""
    return (
        F.when(F.col("updated_at").isNotNull(), "updated")
        .when(F.col("last_feed_id").isNotNull(), "inserted")
        .otherwise("kept")
    )


def lineage_columns() -> list[Column]:
    """Return the `source` and `source_id` lineage columns for the stored fact table."""
    source = F.when(F.col("file_id").isNotNull(), "upload")
    source = source.when(F.col("line_id").isNotNull(), "till")
    source_id = F.coalesce("file_id", "line_id", "id")
    return [source.otherwise("sales").alias("source"), source_id.alias("source_id")]


def _join_existing_rows(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    new_rows = incoming.select("id", F.struct(*incoming.columns).alias("new"))
    return new_rows.join(
        existing.select("id", F.struct(*existing.columns).alias("old")), "id", "left"
    )


def _is_correction() -> Column:
    return F.col("old").isNotNull() & F.coalesce("old.file_id", "old.line_id").isNull()
