"""Storage layout of the warehouse, where jobs share their outputs with other jobs and analysts."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shelfcast import schemas
from shelfcast.errors import MissingInputError
from shelfcast.functions.dates import month_start
from shelfcast.scaling.scratch import new_scratch_path
from shelfcast.schemas import (
    BRANCH_MONTH_KEYS,
    BRANCH_WEEK_KEYS,
    DAILY_DIMENSIONS,
    ITEM_KEYS,
    SERIES_KEYS,
)
from shelfcast.session import run_concurrently
from shelfcast.sources import files
from shelfcast.sources.exports import Export
from shelfcast.sources.stored_table import StoredTable

# Compact summaries after this many corrections. The fact table is too large for a fixed schedule.
COMPACT_AFTER = 32


class Warehouse:
    """Registry of the tables, reports, models and streaming checkpoints under `root`."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = files.qualify_path(spark, str(root))
        table = self._declare

        self.sales = StoredTable(
            spark,
            f"{self.root}/tables/branch_sales",
            schemas.SALES_FACT,
            keys=["id"],
            partition_by={"sale_month": month_start("sale_date")},
            sort_by=schemas.SERIES_ORDER,
        )
        self.inventory = table(
            "inventory_summary", schemas.INVENTORY_SUMMARY, ITEM_KEYS
        )
        week_keys = [*BRANCH_WEEK_KEYS, "category"]
        self.weekly = table("weekly_aggregates", schemas.WEEKLY_AGGREGATES, week_keys)
        self.monthly = table(
            "monthly_aggregates", schemas.MONTHLY_AGGREGATES, BRANCH_MONTH_KEYS
        )

        self.uploaded_sales = table("uploaded_sales", schemas.UPLOADED_SALES)
        self.upload_ledger = table("upload_ledger", schemas.UPLOAD_LEDGER)
        self.touched_items = table("touched_items", schemas.TOUCHED_ITEMS)
        self.rejected_feed = table("rejected_feed", schemas.REJECTED_RECORDS)
        self.rejected_uploads = table("rejected_uploads", schemas.REJECTED_UPLOAD_LINES)
        self.rejected_till_lines = table(
            "rejected_till_lines", schemas.REJECTED_TILL_LINES
        )

        day_keys = ["branch_id", "sale_date"]
        window_keys = ["branch_id", "last_day"]
        self.daily_till_units = table(
            "daily_till_units", schemas.DAILY_TILL_UNITS, day_keys
        )
        self.counted_till_lines = table(
            "counted_till_lines", schemas.COUNTED_TILL_LINES
        )
        self.late_till_lines = table("late_till_lines", schemas.TILL_LINES)
        self.sales_windows = table("sales_windows", schemas.SALES_WINDOWS, window_keys)
        self.daily_sales = table(
            "daily_sales", schemas.DAILY_SALES, [*DAILY_DIMENSIONS, "sale_date"]
        )
        self.stock_spans = table(
            "stock_spans", schemas.STOCK_SPANS, [*ITEM_KEYS, "span"]
        )
        self.series_features = table(
            "series_features", schemas.SERIES_FEATURES, SERIES_KEYS
        )
        self.series_stock = table("series_stock", schemas.SERIES_STOCK, SERIES_KEYS)
        self.shelf_counts = table("shelf_counts", schemas.SHELF_COUNTS)
        self.alert_log = table("alert_log", schemas.STOCK_ALERT_LOG, ["id"])
        self.scenario_answers = table("scenario_answers", schemas.SCENARIO_ANSWERS)

        self.demand_models_path = f"{self.root}/models/demand"
        self.tuned_forest_path = f"{self.root}/models/tuned_forest"

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Return an empty warehouse in the session's shared scratch folder, for trial runs."""
        return cls(spark, new_scratch_path(spark))

    def tables(self) -> list[StoredTable]:
        """Return all declared tables, whether or not they exist yet."""
        return [
            member for member in vars(self).values() if isinstance(member, StoredTable)
        ]

    def table(self, name: str) -> StoredTable:
        """Look up a declared table by its folder name."""
        for table in self.tables():
            if table.name == name:
                return table
        raise MissingInputError(f"A warehouse has no table called {name}.")

    def analyst_tables(self) -> list[StoredTable]:
        """Return the fact, summary and quarantine tables, the alert log and all stored reports."""
        quarantine_tables = [
            self.rejected_feed,
            self.rejected_uploads,
            self.rejected_till_lines,
        ]
        summary_tables = [self.inventory, self.weekly, self.monthly]
        return [
            self.sales,
            *summary_tables,
            *quarantine_tables,
            self.alert_log,
            *self.reports(),
        ]

    def report(self, name: str) -> StoredTable:
        """Return the table for the named analyst report."""
        return StoredTable(self.spark, f"{self.root}/reports/{name}")

    def reports(self) -> list[StoredTable]:
        """Return the report tables that have been committed."""
        return [
            report
            for report in map(self.report, self._names("reports"))
            if report.version()
        ]

    def replace_reports(self, **reports: DataFrame) -> None:
        """Overwrite the given reports concurrently."""
        write_tasks = [
            partial(self.report(name).replace, df) for name, df in reports.items()
        ]
        run_concurrently(self.spark, write_tasks)

    def export(self, name: str) -> Export:
        """Return the named chart data export for a reporting tool."""
        return Export(self.spark, f"{self.root}/exports/{name}", f"{self.root}/spare")

    def checkpoint_path(self, stream_name: str) -> str:
        """Return the checkpoint location of the named stream."""
        return f"{self.root}/checkpoints/{stream_name}"

    def stage_journal(self, stage: str) -> files.CommitLog:
        """Return the commit log of a stage's completed runs."""
        return files.CommitLog(self.spark, f"{self.root}/stages/{stage}")

    def publication(self, database: str) -> files.CommitLog:
        """Return the commit log that tracks the folders read by each view in `database`."""
        return files.CommitLog(self.spark, f"{self.root}/published/{database}")

    def published_databases(self) -> list[str]:
        """Return the catalog databases this warehouse has been published to."""
        return self._names("published")

    def unused_folders(self) -> list[str]:
        """Return folders no table, model or published view uses. Delete only while no job runs."""
        referenced = {
            folder
            for table in (*self.tables(), *self.reports())
            for folder in table.folders()
        }
        for database in self.published_databases():
            referenced.update(*self.publication(database).latest()[1].values())
        for model_path in self._paths("models"):
            _, manifest = files.CommitLog(self.spark, f"{model_path}/journal").latest()
            referenced.update(
                f"{model_path}/data/{name}" for name in manifest.get("paths", [])
            )
        data_folders = [
            folder
            for prefix in ("tables", "reports", "models")
            for name in self._names(prefix)
            for folder in self._paths(f"{prefix}/{name}/data")
        ]
        return [
            folder
            for folder in (*data_folders, *self._paths("spare"))
            if folder not in referenced
        ]

    def _names(self, folder: str) -> list[str]:
        return files.list_names(self.spark, f"{self.root}/{folder}")

    def _paths(self, folder: str) -> list[str]:
        return [f"{self.root}/{folder}/{name}" for name in self._names(folder)]

    def _declare(self, name: str, schema: str, keys: Sequence[str] = ()) -> StoredTable:
        return StoredTable(
            self.spark, f"{self.root}/tables/{name}", schema, keys, COMPACT_AFTER
        )
