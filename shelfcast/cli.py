"""Run the sales, stock and demand jobs of a retail chain."""

import argparse
import inspect
import logging
import sys
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelfcast.errors import ShelfcastError
from shelfcast.models.demand import STANDARD_FOREST, ForestSettings
from shelfcast.models.evaluation import CONCURRENT_FITS
from shelfcast.plans import aggregation, dashboard, ingest, reporting, stages, training
from shelfcast.queries import get_named_queries
from shelfcast.session import start_session
from shelfcast.sources import publishing
from shelfcast.sources.exports import FILE_FORMATS
from shelfcast.sources.inputs import (
    FILES_PER_BATCH,
    WithSales,
    read_table,
    read_upload_folder,
    stream_table,
)
from shelfcast.sources.warehouse import Warehouse
from shelfcast.streaming import ingest as live_ingest
from shelfcast.streaming import scoring, series, summaries

# Load source -> (job, *input tables).
LOAD_COMMANDS = {
    "sales": (ingest.load_sales, "branch_sales"),
    "feed": (ingest.load_feed, "branch_feed"),
    "feed-changes": (ingest.merge_feed, "branch_feed"),
    "uploads": (ingest.load_uploads, "branch_files"),
    "new-uploads": (ingest.append_uploads, "branch_files"),
    "till-lines": (ingest.load_till_lines, "till_lines", "branches", "products"),
    "new-till-lines": (ingest.append_till_lines, "till_lines", "branches", "products"),
}

# Stream name -> (job, streaming source table, *static tables).
STREAM_COMMANDS = {
    "feed": (live_ingest.merge_feed, "branch_feed"),
    "uploads": (live_ingest.append_uploads, "branch_files"),
    "till-lines": (live_ingest.append_till_lines, "till_lines", "branches", "products"),
    "daily-units": (summaries.keep_daily_till_units, "till_lines"),
    "sales-windows": (summaries.keep_sales_windows, "branch_sales"),
    "weekly": (summaries.keep_weekly_aggregates, "branch_sales"),
    "monthly": (summaries.keep_monthly_aggregates, "branch_sales"),
    "inventory": (summaries.keep_inventory_summary, "branch_sales"),
    "stock-alerts": (series.raise_stock_alerts, "branch_sales"),
    "series-features": (series.keep_series_features, "branch_sales"),
    "scenarios": (scoring.answer_scenarios, "scenarios"),
}

# The reports shown after each stage.
STAGE_REPORTS = {
    stages.INGEST: ("load_summary",),
    stages.AGGREGATE: ("branch_ranking", "category_ranking", "risk_counts"),
    stages.TRAIN: ("model_comparison", "feature_importance"),
}

MAX_DISPLAY_ROWS = 100


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit code, reusing the `spark` session if provided."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("shelfcast").setLevel(logging.INFO)
    try:
        options.command(spark or start_session(dict(options.conf)), options)
    except ShelfcastError as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0


def _run(spark: SparkSession, options: Namespace) -> None:
    """Ingest the feed, aggregate, train and export, skipping stages that are up to date."""
    warehouse = Warehouse(spark, options.warehouse)
    executed_stages = stages.run_stages(
        warehouse,
        options.data,
        options.stage or stages.STAGES,
        forest=ForestSettings(
            options.trees, options.depth, partitions=options.partitions
        ),
        export_format=options.format,
        force=options.force,
    )
    for name in (
        name for stage in executed_stages for name in STAGE_REPORTS.get(stage, ())
    ):
        print(name)
        warehouse.report(name).read().show(MAX_DISPLAY_ROWS, truncate=40)
    if stages.EXPORT in executed_stages:
        for name in reporting.CHART_TABLES:
            print(name, warehouse.export(name).path)


def _load(spark: SparkSession, options: Namespace) -> None:
    """Bring sales into the warehouse."""
    job, *tables = LOAD_COMMANDS[options.source]
    if not options.csv_folder:
        input_dfs = [read_table(spark, options.data, name) for name in tables]
    elif tables == ["branch_files"]:
        input_dfs = [read_upload_folder(spark, options.data)]
    else:
        raise ShelfcastError("Only uploads can be read from a folder of CSV files.")
    job(Warehouse(spark, options.warehouse), *input_dfs)


def _refresh(spark: SparkSession, options: Namespace) -> None:
    """Recompute the parts of the three summaries that merges and appends have touched."""
    aggregation.refresh_touched(Warehouse(spark, options.warehouse))


def _reports(spark: SparkSession, options: Namespace) -> None:
    """Store the seven standard reports, and list the reports that `sql` can then read."""
    warehouse = Warehouse(spark, options.warehouse)
    reporting.publish_reports(warehouse, warehouse.sales.read())
    print(*(report.name for report in warehouse.reports()), sep="\n")


def _dashboard(spark: SparkSession, options: Namespace) -> None:
    """Give the headline figures and charts of a selection, or its sales, from the stored fact."""
    warehouse = Warehouse(spark, options.warehouse)
    filters = dashboard.Selection(
        options.start, options.end, options.city, options.category
    )
    if options.rows:
        _write_or_show(dashboard.read_filtered_sales(warehouse, filters), options)
    else:
        page_df = dashboard.build_page(warehouse, filters)
        _write_or_show(
            page_df.orderBy(page_df.panel != "kpi", "panel", "day", "label"), options
        )


def _monitor(spark: SparkSession, options: Namespace) -> None:
    """Track the saved models' errors on the sales that were stored after their training."""
    warehouse = Warehouse(spark, options.warehouse)
    training.monitor_demand_models(warehouse)
    _write_or_show(
        warehouse.report("model_monitoring").read().orderBy("week_start", "category"),
        options,
    )


def _tune(spark: SparkSession, options: Namespace) -> None:
    """Choose the forest's depth on the last four weeks, and save the best forest."""
    warehouse = Warehouse(spark, options.warehouse)
    settings = ForestSettings(options.trees, partitions=options.partitions)
    training.tune_forest(
        warehouse, warehouse.sales.read(), settings, concurrent_fits=options.at_once
    )
    warehouse.report("forest_trials").read().show()


def _score(spark: SparkSession, options: Namespace) -> None:
    """Answer what-if requests with the saved models."""
    scenarios_df = read_table(spark, options.data, "scenarios")
    _write_or_show(
        training.score_scenarios(Warehouse(spark, options.warehouse), scenarios_df),
        options,
    )


def _stream(spark: SparkSession, options: Namespace) -> None:
    """Keep a warehouse table current from files that arrive in an input table's folder."""
    job, source_table, *static_tables = STREAM_COMMANDS[options.name]
    stream_df = stream_table(
        spark, options.data, source_table, files_per_batch=options.files_per_batch
    )
    static_dfs = [read_table(spark, options.data, name) for name in static_tables]
    job(
        Warehouse(spark, options.warehouse), stream_df, *static_dfs, every=options.every
    ).awaitTermination()


def _sql(spark: SparkSession, options: Namespace) -> None:
    """Run a SQL statement on the fact, its summaries and views, reports, quarantines and alerts."""
    publishing.register_views(Warehouse(spark, options.warehouse))
    _write_or_show(spark.sql(options.statement), options)


def _catalog(spark: SparkSession, options: Namespace) -> None:
    """Publish the warehouse's tables and views in a database of the metastore."""
    publishing.publish_warehouse(Warehouse(spark, options.warehouse), options.database)


def _compact(spark: SparkSession, options: Namespace) -> None:
    """Rewrite a table as one folder, with the corrections that it has gathered applied."""
    Warehouse(spark, options.warehouse).table(options.table).compact()


def _unused(spark: SparkSession, options: Namespace) -> None:
    """List the folders that no table, model or published view uses any more."""
    for folder in Warehouse(spark, options.warehouse).unused_folders():
        print(folder)


def _query(spark: SparkSession, options: Namespace) -> None:
    """Run one of the ready-made queries on a data folder, or on the fact of a warehouse."""
    query = get_named_queries()[options.name].run
    source = options.data
    if options.warehouse:
        source = WithSales(
            Warehouse(spark, options.warehouse).sales.read(), options.data
        )
    elif not source:
        raise ShelfcastError("Give --data, --warehouse or both.")
    _write_or_show(
        query(spark, source, **_parse_query_parameters(query, dict(options.set))),
        options,
    )


def _parse_query_parameters(
    query: Callable, raw_params: dict[str, str]
) -> dict[str, object]:
    """Parse each string in `raw_params` as the type of the query's default for that parameter."""
    defaults = inspect.getfullargspec(query).kwonlydefaults or {}
    parsed_params = {}
    for name, text in raw_params.items():
        if name not in defaults:
            raise ShelfcastError(
                f"{query.__name__} has no parameter {name}, only {[*defaults]}."
            )
        try:
            parsed_params[name] = _parser_for(defaults[name])(text)
        except ValueError as error:
            raise ShelfcastError(f"Cannot use {text!r} as {name}: {error}") from error
    return parsed_params


def _parser_for(default: object) -> Callable[[str], object]:
    return date.fromisoformat if isinstance(default, date) else type(default)


def _write_or_show(df: DataFrame, options: Namespace) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(MAX_DISPLAY_ROWS, truncate=40)


def _setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="shelfcast", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    key_value_kwargs = {
        "type": _setting,
        "action": "append",
        "default": [],
        "metavar": "KEY=VALUE",
    }
    shared_flags = {
        "--data": {
            "required": True,
            "help": "folder of input tables, each as NAME.parquet",
        },
        "--warehouse": {
            "required": True,
            "help": "folder in which the jobs keep their results",
        },
        "--output": {
            "help": "new folder for the whole result, instead of showing its first rows"
        },
        "--trees": {
            "type": int,
            "default": STANDARD_FOREST.trees,
            "help": "trees in the forest",
        },
        "--partitions": {
            "type": int,
            "default": STANDARD_FOREST.partitions,
            "help": "least number of partitions of the forest's training rows",
        },
        "--conf": {**key_value_kwargs, "help": "a Spark setting"},
        "--set": {
            **key_value_kwargs,
            "help": "a parameter of the query, such as start=2025-01-01",
        },
    }

    def add_command(
        name: str, handler: Callable, *flags: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        for flag in (*flags, "--conf"):
            subparser.add_argument(flag, **shared_flags[flag])
        return subparser

    run_parser = add_command(
        "run", _run, "--data", "--warehouse", "--trees", "--partitions"
    )
    run_parser.add_argument(
        "--depth", type=int, default=STANDARD_FOREST.max_depth, help="depth of a tree"
    )
    run_parser.add_argument(
        "--stage", action="append", choices=stages.STAGES, help="only this stage"
    )
    run_parser.add_argument(
        "--format", choices=FILE_FORMATS, default="csv", help="format of the export"
    )
    run_parser.add_argument(
        "--force", action="store_true", help="also run stages that are up to date"
    )

    load_parser = add_command("load", _load, "--data", "--warehouse")
    load_parser.add_argument("source", choices=LOAD_COMMANDS)
    load_parser.add_argument(
        "--csv-folder", action="store_true", help="--data is a folder of CSV uploads"
    )

    stream_parser = add_command("stream", _stream, "--data", "--warehouse")
    stream_parser.add_argument("name", choices=STREAM_COMMANDS)
    stream_parser.add_argument(
        "--every", help='keep running at this interval, such as "5 minutes"'
    )
    stream_parser.add_argument("--files-per-batch", type=int, default=FILES_PER_BATCH)

    dashboard_parser = add_command("dashboard", _dashboard, "--warehouse", "--output")
    for name, default in dashboard.Selection._field_defaults.items():
        dashboard_parser.add_argument(
            f"--{name}", type=_parser_for(default), default=default
        )
    dashboard_parser.add_argument(
        "--rows", action="store_true", help="the selected sales, not their page"
    )

    tune_parser = add_command("tune", _tune, "--warehouse", "--trees", "--partitions")
    tune_parser.add_argument(
        "--at-once", type=int, default=CONCURRENT_FITS, help="concurrent fits"
    )

    add_command("refresh", _refresh, "--warehouse")
    add_command("reports", _reports, "--warehouse")
    add_command("monitor", _monitor, "--warehouse", "--output")
    add_command("score", _score, "--data", "--warehouse", "--output")
    add_command("sql", _sql, "--warehouse", "--output").add_argument("statement")
    add_command("catalog", _catalog, "--warehouse").add_argument("database")
    add_command("compact", _compact, "--warehouse").add_argument("table")
    add_command("unused", _unused, "--warehouse")

    query_parser = add_command("query", _query, "--output", "--set")
    query_parser.add_argument("--data", help=shared_flags["--data"]["help"])
    query_parser.add_argument(
        "--warehouse", help="take the sales from this warehouse, not from --data"
    )
    query_parser.add_argument(
        "name", choices=sorted(get_named_queries()), metavar="NAME", help="%(choices)s"
    )
    return parser
