"""Test the nightly pipeline stages and the CLI."""

from datetime import date, timedelta
from unittest.mock import patch

import pytest

from shelfcast import cli
from shelfcast.errors import MissingInputError
from shelfcast.models.demand import DemandModels, ForestSettings
from shelfcast.operators import features, summaries
from shelfcast.plans import aggregation, reporting
from shelfcast.plans.stages import AGGREGATE, EXPORT, INGEST, STAGES, TRAIN, run_stages
from shelfcast.queries import get_named_queries
from shelfcast.sources.inputs import read_sales
from shelfcast.sources.warehouse import Warehouse
from tests import awkward
from tests.support import (
    HEADER,
    Stopped,
    assert_same_rows,
    make_feed_record,
    run_sql,
    values,
    write_part,
)

TINY_FOREST = ForestSettings(trees=2, max_depth=2)


@pytest.fixture
def feed_dir(spark, tmp_path):
    """Write a feed with one daily sale of one product for 60 days from Monday, 6 January 2025."""
    days = [str(date(2025, 1, 6) + timedelta(n)) for n in range(60)]
    rows = [
        make_feed_record(n, n, sale_date=day, units_sold=str(n % 7))
        for n, day in enumerate(days)
    ]
    write_part(tmp_path / "in", "branch_feed", rows)
    return str(tmp_path / "in")


def test_restart_skips_completed_stages_and_reruns_failed_stage(
    spark, warehouse, feed_dir
):
    with patch.object(
        aggregation, "refresh_monthly", side_effect=Stopped
    ), pytest.raises(Stopped):
        run_stages(warehouse, feed_dir, forest=TINY_FOREST)
    assert run_stages(warehouse, feed_dir, forest=TINY_FOREST) == [
        AGGREGATE,
        TRAIN,
        EXPORT,
    ]
    assert run_stages(warehouse, feed_dir, forest=TINY_FOREST) == []

    sales_df = warehouse.sales.read()
    monthly_df = warehouse.monthly.read()
    assert_same_rows(
        monthly_df.drop("computed_at"), summaries.monthly_aggregates(sales_df)
    )
    models = DemandModels.load(spark, warehouse.demand_models_path)
    assert models.linear and models.forest


def test_stage_reruns_when_input_or_settings_change(warehouse, feed_dir):
    stages = [INGEST, EXPORT]
    assert run_stages(warehouse, feed_dir, stages) == stages
    assert run_stages(warehouse, feed_dir, stages, export_format="parquet") == [EXPORT]
    write_part(
        feed_dir, "branch_feed", [make_feed_record(100, 100, sale_date="2025-06-01")]
    )
    assert run_stages(warehouse, feed_dir, stages, export_format="parquet") == stages
    assert warehouse.export("forecast_band").read().count() == 61
    assert run_stages(warehouse, feed_dir, [INGEST], force=True) == [INGEST]


@pytest.mark.parametrize("stage", STAGES)
def test_stage_error_names_missing_input(warehouse, tmp_path, stage):
    missing_table = "branch_feed" if stage == INGEST else "branch_sales"
    with pytest.raises(MissingInputError, match=missing_table):
        run_stages(warehouse, str(tmp_path), [stage])


@pytest.mark.parametrize("name", get_named_queries())
def test_query_raises_on_missing_input(spark, tmp_path, name):
    with pytest.raises(MissingInputError, match="Cannot find the table"):
        get_named_queries()[name].run(spark, str(tmp_path))


def test_full_pipeline_writes_twelve_outputs(spark, feed_dir):
    ids_df = spark.range(14, 60)
    counts_df = get_named_queries()["run_all_stages"].run(spark, feed_dir)
    assert dict(values(counts_df, "output_name", "row_count")) == {
        "branch_sales": 60,
        "inventory_summary": 1,
        "weekly_aggregates": 9,
        "monthly_aggregates": 3,
        "feature_importance": 12,
        "actual_vs_predicted": ids_df.filter(features.is_held_out()).count(),
        "weekly_revenue_trend": 9,
        "peak_week": 1,
        "category_share": 1,
        "city_category_pivot": 1,
        "forecast_band": 60,
        "forecast_accuracy": 1,
    }


def test_stored_summaries_match_reference_sql_after_second_refresh(
    spark, awkward_dir, warehouse
):
    for _ in range(2):
        aggregation.refresh_summaries(warehouse, read_sales(spark, awkward_dir))
    for table in (warehouse.inventory, warehouse.weekly, warehouse.monthly):
        df = table.read()
        timestamp_col = df.columns[-1]
        assert None not in values(df, timestamp_col)
        assert_same_rows(
            df.drop(timestamp_col),
            run_sql(awkward_dir, get_named_queries()[table.name].sql),
        )


@pytest.mark.parametrize("file_format", ["csv", "parquet"])
def test_chart_table_exports_round_trip(spark, awkward_dir, warehouse, file_format):
    sales_df = read_sales(spark, awkward_dir)
    reporting.export_chart_tables(warehouse, sales_df, file_format)
    for name, build_chart in reporting.CHART_TABLES.items():
        assert_same_rows(warehouse.export(name).read(), build_chart(sales_df))


def test_cli_end_to_end_workflow(spark, feed_dir, tmp_path, capsys):
    def run_cli(*args):
        assert cli.main([*args, "--warehouse", str(tmp_path / "out")], spark) == 0
        return capsys.readouterr().out

    assert "RandomForest" in run_cli(
        "run", "--data", feed_dir, "--trees", "2", "--depth", "2"
    )
    write_part(feed_dir, "branch_feed", [make_feed_record(100, 100)])
    run_cli("stream", "feed", "--data", feed_dir)
    run_cli("refresh")
    assert "305.00" in run_cli(
        "sql", "SELECT sum(total_revenue) FROM monthly_aggregates"
    )

    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / "day.csv").write_text(f"{HEADER}\n{awkward.GOOD_LINE}")
    run_cli("load", "new-uploads", "--data", str(tmp_path / "inbox"), "--csv-folder")
    run_cli("compact", "branch_sales")
    assert "62" in run_cli("sql", "SELECT count(*) FROM sales_summary")

    write_part(feed_dir, "scenarios", awkward.tables()["scenarios"])
    assert "unknown_label" in run_cli("score", "--data", feed_dir)
    assert "touched_items" in run_cli("unused")
    assert "2025-02-24" in run_cli("monitor")
    assert "top_products" in run_cli("reports")
    assert "310.00" in run_cli("sql", "SELECT total_revenue FROM top_products")


def test_cli_applies_filters_and_parameters_without_modifying_warehouse(
    spark, feed_dir, tmp_path
):
    warehouse_dir = tmp_path / "out"
    output_paths = map(str, map(tmp_path.joinpath, "abcdef"))

    def run_and_read(*args):
        output_path = next(output_paths)
        assert (
            cli.main(
                [*args, "--warehouse", str(warehouse_dir), "--output", output_path],
                spark,
            )
            == 0
        )
        return spark.read.parquet(output_path)

    run_stages(Warehouse(spark, warehouse_dir), feed_dir, [INGEST, AGGREGATE])
    paths_before = sorted(warehouse_dir.rglob("*"))
    assert values(run_and_read("dashboard").filter("panel = 'kpi'"), "sales_rows") == [
        60
    ]
    assert values(
        run_and_read("dashboard", "--city", "ashby"), "panel", "sales_rows"
    ) == [("kpi", 0)]
    assert values(run_and_read("dashboard", "--rows", "--end", "2025-01-06"), "id") == [
        0
    ]
    assert values(
        run_and_read("query", "sales_kpis", "--set", "end=2025-01-09"), "total_units"
    ) == [6]
    assert run_and_read("sql", "SELECT * FROM rejected_uploads, alert_log").isEmpty()
    assert sorted(warehouse_dir.rglob("*")) == paths_before
    for invalid_param in ("end=soon", "colour=red"):
        command = [
            "query",
            "sales_kpis",
            "--warehouse",
            str(warehouse_dir),
            "--set",
            invalid_param,
        ]
        assert cli.main(command, spark) == 1


def test_cli_writes_query_result_to_output_path(spark, awkward_dir, tmp_path):
    output_path = str(tmp_path / "result")
    assert (
        cli.main(
            ["query", "risk_counts", "--data", awkward_dir, "--output", output_path],
            spark,
        )
        == 0
    )
    assert spark.read.parquet(output_path).count() == 3


def test_cli_reports_missing_input_without_traceback(spark, tmp_path, capsys):
    assert cli.main(["reports", "--warehouse", str(tmp_path)], spark) == 1
    assert capsys.readouterr().err.startswith("error: There is no table at")
