"""Check physical plans for scalability regressions."""

import re
from datetime import date

import pytest

from shelfcast.operators import dashboard, features, reports
from shelfcast.plans import ingest
from shelfcast.queries import get_named_queries
from shelfcast.sources import publishing
from tests.support import assert_same_rows, get_physical_plan

# Modules whose queries return a lazy plan over the input rather than a table materialized by a job.
LAZY_MODULES = {
    "audits",
    "reports",
    "summaries",
    "comparisons",
    "dashboard",
    "stock",
    "sketches",
}
LAZY_QUERIES = [
    name
    for name, query in get_named_queries().items()
    if query.run.__module__.rpartition(".")[2] in LAZY_MODULES
] + ["feature_matrix", "conform_sales", "union_branch_feeds", "price_order_lines"]


@pytest.fixture
def plan(spark, sample_dir):
    return lambda name: get_physical_plan(
        get_named_queries()[name].run(spark, sample_dir)
    )


def count_shuffles(plan_text):
    return len(re.findall(r"\bExchange ", plan_text))


@pytest.mark.parametrize("name", LAZY_QUERIES)
def test_queries_avoid_python_udfs_cartesian_products_and_nested_loop_joins(plan, name):
    assert not re.search(
        "Python|InPandas|InArrow|CartesianProduct|NestedLoopJoin", plan(name)
    )


@pytest.mark.parametrize("name", ["top_products", "low_stock", "peak_week"])
def test_top_n_queries_avoid_global_sort(plan, name):
    assert "TakeOrderedAndProject" in plan(name) and "rangepartitioning" not in plan(
        name
    )


@pytest.mark.parametrize(
    ("name", "count"),
    [
        ("sales_summary", 0),
        ("union_branch_feeds", 0),
        ("conform_sales", 1),
        ("weekly_aggregates", 1),
        ("feature_matrix", 1),
        ("inventory_summary", 2),
        ("monthly_aggregates", 2),
        ("product_demand_models", 2),
    ],
)
def test_number_of_shuffles(plan, name, count):
    assert count_shuffles(plan(name)) == count


def test_features_use_one_shuffle_and_one_scan_for_segmented_series(plan, as_if_huge):
    plan_text = plan("rolling_mean_features")
    assert "_segment" in plan_text
    assert (count_shuffles(plan_text), plan_text.count("FileScan")) == (1, 1)


@pytest.mark.parametrize(
    "name", ["load_summary", "filter_domains", "weekly_all_categories"]
)
def test_multi_level_aggregates_use_one_scan(plan, name):
    assert plan(name).count("FileScan") == 1


def test_scans_use_predicate_pushdown_and_column_pruning(plan):
    assert re.search(
        r"PushedFilters: .*LessThan\(stock_remaining,25\)", plan("low_stock")
    )
    assert re.search(
        r"PushedFilters: .*EqualTo\(category,Pantry\)", plan("filter_sales")
    )
    assert "ReadSchema: struct<units_sold:bigint,sale_date:date>" in plan(
        "forecast_band"
    )


def test_each_csv_line_is_split_once(plan):
    assert plan("union_branch_feeds").count("regexp_extract_all") == 1


def test_date_filter_prunes_fact_table_partitions(warehouse, sample_sales):
    ingest.load_sales(warehouse, sample_sales)
    date_range = date(2024, 9, 16), date(2024, 10, 1)
    filtered_df = dashboard.filter_sales(warehouse.sales.read(), *date_range)
    assert re.search(
        r"PartitionFilters: \[[^\]]*sale_month#\d+ >= 2024-09-01",
        get_physical_plan(filtered_df),
    )
    assert (
        filtered_df.count() == dashboard.filter_sales(sample_sales, *date_range).count()
    )


def test_stock_alerts_scan_only_latest_month_partition(spark, warehouse, sample_sales):
    ingest.load_sales(warehouse, sample_sales)
    publishing.register_views(warehouse)
    for alerts_df in (
        reports.build_stock_alerts(warehouse.sales.read()),
        spark.table("stock_alert_view"),
    ):
        scans = [
            line
            for line in get_physical_plan(alerts_df).splitlines()
            if "sale_date:date" in line
        ]
        pruning_pattern = (
            r"PartitionFilters: \[[^\]]*sale_month#\d+ = (Reused)?Subquery"
        )
        assert len(scans) >= 2 and all(
            re.search(pruning_pattern, scan) for scan in scans
        )
        assert_same_rows(alerts_df, reports.build_stock_alerts(sample_sales))


def test_recent_sales_apply_window_group_limit_before_shuffle(sample_sales):
    plan_text = get_physical_plan(features.get_recent_sales(sample_sales, "units_sold"))
    assert (
        re.search(r"WindowGroupLimit .* 14, Partial", plan_text)
        and count_shuffles(plan_text) == 1
    )
