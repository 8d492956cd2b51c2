"""Test reports, summaries and charts against hand-computed results for a small sales dataset."""

from datetime import date, timedelta
from decimal import Decimal

import pytest

from shelfcast.errors import ConfigurationError
from shelfcast.operators import (
    audits,
    charts,
    comparisons,
    dashboard,
    planning,
    reports,
    summaries,
)
from shelfcast.operators.totals import compute_daily_totals
from shelfcast.queries import get_named_queries
from shelfcast.sources.inputs import read_sales, read_table
from tests.support import (
    assert_same_rows,
    make_input_df,
    run_sql,
    make_sale,
    settings,
    values,
)

SECOND_BRANCH = {"branch": "B2", "city": "Brook"}
THIRD_BRANCH = {"branch": "B3", "city": "Cove"}
DRINK_PRODUCT = {"product": "P3", "category": "Drinks"}


@pytest.fixture
def sales(spark):
    rows = [
        make_sale(1, "2024-01-01", units=10, revenue="100.00", stock=50),
        make_sale(2, "2024-12-30", units=10, revenue="100.01", stock=49),
        make_sale(
            3,
            "2024-12-31",
            units=5,
            revenue="100.01",
            stock=25,
            product="P2",
            category="Toys",
        ),
        make_sale(4, "2025-01-01", units=4, revenue="10.00", stock=9),
        make_sale(5, "2025-01-01", units=6, revenue="10.01", stock=30),
        make_sale(
            6,
            "2024-11-30",
            units=0,
            revenue="0.00",
            stock=0,
            **SECOND_BRANCH,
            **DRINK_PRODUCT,
        ),
        make_sale(
            7, "2024-12-31", units=10, revenue="320.03", stock=70, **SECOND_BRANCH
        ),
        make_sale(
            8,
            "2025-01-01",
            units=8,
            revenue="5.00",
            stock=10,
            **THIRD_BRANCH,
            **DRINK_PRODUCT,
        ),
    ]
    return make_input_df(spark, "branch_sales", rows)


def filter_first_branch(df):
    return df.filter("branch_id = 'B1'")


def test_weekly_revenue_resets_week_number_each_year_and_rounds_half_up(sales):
    weekly_df = filter_first_branch(reports.weekly_revenue_by_branch(sales))
    assert values(weekly_df, "year", "week_number", "avg_daily_revenue") == [
        ("2024", "01", 100.0),
        ("2024", "53", 100.01),
        ("2025", "00", 10.01),
    ]


def test_weekly_aggregates_use_iso_week_and_calendar_year(sales):
    weekly_df = filter_first_branch(summaries.weekly_aggregates(sales)).filter(
        "category = 'Pantry'"
    )
    assert sorted(values(weekly_df, "year", "week_number", "week_start")) == [
        (2024, 1, date(2024, 1, 1)),
        (2024, 1, date(2024, 12, 30)),
        (2025, 1, date(2024, 12, 30)),
    ]


def test_inventory_breaks_ties_by_max_id_and_assigns_lower_risk_at_thresholds(sales):
    inventory_df = summaries.inventory_summary(sales).orderBy("branch_id", "product_id")
    assert values(
        inventory_df, "avg_daily_units", "current_stock", "stock_out_risk"
    ) == [
        (10.0, 30, "MEDIUM"),
        (5.0, 25, "MEDIUM"),
        (10.0, 70, "LOW"),
        (0.0, 0, "HIGH"),
        (8.0, 10, "HIGH"),
    ]


def test_inventory_handles_extreme_dates_and_ids(spark):
    days = [date(1969, 1, 1) + timedelta(offset) for offset in range(800)] + [
        date(1, 1, 1)
    ]
    rows = [make_sale(sale_id, day, units=3) for sale_id, day in enumerate(days * 2)]
    stock_by_id = {-(2**63): 1, -1: 2, 2**55: 3, 2**63 - 1: 4, 2**63 - 2: 5, 2**54: 6}
    rows += [
        make_sale(sale_id, date(9999, 12, 31), stock=stock)
        for sale_id, stock in stock_by_id.items()
    ]
    inventory_df = summaries.inventory_summary(
        make_input_df(spark, "branch_sales", rows)
    )
    assert values(inventory_df, "avg_daily_units", "current_stock") == [(6.0, 4)]


def test_peak_day_is_earliest_tied_date_for_every_category(sales):
    december_df = filter_first_branch(summaries.monthly_aggregates(sales)).filter(
        "month = 12"
    )
    peak = ("December", date(2024, 12, 30), Decimal("100.01"))
    assert values(december_df, "month_name", "peak_day", "peak_revenue") == [peak, peak]


def test_stock_alerts_cover_latest_date_regardless_of_stock_level(sales):
    alerts = values(reports.build_stock_alerts(sales), "stock_remaining", "risk_level")
    assert sorted(alerts) == [(9, "CRITICAL"), (10, "HIGH"), (30, "MEDIUM")]


def test_low_stock_excludes_threshold_and_has_null_days_left_for_zero_units(sales):
    assert values(reports.low_stock(sales), "risk_level", "days_of_stock_left") == [
        ("🔴 CRITICAL", None),
        ("🔴 CRITICAL", 2.3),
        ("🟠 HIGH", 1.3),
    ]


def test_monthly_growth_skips_missing_months_and_is_null_for_zero_baseline(sales):
    changes = values(reports.monthly_growth(sales), "pct_change_vs_prev_month")
    assert changes == [None, 100.02, -90.0, None, None, None]


def test_tied_branches_share_rank_in_leaderboard_but_not_in_branch_ranking(sales):
    assert values(reports.branch_leaderboard(sales), "revenue_rank") == [1, 1, 3]
    ranking_df = summaries.branch_ranking(summaries.weekly_all_categories(sales))
    assert values(ranking_df, "branch_id", "rank", "total_units") == [
        ("B1", 1, 35),
        ("B2", 2, 10),
        ("B3", 3, 8),
    ]


def test_pivot_orders_categories_by_revenue_and_fills_missing_cells_with_zero(sales):
    pivot_df = charts.city_category_matrix(sales)
    assert pivot_df.columns == ["city", "Pantry", "Toys", "Drinks"]
    assert values(pivot_df)[-1] == ("Cove", 0, 0, 5)


def test_pivot_appends_position_to_colliding_column_names(spark):
    categories = ["Pantry", "PANTRY", "City", "pantry (2)"]
    rows = [
        make_sale(n, revenue=9 - n, category=name) for n, name in enumerate(categories)
    ]
    pivot_df = charts.city_category_matrix(make_input_df(spark, "branch_sales", rows))
    assert pivot_df.columns == [
        "city",
        "Pantry",
        "PANTRY (2)",
        "City (3)",
        "pantry (2) (4)",
    ]
    assert [
        field.metadata["category"] for field in pivot_df.schema.fields[1:]
    ] == categories


def test_pivot_query_is_independent_of_pivot_max_values(spark, awkward_dir):
    query = get_named_queries()["city_category_pivot"]
    with settings(spark, {"spark.sql.pivotMaxValues": 2}):
        assert_same_rows(query.run(spark, awkward_dir), run_sql(awkward_dir, query.sql))


def test_pivot_raises_when_categories_exceed_pivot_max_values(spark, sales):
    with settings(spark, {"spark.sql.pivotMaxValues": 2}), pytest.raises(
        ConfigurationError
    ):
        charts.city_category_matrix(sales)


def test_filter_sales_uses_inclusive_date_range_and_exact_label_match(sales):
    def get_filtered_ids(*date_range, **filters):
        return sorted(
            values(dashboard.filter_sales(sales, *date_range, **filters), "id")
        )

    start, end = date(2024, 12, 31), date(2025, 1, 1)
    assert get_filtered_ids(start, end) == [3, 4, 5, 7, 8]
    assert get_filtered_ids(start, end, city="Ashby", category="Pantry") == [4, 5]
    assert (
        get_filtered_ids(start, end, city="ashby") == get_filtered_ids(end, start) == []
    )


@pytest.mark.parametrize(
    ("units", "flags"), [(13, []), (14, ["up"]), (7, []), (6, ["down"])]
)
def test_anomaly_requires_more_than_three_standard_deviations(spark, units, flags):
    history = [9, 11, 9, 11, 9, 11, 10]
    rows = [
        make_sale(n, date(2024, 1, 2 * n + 1), units=u)
        for n, u in enumerate([*history, units])
    ]
    anomalies_df = comparisons.find_anomalous_branch_days(
        make_input_df(spark, "branch_sales", rows)
    )
    assert values(anomalies_df, "direction") == flags


def test_next_abc_class_starts_after_exactly_80_or_95_percent_cumulative_share(spark):
    rows = [
        make_sale(n, revenue=amount, product=f"P{n}")
        for n, amount in enumerate([80, 15, 5, 0, -3])
    ]
    abc_df = comparisons.product_abc_classes(make_input_df(spark, "branch_sales", rows))
    actual = sorted(values(abc_df, "revenue_rank", "cumulative_share", "abc_class"))
    assert actual == [(1, 0.8, "A"), (2, 0.95, "B"), (3, 1.0, "C")]


def test_expected_demand_is_empty_for_reversed_date_range(spark, awkward_dir):
    lookup_dfs = [
        read_table(spark, awkward_dir, n)
        for n in ("branches", "products", "season_factors")
    ]
    assert planning.expected_demand(
        *lookup_dfs, date(2025, 3, 2), date(2025, 3, 1)
    ).isEmpty()


@pytest.mark.parametrize(
    "report",
    [
        reports.weekly_revenue_by_branch,
        reports.monthly_growth,
        reports.branch_category_share,
        reports.branch_leaderboard,
        reports.sales_velocity,
        summaries.weekly_aggregates,
        summaries.weekly_all_categories,
        summaries.monthly_aggregates,
        summaries.category_ranking,
        charts.weekly_revenue_trend,
        charts.category_share,
        charts.city_category_matrix,
        charts.forecast_band,
        dashboard.sales_kpis,
    ],
)
def test_report_on_daily_totals_matches_report_on_fact_table(
    spark, awkward_dir, report
):
    sales_df = read_sales(spark, awkward_dir)
    assert_same_rows(report(compute_daily_totals(sales_df)), report(sales_df))


@pytest.mark.parametrize(
    ("report", "order"),
    [
        (
            reports.weekly_revenue_by_branch,
            lambda r: (r.year, r.week_number, -r.total_revenue),
        ),
        (
            reports.top_products,
            lambda r: (-r.total_units_sold, r.product_id, r.category),
        ),
        (reports.low_stock, lambda r: r.stock_remaining),
        (reports.monthly_growth, lambda r: (r.branch_id, r.year, r.month)),
        (reports.branch_category_share, lambda r: (r.branch_id, -r.total_revenue)),
        (reports.branch_leaderboard, lambda r: -r.total_revenue),
        (reports.sales_velocity, lambda r: (r.branch_id, r.sale_date)),
        (summaries.category_ranking, lambda r: -r.revenue),
        (charts.category_share, lambda r: -r.revenue),
        (dashboard.filter_domains, tuple),
        (
            lambda df: audits.get_branch_summary(audits.load_summary(df)),
            lambda r: -r.revenue,
        ),
        (
            lambda df: audits.get_category_summary(audits.load_summary(df)),
            lambda r: -r.revenue,
        ),
    ],
)
def test_reports_follow_documented_sort_order(spark, awkward_dir, report, order):
    rows = report(read_sales(spark, awkward_dir)).collect()
    assert len(rows) > 1
    assert rows == sorted(rows, key=order)
