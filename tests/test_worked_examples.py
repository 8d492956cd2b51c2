"""Test queries on small sales datasets against hand-calculated expected results."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pytest import approx

from shelfcast.queries import get_named_queries
from tests.support import make_feed_record, make_sale, values, write_tables

REFERENCE_TABLES = {
    "products": [
        ("P1", "Pantry", Decimal("2.00"), 10, 1, 40),
        ("P2", "Pantry", None, None, 1, 30),
    ],
    "branches": [
        ("B1", "Ashby", "North", "Hills", Decimal("1.50")),
        ("B2", "Ashby", None, "Hills", None),
        ("B3", "Ashby", "North", "Hills", Decimal("1.00")),
        ("B4", "Ashby", "North", None, Decimal("1.00")),
    ],
    "season_factors": [(1, Decimal("0.80"))],
}
FEBRUARY = date(2024, 2, 1)
MARCH = date(2024, 3, 1)


def jan(day):
    """Return the given day of January 2024. January 1 is a Monday."""
    return date(2024, 1, day)


@pytest.fixture
def result(spark, tmp_path):
    """Return a function that runs a named query and collects its rows, sorted by all columns, nulls first."""

    def run_query(query_name, sales, tables=None, **parameters):
        data_dir = write_tables(
            tmp_path / query_name,
            {"branch_sales": sales, **REFERENCE_TABLES, **(tables or {})},
        )
        df = get_named_queries()[query_name].run(spark, data_dir, **parameters)
        return values(df.orderBy(*df.columns))

    return run_query


def test_reorder_proposals_restock_to_maximum_below_seven_days_of_cover(result):
    sales = [
        make_sale(1, units=2, stock=6),
        make_sale(2, units=2, stock=14, branch="B2"),
        make_sale(3, units=2, stock=-5, product="P2"),
        make_sale(4, units=50, stock=40, branch="B3"),
        make_sale(5, units=2, stock=0, product="unlisted"),
    ]
    assert result("reorder_proposals", sales) == [
        ("B1", "P1", 6, jan(1), 2.0, "MEDIUM", 34, 68),
        ("B1", "P2", -5, jan(1), 2.0, "HIGH", 30, None),
    ]


def test_donors_require_seven_days_of_cover_and_region_with_ties_broken_by_branch(
    result,
):
    stock_by_branch = {"B1": 2, "B3": 7, "B2": 7, "B4": 0, "unlisted": 99}
    sales = [
        make_sale(i, branch=branch, stock=stock)
        for i, (branch, stock) in enumerate(stock_by_branch.items())
    ]
    assert result(
        "cross_branch_cover", [*sales, make_sale(9, product="P2", stock=3)]
    ) == [
        ("B1", "P1", 2, 2, "B2", 7),
        ("B4", "P1", 0, 0, None, None),
    ]


def test_stockout_episodes_span_date_gaps_and_can_end_same_day_or_stay_open(result):
    stock_readings = [(1, 0), (4, -1), (6, 1), (7, 0), (7, 5), (9, 0)]
    sales = [
        make_sale(i, jan(day), stock=stock)
        for i, (day, stock) in enumerate(stock_readings)
    ]
    assert result("stockout_episodes", sales) == [
        (0, "B1", "P1", jan(1), 2, jan(6), 5),
        (3, "B1", "P1", jan(7), 1, jan(7), 0),
        (5, "B1", "P1", jan(9), 1, None, None),
    ]


def test_stock_level_trend_buckets_at_10_25_and_50_and_skips_empty_months(result):
    sales = [make_sale(stock, stock=stock) for stock in (0, 1, 9, 10, 24, 25, 49, 50)]
    assert result("stock_level_trend", [*sales, make_sale(99, MARCH, stock=-1)]) == [
        ("B1", jan(1), 3, 2, 2, 1, 0.125, None),
        ("B1", MARCH, 1, 0, 0, 0, 1.0, 0.125),
    ]


def test_alert_counts_as_hit_when_stockout_follows_within_seven_days(result):
    stock_readings = [(1, 5), (2, 5), (9, 20), (9, 0), (9, 20), (10, 5), (16, 60)]
    sales = [
        make_sale(i, jan(day), stock=stock)
        for i, (day, stock) in enumerate(stock_readings)
    ]
    assert result("alert_hit_rate", sales) == [
        ("Pantry", "CRITICAL", 2, 1, 0.5),
        ("Pantry", "HIGH", 2, 1, 0.5),
    ]


def test_month_end_stock_is_forward_filled_and_clamped_at_zero(result):
    sales = [
        make_sale(1, jan(31), stock=9),
        make_sale(2, jan(31), stock=4),
        make_sale(3, MARCH, stock=-2),
    ]
    assert result(
        "month_end_stock", [*sales, make_sale(4, MARCH, stock=7, product="P2")]
    ) == [
        ("B1", jan(31), 1, 0, 4, 8),
        ("B1", date(2024, 2, 29), 1, 0, 4, 8),
        ("B1", date(2024, 3, 31), 2, 1, 7, 0),
    ]


def test_dimension_audit_reports_branch_and_product_issues_for_same_sale(result):
    sales = [
        make_sale(1),
        make_sale(2, jan(2), city="Ashby ", category="PANTRY"),
        make_sale(3, jan(5), city="Ashby "),
        make_sale(4, jan(3), branch="b1", product="P9"),
    ]
    assert result("dimension_audit", sales) == [
        ("category_differs", "P1", "PANTRY", "Pantry", 1, jan(2), jan(2)),
        ("city_differs", "B1", "Ashby ", "Ashby", 2, jan(2), jan(5)),
        ("unknown_branch", "b1", "Ashby", None, 1, jan(3), jan(3)),
        ("unknown_product", "P9", "Pantry", None, 1, jan(3), jan(3)),
    ]


def test_duplicate_returns_understate_revenue_and_must_match_on_stock(result):
    returns = [
        make_sale(sale_id, units=-1, revenue="-2.50", stock=100 + sale_id // 9)
        for sale_id in (7, 2, 5, 9)
    ]
    assert result("double_loaded_sales", returns) == [
        (2, 7, "B1", "Ashby", "P1", "Pantry", -1, Decimal("-2.50"), 100, jan(1), 3, -5)
    ]


def test_date_gaps_start_after_first_branch_sale_and_count_days_other_branches_traded(
    result,
):
    branch_days = [("B1", 1), ("B1", 2), ("B1", 6), ("B2", 4)]
    sales = [
        make_sale(i, jan(day), branch=branch)
        for i, (branch, day) in enumerate(branch_days)
    ]
    assert result("missing_branch_days", sales) == [
        ("B1", jan(3), jan(5), 3, 1, False),
        ("B2", jan(5), jan(6), 2, 1, True),
    ]


def test_sale_is_late_when_loaded_at_least_two_days_after_sale_date(result):
    load_timestamps = [datetime(2024, 1, 2, 23, 59, 59), datetime(2024, 1, 3), None]
    sales = [
        (*make_sale(i, revenue=i + 5)[:-1], loaded_at)
        for i, loaded_at in enumerate(load_timestamps)
    ]
    assert result("late_arrivals", [*sales, make_sale(9, FEBRUARY)]) == [
        ("B1", jan(1), 3, 1, 1, 6, 2),
        ("B1", FEBRUARY, 1, 1, 0, 0, None),
    ]


def test_price_band_five_percent_tolerance_is_inclusive(result):
    revenues = ["18.99", "19.00", "21.00", "21.01", "30.00"]
    sales = [
        make_sale(i, units=10, revenue=amount) for i, amount in enumerate(revenues)
    ]
    excluded_sales = [make_sale(8, units=0), make_sale(9, product="P2")]
    assert result("price_band_audit", sales + excluded_sales) == [
        ("B1", "P1", 5, 1, 2, 10)
    ]


def test_region_rollup_counts_distinct_products_at_each_level(result):
    sales = [
        make_sale(1),
        make_sale(2, branch="B2"),
        make_sale(3, branch="X", product="P2"),
    ]
    assert [row[1:] for row in result("region_rollup", sales)] == [
        ("branch", "Hills", "North", "B1", 1, 1, 1, 1),
        ("branch", "Hills", "Unknown", "B2", 1, 1, 1, 1),
        ("branch", "Unknown", "Unknown", "X", 1, 1, 1, 1),
        ("chain", None, None, None, 3, 3, 3, 2),
        ("region", "Hills", None, None, 2, 2, 2, 1),
        ("region", "Unknown", None, None, 1, 1, 1, 1),
        ("state", "Hills", "North", None, 1, 1, 1, 1),
        ("state", "Hills", "Unknown", None, 1, 1, 1, 1),
        ("state", "Unknown", "Unknown", None, 1, 1, 1, 1),
    ]


def test_year_over_year_change_rounds_half_up_and_requires_prior_year(result):
    revenue_by_year = {
        2019: "8.00",
        2020: "8.01",
        2022: "-4.00",
        2023: "0.00",
        2024: "1.00",
    }
    sales = [
        make_sale(year, date(year, 5, 1), revenue=amount)
        for year, amount in revenue_by_year.items()
    ]
    changes = [row[-2:] for row in result("year_over_year", sales)]
    assert changes == [(None, None), (8, 0.13), (None, None), (-4, -100.0), (0, None)]


def test_branch_top_products_returns_top_ten_with_ties_broken_by_lowest_id(result):
    sales = [make_sale(i, product=product) for i, product in enumerate("KJIHGFEDCBA")]
    ranked = result(
        "branch_top_products", [*sales, make_sale(20, branch="B2", product="K")]
    )
    assert [(row[0], row[2], *row[-2:]) for row in ranked] == [
        *(
            ("B1", product, rank, rank + 1)
            for rank, product in enumerate("ABCDEFGHIJ", start=1)
        ),
        ("B2", "K", 1, 1),
    ]


def test_plan_vs_actual_applies_weekend_uplift_and_excludes_sales_without_plan_inputs(
    result,
):
    sales = [
        make_sale(1, jan(5), units=13),
        make_sale(2, jan(6), units=20),
        make_sale(3, product="P2"),
    ]
    sales += [make_sale(4, FEBRUARY, units=3), make_sale(5, branch="B2")]
    assert result("plan_vs_actual", sales) == [
        ("B1", "Pantry", jan(1), 2, 1, 33, approx(26.4), approx(1.25)),
        ("B1", "Pantry", FEBRUARY, 1, 0, 3, approx(15), approx(0.2)),
        ("B2", "Pantry", jan(1), 0, 1, 0, 0, None),
    ]


def test_expected_demand_has_every_day_branch_and_product(result):
    rows = result("expected_demand", [], start=date(2023, 12, 31), end=jan(1))
    assert len(rows) == 2 * 4 * 2
    assert [row for row in rows if row[-1] is not None] == [
        (date(2023, 12, 31), "B1", "P1", approx(18)),
        (date(2023, 12, 31), "B3", "P1", approx(12)),
        (date(2023, 12, 31), "B4", "P1", approx(12)),
        (jan(1), "B1", "P1", approx(12)),
        (jan(1), "B3", "P1", approx(8)),
        (jan(1), "B4", "P1", approx(8)),
    ]


def test_dashboard_filters_use_inclusive_dates_and_do_not_affect_high_risk_count(
    result,
):
    sales = [
        make_sale(1, jan(7), units=2, stock=9),
        make_sale(2, jan(8), units=3, stock=2),
    ]
    sales += [make_sale(3, city="X")]
    filters = [(1, jan(7), jan(8), "Ashby", "All"), (2, jan(1), jan(9), "all", "All")]
    tables = {"dashboard_filters": filters}
    assert result("dashboard_kpis", sales, tables) == [
        (1, 2, 5, 5.5, 1),
        (2, 0, 0, None, 1),
    ]
    assert result("dashboard_charts", sales, tables) == [
        (1, "category", None, "Pantry", 2, None, None),
        (1, "forecast", jan(7), None, None, 2, 2),
        (1, "forecast", jan(8), None, None, 3, 2),
        (1, "trend", jan(1), "Ashby", 1, None, None),
        (1, "trend", jan(8), "Ashby", 1, None, None),
    ]


def test_sales_velocity_uses_seven_row_moving_average_regardless_of_date_gaps(result):
    sales = [
        make_sale(0, units=8, revenue="0.01"),
        make_sale(1, city="Cove", revenue=0),
    ]
    sales += [
        make_sale(day, jan(day), city="Cove", revenue=0)
        for day in (5, 10, 15, 20, 25, 30)
    ]
    moving_averages = [row[-2:] for row in result("sales_velocity", sales)]
    assert moving_averages[:2] == [(8, 0.01), (4.5, 0.01)]
    assert moving_averages[2:] == [
        (3.33, 0),
        (2.75, 0),
        (2.4, 0),
        (2.17, 0),
        (2, 0),
        (1, 0),
    ]


def test_baseline_forecast_rounds_half_to_even_and_clamps_band_at_zero(result):
    sales = [
        make_sale(1, jan(5), units=1),
        make_sale(2, jan(6), units=4),
        make_sale(3, jan(15), units=-8),
    ]
    jan_6_margin = 0.6 * 4.5**0.5
    jan_15_margin = 0.6 * 39**0.5
    assert result("forecast_band", sales) == [
        (jan(5), 1, 1, 1, 1, 0),
        (jan(6), 4, 2, approx(2 - jan_6_margin), approx(2 + jan_6_margin), 1),
        (jan(15), -8, 0, 0, approx(jan_15_margin), 0),
    ]
    assert result("forecast_accuracy", sales) == [
        approx((1 - 68 / 78, 100 - 6800 / 78))
    ]


def test_feed_restatements_distinguish_added_corrected_and_moved_sales(result):
    sales = [
        make_sale(1, revenue=10),
        make_sale(2, revenue=20),
        make_sale(3, MARCH, revenue=7),
    ]
    upserts = [
        (1, "2024-01-31", "99"),
        (1, "2024-01-31", "11"),
        (2, "2024-02-01", "25"),
    ]
    upserts += [(4, "2024-02-29", "3"), (3, "2024-02-30", "1")]
    feed = [
        make_feed_record(i, sale_id, sale_date=day, revenue=amount)
        for i, (sale_id, day, amount) in enumerate(upserts)
    ]
    assert result("feed_restatements", sales, {"branch_feed": feed}) == [
        ("B1", jan(1), 30, 0, 1, 0, 20, 11),
        ("B1", FEBRUARY, 0, 3, 0, 25, 0, 28),
        ("B1", MARCH, 7, 0, 0, 0, 0, 7),
    ]
