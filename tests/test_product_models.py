"""Test demand factors, per-product models and seasonality clusters against the raw sales."""

import math
from datetime import date, timedelta
from itertools import product

import numpy as np
import pytest

from shelfcast.errors import NotConvergedError
from shelfcast.models.factors import fit_demand_factors
from shelfcast.models.products import product_demand_models, product_season_clusters
from shelfcast.sources.inputs import read_sales
from tests.support import make_input_df, run_sql, make_sale, values


def load_positive_sales(data_dir):
    sql = """
        SELECT product_id AS product, branch_id AS branch, strftime(sale_date, '%m') AS month,
               if(isodow(sale_date) > 5, 'weekend', 'weekday') AS day,
               sale_date - min(sale_date) OVER (PARTITION BY product_id) AS age, units_sold AS units
        FROM branch_sales WHERE units_sold > 0
    """
    return run_sql(data_dir, sql).to_pandas()


def test_factors_reproduce_marginal_unit_totals(spark, data_dir):
    sales_pdf = load_positive_sales(data_dir)
    factors_pdf = fit_demand_factors(read_sales(spark, data_dir)).toArrow().to_pandas()
    factors_by_kind = {
        kind: kind_pdf.set_index("level").sort_index()
        for kind, kind_pdf in factors_pdf.groupby("kind")
    }
    sales_pdf["fitted"] = math.prod(
        sales_pdf[kind].map(kind_pdf.factor)
        for kind, kind_pdf in factors_by_kind.items()
    )
    assert set(factors_by_kind) == {"product", "branch", "month", "day"}
    for kind, kind_pdf in factors_by_kind.items():
        sales_by_level = sales_pdf.groupby(kind)
        assert kind_pdf.row_count.to_dict() == sales_by_level.size().to_dict()
        assert list(kind_pdf.actual_units) == list(sales_by_level.units.sum())
        assert list(kind_pdf.fitted_units) == pytest.approx(
            list(sales_by_level.fitted.sum()), rel=1e-9
        )
        assert list(kind_pdf.fitted_units) == pytest.approx(
            list(kind_pdf.actual_units), rel=0.001
        )
    assert factors_by_kind["day"].factor["weekday"] == 1
    assert [
        factors_by_kind[kind].factor.mean() for kind in ("branch", "month")
    ] == pytest.approx([1, 1])


def test_known_factors_are_recovered_from_incomplete_sales(spark):
    date_factors = {"2024-01-01": 1, "2024-01-06": 2, "2024-07-01": 3, "2024-07-06": 6}
    combinations = list(
        product(
            {"P1": 1, "P2": 5}.items(), {"B1": 1, "B2": 3}.items(), date_factors.items()
        )
    )
    rows = [
        make_sale(n, day, product=product_id, branch=branch_id, units=a * b * c)
        for n, ((product_id, a), (branch_id, b), (day, c)) in enumerate(
            combinations[3:]
        )
    ]
    sales_df = make_input_df(spark, "branch_sales", rows)
    actual = dict(
        values(fit_demand_factors(sales_df, tolerance=1e-9), "level", "factor")
    )
    shared_factors = {
        "B1": 0.5,
        "B2": 1.5,
        "01": 0.5,
        "07": 1.5,
        "weekday": 1,
        "weekend": 2,
    }
    assert actual == pytest.approx({"P1": 4, "P2": 20, **shared_factors})
    with pytest.raises(NotConvergedError):
        fit_demand_factors(sales_df, max_passes=1)


def test_product_models_match_numpy(spark, data_dir):
    expected = {}
    for product_id, product_pdf in load_positive_sales(data_dir).groupby("product"):
        if product_pdf.age.nunique() >= 14 and product_pdf.day.nunique() == 2:
            design_matrix = np.column_stack(
                [
                    np.ones(len(product_pdf)),
                    product_pdf.age,
                    product_pdf.day == "weekend",
                ]
            )
            weights = np.linalg.lstsq(design_matrix, product_pdf.units)[0]
            rmse = np.sqrt(np.mean((product_pdf.units - design_matrix @ weights) ** 2))
            expected[product_id] = pytest.approx(
                (len(product_pdf), *weights, rmse), rel=1e-9, abs=1e-9
            )
    actual = values(product_demand_models(read_sales(spark, data_dir)))
    assert expected and {row[0]: row[1:] for row in actual} == expected


def test_exact_fit_has_zero_error_and_products_with_insufficient_data_are_skipped(
    spark,
):
    days = [date(2024, 1, 6) + timedelta(n) for n in range(30)]
    sales = [("exact", day, 10**6 + 7 * (day.weekday() > 4)) for day in days]
    sales += [("weekdays only", day, 3) for day in days if day.weekday() < 5]
    sales += [("13 days", day, 3) for day in days[:13] * 2] + [("13 days", days[20], 0)]
    rows = [
        make_sale(n, day, product=product_id, units=units)
        for n, (product_id, day, units) in enumerate(sales)
    ]
    actual = values(product_demand_models(make_input_df(spark, "branch_sales", rows)))
    assert actual == [("exact", 30, pytest.approx(10**6), 0.0, pytest.approx(7), 0.0)]


def test_season_clusters_are_compact_and_assign_products_to_nearest_centroid(
    spark, data_dir
):
    sales_pdf = (
        load_positive_sales(data_dir)
        .groupby("product")
        .filter(lambda group: len(group) >= 14)
    )
    monthly_units = sales_pdf.pivot_table(
        "units", "product", "month", "sum", fill_value=0
    )
    profiles = monthly_units.div(monthly_units.sum(axis=1), axis=0)
    clusters_pdf = (
        product_season_clusters(read_sales(spark, data_dir)).toArrow().to_pandas()
    )
    clusters_pdf = clusters_pdf.set_index("product_id").sort_index()
    assert clusters_pdf.total_units.to_dict() == monthly_units.sum(axis=1).to_dict()
    assert list(clusters_pdf.peak_month) == list(
        monthly_units.idxmax(axis=1).astype(int)
    )
    assert set(clusters_pdf.cluster) <= set(range(6))

    centroids = profiles.groupby(clusters_pdf.cluster).mean()
    assigned_distances = np.linalg.norm(
        profiles.values - centroids.loc[clusters_pdf.cluster].values, axis=1
    )
    nearest_distances = np.linalg.norm(
        profiles.values[:, None] - centroids.values, axis=2
    ).min(axis=1)
    assert list(clusters_pdf.distance) == pytest.approx(assigned_distances, abs=1e-12)
    assert np.mean(assigned_distances <= nearest_distances + 1e-12) >= 0.98
    assert np.sum(assigned_distances**2) <= 0.7 * np.sum(
        (profiles - profiles.mean()).values ** 2
    )


@pytest.mark.parametrize(
    "fit", [fit_demand_factors, product_demand_models, product_season_clusters]
)
def test_result_is_empty_when_all_sales_are_returns(spark, fit):
    returns_df = make_input_df(
        spark, "branch_sales", [make_sale(n, units=-1) for n in range(20)]
    )
    assert fit(returns_df).isEmpty()
