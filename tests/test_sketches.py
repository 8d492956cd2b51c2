"""Test that sketch estimates stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from decimal import Decimal

import pytest

from shelfcast.operators.sketches import REVENUE_QUANTILES, approx_revenue_quantiles
from shelfcast.queries import sketches
from shelfcast.queries.sql_parts import MONTH_START
from tests.support import make_input_df, run_sql, make_sale, values


@pytest.fixture(params=["large_sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def get_exact_results(data_dir, sql):
    rows = [tuple(row.values()) for row in run_sql(data_dir, sql).to_pylist()]
    return {row[:2]: row[2:] for row in rows}


def collect_estimates(df):
    rows = values(df)
    estimates_by_key = {row[:2]: row[2:] for row in rows}
    assert len(estimates_by_key) == len(rows)
    return estimates_by_key


def test_distinct_product_counts_are_within_five_percent(spark, data_dir):
    sql = f"""
        SELECT branch_id, {MONTH_START} AS month, count(*), count(DISTINCT product_id)
        FROM branch_sales WHERE units_sold > 0 GROUP BY CUBE (branch_id, month) HAVING count(*) > 0
    """
    assert collect_estimates(sketches.approx_products_sold(spark, data_dir)) == {
        key: (row_count, pytest.approx(product_count, rel=0.05))
        for key, (row_count, product_count) in get_exact_results(data_dir, sql).items()
    }


def test_quantiles_are_observed_values_within_rank_error_bound(spark, data_dir):
    sql = f"""
        SELECT category, {MONTH_START}, list(revenue ORDER BY revenue)
        FROM branch_sales GROUP BY 1, 2
    """
    exact_by_key = get_exact_results(data_dir, sql)
    estimates_by_key = collect_estimates(
        sketches.approx_revenue_quantiles(spark, data_dir)
    )
    assert estimates_by_key.keys() == exact_by_key.keys()
    for key, (count, *estimates) in estimates_by_key.items():
        [amounts] = exact_by_key[key]
        assert count == len(amounts) and estimates == sorted(estimates)
        for estimate, quantile in zip(estimates, REVENUE_QUANTILES.values()):
            min_rank = bisect_left(amounts, estimate) + 1
            max_rank = bisect_right(amounts, estimate)
            tolerance = 0.001 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * count <= max_rank + tolerance
            )


@pytest.mark.parametrize(
    "amount", ["1234567890123456.78", "9999999999999999.99", "-0.01"]
)
def test_quantiles_preserve_decimal_precision(spark, amount):
    quantiles_df = approx_revenue_quantiles(
        make_input_df(spark, "branch_sales", [make_sale(1, revenue=amount)])
    )
    assert values(quantiles_df, *REVENUE_QUANTILES) == [(Decimal(amount),) * 3]


def test_best_sellers_include_all_frequent_products_and_no_rare_ones(spark, data_dir):
    sql = f"""
        SELECT {MONTH_START} AS month, product_id, count(*),
               (sum(count(*)) OVER (PARTITION BY month))::BIGINT
        FROM branch_sales GROUP BY 1, 2
    """
    exact_by_key = get_exact_results(data_dir, sql)
    estimates_by_key = collect_estimates(sketches.approx_best_sellers(spark, data_dir))
    assert {
        key for key, (count, total) in exact_by_key.items() if count >= 0.002 * total
    } <= estimates_by_key.keys()
    for key, (estimate, month_rows) in estimates_by_key.items():
        count, total = exact_by_key[key]
        assert month_rows == total
        assert count >= 0.001 * total and abs(estimate - count) <= 0.001 * total
