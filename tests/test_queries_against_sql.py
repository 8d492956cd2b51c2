"""Every query with a SQL equivalent returns the same schema and rows as DuckDB."""

import pytest

from shelfcast.queries import get_named_queries
from tests.support import assert_same_rows, run_sql

QUERIES = {name: query for name, query in get_named_queries().items() if query.sql}

# Queries that switch strategy when a key is skewed or a lookup table is too large to broadcast.
SIZE_DEPENDENT_QUERIES = [
    "feature_matrix",
    "past_only_features",
    "rolling_mean_features",
    "rolling_std_feature",
    "stockout_episodes",
    "alert_hit_rate",
    "product_abc_classes",
    "branch_top_products",
    "expected_demand",
    "plan_vs_actual",
    "price_band_audit",
    "month_end_stock",
    "missing_branch_days",
    "region_rollup",
    "cross_branch_cover",
    "reorder_proposals",
    "load_till_lines",
    "append_branch_files",
    "refresh_monthly_after_upsert",
    "refresh_summaries_after_upsert",
    "load_all_sources",
    "feed_restatements",
    "stream_stock_alerts",
]


def assert_query_matches_sql(spark, data_dir, name):
    query = QUERIES[name]
    assert_same_rows(query.run(spark, data_dir), run_sql(data_dir, query.sql))


@pytest.mark.parametrize("name", QUERIES)
def test_result_matches_sql(spark, data_dir, name):
    assert_query_matches_sql(spark, data_dir, name)


@pytest.mark.parametrize("name", QUERIES)
def test_result_matches_sql_on_empty_tables(spark, empty_dir, name):
    assert_query_matches_sql(spark, empty_dir, name)


@pytest.mark.parametrize("name", SIZE_DEPENDENT_QUERIES)
def test_result_matches_sql_on_large_table_code_paths(
    spark, awkward_dir, as_if_huge, name
):
    assert_query_matches_sql(spark, awkward_dir, name)
