"""Test that stream results do not depend on batch boundaries, arrival order, restarts or crashes."""

from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from shelfcast.plans.ingest import load_sales
from shelfcast.queries import get_named_queries
from shelfcast.sources.inputs import read_sales, read_table, stream_table
from shelfcast.streaming import ingest, series, summaries
from tests import awkward
from tests.support import (
    assert_same_rows,
    make_input_df,
    get_physical_plan,
    run_sql,
    make_sale,
    settings,
    stop_after_commit,
    values,
    write_part,
)


@pytest.fixture
def deliver(spark, tmp_path):
    """Stream a table in micro-batches, injecting one failure after each commit point in a batch.

    Each restart must replay the failed batch. The final run processes two more batches.
    """

    def run_with_failures(table_name, start_query, *, commits, order=list):
        rows = order(awkward.tables()[table_name])
        num_parts = commits + 3
        parts = [
            rows[n * len(rows) // num_parts : (n + 1) * len(rows) // num_parts]
            for n in range(num_parts)
        ]

        def process_available():
            start_query(
                stream_table(spark, tmp_path, table_name, files_per_batch=1)
            ).awaitTermination()

        write_part(tmp_path, table_name, parts[0])
        process_available()
        for commit in range(1, commits + 1):
            write_part(tmp_path, table_name, parts[commit])
            with stop_after_commit(commit), pytest.raises(
                StreamingQueryException, match="Stopped"
            ):
                process_available()
            process_available()
        for part in parts[-2:]:
            write_part(tmp_path, table_name, part)
        process_available()

    return run_with_failures


@pytest.fixture
def assert_as_one_batch(awkward_dir):
    def assert_matches_batch(actual_df, query_name):
        expected = run_sql(awkward_dir, get_named_queries()[query_name].sql)
        assert expected.num_rows
        assert_same_rows(actual_df.select(expected.schema.names), expected)

    return assert_matches_batch


def test_feed_stream_matches_batch(
    spark, awkward_dir, warehouse, deliver, assert_as_one_batch
):
    load_sales(warehouse, read_sales(spark, awkward_dir))
    deliver("branch_feed", lambda df: ingest.merge_feed(warehouse, df), commits=3)
    assert_as_one_batch(warehouse.sales.read(), "stream_upsert_feed")
    assert_as_one_batch(warehouse.rejected_feed.read(), "feed_rejects")


def test_uploads_stream_matches_batch(warehouse, deliver, assert_as_one_batch):
    deliver("branch_files", lambda df: ingest.append_uploads(warehouse, df), commits=4)
    ledger_df = warehouse.upload_ledger.read()
    sales_df = warehouse.sales.read()
    assert_as_one_batch(ledger_df, "stream_load_files")
    assert_as_one_batch(sales_df, "union_branch_feeds")
    assert sales_df.select("id").distinct().count() == sales_df.count()
    assert warehouse.rejected_uploads.read().count() == sum(
        values(ledger_df, "rejected_lines")
    )


def test_till_lines_stream_matches_batch(
    spark, awkward_dir, warehouse, deliver, assert_as_one_batch
):
    lookup_dfs = [
        read_table(spark, awkward_dir, name) for name in ("branches", "products")
    ]
    deliver(
        "till_lines",
        lambda df: ingest.append_till_lines(warehouse, df, *lookup_dfs),
        commits=3,
    )
    sales_df = warehouse.sales.read()
    assert_as_one_batch(
        sales_df.withColumn("id", sales_df.line_id), "stream_price_till_lines"
    )
    assert (
        len(set(values(sales_df, "id"))) + warehouse.rejected_till_lines.read().count()
        == 300
    )


def test_daily_till_units_stream_matches_batch(warehouse, deliver, assert_as_one_batch):
    deliver(
        "till_lines",
        lambda df: summaries.keep_daily_till_units(warehouse, df),
        commits=3,
    )
    daily_df = warehouse.daily_till_units.read()
    assert_as_one_batch(daily_df, "stream_daily_units")
    assert (
        warehouse.late_till_lines.read().count()
        == sum(values(daily_df, "late_lines"))
        > 0
    )


def test_sales_windows_stream_matches_batch(warehouse, deliver, assert_as_one_batch):
    deliver(
        "branch_sales",
        lambda df: summaries.keep_sales_windows(warehouse, df),
        commits=1,
    )
    assert_as_one_batch(warehouse.sales_windows.read(), "stream_sales_velocity")


def test_weekly_aggregates_stream_matches_batch(
    warehouse, deliver, assert_as_one_batch
):
    deliver(
        "branch_sales",
        lambda df: summaries.keep_weekly_aggregates(warehouse, df),
        commits=1,
    )
    assert_as_one_batch(warehouse.weekly.read(), "weekly_aggregates")


def test_monthly_aggregates_stream_matches_batch(
    warehouse, deliver, assert_as_one_batch
):
    deliver(
        "branch_sales", partial(summaries.keep_monthly_aggregates, warehouse), commits=2
    )
    assert_as_one_batch(warehouse.monthly.read(), "monthly_aggregates")


def test_inventory_summary_stream_matches_batch(
    warehouse, deliver, assert_as_one_batch
):
    deliver(
        "branch_sales", partial(summaries.keep_inventory_summary, warehouse), commits=2
    )
    assert_as_one_batch(warehouse.inventory.read(), "inventory_summary")


def test_state_store_uses_rocksdb_and_each_batch_writes_only_updated_keys(
    spark, warehouse, tmp_path
):
    batch_sizes = [500, *range(1, 10)]
    for batch_id, size in enumerate(batch_sizes):
        rows = [
            make_sale(1000 * batch_id + n, product=f"P{n * 37 % 500}")
            for n in range(size)
        ]
        write_part(tmp_path, "branch_sales", rows)
    sales_stream = stream_table(spark, tmp_path, "branch_sales", files_per_batch=1)
    query = summaries.keep_inventory_summary(warehouse, sales_stream)
    query.awaitTermination()
    assert [
        spark.read.parquet(folder).count() for folder in warehouse.inventory.folders()
    ] == batch_sizes
    assert "rocksdbPutCount" in query.lastProgress.stateOperators[0].customMetrics


def test_series_features_stream_matches_batch(warehouse, deliver, assert_as_one_batch):
    deliver(
        "branch_sales", lambda df: series.keep_series_features(warehouse, df), commits=1
    )
    assert_as_one_batch(series.get_scorable_series(warehouse), "stream_series_features")


@pytest.mark.parametrize("order", [sorted, list])
def test_stock_alerts_stream_matches_batch(
    warehouse, deliver, assert_as_one_batch, as_if_huge, order
):
    deliver(
        "branch_sales",
        partial(series.raise_stock_alerts, warehouse),
        commits=3,
        order=order,
    )
    assert_as_one_batch(warehouse.alert_log.read(), "stream_stock_alerts")


def test_late_row_can_retract_alert_and_emit_another(spark, tmp_path):
    for sale_id, day, stock in ((5, 1, 0), (4, 2, 20), (6, 3, 0)):
        write_part(
            tmp_path,
            "branch_sales",
            [make_sale(sale_id, f"2024-01-0{day}", stock=stock)],
        )
    alerts_df = get_named_queries()["stream_stock_alerts"].run(spark, str(tmp_path))
    actual = sorted(values(alerts_df, "id", "risk_level", "previous_level"))
    assert (
        actual == [(4, "HIGH", None), (6, "CRITICAL", "HIGH")]
        and len(alerts_df.inputFiles()) == 3
    )


def test_small_batch_with_many_partitions_writes_single_file(
    spark, awkward_dir, warehouse
):
    sales_stream = stream_table(spark, awkward_dir, "branch_sales")
    till_stream = stream_table(spark, awkward_dir, "till_lines")
    with settings(spark, {"spark.sql.shuffle.partitions": 32}):
        summaries.keep_weekly_aggregates(warehouse, sales_stream).awaitTermination()
        summaries.keep_daily_till_units(warehouse, till_stream).awaitTermination()
    for table in (
        warehouse.weekly,
        warehouse.counted_till_lines,
        warehouse.late_till_lines,
    ):
        assert len(table.read().inputFiles()) == 1


def test_running_stream_processes_new_files(spark, warehouse, tmp_path):
    write_part(tmp_path, "branch_sales", [make_sale(1, "2024-01-02", units=2, stock=7)])
    sales_stream = stream_table(spark, tmp_path, "branch_sales")
    query = summaries.keep_inventory_summary(
        warehouse, sales_stream, every="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        write_part(
            tmp_path, "branch_sales", [make_sale(2, "2024-01-01", units=4, stock=99)]
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert values(warehouse.inventory.read(), "total_units_sold", "current_stock") == [
        (6, 7)
    ]


def test_latest_stock_per_series_is_computed_without_sorting(spark):
    stock_records = [
        (-(2**63), "2024-01-02", 1),
        (-5, "2024-01-02", 2),
        (2**63 - 1, "2024-01-01", 3),
    ]
    batch_df = make_input_df(
        spark,
        "branch_sales",
        [make_sale(n, day, stock=stock) for n, day, stock in stock_records],
    )
    summary_df = series._summarise_batch(batch_df)
    assert "Sort" not in get_physical_plan(summary_df)
    (row,) = summary_df.collect()
    assert (row.lowest_id, row.highest_id) == (-(2**63), 2**63 - 1)
    assert (
        row.latest.id,
        str(row.latest.sale_date),
        row.latest.stock_remaining,
    ) == stock_records[1]
