"""The fact table is not shuffled, even after a merge that is too large to broadcast."""

from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from shelfcast.operators import summaries
from shelfcast.plans import aggregation, ingest
from shelfcast.scaling import joins
from shelfcast.scaling.frames import create_small_df
from shelfcast.sources.stored_table import StoredTable
from tests.support import (
    assert_same_rows,
    make_input_df,
    make_feed_record,
    make_sale,
    settings,
    values,
)

NO_BROADCAST_CONF = {
    joins.BROADCAST_LIMIT: -1,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.enabled": "false",
}


def count_shuffled_rows(df):
    def sum_shuffle_records(node):
        child_records = sum(
            sum_shuffle_records(node.children().apply(n))
            for n in range(node.children().size())
        )
        if node.nodeName() != "Exchange":
            return child_records
        return child_records + node.metrics().apply("shuffleRecordsWritten").value()

    df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan())


def test_read_after_upsert_avoids_full_table_shuffle(spark, tmp_path):
    table = StoredTable(
        spark, str(tmp_path / "stock"), "id bigint, units bigint", ["id"]
    )
    df = spark.range(20_000).withColumn("units", F.col("id") % 200)
    table.replace(df.replace(0, -1, "units"))
    table.change(upserted=df.filter("units = 0"))
    with settings(spark, NO_BROADCAST_CONF):
        assert count_shuffled_rows(table.read()) < 1000
        assert_same_rows(table.read(), df)


def test_saturated_bloom_filter_does_not_drop_or_duplicate_rows(spark):
    df = spark.range(3000).select(
        F.nullif(F.col("id") % 1000, F.lit(7)).alias("key"), "id"
    )
    keys_df = df.filter("id % 7 = 0").select("key")
    with settings(spark, NO_BROADCAST_CONF), patch.object(
        joins, "_FILTER_WORD_BITS", 3
    ):
        assert_same_rows(
            joins.unlisted(df, keys_df), df.join(keys_df, "key", "left_anti")
        )


def test_incremental_refresh_aggregates_before_shuffle(spark, warehouse):
    rows = [make_sale(n, "2025-03-01", branch=f"B{n % 2}") for n in range(6000)]
    ingest.load_sales(warehouse, make_input_df(spark, "branch_sales", rows))
    aggregation.refresh_summaries(warehouse, warehouse.sales.read())
    ingest.merge_feed(
        warehouse, make_input_df(spark, "branch_feed", [make_feed_record(1, 1)])
    )
    affected_df = warehouse.sales.read().filter("branch_id = 'B1'")
    with settings(spark, NO_BROADCAST_CONF), patch.object(
        StoredTable, "change", autospec=True
    ) as mock_change:
        aggregation.refresh_touched(warehouse)
        assert mock_change.call_count == 3
        for (table,), kwargs in mock_change.call_args_list:
            expected_df = getattr(summaries, table.name)(affected_df)
            assert count_shuffled_rows(kwargs["upserted"]) < 100
            assert_same_rows(
                kwargs["upserted"].select(expected_df.columns), expected_df
            )


def test_scattered_key_lookup_avoids_full_table_shuffle(spark, tmp_path):
    table = StoredTable(
        spark, str(tmp_path / "stock"), "id bigint, units bigint", ["id"]
    )
    df = spark.range(20_000).withColumn("units", F.col("id") % 200)
    table.replace(df)
    expected_df = create_small_df(
        spark, [(key, 0) for key in range(0, 20_000, 200)], table.schema
    )
    with settings(spark, NO_BROADCAST_CONF):
        assert count_shuffled_rows(table.matching(expected_df.select("id"))) < 1000
        for key_type in ("bigint", "int"):
            assert_same_rows(
                table.matching(expected_df.select(F.col("id").cast(key_type))),
                expected_df,
            )


def test_single_month_feed_is_written_by_multiple_tasks(spark, warehouse):
    feed_df = make_input_df(
        spark, "branch_feed", [make_feed_record(n, n) for n in range(2000)]
    )
    with (
        settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}),
        patch.object(type(spark.sparkContext), "defaultParallelism", 8),
        patch.object(ingest, "_SMALLEST_CUT_MONTH", 10),
    ):
        ingest.load_feed(warehouse, feed_df)
    sales_df = warehouse.sales.read()
    assert max(values(sales_df.groupBy(F.input_file_name()).count(), "count")) < 1200
    assert sorted(values(sales_df, "id")) == list(range(2000))
