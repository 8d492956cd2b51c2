"""Test atomic writes to stored tables and publishing them to the catalog."""

import csv
from dataclasses import replace
from unittest.mock import patch
from uuid import uuid4

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from shelfcast.errors import (
    ConfigurationError,
    ConflictingWriteError,
    MissingInputError,
)
from shelfcast.models.demand import DemandModels
from shelfcast.operators import reports
from shelfcast.plans import aggregation, ingest, reporting
from shelfcast.scaling.frames import cached, create_small_df
from shelfcast.sources import catalog, publishing
from shelfcast.sources.files import CommitLog
from shelfcast.sources.inputs import read_sales
from shelfcast.sources.stored_table import StoredTable
from tests.support import (
    Stopped,
    assert_same_rows,
    make_input_df,
    get_physical_plan,
    make_feed_record,
    make_sale,
    values,
)

SCHEMA = "id bigint, label string"


@pytest.fixture
def table(spark, tmp_path):
    return StoredTable(spark, str(tmp_path / "some table"), SCHEMA, keys=["id"])


@pytest.fixture
def rows(spark):
    return lambda *records: create_small_df(spark, records, SCHEMA).coalesce(1)


@pytest.fixture
def database():
    return f"test_{uuid4().hex}"


def read_sorted_rows(table):
    return sorted(values(table.read()))


def test_commit_log_returns_latest_entry(spark, tmp_path):
    commit_log = CommitLog(spark, str(tmp_path))
    assert commit_log.latest() == (0, {})
    for version in range(1, 20):
        commit_log.add({"n": version}, after=version - 1)
        assert commit_log.latest() == (version, {"n": version})


def test_missing_table_error_includes_table_name(spark, table, tmp_path):
    with pytest.raises(MissingInputError, match="some table"):
        table.read()
    with pytest.raises(MissingInputError, match="branch_sales"):
        read_sales(spark, tmp_path)


def test_create_preserves_existing_rows(table, rows):
    assert read_sorted_rows(table.create()) == []
    table.append(rows((1, "a")))
    assert read_sorted_rows(table.create()) == [(1, "a")]


def test_failed_write_preserves_existing_rows(table, rows):
    table.replace(rows((1, "a")))
    with pytest.raises(Exception, match="disk full"):
        table.replace(
            table.read().withColumn("label", F.raise_error("disk full").cast("string"))
        )
    assert read_sorted_rows(table) == [(1, "a")]


def test_reads_have_snapshot_isolation(table, rows):
    table.replace(rows((1, "a")))
    snapshot_df = table.read()
    table.replace(snapshot_df.withColumn("label", F.upper("label")))
    assert (values(snapshot_df), read_sorted_rows(table)) == ([(1, "a")], [(1, "A")])


def test_only_unreferenced_folders_are_listed_as_unused(warehouse, rows):
    report = warehouse.report("labels")
    report.replace(rows((1, "a")))
    [replaced_folder] = report.folders()
    report.replace(rows((1, "a"), (2, "b")))
    for _ in range(2):
        DemandModels(rows((0, "code"))).save(warehouse.demand_models_path)
        warehouse.export("labels").replace(rows((1, "a")))
    old_report, old_models, old_export = warehouse.unused_folders()
    assert old_report == replaced_folder and old_export.endswith("-earlier")
    assert old_models.startswith(f"{warehouse.demand_models_path}/data/v00000001")


def test_change_writes_only_changed_rows_without_rewriting_files(spark, table, rows):
    table.replace(rows((1, "a"), (2, "b"), (3, "c")).repartitionByRange(2, "id"))
    table.append(rows((4, "d")))
    files_before = set(table.read().inputFiles())
    table.change(upserted=rows((2, "B"), (5, "e")))
    assert files_before < set(table.read().inputFiles())
    assert spark.read.parquet(table.folders()[-1]).count() == 2
    table.change(
        added=rows((6, "f")), upserted=rows((2, "2")), removed=rows((3, ""), (5, ""))
    )
    assert read_sorted_rows(table) == [(1, "a"), (2, "2"), (4, "d"), (6, "f")]
    table.change(upserted=rows((3, "C")), removed=rows((3, "")))
    assert values(table.matching(rows((3, ""), (5, "")).select("id"))) == [(3, "C")]


def test_upsert_preserves_unmatched_rows_while_table_is_cached(table, rows):
    table.replace(rows((1, "a"), (2, "b")).repartitionByRange(2, "id"))
    with cached(table.read()):
        table.change(upserted=rows((2, "B")))
    assert read_sorted_rows(table) == [(1, "a"), (2, "B")]


def test_key_lookup_pushes_down_range_predicates(table, rows):
    table.replace(rows((-(2**63), "a"), (5, "b"), (10**18, "c"), (2**63 - 1, "d")))
    matched_df = table.matching(
        rows((-(2**63), ""), (4, ""), (5, ""), (2**63 - 1, "")).select("id")
    )
    assert "And(GreaterThanOrEqual(id,4),LessThanOrEqual(id,5))" in get_physical_plan(
        matched_df
    )
    assert sorted(values(matched_df, "label")) == ["a", "b", "d"]


def test_append_unseen_skips_existing_keys(table, rows):
    table.append_unseen(rows((1, "a"), (1, "b")), "id")
    table.append_unseen(rows((1, "c"), (2, "d")), "id")
    table.append_unseen(rows(), "id")
    assert read_sorted_rows(table) == [(1, "a"), (1, "b"), (2, "d")]


def test_max_key_is_computed_across_all_commits(table, rows):
    assert table.highest("id") == 0
    for new_rows, expected_max in (
        ([(-4, "a")], 0),
        ([(9, "b")], 9),
        ([(3, "c")], 9),
        ([], 9),
    ):
        table.append(rows(*new_rows))
        assert table.highest("id") == expected_max


def test_change_based_on_stale_version_raises_write_conflict(table, rows):
    table.replace(rows((1, "a")))
    version = table.version()
    table.append(rows((2, "b")))
    with pytest.raises(ConflictingWriteError):
        table.change(upserted=rows((1, "A")), based_on=version)
    assert read_sorted_rows(table) == [(1, "a"), (2, "b")]


def test_compaction_preserves_rows_and_last_batch_id(table, rows):
    table = replace(table, compact_after=2)
    table.append(rows((1, "a"), (3, "c")))
    table.change(upserted=rows((2, "b")), batch_id=3)
    assert len(table.folders()) == 2
    table.change(removed=rows((3, "c")), batch_id=4)
    assert len(table.folders()) == 1 and read_sorted_rows(table) == [(1, "a"), (2, "b")]
    assert table.has_batch(4) and not table.has_batch(5)
    with pytest.raises(ConflictingWriteError, match="checkpoint"):
        table.has_batch(0)


def test_csv_export_exposes_last_successful_write_and_preserves_special_characters(
    warehouse, rows, tmp_path
):
    labels = [
        " outer ",
        "a,b",
        'say "hi"',
        "Café",
        "two\nlines",
        "two\r\nlines",
        "\\",
        "",
        "#x",
    ]
    export = warehouse.export("labels")
    export.replace(rows((1, "earlier")))
    export.replace(rows(*enumerate(labels)))
    with pytest.raises(Exception, match="disk full"):
        export.replace(
            export.read().withColumn("label", F.raise_error("disk full").cast("string"))
        )
    assert read_sorted_rows(export) == list(enumerate(labels))
    [part_path] = (tmp_path / "ware house" / "exports" / "labels").rglob("*.csv")
    with part_path.open(newline="", encoding="utf-8") as csv_file:
        assert [row["label"] for row in csv.DictReader(csv_file)] == labels


def test_views_reflect_inserted_rows_and_match_reports(
    spark, awkward_dir, tmp_path, database
):
    sales_df = read_sales(spark, awkward_dir)
    location = str(tmp_path / "it's here")
    catalog.create_catalog(spark, database, location)
    assert spark.table(f"{database}.sales_summary").isEmpty()
    catalog.insert_sales(sales_df, database)
    catalog.create_catalog(spark, database, location)
    assert_same_rows(
        spark.table(f"{database}.sales_summary"), reports.sales_summary(sales_df)
    )
    assert_same_rows(
        spark.table(f"{database}.stock_alert_view"),
        reports.build_stock_alerts(sales_df),
    )


def test_create_catalog_propagates_errors(spark, tmp_path):
    with pytest.raises(AnalysisException):
        catalog.create_catalog(spark, "not a name", str(tmp_path))


@pytest.fixture
def published(spark, warehouse, database):
    """Return a warehouse with two sales and their reports, published to `database`."""
    sales_df = make_input_df(
        spark, "branch_sales", [make_sale(1, "2024-01-01"), make_sale(2, "2024-02-01")]
    )
    ingest.load_sales(warehouse, sales_df)
    reporting.publish_reports(warehouse, sales_df)
    publishing.publish_warehouse(warehouse, database)
    return warehouse


def test_catalog_stays_in_sync_without_rewriting_fact_table(spark, published, database):
    assert values(spark.table(f"{database}.stock_alert_view"), "stock_remaining") == [
        100
    ]
    files_before = set(published.sales.read().inputFiles())
    ingest.merge_feed(
        published,
        make_input_df(
            spark, "branch_feed", [make_feed_record(1, 1), make_feed_record(2, 3)]
        ),
    )
    aggregation.refresh_summaries(published, published.sales.read())
    assert dict(
        values(catalog.get_row_counts(spark, database), "object_name", "row_count")
    ) == {
        "branch_sales": 3,
        "inventory_summary": 1,
        "weekly_aggregates": 2,
        "monthly_aggregates": 2,
        "sales_summary": 3,
        "stock_alert_view": 2,
    }
    updates = [
        make_feed_record(3, 1, units_sold="9"),
        make_feed_record(4, 2),
        make_feed_record(5, None),
    ]
    ingest.merge_feed(published, make_input_df(spark, "branch_feed", updates))
    aggregation.refresh_touched(published)
    for table in published.analyst_tables():
        assert_same_rows(spark.table(f"{database}.{table.name}"), table.read())
    assert files_before < set(published.sales.read().inputFiles())


def test_failed_publish_keeps_views_readable_and_their_files_referenced(
    spark, published, database
):
    published_folders = published.sales.folders()
    sales_view = f"{database}.branch_sales"
    with patch.object(publishing, "_current_rows", side_effect=Stopped), pytest.raises(
        Stopped
    ):
        ingest.load_sales(
            published, make_input_df(spark, "branch_sales", [make_sale(9)])
        )
    assert sorted(values(spark.table(sales_view), "id")) == [1, 2]
    assert spark.table(f"{database}.monthly_growth").count() == 2
    assert published.unused_folders() == []
    publishing.publish_warehouse(published, database)
    assert (
        values(spark.table(sales_view), "id") == [9]
        and published.unused_folders() == published_folders
    )


def test_publish_does_not_replace_physical_table(spark, warehouse, tmp_path, database):
    catalog.create_catalog(spark, database, str(tmp_path / "own"))
    with pytest.raises(ConfigurationError, match="rows of its own"):
        publishing.publish_warehouse(warehouse, database)
