"""Ingestion loads valid rows, quarantines invalid ones, and recovers from a failure after any step.

The malformed records and lines are synthetic test data.
"""

import os
from datetime import date
from decimal import Decimal

import pytest

from shelfcast.errors import MissingInputError
from shelfcast.operators import feed, summaries, tills, uploads
from shelfcast.plans import aggregation, ingest
from shelfcast.sources.inputs import read_table, read_upload_folder
from tests.awkward import GOOD_LINE
from tests.support import (
    HEADER,
    RECEIVED_AT,
    Stopped,
    assert_same_rows,
    make_input_df,
    make_feed_record,
    make_sale,
    stop_after_commit,
    make_upload,
    values,
)


def make_sale_line(line_id, units=7, price_factor="1", opening=4):
    return (
        line_id,
        "B1",
        "P2",
        units,
        Decimal(price_factor),
        opening,
        RECEIVED_AT,
        RECEIVED_AT,
    )


@pytest.fixture
def history(spark, warehouse):
    """A warehouse with one sale in each of three months, and their monthly summary."""
    rows = [make_sale(month, date(2024, month, 5)) for month in (1, 2, 3)]
    ingest.load_sales(warehouse, make_input_df(spark, "branch_sales", rows))
    aggregation.refresh_monthly(warehouse, warehouse.sales.read())
    return warehouse


@pytest.fixture
def lists(spark, awkward_dir):
    return [read_table(spark, awkward_dir, name) for name in ("branches", "products")]


def test_feed_load_overwrites_fact_and_quarantine_tables(spark, history):
    records = [
        make_feed_record(1, 7),
        make_feed_record(2, 7, units_sold=" 3 "),
        make_feed_record(3, 7, units_sold="3.0"),
    ]
    for _ in range(2):
        ingest.load_feed(history, make_input_df(spark, "branch_feed", records * 2))
        [(sale_id, units, created_at)] = values(
            history.sales.read(), "id", "units_sold", "created_at"
        )
        assert (sale_id, units) == (7, 3) and created_at is not None
        rejected = values(
            history.rejected_feed.read(), "feed_id", "bad_field", "reason"
        )
        assert rejected == [(3, "units_sold", "malformed")]
    report = values(
        history.report("load_summary").read(), "level", "records", "units_sold"
    )
    assert sorted(report) == [("branch", 1, 3), ("category", 1, 3), ("total", 1, 3)]


def test_null_in_typed_sales_fails_load_and_preserves_fact_table(spark, history):
    with pytest.raises(Exception, match="A sale has no city"):
        ingest.load_sales(
            history,
            make_input_df(
                spark, "branch_sales", [make_sale(8), make_sale(9, city=None)]
            ),
        )
    assert sorted(values(history.sales.read(), "id")) == [1, 2, 3]


def test_older_record_does_not_overwrite_newer_record(spark, history):
    for feed_id, units in ((5, "50"), (4, "40"), (5, "50")):
        records = [
            make_feed_record(feed_id, 1, units_sold=units),
            make_feed_record(feed_id + 10, 9, units_sold=units),
        ]
        ingest.merge_feed(history, make_input_df(spark, "branch_feed", records))
    merged_df = history.sales.read().select(
        "id", "units_sold", "last_feed_id", feed.merge_outcome()
    )
    assert sorted(values(merged_df)) == [
        (1, 50, 5, "updated"),
        (2, 1, None, "kept"),
        (3, 1, None, "kept"),
        (9, 50, 15, "inserted"),
    ]


@pytest.mark.parametrize("commit", range(1, 6))
def test_interrupted_merge_and_monthly_refresh_recover_on_retry(spark, history, commit):
    feed_df = make_input_df(
        spark,
        "branch_feed",
        [make_feed_record(1, 1), make_feed_record(2, 9), make_feed_record(3, None)],
    )
    unaffected_rows = values(
        history.monthly.read().filter("month > 1").orderBy("month")
    )

    def merge_and_refresh():
        ingest.merge_feed(history, feed_df)
        aggregation.refresh_touched(history)

    with stop_after_commit(commit), pytest.raises(Stopped):
        merge_and_refresh()
    merge_and_refresh()

    sales_df = history.sales.read()
    monthly_df = history.monthly.read()
    assert sorted(values(sales_df, "id")) == [1, 2, 3, 9]
    assert values(history.rejected_feed.read(), "feed_id") == [3]
    assert_same_rows(
        monthly_df.drop("computed_at"), summaries.monthly_aggregates(sales_df)
    )
    assert values(monthly_df.filter("year = 2024").orderBy("month")) == unaffected_rows
    assert history.touched_items.read().isEmpty()


def test_incremental_refresh_requires_existing_summary(warehouse):
    with pytest.raises(MissingInputError, match="no summary"):
        aggregation.refresh_touched(warehouse)


def test_summaries_match_full_rebuild_after_updates_appends_and_interruption(
    spark, history, lists
):
    aggregation.refresh_summaries(history, history.sales.read())
    updates = [
        make_feed_record(n, n, product_id="P2", sale_date=f"2024-12-{29 + n}")
        for n in (1, 2)
    ]
    ingest.merge_feed(history, make_input_df(spark, "branch_feed", updates))
    aggregation.refresh_touched(history)
    new_year_updates = [make_feed_record(3, 3, product_id="P2", sale_date="2025-01-01")]
    ingest.merge_feed(history, make_input_df(spark, "branch_feed", new_year_updates))
    ingest.append_till_lines(
        history, make_input_df(spark, "till_lines", [make_sale_line(1)]), *lists
    )
    with stop_after_commit(1), pytest.raises(Stopped):
        aggregation.refresh_touched(history)
    aggregation.refresh_touched(history)
    for table in (history.inventory, history.weekly, history.monthly):
        rebuilt_df = getattr(summaries, table.name)(history.sales.read())
        assert_same_rows(table.read().select(rebuilt_df.columns), rebuilt_df)
    assert set(values(history.inventory.read(), "product_id")) == {"P2"}


def test_merge_writes_only_changed_rows_and_replay_writes_nothing(spark, warehouse):
    ingest.load_sales(
        warehouse,
        make_input_df(spark, "branch_sales", [make_sale(n) for n in range(1000)]),
    )
    feed_df = make_input_df(
        spark, "branch_feed", [make_feed_record(n, 100 * n) for n in range(13)]
    )
    for _ in range(2):
        ingest.merge_feed(warehouse, feed_df)
        row_counts = [
            spark.read.parquet(folder).count() for folder in warehouse.sales.folders()
        ]
        assert row_counts == [1000, 3, 10]


@pytest.mark.parametrize(
    "order", ["feed uploads tills", "tills uploads feed tills uploads feed"]
)
def test_load_preserves_sales_from_other_sources(spark, history, lists, order):
    colliding_ids = [ingest.FIRST_FREE_ID + offset for offset in range(5)]
    feed_df = make_input_df(
        spark,
        "branch_feed",
        [make_feed_record(n, sale_id) for n, sale_id in enumerate([1, *colliding_ids])],
    )
    files_df = make_input_df(
        spark, "branch_files", [make_upload(1, GOOD_LINE, GOOD_LINE)]
    )
    jobs_by_source = {
        "feed": (ingest.merge_feed, feed_df),
        "uploads": (ingest.append_uploads, files_df),
        "tills": (
            ingest.append_till_lines,
            make_input_df(spark, "till_lines", [make_sale_line(1)] * 2),
            *lists,
        ),
    }
    for job, *input_dfs in map(jobs_by_source.get, order.split()):
        job(history, *input_dfs)
    sales_df = history.sales.read()
    assert sorted(
        values(sales_df.select(*feed.lineage_columns(), "line_number", "units_sold"))
    ) == [
        ("sales", 1, None, 2),
        ("sales", 2, None, 1),
        ("sales", 3, None, 1),
        *(("sales", sale_id, None, 2) for sale_id in colliding_ids),
        ("till", 1, None, 7),
        ("upload", 1, 2, 2),
        ("upload", 1, 3, 2),
    ]
    assert len(set(values(sales_df, "id"))) == 11
    assert None not in values(sales_df.filter("id > 3"), "created_at")


def test_upload_folder_ids_follow_file_arrival_order(spark, warehouse, tmp_path):
    (tmp_path / "inbox").mkdir()
    for units, (name, mtime) in enumerate(zip("edabc", (1, 2, 3, 3, 3))):
        path = tmp_path / "inbox" / f"{name}.csv"
        path.write_text(f"{HEADER}\n{GOOD_LINE.replace(',2,', f',{units},')}")
        os.utime(path, (mtime, mtime))
    ingest.append_uploads(warehouse, read_upload_folder(spark, str(tmp_path / "inbox")))
    assert values(warehouse.sales.read().orderBy("id"), "units_sold") == [0, 1, 2, 3, 4]


def test_invalid_lines_are_quarantined_with_line_number_text_and_reason(
    spark, warehouse
):
    invalid_lines = [
        "B1,Ashby",
        '"B1,Ashby',
        GOOD_LINE.replace("Ashby", " "),
        GOOD_LINE[:-1],
    ]
    files_df = make_input_df(
        spark,
        "branch_files",
        [make_upload(1, *invalid_lines, "", GOOD_LINE, end="\r\n")],
    )
    for _ in range(2):
        ingest.load_uploads(warehouse, files_df)
    assert values(warehouse.uploaded_sales.read(), "line_number") == [7]
    rejected_df = warehouse.rejected_uploads.read()
    assert sorted(
        values(rejected_df, "line_number", "line", "bad_field", "reason")
    ) == [
        (2, invalid_lines[0], None, "field_count"),
        (3, invalid_lines[1], None, "broken_quotes"),
        (4, invalid_lines[2], "city", "missing"),
        (5, invalid_lines[3], "sale_date", "malformed"),
    ]


@pytest.mark.parametrize("commit", range(1, 5))
def test_interrupted_append_loads_each_file_exactly_once(spark, history, commit):
    first_batch = [
        make_upload(20, GOOD_LINE, "bad", GOOD_LINE),
        make_upload(10, GOOD_LINE),
        make_upload(15),
    ]
    with stop_after_commit(commit), pytest.raises(Stopped):
        ingest.append_uploads(
            history, make_input_df(spark, "branch_files", first_batch)
        )
    ingest.append_uploads(
        history,
        make_input_df(
            spark, "branch_files", [*first_batch, make_upload(30, GOOD_LINE)]
        ),
    )

    sales_df = history.sales.read().orderBy("id")
    appended_lines = [(10, 2), (20, 2), (20, 4), (30, 2)]
    assert (
        values(sales_df, "file_id", "line_number")
        == [(None, None)] * 3 + appended_lines
    )
    assert sales_df.select("id").distinct().count() == 7
    assert values(history.rejected_uploads.read(), "line") == ["bad"]
    ledger = values(
        history.upload_ledger.read(), "file_id", "loaded_lines", "rejected_lines"
    )
    assert sorted(ledger) == [(10, 1, 0), (15, 0, 0), (20, 2, 1), (30, 1, 0)]


def test_uploads_are_reloaded_only_after_successful_overwrite(spark, warehouse):
    files_df = make_input_df(spark, "branch_files", [make_upload(1, GOOD_LINE)])
    ingest.append_uploads(warehouse, files_df)
    with pytest.raises(Exception, match="A sale has no city"):
        ingest.load_sales(
            warehouse, make_input_df(spark, "branch_sales", [make_sale(9, city=None)])
        )
    ingest.append_uploads(warehouse, files_df)
    assert values(warehouse.sales.read(), "file_id") == [1]

    ingest.load_sales(warehouse, make_input_df(spark, "branch_sales", [make_sale(9)]))
    ingest.append_uploads(warehouse, files_df)
    assert values(warehouse.sales.read().orderBy("id"), "file_id") == [None, 1]


def test_csv_folder_matches_table_input_and_has_stable_file_ids(spark, tmp_path):
    file_names = ["B1/day 1.csv", "B2/day 1.csv"]
    for folder in ("in box (1)", "moved"):
        for name in file_names:
            path = tmp_path / folder / name
            path.parent.mkdir(parents=True)
            path.write_bytes(f"{HEADER}\r\n{GOOD_LINE}\r\nbad".encode())
    folder_df = read_upload_folder(spark, str(tmp_path / "in box (1)"))
    moved_df = read_upload_folder(spark, str(tmp_path / "moved"))
    assert sorted(values(folder_df, "file_name")) == file_names
    assert set(values(folder_df, "file_id", "file_name")) == set(
        values(moved_df, "file_id", "file_name")
    )

    table_df = make_input_df(
        spark,
        "branch_files",
        [make_upload(n, GOOD_LINE) for n in values(folder_df, "file_id")],
    )
    assert_same_rows(
        *(
            uploads.uploaded_sales(uploads.checked_lines(df))
            for df in (folder_df, table_df)
        )
    )


def test_till_revenue_rounds_half_even_and_overflows_are_rejected(spark, lists):
    rows = [
        make_sale_line(1, 1, "0.5"),
        make_sale_line(2, 3, "0.5"),
        make_sale_line(3, -5, "0.5"),
    ]
    rows += [
        make_sale_line(4, 9),
        make_sale_line(5, 2**62),
        make_sale_line(6, 1, opening=-(2**63)),
    ]
    validated_df = tills.validate_lines(
        make_input_df(spark, "till_lines", rows), *lists
    ).orderBy("line_id")
    assert values(validated_df, "revenue", "stock_remaining", "reason") == [
        (Decimal("0.02"), 3, None),
        (Decimal("0.08"), 1, None),
        (Decimal("-0.12"), 9, None),
        (Decimal("0.45"), 0, None),
        (None, 0, "revenue_out_of_range"),
        (Decimal("0.05"), None, "stock_remaining_out_of_range"),
    ]


def test_each_till_line_is_loaded_or_quarantined_exactly_once(
    spark, awkward_dir, warehouse, lists
):
    lines_df = read_table(spark, awkward_dir, "till_lines")
    for _ in range(2):
        ingest.load_till_lines(warehouse, lines_df, *lists)
    sales_df = warehouse.sales.read()
    rejected_df = warehouse.rejected_till_lines.read()
    assert sorted(values(sales_df, "id") + values(rejected_df, "line_id")) == list(
        range(300)
    )
    assert None not in values(sales_df, "created_at")
    assert set(values(rejected_df, "reason")) == {
        "unknown_branch",
        "unknown_product",
        "missing_unit_price",
        "missing_units_sold",
        "missing_price_factor",
        "missing_opening_stock",
        "missing_sold_at",
    }
