"""Queries that read, validate and load sales from the feed, CSV uploads and tills."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators import feed, tills, uploads
from shelfcast.plans import ingest
from shelfcast.queries.sql_parts import SALE_COLUMNS, MONTH_START
from shelfcast.schemas import SALE_FIELDS
from shelfcast.sources.inputs import read_sales, read_table
from shelfcast.sources.warehouse import Warehouse

_FIELD_TESTS = {
    "branch_id": "trim(branch_id, ' ') <> ''",
    "city": "trim(city, ' ') <> ''",
    "product_id": "trim(product_id, ' ') <> ''",
    "category": "trim(category, ' ') <> ''",
    "units_sold": "regexp_full_match(units_sold, ' *-?[0-9]{1,9} *')",
    "revenue": "regexp_full_match(revenue, ' *-?[0-9]{1,12}([.][0-9]{1,2})? *')",
    "stock_remaining": "regexp_full_match(stock_remaining, ' *-?[0-9]{1,9} *')",
    "sale_date": """(
        regexp_full_match(sale_date, ' *[0-9]{4}-[0-9]{2}-[0-9]{2} *')
        AND year(try_cast(sale_date AS DATE)) > 0
    )""",
}
_FIELDS_VALID = f"coalesce({' AND '.join(_FIELD_TESTS.values())}, false)"
_FIELDS_TYPED = ", ".join(
    f"try_cast(trim({name}, ' ') AS {dtype}) AS {name}"
    for name, dtype in SALE_FIELDS.items()
)


def scan_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the sales fact table with its declared schema."""
    return read_sales(spark, data_dir)


SCAN_SALES_SQL = f"SELECT id, {SALE_COLUMNS}, created_at FROM branch_sales"


def refresh_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the fact table with sales that are already typed and have IDs."""
    warehouse = Warehouse.scratch(spark)
    ingest.load_sales(warehouse, read_sales(spark, data_dir))
    return warehouse.sales.read().select("id", *SALE_FIELDS)


REFRESH_SALES_SQL = f"SELECT id, {SALE_COLUMNS} FROM branch_sales"


def conform_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest valid feed record for each sale, with its fields trimmed and cast."""
    return feed.conform_sales(read_table(spark, data_dir, "branch_feed"))


CONFORM_SALES_SQL = f"""
    SELECT sale_id AS id, {_FIELDS_TYPED}, feed_id AS last_feed_id
    FROM (SELECT DISTINCT * FROM branch_feed WHERE sale_id IS NOT NULL AND {_FIELDS_VALID})
    QUALIFY feed_id = max(feed_id) OVER (PARTITION BY sale_id)
"""


def load_branch_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the raw feed records and overwrite the fact table with the valid ones."""
    warehouse = Warehouse.scratch(spark)
    ingest.load_feed(warehouse, read_table(spark, data_dir, "branch_feed"))
    return warehouse.sales.read().select("id", *SALE_FIELDS)


LOAD_BRANCH_FEED_SQL = f"SELECT id, {SALE_COLUMNS} FROM ({CONFORM_SALES_SQL})"


def feed_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rejected feed records with the invalid field and reason, for branches to resend."""
    rejected = feed.get_rejected_records(read_table(spark, data_dir, "branch_feed"))
    return rejected.select(
        "feed_id", "sale_id", "bad_field", "reason", "bad_value", "bad_fields"
    )


_FAULTS = " UNION ".join(
    f"""
    SELECT feed_id, sale_id, {index} AS place, '{name}' AS bad_field, {name}::VARCHAR AS bad_value
    FROM branch_feed WHERE NOT coalesce({check}, false)
    """
    for index, (name, check) in enumerate(
        {"sale_id": "sale_id = sale_id", **_FIELD_TESTS}.items()
    )
)
FEED_REJECTS_SQL = f"""
    SELECT feed_id, sale_id, bad_field,
           CASE WHEN trim(bad_value, ' ') <> '' THEN 'malformed' ELSE 'missing' END AS reason,
           bad_value, (count(*) OVER record)::INT AS bad_fields
    FROM ({_FAULTS}) WINDOW record AS (PARTITION BY feed_id) QUALIFY place = min(place) OVER record
"""


def upsert_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed's new sales and corrections into a copy of the fact table."""
    warehouse = Warehouse.scratch(spark)
    ingest.load_sales(warehouse, read_sales(spark, data_dir))
    ingest.merge_feed(warehouse, read_table(spark, data_dir, "branch_feed"))
    return warehouse.sales.read().select(
        "id", *SALE_FIELDS, feed.merge_outcome().alias("outcome")
    )


UPSERT_FEED_SQL = f"""
    SELECT id, {SALE_COLUMNS}, 'kept' AS outcome
    FROM branch_sales WHERE id NOT IN (SELECT id FROM ({CONFORM_SALES_SQL}))
    UNION ALL
    SELECT id, {SALE_COLUMNS}, if(id IN (SELECT id FROM branch_sales), 'updated', 'inserted')
    FROM ({CONFORM_SALES_SQL})
"""


def union_branch_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the valid lines from all branch uploads into one typed table, keeping duplicates."""
    files = read_table(spark, data_dir, "branch_files")
    return uploads.uploaded_sales(uploads.checked_lines(files))


_CSV_LINE = ",".join(['( *"(?:[^"]|"")*" *| *(?:[^ ",][^,]*)?)'] * len(SALE_FIELDS))
_CSV_FIELDS = ", ".join(f"""
    if(ltrim(parts.{name}, ' ') LIKE '"%', replace(trim(parts.{name}, ' ')[2:-2], '""', '"'),
       parts.{name}) AS {name}
    """ for name in SALE_FIELDS)
UPLOAD_LINES = f"""
    WITH texts AS (
        SELECT file_id, regexp_split_to_array(body, '\\r?\\n') AS lines FROM branch_files
    ), numbered AS (
        SELECT file_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_number
        FROM texts
    ), matched AS (
        SELECT *, regexp_extract(line, '^{_CSV_LINE}$', {list(SALE_FIELDS)}) AS parts
        FROM numbered WHERE line_number > 1 AND line <> ''
    ), unquoted AS (SELECT file_id, line_number, {_CSV_FIELDS} FROM matched)
    SELECT file_id, line_number, {_FIELDS_VALID} AS valid, {_FIELDS_TYPED} FROM unquoted
"""
UNION_BRANCH_FEEDS_SQL = f"SELECT * EXCLUDE (valid) FROM ({UPLOAD_LINES}) WHERE valid"


def load_branch_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the branches' CSV uploads into one table and quarantine invalid lines."""
    warehouse = Warehouse.scratch(spark)
    ingest.load_uploads(warehouse, read_table(spark, data_dir, "branch_files"))
    return warehouse.uploaded_sales.read().drop("line_number")


LOAD_BRANCH_FILES_SQL = (
    f"SELECT file_id, {SALE_COLUMNS} FROM ({UNION_BRANCH_FEEDS_SQL})"
)


def append_branch_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the uploads to a copy of the fact table and return the new rows with their IDs."""
    warehouse = Warehouse.scratch(spark)
    ingest.load_sales(warehouse, read_sales(spark, data_dir))
    ingest.append_uploads(warehouse, read_table(spark, data_dir, "branch_files"))
    appended = warehouse.sales.read().filter(F.col("file_id").isNotNull())
    return appended.select("file_id", "line_number", "id", *SALE_FIELDS)


APPEND_BRANCH_FILES_SQL = f"""
    WITH lines AS ({UNION_BRANCH_FEEDS_SQL}), blocks AS (
        SELECT file_id, sum(max(line_number)) OVER (ORDER BY file_id) - max(line_number) AS used
        FROM lines GROUP BY file_id
    )
    SELECT file_id, line_number,
           ((SELECT greatest(max(id), {ingest.FIRST_FREE_ID - 1}) FROM branch_sales)
               + used + line_number)::BIGINT AS id,
           {SALE_COLUMNS}
    FROM lines JOIN blocks USING (file_id)
"""


def enrich_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate till lines and enrich them with city, category and list price."""
    lines, branches, products = _read_till_tables(spark, data_dir)
    return tills.enrich_lines(tills.deduplicate_lines(lines), branches, products)


ENRICH_SALES_SQL = """
    SELECT DISTINCT t.*, city, category, unit_price
    FROM till_lines t LEFT JOIN branches USING (branch_id) LEFT JOIN products USING (product_id)
"""


def price_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and remaining stock for each till line, or null where an input is missing."""
    priced_lines = tills.price_lines(enrich_sales(spark, data_dir))
    return priced_lines.select("line_id", "revenue", "stock_remaining")


PRICE_ORDER_LINES_SQL = f"""
    SELECT line_id,
           (sign(paid) * (cents + (rest > 500 OR (rest = 500 AND cents % 2 = 1))::INT))
               ::DECIMAL(18,0) * 0.01 AS revenue,
           if(opening_stock < units_sold, 0, opening_stock - units_sold) AS stock_remaining
    FROM (
        SELECT *, units_sold * (unit_price * 100)::HUGEINT * (price_factor * 1000)::HUGEINT AS paid,
               abs(paid) // 1000 AS cents, abs(paid) % 1000 AS rest
        FROM ({ENRICH_SALES_SQL})
    )
"""


def load_till_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price the till lines and overwrite the fact table with them."""
    warehouse = Warehouse.scratch(spark)
    ingest.load_till_lines(warehouse, *_read_till_tables(spark, data_dir))
    return warehouse.sales.read().select("id", *SALE_FIELDS)


LOAD_TILL_LINES_SQL = f"""
    SELECT * FROM (
        SELECT line_id AS id, branch_id, city, product_id, category, units_sold, revenue,
               stock_remaining, sold_at::DATE AS sale_date
        FROM ({ENRICH_SALES_SQL}) JOIN ({PRICE_ORDER_LINES_SQL}) USING (line_id)
    )
    WHERE COLUMNS(*) IS NOT NULL
"""


def load_all_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the feed, uploads and till lines into a single copy of the fact table."""
    warehouse = Warehouse.scratch(spark)
    ingest.load_sales(warehouse, read_sales(spark, data_dir))
    ingest.merge_feed(warehouse, read_table(spark, data_dir, "branch_feed"))
    ingest.append_uploads(warehouse, read_table(spark, data_dir, "branch_files"))
    ingest.append_till_lines(warehouse, *_read_till_tables(spark, data_dir))
    return warehouse.sales.read().select(
        *feed.lineage_columns(), "line_number", "id", *SALE_FIELDS
    )


LOAD_ALL_SOURCES_SQL = f"""
    WITH fed AS (
        SELECT 'sales' AS source, id AS source_id, NULL::BIGINT AS line_number, id, {SALE_COLUMNS}
        FROM ({UPSERT_FEED_SQL})
    ), with_uploads AS (
        FROM fed
        UNION ALL SELECT 'upload', * FROM ({APPEND_BRANCH_FILES_SQL.replace("branch_sales", "fed")})
    )
    FROM with_uploads
    UNION ALL
    SELECT 'till', id, NULL,
           (SELECT greatest(max(id), {ingest.FIRST_FREE_ID - 1}) FROM with_uploads)
               + row_number() OVER (ORDER BY id),
           {SALE_COLUMNS}
    FROM ({LOAD_TILL_LINES_SQL})
"""


def feed_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly branch revenue before and after the feed, with a breakdown of the change."""
    records = read_table(spark, data_dir, "branch_feed")
    return feed.compute_restatements(read_sales(spark, data_dir), records)


FEED_RESTATEMENTS_SQL = f"""
    WITH states AS (
        SELECT id, branch_id, {MONTH_START} AS month_start, revenue, is_after,
               count(*) OVER (PARTITION BY id) = 1 AS is_new,
               count(*) OVER (PARTITION BY id, branch_id, month_start) = 2 AS stays
        FROM (
            SELECT id, branch_id, sale_date, revenue, false AS is_after FROM branch_sales
            UNION ALL SELECT id, branch_id, sale_date, revenue, true FROM ({UPSERT_FEED_SQL})
        )
    )
    SELECT branch_id, month_start, coalesce(COLUMNS('revenue'), 0)::DECIMAL(28,2)
    FROM (
        SELECT branch_id, month_start, sum(revenue) FILTER (NOT is_after) AS revenue_before,
               sum(revenue) FILTER (is_new) AS added_revenue,
               sum(if(is_after, revenue, -revenue)) FILTER (stays) AS corrected_revenue,
               sum(revenue) FILTER (is_after AND NOT stays AND NOT is_new) AS moved_in_revenue,
               sum(revenue) FILTER (NOT is_after AND NOT stays) AS moved_out_revenue,
               sum(revenue) FILTER (is_after) AS revenue_after
        FROM states GROUP BY 1, 2
    )
"""


def _read_till_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        read_table(spark, data_dir, name)
        for name in ("till_lines", "branches", "products")
    ]
