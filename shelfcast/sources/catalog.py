"""The four tables and two views that analysts query with ad hoc SQL.

`create_catalog` creates them as permanent objects in a metastore database, to be loaded directly.
To expose a warehouse under the same names instead, see `publishing`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfcast import schemas
from shelfcast.functions.dates import month_start
from shelfcast.functions.risk import LOW_RISK, STOCK_LEVEL_THRESHOLDS
from shelfcast.scaling.frames import union_by_name

FACT_TABLE = "branch_sales"
TABLES = {
    FACT_TABLE: schemas.BRANCH_SALES,
    "inventory_summary": schemas.INVENTORY_SUMMARY,
    "weekly_aggregates": schemas.WEEKLY_AGGREGATES,
    "monthly_aggregates": schemas.MONTHLY_AGGREGATES,
}

_STOCK_LEVEL_CASES = " ".join(
    f"WHEN stock_remaining < {limit} THEN '{level}'"
    for level, limit in STOCK_LEVEL_THRESHOLDS.items()
)

# Permanent views must be defined in SQL. These are equivalent to the reports `sales_summary`
# and `build_stock_alerts`.
VIEWS = {
    "sales_summary": """
        SELECT branch_id, city, product_id, category, sale_date, units_sold, revenue,
               stock_remaining,
               lpad(string((dayofyear(sale_date) + 6 - weekday(sale_date)) div 7), 2, '0')
                   AS week_number,
               lpad(string(month(sale_date)), 2, '0') AS month_number,
               lpad(string(year(sale_date)), 4, '0') AS year
        FROM {fact}
    """,
    "stock_alert_view": f"""
        WITH last_month AS (
            SELECT * FROM {{fact}} WHERE sale_month = (SELECT max(sale_month) FROM {{fact}})
        )
        SELECT branch_id, city, product_id, category, stock_remaining, sale_date,
               CASE {_STOCK_LEVEL_CASES} ELSE '{LOW_RISK}' END AS risk_level
        FROM last_month
        WHERE sale_date = (SELECT max(sale_date) FROM last_month)
    """,
}


def create_catalog(spark: SparkSession, database: str, location: str) -> None:
    """Create `database` and any missing tables and views, preserving existing data."""
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {qualified(database)} LOCATION {literal(location)}"
    )
    for name, schema_ddl in TABLES.items():
        spark.sql(f"""
            CREATE TABLE IF NOT EXISTS {qualified(database, name)} ({schema_ddl}) USING parquet
            {"PARTITIONED BY (sale_month date)" if name == FACT_TABLE else ""}
            LOCATION {literal(f"{location}/{name}")}
            """)
    create_views(spark, database)


def create_views(spark: SparkSession, database: str) -> None:
    """Create any missing `VIEWS` over the fact table in `database`."""
    for name, template in VIEWS.items():
        query = template.format(fact=qualified(database, FACT_TABLE))
        spark.sql(f"CREATE VIEW IF NOT EXISTS {qualified(database, name)} AS {query}")


def insert_sales(sales: DataFrame, database: str) -> None:
    """Append `sales` to the fact table of a directly loaded (not warehouse-backed) catalog."""
    df = sales.to(StructType.fromDDL(schemas.BRANCH_SALES))
    df = df.withColumn("sale_month", month_start("sale_date"))
    df.repartitionByRange(*schemas.SERIES_ORDER).write.insertInto(
        qualified(database, FACT_TABLE)
    )


def get_row_counts(spark: SparkSession, database: str) -> DataFrame:
    """Return the row count of each table and view, querying it by name."""
    object_types = {**dict.fromkeys(TABLES, "table"), **dict.fromkeys(VIEWS, "view")}
    return union_by_name(
        spark.table(qualified(database, name)).select(
            F.lit(name).alias("object_name"),
            F.lit(object_type).alias("object_type"),
            F.count("*").alias("row_count"),
        )
        for name, object_type in object_types.items()
    )


def qualified(*names: str) -> str:
    """Join `names` into a qualified, backtick-quoted SQL identifier."""
    return ".".join(f"`{name.replace('`', '``')}`" for name in names)


def literal(value: str) -> str:
    """Escape and quote `value` as a SQL string literal."""
    escaped = value.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"
