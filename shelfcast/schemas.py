"""Schemas of the input tables and the tables that jobs maintain."""

# A series is the sales of one product at one branch, sorted by `SERIES_ORDER`.
SERIES_KEYS = ("branch_id", "product_id")
SERIES_ORDER = ("sale_date", "id")

# An item is a series further keyed by the exact spelling of its city and category.
ITEM_KEYS = ("branch_id", "city", "product_id", "category")

# Grouping keys of the daily, weekly and monthly aggregates, in addition to the date or category.
DAILY_DIMENSIONS = ("branch_id", "city", "category")
BRANCH_WEEK_KEYS = ("year", "week_start", "branch_id", "city")
BRANCH_MONTH_KEYS = ("branch_id", "year", "month")

# The eight fields of a sale with their types, in the order in which branches send them.
SALE_FIELDS = {
    "branch_id": "string",
    "city": "string",
    "product_id": "string",
    "category": "string",
    "units_sold": "bigint",
    "revenue": "decimal(18,2)",
    "stock_remaining": "bigint",
    "sale_date": "date",
}

# Monetary totals use decimals, so results do not depend on summation order.
MONEY_TOTAL_TYPE = "decimal(28,2)"

_TYPED_FIELDS = ", ".join(f"{name} {dtype}" for name, dtype in SALE_FIELDS.items())
_TEXT_FIELDS = ", ".join(f"{name} string" for name in SALE_FIELDS)

# Input tables

BRANCH_SALES = f"id bigint, {_TYPED_FIELDS}, created_at timestamp_ntz"
BRANCH_FEED = (
    f"feed_id bigint, sale_id bigint, {_TEXT_FIELDS}, received_at timestamp_ntz"
)
BRANCH_FILES = (
    "file_id bigint, file_name string, received_at timestamp_ntz, body string"
)
TILL_LINES = """
    line_id bigint, branch_id string, product_id string, units_sold bigint,
    price_factor decimal(5,3), opening_stock bigint, sold_at timestamp_ntz,
    received_at timestamp_ntz
"""
PRODUCTS = """
    product_id string, category string, unit_price decimal(10,2), avg_units bigint,
    stock_min bigint, stock_max bigint
"""
BRANCHES = """
    branch_id string, city string, state string, region string,
    base_revenue_multiplier decimal(4,2)
"""
SEASON_FACTORS = "month_number bigint, factor decimal(4,2)"
SCENARIOS = """
    scenario_id bigint, branch_id string, category string, scenario_date date,
    lag_7_units bigint, lag_14_units bigint, rolling_7_mean double, rolling_14_mean double,
    rolling_7_std double
"""
DASHBOARD_FILTERS = (
    "filter_id bigint, start_date date, end_date date, city string, category string"
)

INPUT_TABLES = {
    "branch_sales": BRANCH_SALES,
    "branch_feed": BRANCH_FEED,
    "branch_files": BRANCH_FILES,
    "till_lines": TILL_LINES,
    "products": PRODUCTS,
    "branches": BRANCHES,
    "season_factors": SEASON_FACTORS,
    "scenarios": SCENARIOS,
    "dashboard_filters": DASHBOARD_FILTERS,
}

# Fact and summary tables

# `first_version` is the table version in which the sale first appeared. The four columns after it
# record the sale's lineage, and are null where they do not apply.
SALES_FACT = f"""
    {BRANCH_SALES}, updated_at timestamp_ntz, first_version bigint, last_feed_id bigint,
    file_id bigint, line_number bigint, line_id bigint
"""
INVENTORY_SUMMARY = f"""
    branch_id string, city string, product_id string, category string, total_units_sold bigint,
    total_revenue {MONEY_TOTAL_TYPE}, avg_daily_units double, current_stock bigint,
    stock_out_risk string, last_updated timestamp_ntz
"""
WEEKLY_AGGREGATES = f"""
    year int, week_number int, week_start date, week_end date, branch_id string, city string,
    category string, total_units bigint, total_revenue {MONEY_TOTAL_TYPE}, avg_stock double,
    transaction_count bigint, computed_at timestamp_ntz
"""
MONTHLY_AGGREGATES = f"""
    branch_id string, city string, year int, month int, category string, month_name string,
    total_units bigint, total_revenue {MONEY_TOTAL_TYPE}, avg_stock double, avg_daily_units double,
    peak_day date, peak_revenue {MONEY_TOTAL_TYPE}, computed_at timestamp_ntz
"""

# Load tracking and audit tables

UPLOADED_SALES = f"file_id bigint, line_number bigint, {_TYPED_FIELDS}"
UPLOAD_LEDGER = f"""
    file_id bigint, file_name string, loaded_lines bigint, rejected_lines bigint,
    total_units bigint, total_revenue {MONEY_TOTAL_TYPE}, loaded_at timestamp_ntz
"""
TOUCHED_ITEMS = (
    "branch_id string, city string, product_id string, category string, sale_date date"
)
REJECTED_RECORDS = f"""
    {BRANCH_FEED}, bad_field string, reason string, bad_value string, bad_fields int
"""
REJECTED_UPLOAD_LINES = """
    file_id bigint, file_name string, line_number bigint, line string, bad_field string,
    reason string
"""
REJECTED_TILL_LINES = f"{TILL_LINES}, reason string"

# Tables maintained by streaming jobs

COUNTED_TILL_LINES = "line_id bigint"
DAILY_TILL_UNITS = """
    branch_id string, sale_date date, line_count bigint, total_units bigint, late_lines bigint
"""
SALES_WINDOWS = f"""
    branch_id string, last_day date, transactions bigint, total_units bigint,
    total_revenue {MONEY_TOTAL_TYPE}, avg_daily_units double
"""
DAILY_SALES = f"""
    branch_id string, city string, category string, sale_date date, year int, month int,
    transactions bigint, units_sold bigint, revenue {MONEY_TOTAL_TYPE}, stock_remaining bigint
"""
STOCK_SPANS = f"""
    branch_id string, city string, product_id string, category string, span bigint,
    units_sold bigint, revenue {MONEY_TOTAL_TYPE}, sale_date date, selling_days int, current_stock bigint
"""
SERIES_FEATURES = """
    branch_id string, product_id string, row_count bigint, last_sale_date date,
    lag_7_units bigint, lag_14_units bigint, rolling_7_mean double, rolling_14_mean double,
    rolling_7_std double, recent array<struct<sale_date: date, id: bigint, units_sold: bigint>>
"""
SERIES_STOCK = """
    branch_id string, product_id string, highest_id bigint,
    latest struct<sale_date: date, id: bigint, stock_remaining: bigint>
"""
SHELF_COUNTS = """
    branch_id string, product_id string, sale_date date, id bigint, stock_remaining bigint
"""
STOCK_ALERT_LOG = """
    id bigint, branch_id string, product_id string, sale_date date, stock_remaining bigint,
    risk_level string, previous_level string
"""
SCENARIO_ANSWERS = "scenario_id bigint, status string, lr_units bigint, rf_units bigint"
