"""Stock control queries: reorder proposals, inter-branch transfers and stockout history."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import stock
from shelfcast.queries.sql_parts import (
    SERIES_WINDOW,
    MONTH_START,
    STOCK_LEVEL,
    stock_positions_sql,
)
from shelfcast.sources.inputs import read_sales, read_table


def reorder_proposals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute reorder quantities per branch for products with less than a week of stock."""
    products = read_table(spark, data_dir, "products")
    return stock.reorder_proposals(read_sales(spark, data_dir), products)


REORDER_PROPOSALS_SQL = f"""
    SELECT branch_id, product_id, current_stock, last_sale_date, avg_daily_units, stock_out_risk,
           stock_max - greatest(current_stock, 0) AS order_units,
           (order_units * unit_price::DECIMAL(28,2))::DECIMAL(28,2) AS order_value
    FROM ({stock_positions_sql("branch_id, product_id")}) JOIN products USING (product_id)
    WHERE stock_out_risk <> 'LOW' AND stock_max > greatest(current_stock, 0)
"""


def cross_branch_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find a donor branch in the same region for each branch and product at high stockout risk."""
    branches = read_table(spark, data_dir, "branches")
    return stock.cross_branch_cover(read_sales(spark, data_dir), branches)


CROSS_BRANCH_COVER_SQL = f"""
    WITH placed AS (
        SELECT p.*, b.region
        FROM ({stock_positions_sql("branch_id, product_id")}) p LEFT JOIN branches b USING (branch_id)
    )
    SELECT needy.branch_id, needy.product_id, needy.current_stock, count(donor.branch_id) AS donors,
           first(donor.branch_id ORDER BY donor.current_stock DESC, donor.branch_id)
               AS donor_branch_id,
           max(donor.current_stock) AS donor_stock
    FROM placed needy LEFT JOIN placed donor
      ON donor.product_id = needy.product_id AND donor.region = needy.region
     AND donor.stock_out_risk = 'LOW'
    WHERE needy.stock_out_risk = 'HIGH' GROUP BY 1, 2, 3
"""


def stockout_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contiguous out-of-stock periods for each branch and product."""
    return stock.stockout_episodes(read_sales(spark, data_dir))


STOCKOUT_EPISODES_SQL = f"""
    WITH numbered AS (
        SELECT *, row_number() OVER w AS place, lead(sale_date) OVER w AS next_date
        FROM branch_sales WINDOW w AS ({SERIES_WINDOW})
    ), runs AS (
        SELECT *, place - row_number() OVER ({SERIES_WINDOW}) AS run
        FROM numbered WHERE stock_remaining <= 0
    )
    SELECT *, (restocked_date - start_date)::INT AS days_out
    FROM (
        SELECT first(id ORDER BY place) AS first_id, branch_id, product_id,
               min(sale_date) AS start_date, count(*) AS row_count,
               last(next_date ORDER BY place) AS restocked_date
        FROM runs GROUP BY branch_id, product_id, run
    )
"""


def stock_level_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the stock risk level distribution and stockout rate per branch and month."""
    return stock.stock_level_trend(read_sales(spark, data_dir))


STOCK_LEVEL_TREND_SQL = f"""
    SELECT *, lag(stockout_rate) OVER (PARTITION BY branch_id ORDER BY month_start)
              AS prev_stockout_rate
    FROM (
        SELECT branch_id, {MONTH_START} AS month_start,
               count(*) FILTER (stock_remaining < 10) AS critical_rows,
               count(*) FILTER (stock_remaining BETWEEN 10 AND 24) AS high_rows,
               count(*) FILTER (stock_remaining BETWEEN 25 AND 49) AS medium_rows,
               count(*) FILTER (stock_remaining >= 50) AS low_rows,
               avg((stock_remaining <= 0)::INT) AS stockout_rate
        FROM branch_sales GROUP BY 1, 2
    )
"""


def alert_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often each stock risk level was followed by a stockout within a week."""
    return stock.alert_hit_rate(read_sales(spark, data_dir))


ALERT_HIT_RATE_SQL = f"""
    SELECT category, {STOCK_LEVEL} AS risk_level, count(*) AS judged_rows,
           count(*) FILTER (hit) AS hits, avg(hit::INT) AS hit_rate
    FROM (
        SELECT *, EXISTS (
            SELECT 1 FROM branch_sales o
            WHERE o.branch_id = s.branch_id AND o.product_id = s.product_id
              AND o.stock_remaining <= 0 AND o.sale_date BETWEEN s.sale_date AND s.sale_date + 7
              AND (o.sale_date > s.sale_date OR o.id > s.id)
        ) AS hit
        FROM branch_sales s
        WHERE stock_remaining > 0 AND sale_date <= (SELECT max(sale_date) FROM branch_sales) - 7
    )
    GROUP BY 1, 2
"""


def month_end_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-end stock and its value at list price for each branch."""
    products = read_table(spark, data_dir, "products")
    return stock.month_end_stock(read_sales(spark, data_dir), products)


MONTH_END_STOCK_SQL = f"""
    WITH spans AS (
        SELECT branch_id, product_id, min({MONTH_START}) AS opened,
               max(max(sale_date)) OVER () AS latest
        FROM branch_sales GROUP BY 1, 2
    ), ends AS (
        SELECT branch_id, product_id,
               last_day(unnest(generate_series(opened, latest, INTERVAL 1 MONTH))) AS month_end
        FROM spans
    ), counts AS (
        SELECT branch_id, product_id, month_end,
               greatest(last(stock_remaining ORDER BY sale_date, id), 0) AS stock
        FROM ends JOIN branch_sales USING (branch_id, product_id)
        WHERE sale_date <= month_end GROUP BY 1, 2, 3
    )
    SELECT branch_id, month_end, count(*) AS products_tracked,
           count(*) FILTER (stock = 0) AS products_out, sum(stock)::BIGINT AS stock_units,
           coalesce(sum(stock * unit_price::DECIMAL(28,2)), 0)::DECIMAL(28,2) AS stock_value
    FROM counts LEFT JOIN products USING (product_id) GROUP BY 1, 2
"""
