"""DuckDB SQL fragments shared across queries."""

SALE_COLUMNS = "branch_id, city, product_id, category, units_sold, revenue, stock_remaining, sale_date"
TOTALS = "sum(units_sold)::BIGINT AS total_units, sum(revenue)::DECIMAL(28,2) AS total_revenue"
MONTH_START = "date_trunc('month', sale_date)::DATE"
WEEK_START = "date_trunc('week', sale_date)::DATE"
SERIES_WINDOW = "PARTITION BY branch_id, product_id ORDER BY sale_date, id"
STOCK_LEVEL = """
    CASE WHEN stock_remaining < 10 THEN 'CRITICAL' WHEN stock_remaining < 25 THEN 'HIGH'
         WHEN stock_remaining < 50 THEN 'MEDIUM' ELSE 'LOW' END
"""


def with_fact(sales: str, statement: str) -> str:
    """Wrap `statement` with a CTE that shadows `branch_sales` with the `sales` query's result."""
    return f"""
        FROM (
            WITH other_fact AS MATERIALIZED ({sales})
            FROM (WITH branch_sales AS (FROM other_fact) FROM ({statement}))
        )
    """


def round_half_away_sql(numerator: str, denominator: str, scale: int) -> str:
    """Build SQL that rounds a ratio half away from zero using exact integer arithmetic."""
    dividend = f"(({numerator})::DECIMAL(34,2) * 100)::HUGEINT"
    divisor = f"nullif((({denominator})::DECIMAL(34,2) * 100)::HUGEINT, 0)"
    magnitude = (
        f"(2 * abs({dividend}) * {10**scale} + abs({divisor})) // (2 * abs({divisor}))"
    )
    return f"(sign({dividend}) * sign({divisor}) * ({magnitude}))::DOUBLE / {10**scale}"


def round_half_even_sql(numerator: str, denominator: str, scale: int) -> str:
    """Build SQL that rounds a floating-point ratio half to even at `scale` decimal places."""
    quotient = f"({numerator})::DOUBLE / ({denominator})::DOUBLE"
    return f"round_even({quotient} * {10**scale}, 0) / {10**scale}"


def stock_positions_sql(group_keys: str) -> str:
    """Build SQL for `branch_sales` totals, velocity, latest stock and risk by `group_keys`."""
    return f"""
        SELECT *, CASE WHEN current_stock / greatest(avg_daily_units, 0.1) < 3 THEN 'HIGH'
                       WHEN current_stock / greatest(avg_daily_units, 0.1) < 7 THEN 'MEDIUM'
                       ELSE 'LOW' END AS stock_out_risk
        FROM (
            SELECT {group_keys}, sum(units_sold)::BIGINT AS total_units_sold,
                   sum(revenue)::DECIMAL(28,2) AS total_revenue,
                   {round_half_even_sql("sum(units_sold)", "count(DISTINCT sale_date)", 2)}
                       AS avg_daily_units,
                   last(stock_remaining ORDER BY sale_date, id) AS current_stock,
                   max(sale_date) AS last_sale_date
            FROM branch_sales GROUP BY {group_keys}
        )
    """


def monthly_aggregates(sales: str) -> str:
    """Build SQL for the monthly summary of the `sales` table."""
    return f"""
        SELECT months.*, peak_day, peak_revenue
        FROM (
            SELECT branch_id, city, year(sale_date)::INT AS year, month(sale_date)::INT AS month,
                   category, monthname(sale_date) AS month_name, {TOTALS},
                   {round_half_even_sql("sum(stock_remaining)", "count(*)", 1)} AS avg_stock,
                   {round_half_even_sql("sum(units_sold)", "count(DISTINCT sale_date)", 2)} AS avg_daily_units
            FROM {sales} GROUP BY 1, 2, 3, 4, 5, 6
        ) months JOIN ({peak_days_sql(sales)}) peaks USING (branch_id, year, month)
    """


def peak_days_sql(sales: str) -> str:
    """Build SQL for the highest-revenue day per branch and month in the `sales` table."""
    return f"""
        SELECT branch_id, year(sale_date)::INT AS year, month(sale_date)::INT AS month,
               first(sale_date ORDER BY revenue DESC, sale_date) AS peak_day,
               max(revenue)::DECIMAL(28,2) AS peak_revenue
        FROM (SELECT branch_id, sale_date, sum(revenue) AS revenue FROM {sales} GROUP BY ALL)
        GROUP BY 1, 2, 3
    """
