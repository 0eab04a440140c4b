"""Ratios and rates of the invoice table: averages per invoice, per unit, per day and per hour.

A ratio is formed from exact group totals in one aggregation and divided afterwards, so the
quotient never depends on partitioning.  Money ratios are rounded half away from zero; integer
ratios (units per invoice, invoices per hour, mean quantity) truncate toward zero; a zero or
null divisor gives null rather than failing the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import month_number
from tillroll.operators.aggregates import rate_over_span, ratios
from tillroll.plans.invoice_totals import from_totals
from tillroll.plans.sqltext import AMOUNT, money_ratio


def _money_per_invoice(sales: DataFrame, key: str, out: str) -> DataFrame:
    return ratios(sales, [key], {out: (F.sum("amount"), F.sum("invoices"), 2)})


@from_totals("date")
def sales_monthly_kpis(sales: DataFrame) -> DataFrame:
    """Per month number: revenue per unit (aup), revenue per invoice (apt), units per invoice (upt)."""
    revenue, units, invoices = F.sum("amount"), F.sum("units"), F.sum("invoices")
    specs = {"aup": (revenue, units, 2), "apt": (revenue, invoices, 2), "upt": (units, invoices, None)}
    return ratios(sales, [month_number("date").alias("month")], specs).orderBy("month")


SALES_MONTHLY_KPIS_SQL = f"""
WITH t AS (
  SELECT month(date) AS month, sum({AMOUNT}) AS s, sum(quantity) AS u, count(invoice_id) AS n
  FROM supermarket_sales GROUP BY month(date)
)
SELECT month, {money_ratio("s", "u", 2)} AS aup, {money_ratio("s", "n", 2)} AS apt,
       CAST(u AS BIGINT) // NULLIF(n, 0) AS upt
FROM t ORDER BY month NULLS FIRST
"""


@from_totals("hour")
def sales_avg_orders_per_hour(sales: DataFrame) -> DataFrame:
    """Invoices per hour over the hours the data spans (hour boundaries crossed), all days pooled."""
    return rate_over_span(sales, F.sum("invoices"), "hour", "hour", out="avg_orders_per_hour")


SALES_AVG_ORDERS_PER_HOUR_SQL = """
SELECT count(invoice_id) // NULLIF(TRY_CAST(substr(max(time), 1, 2) AS BIGINT)
                                   - TRY_CAST(substr(min(time), 1, 2) AS BIGINT), 0)
       AS avg_orders_per_hour
FROM supermarket_sales
"""


@from_totals("branch")
def sales_avg_order_by_branch(sales: DataFrame) -> DataFrame:
    """Average revenue per invoice row in each store, to the cent."""
    return _money_per_invoice(sales, "branch", "avg_per_ord")


SALES_AVG_ORDER_BY_BRANCH_SQL = f"""
SELECT branch, {money_ratio(f"sum({AMOUNT})", "count(invoice_id)", 2)} AS avg_per_ord
FROM supermarket_sales GROUP BY branch
"""


@from_totals("city")
def sales_avg_order_by_city(sales: DataFrame) -> DataFrame:
    """Average revenue per invoice row in each city, to the cent."""
    return _money_per_invoice(sales, "city", "avg_sale")


SALES_AVG_ORDER_BY_CITY_SQL = f"""
SELECT city, {money_ratio(f"sum({AMOUNT})", "count(invoice_id)", 2)} AS avg_sale
FROM supermarket_sales GROUP BY city
"""


@from_totals("branch", "product_line")
def sales_avg_by_branch_line(sales: DataFrame) -> DataFrame:
    """Mean of the cent-rounded invoice amounts per store and line, to whole units."""
    return ratios(sales, ["branch", "product_line"], {"avg_sale": (F.sum("amount"), F.sum("amounts"), 0)}).orderBy("branch")


SALES_AVG_BY_BRANCH_LINE_SQL = f"""
SELECT branch, product_line,
       {money_ratio(f"sum(round({AMOUNT}, 2))", f"count(round({AMOUNT}, 2))", 0)} AS avg_sale
FROM supermarket_sales GROUP BY branch, product_line ORDER BY branch NULLS FIRST
"""


def _daily_average(sales: DataFrame, inclusive: bool) -> DataFrame:
    return rate_over_span(sales, F.sum("amount"), "date", "day", out="avg_day_sale", by=["branch"], places=0, inclusive=inclusive)


@from_totals("branch", "date")
def sales_avg_daily_by_branch(sales: DataFrame) -> DataFrame:
    """Store revenue divided by the days between its first and last sale (null for a single day)."""
    return _daily_average(sales, inclusive=False)


SALES_AVG_DAILY_BY_BRANCH_SQL = f"""
SELECT branch, {money_ratio(f"sum({AMOUNT})", "date_diff('day', min(date), max(date))", 0)} AS avg_day_sale
FROM supermarket_sales GROUP BY branch
"""


@from_totals("branch", "date")
def sales_avg_daily_inclusive(sales: DataFrame) -> DataFrame:
    """Store revenue per calendar day covered, counting both the first and the last day."""
    return _daily_average(sales, inclusive=True)


SALES_AVG_DAILY_INCLUSIVE_SQL = f"""
SELECT branch, {money_ratio(f"sum({AMOUNT})", "date_diff('day', min(date), max(date)) + 1", 0)} AS avg_day_sale
FROM supermarket_sales GROUP BY branch
"""


@from_totals("customer_type")
def sales_avg_quantity_by_type(sales: DataFrame) -> DataFrame:
    """Whole-number mean quantity per customer type, truncated toward zero."""
    return ratios(sales, ["customer_type"], {"avg_quant": (F.sum("units"), F.sum("quantities"), None)})


SALES_AVG_QUANTITY_BY_TYPE_SQL = """
SELECT customer_type, CAST(sum(quantity) AS BIGINT) // NULLIF(count(quantity), 0) AS avg_quant
FROM supermarket_sales GROUP BY customer_type
"""


@from_totals("branch", "customer_type")
def sales_customer_type_basket_by_branch(sales: DataFrame) -> DataFrame:
    """Units and revenue per invoice for each customer type in each store, to size loyalty offers."""
    invoices = F.sum("invoices")
    specs = {"units_per_invoice": (F.sum("units"), invoices, 2), "revenue_per_invoice": (F.sum("amount"), invoices, 2)}
    return ratios(sales, ["branch", "customer_type"], specs, keep={"invoice_count": invoices})


SALES_CUSTOMER_TYPE_BASKET_BY_BRANCH_SQL = f"""
SELECT branch, customer_type, count(invoice_id) AS invoice_count,
       {money_ratio("sum(quantity)", "count(invoice_id)", 2)} AS units_per_invoice,
       {money_ratio(f"sum({AMOUNT})", "count(invoice_id)", 2)} AS revenue_per_invoice
FROM supermarket_sales GROUP BY branch, customer_type
"""
