"""Grouped revenue, invoice and unit summaries of the invoice table.

Every summary is one ``groupBy().agg()``: a partial aggregate per task, one shuffle of at most
(tasks x groups) rows, and a final aggregate.  The dimensions (stores, cities, lines, payment
methods, calendar parts) stay small however many invoices there are, so the shuffle does not grow
with the data and a store holding a third of the rows is combined map-side.

Conventions: revenue is the exact decimal sum of ``unit_price * quantity`` rounded half away
from zero (to cents or to whole units, as each analysis says); an invoice count is the number of
rows with a non-null invoice id, not made distinct; text keys are exact, nulls form a group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import (
    hour_of,
    line_amount,
    matches_text,
    money,
    month_number,
    weekday_name,
)
from tillroll.operators.aggregates import summarize
from tillroll.plans.invoice_totals import from_totals
from tillroll.plans.sqltext import AMOUNT
from tillroll.plans.sqltext import money as sql_money


def revenue(places: int = 2) -> Column:
    """Exact revenue of the group rounded to ``places``, as a double."""
    return money(F.sum("amount"), places)


def invoices() -> Column:
    """Rows with a non-null invoice id."""
    return F.sum("invoices")


def units() -> Column:
    """Sum of the non-null quantities."""
    return F.sum("units")


@from_totals("branch")
def sales_total(sales: DataFrame) -> DataFrame:
    """Total revenue over all invoices; one row, null when nothing has a price and a quantity."""
    return summarize(sales, [], {"total_sale": revenue(2)})


SALES_TOTAL_SQL = f"""
SELECT {sql_money(f"sum({AMOUNT})")} AS total_sale FROM supermarket_sales
"""


@from_totals("branch")
def sales_by_branch(sales: DataFrame) -> DataFrame:
    """Total revenue per store, highest first."""
    return sales.groupBy("branch").agg(revenue(2).alias("total_sale")).orderBy(F.desc("total_sale"))


SALES_BY_BRANCH_SQL = f"""
SELECT branch, {sql_money(f"sum({AMOUNT})")} AS total_sale
FROM supermarket_sales GROUP BY branch ORDER BY total_sale DESC
"""


@from_totals("branch", "date")
def sales_by_branch_month(sales: DataFrame) -> DataFrame:
    """Revenue per store and month number (years pooled), highest first."""
    return (
        sales.groupBy("branch", month_number("date").alias("month"))
        .agg(revenue(2).alias("total_sale"))
        .orderBy(F.desc("total_sale"))
    )


SALES_BY_BRANCH_MONTH_SQL = f"""
SELECT branch, month(date) AS month, {sql_money(f"sum({AMOUNT})")} AS total_sale
FROM supermarket_sales GROUP BY branch, month(date) ORDER BY total_sale DESC
"""


@from_totals("branch", "date")
def sales_orders_by_branch_month(sales: DataFrame) -> DataFrame:
    """Invoice count per store and month number, busiest first."""
    return (
        sales.groupBy("branch", month_number("date").alias("month"))
        .agg(invoices().alias("total_order"))
        .orderBy(F.desc("total_order"))
    )


SALES_ORDERS_BY_BRANCH_MONTH_SQL = """
SELECT branch, month(date) AS month, count(invoice_id) AS total_order
FROM supermarket_sales GROUP BY branch, month(date) ORDER BY total_order DESC
"""


@from_totals("product_line")
def sales_product_line_summary(sales: DataFrame) -> DataFrame:
    """Revenue and invoice count per product line."""
    return (
        sales.groupBy("product_line")
        .agg(revenue(2).alias("total_sale"), invoices().alias("total_order"))
        .orderBy("product_line")
    )


SALES_PRODUCT_LINE_SUMMARY_SQL = f"""
SELECT product_line, {sql_money(f"sum({AMOUNT})")} AS total_sale, count(invoice_id) AS total_order
FROM supermarket_sales GROUP BY product_line ORDER BY product_line NULLS FIRST
"""


@from_totals("branch", "payment")
def sales_branch_payment_mix(sales: DataFrame, branch: str = "A") -> DataFrame:
    """Invoice count per payment method within one store (matched ignoring case and trailing spaces)."""
    return (
        sales.where(matches_text("branch", branch))
        .groupBy("payment")
        .agg(invoices().alias("count_invoice"))
    )


SALES_BRANCH_PAYMENT_MIX_SQL = """
SELECT payment, count(invoice_id) AS count_invoice
FROM supermarket_sales WHERE lower(rtrim(branch)) = 'a' GROUP BY payment
"""


@from_totals("hour")
def sales_orders_by_hour(sales: DataFrame) -> DataFrame:
    """Invoice count per hour of day, busiest first."""
    return (
        sales.groupBy(hour_of("hour").alias("hour"))
        .agg(invoices().alias("count_order"))
        .orderBy(F.desc("count_order"))
    )


SALES_ORDERS_BY_HOUR_SQL = """
SELECT TRY_CAST(substr(time, 1, 2) AS BIGINT) AS hour, count(invoice_id) AS count_order
FROM supermarket_sales GROUP BY 1 ORDER BY count_order DESC
"""


@from_totals("product_line")
def sales_quantity_by_line(sales: DataFrame) -> DataFrame:
    """Units sold per product line, most first."""
    return sales.groupBy("product_line").agg(units().alias("qty_sold")).orderBy(F.desc("qty_sold"))


SALES_QUANTITY_BY_LINE_SQL = """
SELECT product_line, CAST(sum(quantity) AS BIGINT) AS qty_sold
FROM supermarket_sales GROUP BY product_line ORDER BY qty_sold DESC
"""


@from_totals("customer_type")
def sales_by_customer_type(sales: DataFrame) -> DataFrame:
    """Revenue per customer type."""
    return sales.groupBy("customer_type").agg(revenue(2).alias("total_sale"))


SALES_BY_CUSTOMER_TYPE_SQL = f"""
SELECT customer_type, {sql_money(f"sum({AMOUNT})")} AS total_sale
FROM supermarket_sales GROUP BY customer_type
"""


@from_totals("city", "branch")
def sales_city_branch_summary(sales: DataFrame) -> DataFrame:
    """Revenue and invoice count per city and store."""
    return summarize(sales, ["city", "branch"], {"total_sales": revenue(2), "no_of_invoice": invoices()})


SALES_CITY_BRANCH_SUMMARY_SQL = f"""
SELECT city, branch, {sql_money(f"sum({AMOUNT})")} AS total_sales, count(invoice_id) AS no_of_invoice
FROM supermarket_sales GROUP BY city, branch
"""


@from_totals("branch", "date")
def sales_monthly_trend(sales: DataFrame) -> DataFrame:
    """Whole-unit revenue per store and month number, by store then month."""
    return (
        sales.groupBy("branch", month_number("date").alias("month"))
        .agg(revenue(0).alias("monthly_sale"))
        .orderBy("branch", "month")
    )


SALES_MONTHLY_TREND_SQL = f"""
SELECT branch, month(date) AS month, {sql_money(f"sum({AMOUNT})", 0)} AS monthly_sale
FROM supermarket_sales GROUP BY branch, month(date) ORDER BY branch NULLS FIRST, month NULLS FIRST
"""


@from_totals("city", "product_line")
def sales_by_city_line(sales: DataFrame) -> DataFrame:
    """Whole-unit revenue per city and product line, highest first."""
    return (
        sales.groupBy("city", "product_line")
        .agg(revenue(0).alias("total_sale"))
        .orderBy(F.desc("total_sale"))
    )


SALES_BY_CITY_LINE_SQL = f"""
SELECT city, product_line, {sql_money(f"sum({AMOUNT})", 0)} AS total_sale
FROM supermarket_sales GROUP BY city, product_line ORDER BY total_sale DESC
"""


@from_totals("product_line", "gender", "quantity")
def sales_bulk_by_gender(
    sales: DataFrame, line: str = "Electronic accessories", min_quantity: int = 5
) -> DataFrame:
    """Whole-unit revenue per gender for one product line at or above a quantity."""
    return (
        sales.where(matches_text("product_line", line) & (F.col("quantity") >= min_quantity))
        .groupBy("gender")
        .agg(revenue(0).alias("total_sale"))
    )


SALES_BULK_BY_GENDER_SQL = f"""
SELECT gender, {sql_money(f"sum({AMOUNT})", 0)} AS total_sale
FROM supermarket_sales
WHERE lower(rtrim(product_line)) = 'electronic accessories' AND quantity >= 5
GROUP BY gender
"""


@from_totals("product_line", "gender", "quantity")
def sales_bulk_by_gender_strict(sales: DataFrame, line: str = "Electronic accessories") -> DataFrame:
    """Whole-unit revenue per gender for one product line with quantity strictly above five."""
    return sales_bulk_by_gender(sales, line=line, min_quantity=6)


SALES_BULK_BY_GENDER_STRICT_SQL = f"""
SELECT gender, {sql_money(f"sum({AMOUNT})", 0)} AS total_sale
FROM supermarket_sales
WHERE lower(rtrim(product_line)) = 'electronic accessories' AND quantity > 5
GROUP BY gender
"""


@from_totals("product_line")
def sales_profit_by_line(sales: DataFrame) -> DataFrame:
    """Profit per product line: the sum of per-row ``amount - cogs`` rounded to cents."""
    return sales.groupBy("product_line").agg(F.sum("profit").cast("double").alias("total_profit"))


SALES_PROFIT_BY_LINE_SQL = f"""
SELECT product_line, CAST(sum(round({AMOUNT} - cogs, 2)) AS DOUBLE) AS total_profit
FROM supermarket_sales GROUP BY product_line
"""


@from_totals("branch", "city")
def sales_orders_by_branch_city(sales: DataFrame) -> DataFrame:
    """Invoice count per store and city, busiest first."""
    return (
        sales.groupBy("branch", "city").agg(invoices().alias("total_order")).orderBy(F.desc("total_order"))
    )


SALES_ORDERS_BY_BRANCH_CITY_SQL = """
SELECT branch, city, count(invoice_id) AS total_order
FROM supermarket_sales GROUP BY branch, city ORDER BY total_order DESC
"""


@from_totals("gender")
def sales_gender_summary(sales: DataFrame) -> DataFrame:
    """Revenue, invoices and units per gender, highest revenue first."""
    measures = {"total_sale": revenue(2), "total_order": invoices(), "total_quantity": units()}
    return summarize(sales, ["gender"], measures).orderBy(F.desc("total_sale"))


SALES_GENDER_SUMMARY_SQL = f"""
SELECT gender, {sql_money(f"sum({AMOUNT})")} AS total_sale, count(invoice_id) AS total_order,
       CAST(sum(quantity) AS BIGINT) AS total_quantity
FROM supermarket_sales GROUP BY gender ORDER BY total_sale DESC
"""


@from_totals("product_line", "gender")
def sales_orders_by_line_gender(sales: DataFrame) -> DataFrame:
    """Invoice count per product line and gender, busiest first."""
    return (
        sales.groupBy("product_line", "gender")
        .agg(invoices().alias("total_order"))
        .orderBy(F.desc("total_order"))
    )


SALES_ORDERS_BY_LINE_GENDER_SQL = """
SELECT product_line, gender, count(invoice_id) AS total_order
FROM supermarket_sales GROUP BY product_line, gender ORDER BY total_order DESC
"""


@from_totals("payment")
def sales_by_payment(sales: DataFrame) -> DataFrame:
    """Whole-unit revenue per payment method, highest first."""
    return sales.groupBy("payment").agg(revenue(0).alias("total_sale")).orderBy(F.desc("total_sale"))


SALES_BY_PAYMENT_SQL = f"""
SELECT payment, {sql_money(f"sum({AMOUNT})", 0)} AS total_sale
FROM supermarket_sales GROUP BY payment ORDER BY total_sale DESC
"""


@from_totals("customer_type", "gender")
def sales_orders_by_type_gender(sales: DataFrame) -> DataFrame:
    """Invoice count per customer type and gender, by customer type."""
    return (
        sales.groupBy("customer_type", "gender")
        .agg(invoices().alias("no_of_ord"))
        .orderBy("customer_type")
    )


SALES_ORDERS_BY_TYPE_GENDER_SQL = """
SELECT customer_type, gender, count(invoice_id) AS no_of_ord
FROM supermarket_sales GROUP BY customer_type, gender ORDER BY customer_type NULLS FIRST
"""


@from_totals("product_line", "gender")
def sales_line_orders_by_gender(sales: DataFrame, line: str = "Health and beauty") -> DataFrame:
    """Invoice count per gender within one product line."""
    return (
        sales.where(matches_text("product_line", line))
        .groupBy("gender")
        .agg(invoices().alias("count_invoice"))
    )


SALES_LINE_ORDERS_BY_GENDER_SQL = """
SELECT gender, count(invoice_id) AS count_invoice
FROM supermarket_sales WHERE lower(rtrim(product_line)) = 'health and beauty' GROUP BY gender
"""


@from_totals("date", "hour")
def sales_hour_weekday_heatmap(sales: DataFrame) -> DataFrame:
    """Invoices and revenue per weekday and hour of day, for staffing; cells add up to the totals."""
    return sales.groupBy(weekday_name("date").alias("weekday"), hour_of("hour").alias("hour")).agg(
        invoices().alias("invoices"), revenue(2).alias("total_sale")
    )


SALES_HOUR_WEEKDAY_HEATMAP_SQL = f"""
SELECT dayname(date) AS weekday, TRY_CAST(substr(time, 1, 2) AS BIGINT) AS hour,
       count(invoice_id) AS invoices, {sql_money(f"sum({AMOUNT})")} AS total_sale
FROM supermarket_sales GROUP BY 1, 2
"""


def sales_refunds_by_branch_line(sales: DataFrame) -> DataFrame:
    """Refunds per store and product line: rows with a negative amount, their value, and the gross
    (positive) sales beside them, to the cent; for following up returns by store."""
    a = line_amount()
    return summarize(
        sales,
        ["branch", "product_line"],
        {
            "refund_rows": F.count_if(a < 0),
            "refund_value": money(F.sum(F.when(a < 0, a)), 2),
            "gross_sale": money(F.sum(F.when(a > 0, a)), 2),
        },
    )


SALES_REFUNDS_BY_BRANCH_LINE_SQL = f"""
SELECT branch, product_line, count(*) FILTER (WHERE {AMOUNT} < 0) AS refund_rows,
       {sql_money(f"sum(CASE WHEN {AMOUNT} < 0 THEN {AMOUNT} END)")} AS refund_value,
       {sql_money(f"sum(CASE WHEN {AMOUNT} > 0 THEN {AMOUNT} END)")} AS gross_sale
FROM supermarket_sales GROUP BY branch, product_line
"""
