"""Data checks on the invoice table: gaps, repeated invoice ids, refunds and store coverage.

Each check returns rows or keys, never just a count, so a person can see what is wrong.  The
row checks keep all twelve columns and every repeat; the key check counts rows per invoice id,
and those without an id where they lie, so that they need no hot task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.quality import coverage, duplicate_keys, negative_rows, null_rows

MEASURES = ["unit_price", "quantity"]


def sales_null_measures(sales: DataFrame) -> DataFrame:
    """Invoice rows whose unit price or quantity is missing."""
    return null_rows(sales, MEASURES)


SALES_NULL_MEASURES_SQL = """
SELECT * FROM supermarket_sales WHERE unit_price IS NULL OR quantity IS NULL
"""


def sales_missing_invoice_id(sales: DataFrame) -> DataFrame:
    """Invoice rows without an invoice id (an empty string is an id)."""
    return null_rows(sales, ["invoice_id"])


SALES_MISSING_INVOICE_ID_SQL = """
SELECT * FROM supermarket_sales WHERE invoice_id IS NULL
"""


def sales_duplicate_invoices(sales: DataFrame) -> DataFrame:
    """Invoice ids on more than one row, compared exactly; the null id is one id."""
    return duplicate_keys(sales.select("invoice_id"), ["invoice_id"])


SALES_DUPLICATE_INVOICES_SQL = """
SELECT invoice_id, count(*) AS occurrence_count
FROM supermarket_sales GROUP BY invoice_id HAVING count(*) > 1
"""


def sales_negative_measures(sales: DataFrame) -> DataFrame:
    """Invoice rows with a negative unit price or quantity (refunds); zero passes."""
    return negative_rows(sales, MEASURES)


SALES_NEGATIVE_MEASURES_SQL = """
SELECT * FROM supermarket_sales WHERE unit_price < 0 OR quantity < 0
"""


def sales_branch_coverage(sales: DataFrame) -> DataFrame:
    """Each store's first and last sale date and, independently, earliest and latest time."""
    cov = coverage(sales, ["branch"], ["date", "time"])
    return cov.select(
        "branch",
        F.col("min_date").alias("start_date"),
        F.col("max_date").alias("end_date"),
        F.col("min_time").alias("start_time"),
        F.col("max_time").alias("end_time"),
    ).orderBy("branch")


SALES_BRANCH_COVERAGE_SQL = """
SELECT branch, min(date) AS start_date, max(date) AS end_date,
       min(time) AS start_time, max(time) AS end_time
FROM supermarket_sales GROUP BY branch ORDER BY branch NULLS FIRST
"""
