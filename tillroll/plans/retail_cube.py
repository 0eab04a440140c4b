"""Revenue, invoices and units for every combination of month, store, product line and customer type."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import line_amount, money, month_start
from tillroll.operators.cleaning import spelling_key

DIMENSIONS = ["month", "branch", "product_line", "customer_type"]


def sales_cube(sales: DataFrame) -> DataFrame:
    """One row per combination present of each subset of the dimensions, named in ``grouped_by``; '' is the grand total.

    Texts that differ only in case or trailing spaces are one member, in lower case; null is a member too.  The
    invoices are summed up to cells of all four dimensions first, and only the cells are summed 16 times.
    """
    texts = [spelling_key(c).alias(c) for c in DIMENSIONS[1:]]
    cells = sales.groupBy(month_start("date").alias("month"), *texts).agg(
        F.sum(line_amount()).alias("amount"), F.count("invoice_id").alias("invoices"), F.sum("quantity").alias("quantity")
    )
    named = F.concat_ws(",", *[F.when(F.grouping(c) == 0, F.lit(c)) for c in DIMENSIONS])
    cube = cells.cube(*DIMENSIONS).agg(
        named.alias("grouped_by"),
        money(F.sum("amount")).alias("total_sale"),
        F.coalesce(F.sum("invoices"), F.lit(0)).alias("invoice_count"),
        F.sum("quantity").alias("units"),
    )
    return cube.select("grouped_by", *DIMENSIONS, "total_sale", "invoice_count", "units")


def write_sales_cube(sales: DataFrame, out_path: str) -> DataFrame:
    """Write the cube as Parquet at ``out_path`` and return it as read back."""
    cube = sales_cube(sales)
    cube.write.parquet(out_path)
    return sales.sparkSession.read.parquet(out_path)
