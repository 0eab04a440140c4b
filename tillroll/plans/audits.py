"""Data-check runs: every check's flagged rows or keys in its own folder, plus a count summary.

Each check is computed once: the summary counts the rows of the written folders, which Parquet keeps
in the footers of its files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.plans import pizza_checks, retail_checks
from tillroll.plans.reports import write_results
from tillroll.sources.tables import PizzaTables

INVOICE_CHECKS = ["null_measures", "missing_invoice_id", "duplicate_invoices", "negative_measures"]


def write_checks(checks: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Write the flagged rows of each check to ``out_dir/<check>`` and their numbers to ``out_dir/summary``.

    Returns the summary ``(check, flagged)`` as read back from storage.
    """
    spark = next(iter(checks.values())).sparkSession
    written = write_results(spark, {name: (lambda flagged=flagged: flagged) for name, flagged in checks.items()}, out_dir)
    summary = written.select(F.col("analysis").alias("check"), F.col("rows").alias("flagged"))
    summary.coalesce(1).write.mode("errorifexists").parquet(f"{out_dir}/summary")
    return spark.read.parquet(f"{out_dir}/summary")


SUPERMARKET_AUDIT_SUMMARY_SQL = """
SELECT * FROM (VALUES
  ('null_measures', (SELECT count(*) FROM supermarket_sales WHERE unit_price IS NULL OR quantity IS NULL)),
  ('missing_invoice_id', (SELECT count(*) FROM supermarket_sales WHERE invoice_id IS NULL)),
  ('duplicate_invoices', (SELECT count(*) FROM (SELECT invoice_id FROM supermarket_sales
                                               GROUP BY invoice_id HAVING count(*) > 1))),
  ('negative_measures', (SELECT count(*) FROM supermarket_sales WHERE unit_price < 0 OR quantity < 0))
) AS t("check", flagged)
"""


def invoice_check_results(sales: DataFrame) -> dict[str, DataFrame]:
    """The flagged rows (or repeated keys) of each invoice check."""
    return {
        "null_measures": retail_checks.sales_null_measures(sales),
        "missing_invoice_id": retail_checks.sales_missing_invoice_id(sales),
        "duplicate_invoices": retail_checks.sales_duplicate_invoices(sales),
        "negative_measures": retail_checks.sales_negative_measures(sales),
    }


def audit_invoices(sales: DataFrame, out_dir: str) -> DataFrame:
    """Write each invoice check's flagged rows to ``out_dir/<check>`` and the counts to
    ``out_dir/summary``; return the summary as read back from storage."""
    return write_checks(invoice_check_results(sales), out_dir)


def pizza_check_results(t: PizzaTables) -> dict[str, DataFrame]:
    """The flagged rows (or repeated keys) of each restaurant check."""
    return {
        "orphan_lines": pizza_checks.pizza_orphan_lines(t),
        "empty_orders": pizza_checks.pizza_empty_orders(t),
        "missing_prices": pizza_checks.pizza_missing_prices(t),
        "multi_line_orders": pizza_checks.pizza_multi_line_orders(t),
        "duplicate_menu_ids": pizza_checks.pizza_duplicate_menu_ids(t),
    }


PIZZA_AUDIT_SUMMARY_SQL = """
SELECT * FROM (VALUES
  ('orphan_lines', (SELECT count(*) FROM order_details od
                    WHERE NOT EXISTS (SELECT 1 FROM pizzas p WHERE p.pizza_id = od.pizza_id))),
  ('empty_orders', (SELECT count(*) FROM pizza_orders o
                    WHERE NOT EXISTS (SELECT 1 FROM order_details od WHERE od.order_id = o.order_id))),
  ('missing_prices', (SELECT count(*) FROM pizzas WHERE price IS NULL)),
  ('multi_line_orders', (SELECT count(*) FROM (SELECT order_id FROM order_details
                                              GROUP BY order_id HAVING count(*) > 1))),
  ('duplicate_menu_ids', (SELECT count(*) FROM (SELECT pizza_id FROM pizzas
                                               GROUP BY pizza_id HAVING count(*) > 1)))
) AS t("check", flagged)
"""


def audit_pizza_tables(t: PizzaTables, out_dir: str) -> DataFrame:
    """Write each restaurant check's flagged rows to ``out_dir/<check>`` and the counts to
    ``out_dir/summary``; return the summary as read back from storage."""
    return write_checks(pizza_check_results(t), out_dir)
