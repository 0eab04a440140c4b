"""Clean invoices and order lines, with everything else set aside and the reason given."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.cleaning import merge_spellings, set_aside, spelling_key
from tillroll.operators.joins import broadcast_dimension, deal, tasks_for
from tillroll.sources.tables import PizzaTables

INVOICE_TEXTS = ["branch", "city", "customer_type", "gender", "product_line", "payment"]


def deliveries_by_id(sales: DataFrame) -> DataFrame:
    """Each delivery once, with spellings merged; ``__repeated`` says whether its invoice id is on others too."""
    place = F.when(F.col("invoice_id").isNull(), F.xxhash64(*sales.columns)).otherwise(F.xxhash64("invoice_id"))
    merged = merge_spellings(sales, INVOICE_TEXTS).withColumn("__place", place)
    deliveries = deal(merged, tasks_for(sales), "__place").distinct()
    alike = F.count("invoice_id").over(Window.partitionBy("__place", "invoice_id"))
    return deliveries.withColumn("__repeated", alike > 1)


def clean_invoices(sales: DataFrame, out_path: str) -> DataFrame:
    """Write and return the clean invoices: spellings merged, each delivery once, rows that fail a check set aside.

    Set aside are rows without price, quantity or invoice id, with a negative price or quantity, and all rows of
    an invoice id that is on two or more.  Whole rows are shuffled once, by invoice id; rows without one are spread
    by their other columns.
    """
    checked = deliveries_by_id(sales)
    checks = {
        "no_unit_price": F.col("unit_price").isNull(),
        "no_quantity": F.col("quantity").isNull(),
        "no_invoice_id": F.col("invoice_id").isNull(),
        "negative_unit_price": F.col("unit_price") < 0,
        "negative_quantity": F.col("quantity") < 0,
        "repeated_invoice_id": F.col("__repeated"),
    }
    return set_aside(checked.select(*sales.columns, "__repeated"), checks, out_path).select(*sales.columns)


def clean_order_lines(t: PizzaTables, out_path: str) -> DataFrame:
    """Write and return the clean order lines: each line once, menu ids repaired, lines without order or item set aside.

    An id that is not on the menu is replaced by the one that it equals but for case and trailing spaces, if
    exactly one does.
    """
    menu = t.menu.select("pizza_id").distinct()
    on_menu = menu.select("pizza_id", F.col("pizza_id").alias("__exact"))
    alike = menu.groupBy(spelling_key("pizza_id").alias("__key")).agg(F.count(F.lit(1)).alias("__n"), F.min("pizza_id").alias("__alike"))
    lines = t.lines.dropDuplicates(["order_details_id"])
    lines = lines.join(broadcast_dimension(on_menu), on="pizza_id", how="left")
    lines = lines.join(broadcast_dimension(alike.where("__n = 1")), spelling_key("pizza_id") == F.col("__key"), "left")
    orders = t.orders.select("order_id").distinct().withColumn("__ordered", F.lit(True))
    found = F.coalesce("__exact", "__alike")
    placed = lines.join(orders, on="order_id", how="left").withColumn("__item", found).withColumn("pizza_id", F.coalesce(found, "pizza_id"))
    checks = {
        "no_pizza_id": F.col("pizza_id").isNull(),
        "not_on_menu": F.col("pizza_id").isNotNull() & F.col("__item").isNull(),
        "no_order": F.col("__ordered").isNull(),
    }
    return set_aside(placed.select(*t.lines.columns, "__item", "__ordered"), checks, out_path).select("order_details_id", "order_id", "pizza_id", "quantity")
