"""The order-line fact table: each line with its order, menu item, recipe and revenue.

Written once, it lets later analyses scan one wide table instead of repeating the joins.  The
menu side is broadcast after a size check, so building it costs one shuffle (lines to orders).
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillroll.operators.snowflake import line_fact
from tillroll.sources.tables import PizzaTables

LINE_FACT_COLUMNS = [
    "order_details_id",
    "order_id",
    "date",
    "time",
    "pizza_id",
    "quantity",
    "size",
    "price",
    "pizza_type_id",
    "name",
    "category",
    "revenue",
]


def pizza_line_fact(t: PizzaTables) -> DataFrame:
    """Inner pairing of lines with order, menu item and recipe; ``revenue = quantity * price``."""
    return line_fact(t).select(*LINE_FACT_COLUMNS)


PIZZA_LINE_FACT_SQL = """
SELECT od.order_details_id, od.order_id, o.date, o.time, od.pizza_id, od.quantity, p.size, p.price,
       p.pizza_type_id, pt.name, pt.category, CAST(od.quantity * p.price AS DECIMAL(23,2)) AS revenue
FROM order_details od
JOIN pizza_orders o ON o.order_id = od.order_id
JOIN pizzas p ON p.pizza_id = od.pizza_id
JOIN pizza_types pt ON pt.pizza_type_id = p.pizza_type_id
"""


def write_line_fact(t: PizzaTables, out_path: str) -> DataFrame:
    """Write the fact table as Parquet at ``out_path`` and return it as read back."""
    pizza_line_fact(t).write.mode("errorifexists").parquet(out_path)
    return t.lines.sparkSession.read.parquet(out_path)
