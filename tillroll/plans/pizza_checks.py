"""Data checks on the restaurant tables: orphan lines, empty orders, missing prices, repeated ids.

Ids compare exactly (case and trailing spaces matter), because a line whose id differs from the
menu's only by case is still a line the menu join will lose.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.quality import duplicate_keys, null_rows, orphans
from tillroll.sources.tables import PizzaTables


def pizza_orphan_lines(t: PizzaTables) -> DataFrame:
    """Order lines whose pizza id is missing or not on the menu."""
    return orphans(t.lines.select("order_id", "pizza_id"), t.menu, "pizza_id")


PIZZA_ORPHAN_LINES_SQL = """
SELECT od.order_id, od.pizza_id FROM order_details od
WHERE NOT EXISTS (SELECT 1 FROM pizzas p WHERE p.pizza_id = od.pizza_id)
"""


def pizza_empty_orders(t: PizzaTables) -> DataFrame:
    """Orders with no order lines; an order delivered twice appears twice."""
    return orphans(t.orders.select("order_id"), t.lines, "order_id")


PIZZA_EMPTY_ORDERS_SQL = """
SELECT o.order_id FROM pizza_orders o
WHERE NOT EXISTS (SELECT 1 FROM order_details od WHERE od.order_id = o.order_id)
"""


def pizza_unknown_ids(t: PizzaTables) -> DataFrame:
    """The pizza id of every order line that does not match the menu; repeats kept."""
    return pizza_orphan_lines(t).select("pizza_id")


PIZZA_UNKNOWN_IDS_SQL = """
SELECT od.pizza_id FROM order_details od
WHERE NOT EXISTS (SELECT 1 FROM pizzas p WHERE p.pizza_id = od.pizza_id)
"""


def pizza_missing_prices(t: PizzaTables) -> DataFrame:
    """Menu items without a price."""
    return null_rows(t.menu, ["price"]).select("pizza_id", "price")


PIZZA_MISSING_PRICES_SQL = """
SELECT pizza_id, price FROM pizzas WHERE price IS NULL
"""


def pizza_multi_line_orders(t: PizzaTables) -> DataFrame:
    """Order ids on more than one order line, with the number of lines."""
    return duplicate_keys(t.lines.select("order_id"), ["order_id"], dealt=t.dealt)


PIZZA_MULTI_LINE_ORDERS_SQL = """
SELECT order_id, count(*) AS occurrence_count FROM order_details GROUP BY order_id HAVING count(*) > 1
"""


def pizza_duplicate_menu_ids(t: PizzaTables) -> DataFrame:
    """Menu item ids entered more than once."""
    return duplicate_keys(t.menu.select("pizza_id"), ["pizza_id"])


PIZZA_DUPLICATE_MENU_IDS_SQL = """
SELECT pizza_id, count(*) AS occurrence_count FROM pizzas GROUP BY pizza_id HAVING count(*) > 1
"""


def pizza_order_count(t: PizzaTables) -> DataFrame:
    """Number of distinct orders; repeated deliveries count once, orders without lines count."""
    return t.orders.agg(F.count_distinct("order_id").alias("total_ord"))


PIZZA_ORDER_COUNT_SQL = """
SELECT count(DISTINCT order_id) AS total_ord FROM pizza_orders
"""
