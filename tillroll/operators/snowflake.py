"""The restaurant snowflake ``orders 1--* order_details *--1 pizzas *--1 pizza_types``.

Which table a chain of joins starts from decides which unmatched rows survive, so each analysis
names its root.  The physical plan is the same for every root:

* the menu (``pizzas`` with its recipe) is a small dimension: it is broadcast and
  joined to the lines without shuffling them, so the best-selling item (a tenth of all lines)
  costs nothing extra;
* lines meet orders in one shuffle join on ``order_id`` (orders hold at most a few lines each);
* a chain rooted at the menu or the recipes is computed as matched lines plus the menu rows that
  never sold (see :func:`tillroll.operators.joins.left_join_from_small`), because Spark cannot
  broadcast the preserved side of an outer join.

Repeated rows multiply exactly as in the equivalent SQL joins.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.joins import broadcast_dimension, deal, left_join_from_small, tasks_for
from tillroll.sources.tables import PizzaTables


def by_order(t: PizzaTables) -> PizzaTables:
    """The same tables with orders and lines dealt by order id, over more tasks the more lines there are."""
    if t.dealt:
        return t
    parts = tasks_for(t.lines)
    return replace(t, orders=deal(t.orders, parts, "order_id"), lines=deal(t.lines, parts, "order_id"), dealt=True)


def menu_items(t: PizzaTables) -> DataFrame:
    """Every menu item with its recipe's name and category (``pizzas LEFT JOIN pizza_types``)."""
    recipes = t.recipes.select("pizza_type_id", "name", "category")
    return t.menu.join(broadcast_dimension(recipes), on="pizza_type_id", how="left")


def sold_lines(t: PizzaTables) -> DataFrame:
    """Lines paired with their orders; lines without an order drop out (inner join)."""
    t = by_order(t)
    return t.lines.join(t.orders, on="order_id", how="inner")


def lines_keep_unordered(t: PizzaTables) -> DataFrame:
    """Lines paired with their orders, keeping lines without an order.

    ``order_id`` is the line's order number; ``order_ref`` is the matched order's number (null when
    the line has no order).
    """
    t = by_order(t)
    orders = t.orders.withColumnRenamed("order_id", "order_ref")
    return t.lines.join(orders, t.lines["order_id"] == orders["order_ref"], "left")


def orders_with_lines(t: PizzaTables) -> DataFrame:
    """Orders paired with their lines, keeping orders without lines (``orders LEFT JOIN lines``)."""
    t = by_order(t)
    return t.orders.join(t.lines, on="order_id", how="left")


def with_items(fact: DataFrame, items: DataFrame, how: str = "inner") -> DataFrame:
    """Attach menu items to line-level rows by ``pizza_id``; ``how`` is ``inner`` or ``left``."""
    return fact.join(broadcast_dimension(items), on="pizza_id", how=how)


def line_fact(t: PizzaTables) -> DataFrame:
    """Inner pairing of each line with its order, menu item and recipe, with line revenue."""
    recipes = t.recipes.select("pizza_type_id", "name", "category")
    items = t.menu.join(broadcast_dimension(recipes), on="pizza_type_id", how="inner")
    fact = with_items(sold_lines(t), items, "inner")
    return fact.withColumn("revenue", F.col("quantity") * F.col("price"))


def menu_rooted(t: PizzaTables) -> DataFrame:
    """``pizzas LEFT JOIN lines LEFT JOIN orders LEFT JOIN pizza_types``: unsold items kept once."""
    return left_join_from_small(menu_items(t), lines_keep_unordered(t), "pizza_id")


def recipe_rooted(t: PizzaTables) -> DataFrame:
    """``pizza_types LEFT JOIN pizzas LEFT JOIN lines LEFT JOIN orders``.

    Recipes without menu items and items that never sold appear once with nulls.
    """
    recipe_items = t.recipes.select("pizza_type_id", "name", "category").join(
        t.menu, on="pizza_type_id", how="left"
    )
    return left_join_from_small(recipe_items, lines_keep_unordered(t), "pizza_id")


def order_rooted(t: PizzaTables) -> DataFrame:
    """``orders LEFT JOIN lines LEFT JOIN pizzas LEFT JOIN pizza_types``: every order kept."""
    return with_items(orders_with_lines(t), menu_items(t), "left")
