"""Restaurant planning: what is ordered together, what is used up, and how much will be sold."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import month_start
from tillroll.operators.joins import broadcast_dimension
from tillroll.operators.snowflake import by_order
from tillroll.sources.tables import PizzaTables

HISTORY_DAYS = 56  # eight of each weekday
HORIZON_DAYS = 28


def pizza_bought_together(t: PizzaTables) -> DataFrame:
    """Pairs of recipe names on the same order, with their lift: how much more often than by chance.

    Each order is reduced to its different names, at most as many as there are recipes, before they are paired.  A
    name paired with itself gives its own number of orders, so orders are gone through once.
    """
    names = t.menu.join(broadcast_dimension(t.recipes), on="pizza_type_id").select("pizza_id", "name").distinct()
    orders = t.orders.select("order_id").distinct()
    baskets = t.lines.select("order_id", "pizza_id").join(broadcast_dimension(names), on="pizza_id").groupBy("order_id").agg(F.sort_array(F.collect_set("name")).alias("names"))
    pairs = F.expr("flatten(transform(names, (a, i) -> transform(slice(names, i + 1, size(names)), b -> struct(a as name_a, b as name_b))))")
    counts = baskets.join(orders, on="order_id", how="left_semi").select(F.explode(pairs).alias("pair")).groupBy("pair.name_a", "pair.name_b").agg(F.count(F.lit(1)).alias("orders_both"))
    single = counts.where("name_a = name_b")
    a = single.select("name_a", F.col("orders_both").alias("orders_a"))
    b = single.select("name_b", F.col("orders_both").alias("orders_b"))
    paired = counts.where("name_a <> name_b").join(broadcast_dimension(a), on="name_a").join(broadcast_dimension(b), on="name_b")
    all_orders = orders.agg(F.count(F.lit(1))).scalar()
    lift = F.col("orders_both").cast("double") * all_orders / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return paired.select("name_a", "name_b", "orders_a", "orders_b", "orders_both", lift.alias("lift"))


def pizza_ingredient_usage(t: PizzaTables) -> DataFrame:
    """Portions of each ingredient per calendar month, and the orders they were for.

    A pizza is one portion of each ingredient that its recipe lists.  Rows delivered twice count once.
    """
    listed = t.recipes.select("pizza_type_id", F.explode(F.split("ingredients", ",")).alias("part")).select("pizza_type_id", F.trim("part").alias("ingredient"))
    uses = t.menu.join(broadcast_dimension(listed.where("ingredient <> ''")), on="pizza_type_id").select("pizza_id", "ingredient").distinct()
    t = by_order(t)
    orders = t.orders.distinct().select("order_id", month_start("date").alias("month"))
    sold = t.lines.distinct().join(orders, on="order_id").groupBy("order_id", "month", "pizza_id").agg(F.sum("quantity").alias("pizzas"))
    used = sold.join(broadcast_dimension(uses), on="pizza_id")
    return used.groupBy("month", "ingredient").agg(F.sum("pizzas").alias("portions"), F.count_distinct("order_id").alias("orders"))


def pizza_demand_forecast(t: PizzaTables) -> DataFrame:
    """Pizzas per day and size: the last four weeks forecast as a check, and the next four.

    A forecast is the size's mean per day over the eight weeks before, times how busy the weekday was in these
    weeks over all sizes.  The check uses only orders from before the weeks that it forecasts.  Without any sales in
    the eight weeks it is zero.  There are no rows if no order has a date.
    """
    orders = t.orders.distinct()
    last = orders.agg(F.max("date")).first()[0]
    sizes = t.menu.select("size").distinct()
    items = t.menu.select("pizza_id", "size").distinct()
    start, day = last or dt.date(2000, 1, 1), dt.timedelta(days=1)
    recent = orders.where(F.col("date") > F.lit(start - (HORIZON_DAYS + HISTORY_DAYS) * day)).select("order_id", "date")
    sold = t.lines.distinct().join(recent, on="order_id").join(broadcast_dimension(items), on="pizza_id").groupBy("date", "size").agg(F.sum("quantity").alias("sold"))

    # A day may be in the history of both phases.
    until = F.create_map(F.lit("check"), F.lit(start - HORIZON_DAYS * day), F.lit("future"), F.lit(start))
    history = sold.select("*", F.explode(until).alias("phase", "until")).where(F.col("date").between(F.date_sub("until", HISTORY_DAYS - 1), F.col("until")))
    by_size = history.groupBy("phase", "size").agg((F.sum("sold") / HISTORY_DAYS).alias("mean"))
    by_weekday = history.groupBy("phase", F.weekday("date").alias("weekday")).agg(F.sum("sold").alias("on_weekday"))
    overall = history.groupBy("phase").agg(F.sum("sold").alias("in_all"))

    first, end = start - (HORIZON_DAYS - 1) * day, start + HORIZON_DAYS * day
    days = sizes.select("size", F.explode(F.sequence(F.lit(first), F.lit(end))).alias("date")).where(F.lit(last is not None))
    days = days.withColumns({"phase": F.when(F.col("date") <= F.lit(start), "check").otherwise("future"), "weekday": F.weekday("date")})
    known = days.join(by_size, ["phase", "size"], "left").join(by_weekday, ["phase", "weekday"], "left").join(overall, "phase", "left").join(sold, ["date", "size"], "left")
    forecast = F.greatest(F.coalesce(F.try_divide(F.col("mean") * F.col("on_weekday") * 7, F.col("in_all")), F.lit(0.0)), F.lit(0.0))
    actual = F.when(F.col("phase") == "check", F.coalesce("sold", F.lit(0)))
    return known.select("phase", "date", "size", actual.alias("actual"), forecast.alias("forecast"))
