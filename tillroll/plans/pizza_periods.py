"""Restaurant analyses of calendar periods: weekday-of-month slices and the latest month.

The latest month is found as a scalar (one aggregate row) and turned into a date range, so the
filter on the orders reaches the Parquet scan and prunes row groups.  The best and worst periods
are chosen from per-(month, weekday) totals -- at most 84 rows -- before the lines are joined to
the choice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import month_number, weekday_name
from tillroll.operators.aggregates import (
    calendar_slice,
    latest_month_start,
    latest_year_and_month,
    extreme_rows,
    top_k,
)
from tillroll.operators.joins import broadcast_dimension
from tillroll.operators.snowflake import line_fact, menu_items, with_items
from tillroll.plans.pizza_menu import sold_revenue, sold_units
from tillroll.sources.tables import PizzaTables
from tillroll.workspace import shared_dir


def _slice(t: PizzaTables, month: str, weekday: str, month_col: str) -> DataFrame:
    fact = calendar_slice(line_fact(t), "date", month, weekday)
    return fact.groupBy(month_number("date").alias(month_col)).agg(
        F.count_distinct("order_id").alias("total_ord"),
        sold_units().alias("total_qty"),
        sold_revenue().alias("rev"),
    )


def pizza_peak_slice(t: PizzaTables, month: str = "July", weekday: str = "Friday") -> DataFrame:
    """Orders, pizzas and revenue on one weekday of one month (all years pooled)."""
    return _slice(t, month, weekday, "highest_month")


def pizza_trough_slice(t: PizzaTables, month: str = "October", weekday: str = "Sunday") -> DataFrame:
    """Orders, pizzas and revenue on one weekday of one month, defaults Sundays in October."""
    return _slice(t, month, weekday, "lowest_month")


def pizza_peak_trough_by_size(t: PizzaTables) -> DataFrame:
    """Orders, pizzas and revenue per size on the best and the worst weekday of the best and the
    worst month number, all chosen by revenue from the data; ties keep every period.

    The lines are aggregated once, per (month, weekday, size) -- at most 420 cells -- and the
    cells are written as a checkpoint, so month and weekday revenue, the choice of periods and the
    final pick all read that small table instead of joining the lines again.
    """
    fact = line_fact(t).select(
        "order_id",
        "size",
        "quantity",
        "revenue",
        month_number("date").alias("month"),
        weekday_name("date").alias("weekday"),
    )
    cells = fact.groupBy("month", "weekday", "size").agg(
        F.count_distinct("order_id").alias("total_ord"),
        F.sum("quantity").cast("long").alias("total_qty"),
        F.sum("revenue").alias("__rev"),
    )
    shared_dir(t.lines.sparkSession)
    cells = cells.checkpoint(eager=True)
    daily = (
        cells.where(F.col("month").isNotNull())
        .groupBy("month", "weekday")
        .agg(F.sum("__rev").alias("__day_rev"))
    )
    monthly = daily.groupBy("month").agg(F.sum("__day_rev").alias("__month_rev"))
    picks = []
    for label, lowest in (("peak", False), ("trough", True)):
        months = extreme_rows(monthly, ["__month_rev"], lowest=lowest).select("month")
        days_in = daily.join(broadcast_dimension(months), on="month", how="left_semi")
        days = extreme_rows(days_in, ["__day_rev"], ["month"], lowest=lowest)
        picks.append(days.select(F.lit(label).alias("slice"), "month", "weekday"))
    chosen = picks[0].unionByName(picks[1])
    picked = cells.join(broadcast_dimension(chosen), on=["month", "weekday"], how="inner")
    return picked.select(
        "slice",
        "month",
        "weekday",
        "size",
        "total_ord",
        "total_qty",
        F.round("__rev", 2).cast("double").alias("rev"),
    )


def _month_range(start: dt.date) -> tuple[dt.date, dt.date]:
    nxt = dt.date(start.year + (start.month == 12), start.month % 12 + 1, 1)
    return start, nxt


def _top_names_in(t: PizzaTables, start: dt.date | None, k: int) -> DataFrame:
    """Top ``k`` recipe names by number of line pairs with an order dated in [start, next month)."""
    orders = t.orders
    if start is None:
        orders = orders.where(F.lit(False))
    else:
        lo, hi = _month_range(start)
        orders = orders.where((F.col("date") >= F.lit(lo)) & (F.col("date") < F.lit(hi)))
    pairs = with_items(t.lines.join(orders, on="order_id", how="inner"), menu_items(t), "inner")
    per_name = pairs.groupBy("name").agg(F.count(F.lit(1)).alias("count_ord"))
    return top_k(per_name, [F.desc("count_ord"), F.asc_nulls_first("name")], k)


def pizza_top_latest_month(t: PizzaTables, k: int = 3) -> DataFrame:
    """The ``k`` recipe names on most lines in the latest year and, independently, the latest
    month number; empty when that month has no orders in that year."""
    year, month = latest_year_and_month(t.orders)
    start = dt.date(year, month, 1) if year is not None else None
    return _top_names_in(t, start, k)


def pizza_top_latest_year_month(t: PizzaTables, k: int = 3) -> DataFrame:
    """The ``k`` recipe names on most lines in the latest calendar month that has orders."""
    start = latest_month_start(t.orders)
    top = _top_names_in(t, start, k)
    return top.select(F.lit(start).cast("date").alias("month"), "name", "count_ord")
