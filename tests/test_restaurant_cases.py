"""Restaurant analyses on a few made-up rows whose results are worked out by hand.

Order 1 was delivered twice, order 3 has no lines, item ``b_m`` was entered twice with two prices, and
nobody ordered ``c_s``.
"""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tillroll.operators.aggregates import percentage
from tillroll.sources import tables


@pytest.fixture(scope="module")
def restaurant(spark):
    friday, sunday = dt.date(2025, 7, 4), dt.date(2025, 10, 5)
    orders = [(1, friday, "12:10:00"), (1, friday, "12:10:00"), (2, sunday, "18:00:00"), (3, friday, "12:30:00")]
    lines = [(1, 1, "a_s", 2), (2, 1, "b_m", 1), (3, 2, "a_l", 1)]
    menu = [("a_s", "a", "S", "10"), ("a_l", "a", "L", "20"), ("b_m", "b", "M", "15"), ("b_m", "b", "M", "16"), ("c_s", "c", "S", "12")]
    recipes = [("a", "Alpha Chicken", "Chicken", "x"), ("b", "Beta", "Veggie", "x"), ("c", "Gamma", "Classic", "x")]
    return tables.PizzaTables(
        orders=spark.createDataFrame(orders, tables.PIZZA_ORDERS),
        lines=spark.createDataFrame(lines, tables.ORDER_DETAILS),
        menu=spark.createDataFrame([(*row[:3], Decimal(row[3])) for row in menu], tables.PIZZAS),
        recipes=spark.createDataFrame(recipes, tables.PIZZA_TYPES),
    )


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


FRIDAY, SUNDAY = dt.date(2025, 7, 4), dt.date(2025, 10, 5)


@pytest.mark.parametrize(
    "part, total, places, share",
    [("29000000", "200000001", 0, 14), ("29010000", "200000001", 2, 14.5), ("1", "8", 0, 13), ("-1", "8", 0, -13), ("1", "0", 0, None), (None, "5", 0, None)],
)
def test_shares_are_rounded_once(spark, part, total, places, share):
    row = spark.range(1).select(percentage(F.lit(part).cast("decimal(22,2)"), F.lit(total).cast("decimal(22,2)"), places).cast("double"))
    assert row.first()[0] == share
