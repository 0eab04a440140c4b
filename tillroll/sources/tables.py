"""Declared schemas of the five tables and typed readers.

Schemas are never inferred: every reader applies the declared ``StructType`` so that a file
with a drifting type fails loudly instead of silently changing the arithmetic.  Money is
``decimal(12,2)``; all fields are nullable because none of the inputs is trusted.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MONEY = T.DecimalType(12, 2)

SUPERMARKET_SALES = T.StructType(
    [
        T.StructField("invoice_id", T.StringType()),
        T.StructField("branch", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("customer_type", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("product_line", T.StringType()),
        T.StructField("unit_price", MONEY),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("date", T.DateType()),
        T.StructField("time", T.StringType()),
        T.StructField("payment", T.StringType()),
        T.StructField("cogs", MONEY),
    ]
)

PIZZA_ORDERS = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("date", T.DateType()),
        T.StructField("time", T.StringType()),
    ]
)

ORDER_DETAILS = T.StructType(
    [
        T.StructField("order_details_id", T.LongType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("pizza_id", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
    ]
)

PIZZAS = T.StructType(
    [
        T.StructField("pizza_id", T.StringType()),
        T.StructField("pizza_type_id", T.StringType()),
        T.StructField("size", T.StringType()),
        T.StructField("price", MONEY),
    ]
)

PIZZA_TYPES = T.StructType(
    [
        T.StructField("pizza_type_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("ingredients", T.StringType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "supermarket_sales": SUPERMARKET_SALES,
    "pizza_orders": PIZZA_ORDERS,
    "order_details": ORDER_DETAILS,
    "pizzas": PIZZAS,
    "pizza_types": PIZZA_TYPES,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` under ``data_dir`` (one ``<name>.parquet`` file or folder)."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table as Parquet with its declared schema.

    Column pruning and filter pushdown reach the scan because the plan stays declarative.
    """
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


@dataclass(frozen=True)
class PizzaTables:
    """The four restaurant tables: orders, order lines, menu items and recipes.

    ``dealt`` says that orders and lines already lie together by order id.
    """

    orders: DataFrame
    lines: DataFrame
    menu: DataFrame
    recipes: DataFrame
    dealt: bool = False


def read_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """The supermarket invoice table."""
    return read_table(spark, data_dir, "supermarket_sales")


def read_pizza_tables(spark: SparkSession, data_dir: str) -> PizzaTables:
    """The restaurant snowflake: ``pizza_orders``, ``order_details``, ``pizzas``, ``pizza_types``."""
    return PizzaTables(
        orders=read_table(spark, data_dir, "pizza_orders"),
        lines=read_table(spark, data_dir, "order_details"),
        menu=read_table(spark, data_dir, "pizzas"),
        recipes=read_table(spark, data_dir, "pizza_types"),
    )
