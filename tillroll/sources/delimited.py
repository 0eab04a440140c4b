"""Comma-separated text: typed loads of the menu and the recipes, and a CSV sink.

The dialect is the one menu exports use: a header row, CRLF line ends, double quotes around any
field holding a comma (a doubled quote inside a quoted field is a literal quote), and an empty
field for a missing value (a quoted empty field is an empty string).  Loads never infer types:
the declared schema is applied, the header is checked against it, and a malformed line (wrong
number of fields, a price that is not a number) fails the whole load instead of being dropped
or nulled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.sources.tables import PIZZA_TYPES, PIZZAS

READ_OPTIONS = {
    "header": "true",
    # Only an unquoted empty field is null; a quoted empty field ("") stays an empty string.
    "nullValue": "\u0000",
    "mode": "FAILFAST",
    "enforceSchema": "false",
    "quote": '"',
    "escape": '"',
    "multiLine": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "lineSep": "\r\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV files in the dialect above (a new folder at ``path``)."""
    df.write.mode("errorifexists").options(**WRITE_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read CSV files with a declared schema, failing on the first malformed line."""
    return spark.read.schema(schema).options(**READ_OPTIONS).csv(path)


def read_menu_csv(spark: SparkSession, path: str) -> DataFrame:
    """Menu items (pizza_id, pizza_type_id, size, price decimal(12,2)) from CSV files."""
    return read_csv(spark, path, PIZZAS)


def read_recipes_csv(spark: SparkSession, path: str) -> DataFrame:
    """Recipes (pizza_type_id, name, category, ingredients; all text) from CSV files."""
    return read_csv(spark, path, PIZZA_TYPES)


def _load(df: DataFrame, out_path: str) -> DataFrame:
    df.write.mode("errorifexists").parquet(out_path)
    return df.sparkSession.read.parquet(out_path)


def load_menu_csv(spark: SparkSession, csv_path: str, out_path: str) -> DataFrame:
    """Load menu CSV files into a typed Parquet table at ``out_path`` and return it."""
    return _load(read_menu_csv(spark, csv_path), out_path)


def load_recipes_csv(spark: SparkSession, csv_path: str, out_path: str) -> DataFrame:
    """Load recipe CSV files into a typed Parquet table at ``out_path`` and return it."""
    return _load(read_recipes_csv(spark, csv_path), out_path)
