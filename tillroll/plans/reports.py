"""Whole-script runs: every data check and analysis written as its own result folder.

Each analysis is an independent Spark job reading only the columns it needs, or totals that it
shares with others.  The jobs are
submitted from a small thread pool so that many short aggregations overlap on the cluster
instead of queueing one after another.  The returned table lists every result folder with its
row count (taken from the Parquet footers, not by re-reading the rows).
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tillroll.operators.snowflake import by_order
from tillroll.plans import (
    pizza_checks,
    pizza_menu,
    pizza_orders,
    pizza_periods,
    retail_checks,
    retail_extremes,
    retail_large,
    retail_ratios,
    retail_summaries,
    retail_trends,
)
from tillroll.plans.invoice_totals import totals_by
from tillroll.sources.tables import PizzaTables

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("analysis", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("rows", T.LongType()),
    ]
)

# Modules whose public ``sales_*`` / ``pizza_*`` functions make up each report.
INVOICE_MODULES = [retail_checks, retail_summaries, retail_ratios, retail_extremes, retail_trends, retail_large]
PIZZA_MODULES = [pizza_checks, pizza_menu, pizza_orders, pizza_periods]

# Columns of the totals that invoice analyses share.  These have few combinations, however many invoices there are.
SHARED_TOTALS = [
    ("date", "hour"),
    ("branch", "date"),
    ("product_line", "gender", "quantity"),
    ("branch", "city", "customer_type", "gender", "product_line", "payment"),
]


def analyses_in(modules, prefix: str) -> dict[str, Callable]:
    """Public functions named ``<prefix>...`` defined in ``modules``, by name."""
    found = {}
    for module in modules:
        for name, fn in vars(module).items():
            if name.startswith(prefix) and callable(fn) and getattr(fn, "__module__", "") == module.__name__:
                found[name] = fn
    return dict(sorted(found.items()))


def write_results(
    spark: SparkSession, results: dict[str, Callable[[], DataFrame]], out_dir: str, parallelism: int = 4
) -> DataFrame:
    """Write each result to ``out_dir/<name>`` as Parquet; return (analysis, path, rows)."""

    def run(item):
        name, build = item
        path = f"{out_dir}/{name}"
        build().write.mode("errorifexists").parquet(path)
        return name, path, spark.read.parquet(path).count()

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        rows = list(pool.map(run, results.items()))
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def supermarket_report(sales: DataFrame, out_dir: str, parallelism: int = 4) -> DataFrame:
    """Run every invoice check and analysis with its default parameters.

    Analyses that only add up measures read shared totals, which are kept while the report runs, instead of all
    invoices; the others read the invoices.
    """
    shared = {columns: totals_by(sales, columns).persist() for columns in SHARED_TOTALS}

    def source(analysis: Callable) -> DataFrame:
        needed = getattr(analysis, "totals_columns", None)
        return next((totals for columns, totals in shared.items() if needed and needed <= set(columns)), sales)

    try:
        for totals in shared.values():
            totals.count()
        results = {name: (lambda fn=fn: fn(source(fn))) for name, fn in analyses_in(INVOICE_MODULES, "sales_").items()}
        return write_results(sales.sparkSession, results, out_dir, parallelism)
    finally:
        for totals in shared.values():
            totals.unpersist()


def pizza_report(t: PizzaTables, out_dir: str, parallelism: int = 4) -> DataFrame:
    """Run every restaurant check and analysis with its default parameters.

    Orders and lines are dealt by order id once and kept on the executors' disks, so no analysis
    shuffles them again.
    """
    dealt = by_order(t)
    kept = [table.persist(StorageLevel.DISK_ONLY) for table in (dealt.orders, dealt.lines)]
    try:
        for table in kept:
            table.count()
        results = {name: (lambda fn=fn: fn(dealt)) for name, fn in analyses_in(PIZZA_MODULES, "pizza_").items()}
        return write_results(t.orders.sparkSession, results, out_dir, parallelism)
    finally:
        for table in kept:
            table.unpersist()
