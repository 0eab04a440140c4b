"""Continuously maintained totals: store-day invoice totals and daily pizza revenue.

Both keep their aggregation state per day (and store), which stays small however long the stream
runs.  After every micro-batch the small totals table is written whole as a new version, which is listed
once it is complete; ``latest_totals`` reads the last one listed, so readers never meet half a table.  A
micro-batch replayed after a failure adds a version with the same totals, so they are exactly-once.
Nothing is deleted: let the storage's own retention rule remove old versions.

Daily pizza revenue needs each line to meet its order whichever arrives first and at any lateness, and
each line and order to count once however often delivered.  What was received is kept as Parquet tables
instead of in a state store, as its size grows with the sales.  A micro-batch of one stream is cleared of
what was received before, joined to the other stream's table, and added to its own.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.columns import line_amount, money
from tillroll.operators.joins import broadcast_dimension
from tillroll.sources.tables import SCHEMAS, read_table
from tillroll.streaming.sources import is_directory, read_table_stream

RECEIVED = "batch_id long, name string, source string, source_batch long"
DAY_SUMS = T.StructType(
    [T.StructField("date", T.DateType()), T.StructField("revenue", T.DecimalType(38, 2)), T.StructField("lines", T.LongType())]
)


def run_batches_to_end(
    stream: DataFrame, add_batch: Callable[[DataFrame, int], None], checkpoint_dir: str, mode: str = "append"
) -> None:
    """Give every micro-batch of ``stream`` to ``add_batch`` until all available input is processed."""
    query = (
        stream.writeStream.outputMode(mode)
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(add_batch)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def run_totals_to_end(totals: DataFrame, output_dir: str, checkpoint_dir: str) -> DataFrame:
    """Add the complete aggregate ``totals`` as a version after every micro-batch; return the latest one."""

    def add_version(batch: DataFrame, batch_id: int) -> None:
        name = f"{batch_id:09d}-{uuid.uuid4().hex[:12]}"
        batch.write.parquet(f"{output_dir}/totals/{name}")
        listed = batch.sparkSession.createDataFrame([(batch_id, name)], "batch_id long, name string")
        listed.coalesce(1).write.mode("append").parquet(f"{output_dir}/versions")

    run_batches_to_end(totals, add_version, checkpoint_dir, "complete")
    return latest_totals(totals.sparkSession, output_dir)


def latest_totals(spark: SparkSession, output_dir: str) -> DataFrame:
    """The last complete version of the totals that a stream keeps in ``output_dir``, also while it runs."""
    last = spark.read.parquet(f"{output_dir}/versions").orderBy(F.desc("batch_id")).first()
    return spark.read.parquet(f"{output_dir}/totals/{last['name']}")


def branch_day_totals(
    spark: SparkSession, source_dir: str, output_dir: str, checkpoint_dir: str, max_files: int | None = None
) -> DataFrame:
    """Per store and sale date: revenue to the cent and invoice rows, from the invoice stream.

    Every delivered row counts, repeats included; late rows of any age update their day.
    """
    rows = read_table_stream(spark, source_dir, "supermarket_sales", max_files)
    totals = rows.groupBy("branch", "date").agg(
        F.sum(line_amount()).alias("__s"), F.count("invoice_id").alias("invoice_count")
    )
    report = totals.select("branch", "date", money("__s", 2).alias("total_sale"), "invoice_count")
    return run_totals_to_end(report, output_dir, checkpoint_dir)


def menu_prices(menu: DataFrame) -> DataFrame:
    """One price per menu id: the largest non-null price when an id was entered twice."""
    return menu.groupBy("pizza_id").agg(F.max("price").alias("price"))


def received_batches(spark: SparkSession, output_dir: str) -> list[Row]:
    """The micro-batches whose results are complete, oldest first."""
    listed = f"{output_dir}/daily_revenue/versions"
    if not is_directory(spark, listed):
        return []
    return spark.read.schema(RECEIVED).parquet(listed).orderBy("batch_id").collect()


def read_batches(spark: SparkSession, folder: str, batches: list[Row], schema: T.StructType) -> DataFrame:
    """Rows that ``batches`` wrote under ``folder``; none if there are no batches."""
    if not batches:
        return spark.range(0).select(*[F.lit(None).cast(field.dataType).alias(field.name) for field in schema]).limit(0)
    return spark.read.schema(schema).parquet(*[f"{folder}/{batch['name']}" for batch in batches])


def not_received(batch: DataFrame, earlier: DataFrame, key: str) -> DataFrame:
    """One row for each ``key`` of ``batch`` that ``earlier`` lacks; a null key is one key."""
    known = earlier.select(F.col(key).alias("__known"))
    return batch.dropDuplicates([key]).join(known, F.col(key).eqNullSafe(F.col("__known")), "left_anti")


def daily_pizza_revenue(
    spark: SparkSession, source_dir: str, output_dir: str, checkpoint_dir: str, max_files: int | None = None
) -> DataFrame:
    """Per order date: revenue to the cent and the number of distinct lines counted.

    Lines and orders are streams (each id counted once however often delivered); the menu is a
    fixed table.  A line counts once its order and its menu item both exist.

    Every micro-batch writes the new rows it received, the ``priced_lines`` that they complete, and the totals
    so far, in folders of one name.  That name is listed last, so a micro-batch counts wholly or not at all; one
    that is replayed after it was listed is skipped.  The streams run one after the other, so of a line and its
    order the later one always finds the earlier.
    """
    prices = broadcast_dimension(menu_prices(read_table(spark, source_dir, "pizzas")))

    def receive(source: str, key: str) -> None:
        def add_batch(batch: DataFrame, batch_id: int) -> None:
            session = batch.sparkSession
            done = received_batches(session, output_dir)
            if any(b["source"] == source and b["source_batch"] == batch_id for b in done):
                return
            name = f"{len(done):09d}-{uuid.uuid4().hex[:12]}"
            tables = {
                table: read_batches(session, f"{output_dir}/{table}", [b for b in done if b["source"] == table], SCHEMAS[table])
                for table in ("pizza_orders", "order_details")
            }
            not_received(batch, tables[source], key).write.parquet(f"{output_dir}/{source}/{name}")
            tables[source] = session.read.schema(SCHEMAS[source]).parquet(f"{output_dir}/{source}/{name}")

            priced = (
                tables["order_details"].join(tables["pizza_orders"], on="order_id")
                .join(prices, on="pizza_id")
                .select("date", "order_details_id", (F.col("quantity") * F.col("price")).alias("revenue"))
            )
            priced.write.parquet(f"{output_dir}/priced_lines/{name}")
            added = session.read.schema(priced.schema).parquet(f"{output_dir}/priced_lines/{name}")
            before = read_batches(session, f"{output_dir}/day_sums", done[-1:], DAY_SUMS)
            sums = added.groupBy("date").agg(F.sum("revenue").alias("revenue"), F.count(F.lit(1)).alias("lines")).union(before)
            sums = sums.groupBy("date").agg(F.sum("revenue").cast("decimal(38,2)").alias("revenue"), F.sum("lines").alias("lines"))
            sums.coalesce(1).write.parquet(f"{output_dir}/day_sums/{name}")
            totals = session.read.schema(DAY_SUMS).parquet(f"{output_dir}/day_sums/{name}")
            totals = totals.select("date", money("revenue", 2).alias("revenue"), "lines")
            totals.write.parquet(f"{output_dir}/daily_revenue/totals/{name}")
            listed = session.createDataFrame([(len(done), name, source, batch_id)], RECEIVED)
            listed.coalesce(1).write.mode("append").parquet(f"{output_dir}/daily_revenue/versions")

        run_batches_to_end(read_table_stream(spark, source_dir, source, max_files), add_batch, f"{checkpoint_dir}/{source}")

    receive("pizza_orders", "order_id")
    receive("order_details", "order_details_id")
    return latest_totals(spark, f"{output_dir}/daily_revenue")


SUPERMARKET_STREAM_BRANCH_DAY_SQL = """
SELECT branch, date, CAST(round(sum(unit_price * quantity), 2) AS DOUBLE) AS total_sale,
       count(invoice_id) AS invoice_count
FROM supermarket_sales GROUP BY branch, date
"""

PIZZA_STREAM_DAILY_REVENUE_SQL = """
WITH l AS (SELECT DISTINCT ON (order_details_id) * FROM order_details),
     o AS (SELECT DISTINCT ON (order_id) order_id, date FROM pizza_orders),
     p AS (SELECT pizza_id, max(price) AS price FROM pizzas GROUP BY pizza_id)
SELECT o.date, CAST(round(sum(l.quantity * p.price), 2) AS DOUBLE) AS revenue, count(*) AS lines
FROM l JOIN o ON l.order_id = o.order_id JOIN p ON l.pizza_id = p.pizza_id
GROUP BY o.date
"""
