"""Exactly-once ingest of invoices, orders and order lines delivered as streams of files.

Repeated deliveries are dropped by Structured Streaming's deduplication state, keyed by a
128-bit fingerprint of the whole row for invoices (an invoice id can legitimately be reused) and by the id for orders and lines
(whose copies are identical).  The file sink records each committed micro-batch in its metadata
log and the checkpoint records the source offsets, so a job stopped at any point and started
again from the same checkpoint neither loses nor repeats a row.

Deduplication without a watermark keeps every key seen so far, because a repeat may arrive at
any lateness.  On a cluster, configure the RocksDB state store provider so that state lives on
local disk with incremental checkpoints rather than in executor memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.sources.tables import ORDER_DETAILS, SUPERMARKET_SALES
from tillroll.streaming.sources import read_table_stream


def run_to_end(stream: DataFrame, output_dir: str, checkpoint_dir: str) -> None:
    """Append ``stream`` to Parquet at ``output_dir`` until all available input is processed."""
    query = (
        stream.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start(output_dir)
    )
    query.awaitTermination()


def drop_repeated_rows(stream: DataFrame) -> DataFrame:
    """``stream`` with equal rows (nulls equal) only once; state holds 16 bytes for each row, however wide it is.

    A hash skips nulls, so it also covers which columns are null.
    """
    cells = [*stream.columns, *[F.col(name).isNull() for name in stream.columns]]
    marked = stream.select("*", F.xxhash64(*cells).alias("__low"), F.xxhash64(F.lit(1), *cells).alias("__high"))
    return marked.dropDuplicates(["__low", "__high"]).drop("__low", "__high")


def ingest_invoices(
    spark: SparkSession, source_dir: str, output_dir: str, checkpoint_dir: str, max_files: int | None = None
) -> DataFrame:
    """Ingest ``supermarket_sales`` files once per distinct row; return the ingested table.

    Two rows are the same delivery when all twelve columns are equal (nulls equal).  Rows that
    share an invoice id but differ elsewhere are all kept, and late rows are kept at any age.
    """
    rows = read_table_stream(spark, source_dir, "supermarket_sales", max_files)
    run_to_end(drop_repeated_rows(rows), output_dir, checkpoint_dir)
    return spark.read.schema(SUPERMARKET_SALES).parquet(output_dir)


def ingest_pizza_orders(
    spark: SparkSession, source_dir: str, output_dir: str, checkpoint_dir: str, max_files: int | None = None
) -> DataFrame:
    """Ingest ``pizza_orders`` once per order id and ``order_details`` once per line id.

    Writes ``output_dir/pizza_orders`` and ``output_dir/order_details``; returns the lines table.
    Orphan and late rows are kept.
    """
    orders = read_table_stream(spark, source_dir, "pizza_orders", max_files).dropDuplicates(["order_id"])
    lines = read_table_stream(spark, source_dir, "order_details", max_files).dropDuplicates(
        ["order_details_id"]
    )
    run_to_end(orders, f"{output_dir}/pizza_orders", f"{checkpoint_dir}/pizza_orders")
    run_to_end(lines, f"{output_dir}/order_details", f"{checkpoint_dir}/order_details")
    return spark.read.schema(ORDER_DETAILS).parquet(f"{output_dir}/order_details")


INVOICE_STREAM_INGEST_SQL = """
SELECT DISTINCT * FROM supermarket_sales
"""

PIZZA_ORDER_STREAM_INGEST_SQL = """
SELECT DISTINCT order_details_id, order_id, pizza_id, quantity FROM order_details
"""
