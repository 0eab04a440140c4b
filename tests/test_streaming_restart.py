"""Streaming jobs resume from their checkpoint without losing or repeating rows.

The test splits a table into files that "arrive" in two rounds; the second round repeats some
rows of the first (a second delivery).  After a stop and a restart on the same checkpoint, the
output must equal a single batch computation over everything delivered.
"""

import os

from pyspark.sql import functions as F

from tests.oracle import assert_matches_sql
from tillroll.sources.tables import SUPERMARKET_SALES, read_table
from tillroll.streaming import ingest, running_totals


def _deliver(spark, data_dir, landing, name, part, parts):
    """Append rows of slice ``part`` (plus, after the first, the previous slice again) as new files."""
    rows = read_table(spark, data_dir, name).withColumn("__slice", F.abs(F.hash(*read_table(spark, data_dir, name).columns)) % parts)
    chosen = rows.where(F.col("__slice") <= part) if part else rows.where(F.col("__slice") == 0)
    chosen.drop("__slice").coalesce(2).write.mode("append").parquet(os.path.join(landing, f"{name}.parquet"))


def test_invoice_ingest_resumes_exactly_once(spark, sf001, tmp_path):
    landing, out, ck = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    _deliver(spark, sf001, landing, "supermarket_sales", 0, 3)
    ingest.ingest_invoices(spark, landing, out, ck)
    _deliver(spark, sf001, landing, "supermarket_sales", 2, 3)
    final = ingest.ingest_invoices(spark, landing, out, ck)
    assert_matches_sql(final, ingest.INVOICE_STREAM_INGEST_SQL, sf001)


def test_invoices_that_differ_only_in_which_column_is_null_are_kept(spark, tmp_path):
    landing = str(tmp_path / "in")
    sales = spark.createDataFrame([("1", "A", None), ("1", None, "A"), ("1", "A", None)], "invoice_id string, branch string, city string")
    rest = [F.lit(None).cast(field.dataType).alias(field.name) for field in SUPERMARKET_SALES if field.name not in sales.columns]
    sales.select("*", *rest).select(SUPERMARKET_SALES.names).write.parquet(f"{landing}/supermarket_sales.parquet")
    found = ingest.ingest_invoices(spark, landing, str(tmp_path / "out"), str(tmp_path / "ck"))
    assert sorted((r.branch or "", r.city or "") for r in found.collect()) == [("", "A"), ("A", "")]


def test_readers_of_totals_keep_a_whole_table_while_it_is_written(spark, sf001, tmp_path):
    landing, out, ck = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    _deliver(spark, sf001, landing, "supermarket_sales", 0, 2)
    earlier = running_totals.branch_day_totals(spark, landing, out, ck)
    before = earlier.count()
    spark.range(3).write.parquet(f"{out}/totals/000000099-unfinished")  # a version that was never listed
    assert running_totals.latest_totals(spark, out).count() == before
    _deliver(spark, sf001, landing, "supermarket_sales", 1, 2)
    running_totals.branch_day_totals(spark, landing, out, ck)
    assert earlier.count() == before


def test_branch_day_totals_resume(spark, sf001, tmp_path):
    landing, out, ck = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    _deliver(spark, sf001, landing, "supermarket_sales", 0, 2)
    running_totals.branch_day_totals(spark, landing, out, ck)
    _deliver(spark, sf001, landing, "supermarket_sales", 1, 2)
    final = running_totals.branch_day_totals(spark, landing, out, ck)
    delivered = spark.read.parquet(os.path.join(landing, "supermarket_sales.parquet"))
    expected = delivered.groupBy("branch", "date").agg(
        F.round(F.sum(F.col("unit_price") * F.col("quantity")), 2).cast("double").alias("total_sale"),
        F.count("invoice_id").alias("invoice_count"),
    )
    assert sorted(final.collect(), key=str) == sorted(expected.collect(), key=str)


def test_pizza_streams_join_whatever_arrives_first(spark, sf001, tmp_path):
    landing, out, ck = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    read_table(spark, sf001, "pizzas").write.parquet(os.path.join(landing, "pizzas.parquet"))
    # Lines arrive first, their orders only in the second round.
    _deliver(spark, sf001, landing, "order_details", 1, 2)
    _deliver(spark, sf001, landing, "pizza_orders", 0, 2)
    running_totals.daily_pizza_revenue(spark, landing, out, ck)
    _deliver(spark, sf001, landing, "pizza_orders", 1, 2)
    final = running_totals.daily_pizza_revenue(spark, landing, out, ck)
    assert_matches_sql(final, running_totals.PIZZA_STREAM_DAILY_REVENUE_SQL, sf001)


def test_pizza_streams_keep_no_rows_in_a_state_store_and_count_a_replayed_batch_once(spark, sf001, tmp_path):
    landing, out, ck = str(tmp_path / "in"), str(tmp_path / "out"), tmp_path / "ck"
    for name in ("pizzas", "pizza_orders", "order_details"):
        read_table(spark, sf001, name).write.parquet(os.path.join(landing, f"{name}.parquet"))
    running_totals.daily_pizza_revenue(spark, landing, out, str(ck))
    assert not list(ck.rglob("state/*"))
    for commit in ck.rglob("commits/*0*"):  # as if the job had stopped just before its batches were committed
        commit.unlink()
    final = running_totals.daily_pizza_revenue(spark, landing, out, str(ck))
    assert_matches_sql(final, running_totals.PIZZA_STREAM_DAILY_REVENUE_SQL, sf001)
