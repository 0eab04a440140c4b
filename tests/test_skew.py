"""A store holding a third of all rows is still spread evenly, with exact results.

The skewed table is derived from the sf0.01 invoices for the test: every row whose hashed invoice
id falls in one third is moved to store 'A'.
"""

import os

from pyspark.sql import functions as F

from tests.oracle import assert_matches_sql
from tillroll.operators.aggregates import extreme_rows, running_total
from tillroll.plans import retail_extremes, retail_summaries, retail_trends
from tillroll.sources.tables import read_sales


def _skewed_folder(spark, sf001, tmp_path):
    sales = read_sales(spark, sf001)
    hot = F.abs(F.hash("invoice_id", "date", "time")) % 3 == 0
    skewed = sales.withColumn("branch", F.when(hot, F.lit("A")).otherwise(F.col("branch")))
    folder = str(tmp_path / "skewed")
    skewed.write.parquet(os.path.join(folder, "supermarket_sales.parquet"))
    return folder


def test_hot_store_is_split_across_running_total_partitions(spark, sf001, tmp_path):
    folder = _skewed_folder(spark, sf001, tmp_path)
    sales = read_sales(spark, folder)
    share = sales.where(F.col("branch") == "A").count() / sales.count()
    assert share > 0.33

    result = retail_trends.sales_cumulative_by_branch(sales)
    sizes = [r["n"] for r in result.groupBy(F.spark_partition_id().alias("p")).agg(F.count(F.lit(1)).alias("n")).collect()]
    assert max(sizes) <= 2 * sum(sizes) / len(sizes)
    assert_matches_sql(result, retail_trends.SALES_CUMULATIVE_BY_BRANCH_SQL, folder)


def test_partitions_of_running_totals_follow_the_rows(spark, sf001):
    sales = read_sales(spark, sf001).select("branch", "date", "quantity")
    rows = sales.count()
    running = running_total(sales, "quantity", ["branch"], ["date"], rows_per_partition=rows // 40)
    assert running.rdd.getNumPartitions() >= 40


def test_tied_rows_stay_spread_over_tasks(spark):
    sales = spark.range(9000, numPartitions=6).select(F.lit("Ghent").alias("city"), F.when(F.col("id") % 3 == 0, 99).otherwise(5).alias("price"))
    best = extreme_rows(sales, ["price"], ["city"])
    sizes = [r["count"] for r in best.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 3000 and max(sizes) <= 600


def test_hot_store_aggregates_stay_exact(spark, sf001, tmp_path):
    folder = _skewed_folder(spark, sf001, tmp_path)
    sales = read_sales(spark, folder)
    assert_matches_sql(retail_summaries.sales_by_branch(sales), retail_summaries.SALES_BY_BRANCH_SQL, folder)
    assert_matches_sql(
        retail_extremes.sales_above_branch_average(sales), retail_extremes.SALES_ABOVE_BRANCH_AVERAGE_SQL, folder
    )
    assert_matches_sql(
        retail_extremes.sales_top_payment_by_branch(sales), retail_extremes.SALES_TOP_PAYMENT_BY_BRANCH_SQL, folder
    )
