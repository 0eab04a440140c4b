"""Store reports and approximate measures meant for very large invoice tables.

The approximate measures use Spark's mergeable sketches (HyperLogLog++ for distinct counts, a
quantile summary for percentiles): each task builds a fixed-size sketch and only sketches are
shuffled, so memory per group stays constant however many rows a store has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import line_amount, money, month_start, ratio
from tillroll.operators.joins import broadcast_dimension
from tillroll.plans.invoice_totals import from_totals
from tillroll.plans.sqltext import AMOUNT, money_ratio
from tillroll.plans.sqltext import money as sql_money

# Relative standard deviation of the distinct-count sketch; errors stay well inside 5%.
DISTINCT_RSD = 0.01
# Quantile summary accuracy: rank error at most 1/10000 of the group's rows.
QUANTILE_ACCURACY = 10_000


@from_totals("branch", "payment")
def sales_branch_scorecard(sales: DataFrame) -> DataFrame:
    """One row per store: revenue, invoices, units, average invoice, profit and top payment method.

    The top payment is the non-null method with the most rows in the store, ties to the smallest
    text; it is picked from a (store x method)-sized table, never from the rows.
    """
    main = sales.groupBy("branch").agg(
        F.sum("amount").alias("__s"),
        F.sum("invoices").alias("invoice_count"),
        F.sum("units").alias("units"),
        F.sum("profit").alias("__profit"),
    )
    pay = (
        sales.where(F.col("payment").isNotNull())
        .groupBy("branch", "payment")
        .agg(F.sum("rows").alias("__n"))
        .groupBy(F.col("branch").alias("__b"))
        .agg(F.min_by("payment", F.struct(-F.col("__n"), F.col("payment"))).alias("top_payment"))
    )
    joined = main.join(broadcast_dimension(pay), main["branch"].eqNullSafe(F.col("__b")), "left")
    return joined.select(
        "branch",
        money("__s", 2).alias("total_sale"),
        "invoice_count",
        "units",
        ratio("__s", "invoice_count", 2).alias("avg_per_ord"),
        F.col("__profit").cast("double").alias("total_profit"),
        "top_payment",
    )


SALES_BRANCH_SCORECARD_SQL = f"""
WITH m AS (SELECT branch, sum({AMOUNT}) AS s, count(invoice_id) AS invoice_count,
                  CAST(sum(quantity) AS BIGINT) AS units, sum(round({AMOUNT} - cogs, 2)) AS profit
           FROM supermarket_sales GROUP BY branch),
     p AS (SELECT branch, payment, count(*) AS n FROM supermarket_sales
           WHERE payment IS NOT NULL GROUP BY branch, payment),
     t AS (SELECT branch, payment FROM (
             SELECT branch, payment,
                    row_number() OVER (PARTITION BY branch ORDER BY n DESC, payment ASC) AS rk FROM p)
           WHERE rk = 1)
SELECT m.branch, {sql_money("m.s")} AS total_sale, m.invoice_count, m.units,
       {money_ratio("m.s", "m.invoice_count", 2)} AS avg_per_ord,
       CAST(m.profit AS DOUBLE) AS total_profit, t.payment AS top_payment
FROM m LEFT JOIN t ON m.branch IS NOT DISTINCT FROM t.branch
"""


def sales_distinct_invoices_approx(sales: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct invoice ids per store and calendar month (first day of the month)."""
    return sales.groupBy("branch", month_start("date").alias("month")).agg(
        F.approx_count_distinct("invoice_id", rsd).alias("invoices")
    )


def sales_amount_quantiles_approx(sales: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median and 90th percentile of the invoice amount per store, with exact counts."""
    rows = sales.select("branch", line_amount().alias("a")).where(F.col("a").isNotNull())
    q = F.percentile_approx("a", [0.5, 0.9], accuracy)
    return (
        rows.groupBy("branch")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("__q"))
        .select(
            "branch",
            "n",
            F.col("__q").getItem(0).cast("double").alias("p50"),
            F.col("__q").getItem(1).cast("double").alias("p90"),
        )
    )
