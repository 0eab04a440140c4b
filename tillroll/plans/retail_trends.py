"""Invoice revenue over time: first-to-last period change and running totals per store."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import line_amount, money, month_number, month_start
from tillroll.operators.aggregates import first_last_change, running_total
from tillroll.plans.invoice_totals import from_totals
from tillroll.plans.sqltext import AMOUNT


def _period_change(sales: DataFrame, period) -> DataFrame:
    per_period = (
        sales.where(F.col("date").isNotNull())
        .groupBy(period.alias("period"))
        .agg(F.round(F.sum("amount"), 0).alias("v"))
    )
    return first_last_change(per_period, "period", "v")


@from_totals("date")
def sales_first_last_month_change(sales: DataFrame) -> DataFrame:
    """Percentage change of whole-unit revenue from the lowest to the highest month number."""
    return _period_change(sales, month_number("date")).select("percentage_change")


SALES_FIRST_LAST_MONTH_CHANGE_SQL = f"""
WITH m AS (SELECT month(date) AS p, round(sum({AMOUNT}), 0) AS v FROM supermarket_sales
           WHERE date IS NOT NULL GROUP BY 1),
     e AS (SELECT min(p) AS fp, max(p) AS lp FROM m)
SELECT CAST(l.v - f.v AS DOUBLE) / NULLIF(CAST(f.v AS DOUBLE), 0) * 100 AS percentage_change
FROM e JOIN m f ON f.p = e.fp JOIN m l ON l.p = e.lp
"""


@from_totals("date")
def sales_first_last_year_month_change(sales: DataFrame) -> DataFrame:
    """Percentage change of whole-unit revenue from the first to the last calendar month."""
    change = _period_change(sales, month_start("date"))
    return change.select(
        F.col("first_period").alias("first_month"),
        F.col("last_period").alias("last_month"),
        "percentage_change",
    )


SALES_FIRST_LAST_YEAR_MONTH_CHANGE_SQL = f"""
WITH m AS (SELECT date_trunc('month', date)::DATE AS p, round(sum({AMOUNT}), 0) AS v
           FROM supermarket_sales WHERE date IS NOT NULL GROUP BY 1),
     e AS (SELECT min(p) AS fp, max(p) AS lp FROM m)
SELECT e.fp AS first_month, e.lp AS last_month,
       CAST(l.v - f.v AS DOUBLE) / NULLIF(CAST(f.v AS DOUBLE), 0) * 100 AS percentage_change
FROM e JOIN m f ON f.p = e.fp JOIN m l ON l.p = e.lp
"""


def sales_cumulative_by_branch(sales: DataFrame) -> DataFrame:
    """Running revenue per store in date order (then invoice id, then amount), one row per row.

    Rows come out ordered by store and date: the running total range-partitions on exactly that
    order and keeps it, so no further sort (and no further shuffle) is needed.
    """
    # Days as numbers pass through the running total several times faster than as dates.
    rows = sales.select("branch", F.unix_date("date").alias("day"), "invoice_id", line_amount().alias("a"))
    running = running_total(rows, "a", ["branch"], ["day", "invoice_id", "a"], out="__cum", keep=["day"])
    return running.select("branch", F.date_from_unix_date("day").alias("date"), money("__cum", 0).alias("cumulative_sales"))


SALES_CUMULATIVE_BY_BRANCH_SQL = f"""
SELECT branch, date,
       CAST(round(sum({AMOUNT}) OVER (
         PARTITION BY branch
         ORDER BY date ASC NULLS FIRST, invoice_id ASC NULLS FIRST, {AMOUNT} ASC NULLS FIRST
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS DOUBLE) AS cumulative_sales
FROM supermarket_sales ORDER BY branch NULLS FIRST, date NULLS FIRST
"""


@from_totals("branch", "date")
def sales_branch_year_over_year(sales: DataFrame) -> DataFrame:
    """Each store's monthly revenue beside that of the same month a year earlier, in per cent.

    A store that stopped selling keeps its rows for a year, without current revenue.
    """
    month, total = F.col("month"), F.col("total")
    monthly = sales.where("date is not null").groupBy("branch", month_start("date").alias("month")).agg(F.round(F.sum("amount"), 2).alias("total"))
    now = F.struct(month.alias("month"), total.alias("total"), F.lit(None).cast("decimal(38,2)").alias("prior"))
    next_year = F.struct(F.add_months(month, 12).alias("month"), F.lit(None).cast("decimal(38,2)").alias("total"), total.alias("prior"))
    both = monthly.select("branch", F.explode(F.array(now, next_year)).alias("r")).select("branch", "r.*")
    latest = sales.select(F.trunc(F.max("date"), "month")).scalar()
    pairs = both.where(month <= latest).groupBy("branch", "month").agg(F.max("total").cast("double").alias("total_sale"), F.max("prior").cast("double").alias("prior_sale"))
    change = F.try_divide(F.col("total_sale") - F.col("prior_sale"), F.col("prior_sale")) * 100
    return pairs.withColumn("change_pct", change)


SALES_BRANCH_YEAR_OVER_YEAR_SQL = f"""
WITH m AS (
  SELECT branch, date_trunc('month', date)::DATE AS month, sum({AMOUNT})::DOUBLE AS total
  FROM supermarket_sales WHERE date IS NOT NULL GROUP BY ALL
), k AS (SELECT branch, month FROM m UNION SELECT branch, (month + INTERVAL 1 YEAR)::DATE FROM m)
SELECT k.branch, k.month, a.total AS total_sale, b.total AS prior_sale,
       (a.total - b.total) / NULLIF(b.total, 0) * 100 AS change_pct
FROM k LEFT JOIN m a ON a.branch IS NOT DISTINCT FROM k.branch AND a.month = k.month
LEFT JOIN m b ON b.branch IS NOT DISTINCT FROM k.branch AND (b.month + INTERVAL 1 YEAR)::DATE = k.month
WHERE k.month <= (SELECT max(month) FROM m)
"""
