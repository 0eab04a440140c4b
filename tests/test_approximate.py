"""Approximate measures stay within their stated error of the exact answers."""

from pyspark.sql import functions as F

from tillroll.functions.columns import line_amount, month_start
from tillroll.plans import retail_large
from tillroll.sources.tables import read_pizza_tables, read_sales


def _within(estimate, exact):
    return abs(estimate - exact) <= (5 if exact < 100 else 0.05 * exact)


def test_distinct_invoices_per_store_month(spark, odd):
    sales = read_sales(spark, odd)
    approx = retail_large.sales_distinct_invoices_approx(sales)
    exact = sales.groupBy("branch", month_start("date").alias("month")).agg(
        F.count_distinct("invoice_id").alias("exact")
    )
    joined = approx.join(exact, [approx.branch.eqNullSafe(exact.branch), approx.month.eqNullSafe(exact.month)], "full")
    got = joined.select("invoices", "exact").collect()
    assert len(got) == exact.count() == approx.count()
    assert all(_within(r["invoices"], r["exact"]) for r in got)


def test_amount_quantiles_rank_error(spark, odd):
    sales = read_sales(spark, odd)
    out = {r["branch"]: r for r in retail_large.sales_amount_quantiles_approx(sales).collect()}
    amounts = sales.select("branch", line_amount().cast("double").alias("a")).where("a IS NOT NULL").toPandas()
    for branch, group in amounts.groupby("branch", dropna=False):
        key = None if branch != branch else branch
        values = sorted(group["a"])
        n = len(values)
        row = out[key]
        assert row["n"] == n
        for q, got in ((0.5, row["p50"]), (0.9, row["p90"])):
            lo = sum(v < got for v in values)
            hi = sum(v <= got for v in values)
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1
