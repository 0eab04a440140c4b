"""Invoice analyses that compare rows or groups with an extreme, a mean or a total.

Every comparison is aggregate-first: the maximum, minimum, mean or total is computed with partial
aggregation, and only that small result meets the rows again -- as a scalar subquery for a global
baseline, or as a broadcast of one row per store, city or line.  No window is partitioned by a
store or a line, so a store that holds a third of all invoices never lands in one task; the only
windows run over already aggregated rows (a few rows per invoice id, or one row per line).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import (
    hour_of,
    int_div,
    line_amount,
    matches_text,
    money,
    month_number,
    weekday_name,
)
from tillroll.operators.aggregates import (
    above_baseline,
    extreme_rows,
    share_of_total,
    span_between,
    tier_by_mean,
    top_k,
)
from tillroll.operators.joins import broadcast_dimension
from tillroll.plans.invoice_totals import from_totals
from tillroll.plans.sqltext import AMOUNT, hugeint, round_div
from tillroll.plans.sqltext import money as sql_money


def _invoice_counts(sales: DataFrame, key: str, out: str) -> DataFrame:
    return sales.groupBy(key).agg(F.sum("invoices").alias(out))


@from_totals("branch")
def sales_busiest_branch(sales: DataFrame) -> DataFrame:
    """Stores with the most invoice rows; ties kept, and the null store can win."""
    return extreme_rows(_invoice_counts(sales, "branch", "count_invoice"), ["count_invoice"])


SALES_BUSIEST_BRANCH_SQL = """
WITH c AS (SELECT branch, count(invoice_id) AS count_invoice FROM supermarket_sales GROUP BY branch)
SELECT branch, count_invoice FROM c WHERE count_invoice = (SELECT max(count_invoice) FROM c)
"""


@from_totals("branch", "payment")
def sales_busiest_branch_payment_mix(sales: DataFrame) -> DataFrame:
    """Invoice count per payment method in the busiest store(s), found from the data."""
    named = sales.where(F.col("branch").isNotNull())
    busiest = extreme_rows(_invoice_counts(named, "branch", "__n"), ["__n"]).select("branch")
    return (
        sales.join(broadcast_dimension(busiest), on="branch", how="left_semi")
        .groupBy("payment")
        .agg(F.sum("invoices").alias("count_invoice"))
    )


SALES_BUSIEST_BRANCH_PAYMENT_MIX_SQL = """
WITH c AS (SELECT branch, count(invoice_id) AS n FROM supermarket_sales
           WHERE branch IS NOT NULL GROUP BY branch),
     b AS (SELECT branch FROM c WHERE n = (SELECT max(n) FROM c))
SELECT payment, count(invoice_id) AS count_invoice
FROM supermarket_sales WHERE branch IN (SELECT branch FROM b) GROUP BY payment
"""


@from_totals("branch", "payment")
def sales_top_payment_by_branch(sales: DataFrame) -> DataFrame:
    """The most used payment method(s) in each store, ties kept."""
    counts = (
        sales.where(F.col("branch").isNotNull() & F.col("payment").isNotNull())
        .groupBy("branch", "payment")
        .agg(F.sum("rows").alias("count_payment"))
    )
    return extreme_rows(counts, ["count_payment"], ["branch"]).orderBy("branch")


SALES_TOP_PAYMENT_BY_BRANCH_SQL = """
WITH c AS (SELECT branch, payment, count(*) AS count_payment FROM supermarket_sales
           WHERE branch IS NOT NULL AND payment IS NOT NULL GROUP BY branch, payment)
SELECT c.branch, c.payment, c.count_payment FROM c
JOIN (SELECT branch, max(count_payment) AS m FROM c GROUP BY branch) x
  ON c.branch = x.branch AND c.count_payment = x.m
ORDER BY c.branch
"""


@from_totals("date")
def sales_best_month(sales: DataFrame) -> DataFrame:
    """Month numbers (years pooled) whose cent-rounded revenue is the largest; ties kept."""
    per_month = sales.groupBy(month_number("date").alias("month")).agg(
        F.round(F.sum("amount"), 2).alias("total_sale")
    )
    best = extreme_rows(per_month, ["total_sale"])
    return best.select("month", F.col("total_sale").cast("double"))


SALES_BEST_MONTH_SQL = f"""
WITH m AS (SELECT month(date) AS month, round(sum({AMOUNT}), 2) AS total_sale
           FROM supermarket_sales GROUP BY month(date))
SELECT month, CAST(total_sale AS DOUBLE) AS total_sale FROM m
WHERE total_sale = (SELECT max(total_sale) FROM m)
"""


@from_totals("hour")
def sales_peak_hours(sales: DataFrame) -> DataFrame:
    """Hours whose invoice count is strictly above the average invoices per hour."""
    per_hour = sales.groupBy(hour_of("hour").alias("hour")).agg(F.sum("invoices").alias("count_order"))
    mean = int_div(F.sum("invoices"), span_between(F.min("hour"), F.max("hour"), "hour"))
    return above_baseline(per_hour, "count_order", mean, of=sales).orderBy(F.desc("count_order"))


SALES_PEAK_HOURS_SQL = """
WITH h AS (SELECT TRY_CAST(substr(time, 1, 2) AS BIGINT) AS hour, count(invoice_id) AS count_order
           FROM supermarket_sales GROUP BY 1),
     b AS (SELECT count(invoice_id) // NULLIF(TRY_CAST(substr(max(time), 1, 2) AS BIGINT)
                                            - TRY_CAST(substr(min(time), 1, 2) AS BIGINT), 0) AS base
           FROM supermarket_sales)
SELECT h.hour, h.count_order FROM h, b WHERE h.count_order > b.base ORDER BY h.count_order DESC
"""


def rate_invoices(sales: DataFrame) -> DataFrame:
    """Add ``rating``: 'Normal' below the mean whole-unit amount of all rows, else 'High'.

    The mean is one scalar subquery (sum and count of the rounded amounts); the comparison
    ``a * n < s`` is exact.  Rows without an amount are 'High'.
    """
    return tier_by_mean(sales, F.round(line_amount(), 0), below="Normal", other="High", out="rating")


def sales_invoice_tiers(sales: DataFrame) -> DataFrame:
    """Rows below the mean rounded amount ('Normal') and the rest ('High'); counts add up to the rows."""
    return rate_invoices(sales).groupBy("rating").agg(F.count(F.lit(1)).alias("invoice_count"))


_RATED_SQL = f"""
r AS (SELECT invoice_id, product_line, round({AMOUNT}, 0) AS a FROM supermarket_sales),
m AS (SELECT sum(a) AS s, count(a) AS n FROM r),
rated AS (SELECT r.invoice_id, r.product_line,
                 CASE WHEN {hugeint("r.a")} * m.n < {hugeint("m.s")} THEN 'Normal' ELSE 'High' END AS rating
          FROM r, m)"""

SALES_INVOICE_TIERS_SQL = f"""
WITH {_RATED_SQL}
SELECT rating, count(*) AS invoice_count FROM rated GROUP BY rating
"""


def sales_high_tier_line_share(sales: DataFrame) -> DataFrame:
    """Each product line's truncated percentage of the 'High' rows, matched back by invoice id.

    Every 'High' row pairs with every row of the same non-null invoice id.  Rather than
    materialising those pairs (k rows of one id give k*k), each row counts the 'High' rows of its id.
    Rows are dealt by invoice id once.
    A 'High' row without an id pairs with nothing and lands in the null group, which shows 0.
    """
    rated = rate_invoices(sales.select("invoice_id", "product_line", "unit_price", "quantity"))
    high = F.col("rating") == "High"
    with_id = F.col("invoice_id").isNotNull()
    # Ids often begin alike, which makes them slow to sort; their hashes before them settle nearly every comparison.
    same_id = Window.partitionBy(F.xxhash64("invoice_id"), "invoice_id")
    paired = (
        rated.where(with_id)
        .select("invoice_id", "product_line", high.cast("long").alias("__high"))
        .repartition("invoice_id")
        .select("product_line", F.sum("__high").over(same_id).alias("__pairs"))
        .groupBy("product_line")
        .agg(F.sum("__pairs").alias("__pairs"))
        .where(F.col("__pairs") > 0)
    )
    unpaired = rated.where(~with_id & high).groupBy(F.lit(None).cast("string").alias("product_line")).agg(
        F.lit(0).cast("long").alias("__pairs")
    )
    counted = (
        paired.unionByName(unpaired)
        .groupBy("product_line")
        .agg(F.sum(F.when(F.col("product_line").isNull(), F.lit(0)).otherwise(F.col("__pairs"))).alias("__c"))
    )
    # ``counted`` has one row per product line, so the grand total is a window over a tiny table.
    total = F.sum("__c").over(Window.partitionBy())
    return counted.select("product_line", int_div(F.col("__c") * 100, total).alias("proportion"))


SALES_HIGH_TIER_LINE_SHARE_SQL = f"""
WITH {_RATED_SQL},
hi AS (SELECT invoice_id FROM rated WHERE rating = 'High'),
pairs AS (SELECT s.product_line FROM hi LEFT JOIN supermarket_sales s ON hi.invoice_id = s.invoice_id),
g AS (SELECT product_line, count(product_line) AS c FROM pairs GROUP BY product_line)
SELECT product_line, CAST(c * 100 // NULLIF((SELECT sum(c) FROM g), 0) AS BIGINT) AS proportion FROM g
"""


def _cent_amounts(sales: DataFrame) -> DataFrame:
    return sales.select("invoice_id", "product_line", F.round(line_amount(), 2).alias("a"))


def sales_top_invoice_by_line(sales: DataFrame) -> DataFrame:
    """For each line's highest amount, every invoice row of any line with exactly that amount.

    The per-line maxima are a line-sized table; rows meet it through a broadcast equi-join on the
    amount.  A non-null maximum always matches the row it came from, so only a line whose
    maximum is null needs an unmatched row (three nulls).
    """
    rows = _cent_amounts(sales)
    maxima = rows.groupBy(F.col("product_line").alias("__line")).agg(F.max("a").alias("__m"))
    matched = rows.join(broadcast_dimension(maxima), rows["a"] == F.col("__m"), "inner").select(
        "invoice_id", "product_line", F.col("__m").cast("double").alias("max_sale")
    )
    no_max = maxima.where(F.col("__m").isNull()).select(
        F.lit(None).cast("string").alias("invoice_id"),
        F.lit(None).cast("string").alias("product_line"),
        F.lit(None).cast("double").alias("max_sale"),
    )
    return matched.unionByName(no_max)


SALES_TOP_INVOICE_BY_LINE_SQL = f"""
WITH r AS (SELECT invoice_id, product_line, round({AMOUNT}, 2) AS a FROM supermarket_sales),
     m AS (SELECT product_line AS g, max(a) AS m FROM r GROUP BY product_line)
SELECT r.invoice_id, r.product_line, CAST(m.m AS DOUBLE) AS max_sale FROM m LEFT JOIN r ON r.a = m.m
"""


def sales_top_invoice_within_line(sales: DataFrame) -> DataFrame:
    """The invoice rows at the highest amount within their own product line; ties kept."""
    best = extreme_rows(_cent_amounts(sales), ["a"], ["product_line"])
    return best.select("invoice_id", "product_line", F.col("a").cast("double").alias("max_sale"))


SALES_TOP_INVOICE_WITHIN_LINE_SQL = f"""
WITH r AS (SELECT invoice_id, product_line, round({AMOUNT}, 2) AS a FROM supermarket_sales
           WHERE product_line IS NOT NULL AND {AMOUNT} IS NOT NULL)
SELECT r.invoice_id, r.product_line, CAST(r.a AS DOUBLE) AS max_sale FROM r
JOIN (SELECT product_line, max(a) AS m FROM r GROUP BY product_line) x
  ON r.product_line = x.product_line AND r.a = x.m
"""


def sales_above_branch_average(sales: DataFrame) -> DataFrame:
    """Invoices whose cent-rounded total is above their store's mean invoice total."""
    per_invoice = sales.groupBy("branch", "invoice_id").agg(
        F.round(F.sum(line_amount()), 2).alias("sale_amount")
    )
    above = above_baseline(per_invoice, "sale_amount", F.sum("sale_amount"), ["branch"], times=F.count("sale_amount"))
    return above.select("invoice_id", "branch", F.col("sale_amount").cast("double"))


SALES_ABOVE_BRANCH_AVERAGE_SQL = f"""
WITH g AS (SELECT branch, invoice_id, round(sum({AMOUNT}), 2) AS sale_amount
           FROM supermarket_sales GROUP BY branch, invoice_id),
     b AS (SELECT branch, sum(sale_amount) AS s, count(sale_amount) AS n FROM g
           WHERE branch IS NOT NULL GROUP BY branch)
SELECT g.invoice_id, g.branch, CAST(g.sale_amount AS DOUBLE) AS sale_amount
FROM g JOIN b ON g.branch = b.branch
WHERE {hugeint("g.sale_amount * 100")} * b.n > {hugeint("b.s * 100")}
"""


def sales_top_price_by_city(sales: DataFrame) -> DataFrame:
    """Every sale made at its city's highest unit price; ties and repeats kept."""
    best = extreme_rows(sales.select("city", "unit_price"), ["unit_price"], ["city"])
    return best.select("city", F.col("unit_price").cast("double").alias("highest_price"))


SALES_TOP_PRICE_BY_CITY_SQL = """
SELECT s.city, CAST(s.unit_price AS DOUBLE) AS highest_price FROM supermarket_sales s
JOIN (SELECT city, max(unit_price) AS p FROM supermarket_sales WHERE city IS NOT NULL GROUP BY city) x
  ON s.city = x.city AND s.unit_price = x.p
"""


def _weekday_totals(sales: DataFrame) -> DataFrame:
    return sales.groupBy(weekday_name("date").alias("weekday")).agg(
        F.round(F.sum("amount"), 2).alias("total_sale"),
        F.sum("invoices").alias("no_of_ord"),
    )


@from_totals("date")
def sales_best_weekday_both(sales: DataFrame) -> DataFrame:
    """Weekdays that lead in both revenue and invoice count; empty when the leaders differ."""
    best = extreme_rows(_weekday_totals(sales), ["total_sale", "no_of_ord"])
    return best.select("weekday", F.col("total_sale").cast("double"), "no_of_ord")


SALES_BEST_WEEKDAY_BOTH_SQL = f"""
WITH d AS (SELECT dayname(date) AS weekday, round(sum({AMOUNT}), 2) AS total_sale,
                  count(invoice_id) AS no_of_ord FROM supermarket_sales GROUP BY 1)
SELECT weekday, CAST(total_sale AS DOUBLE) AS total_sale, no_of_ord FROM d
WHERE total_sale = (SELECT max(total_sale) FROM d) AND no_of_ord = (SELECT max(no_of_ord) FROM d)
"""


@from_totals("date")
def sales_top_weekday(sales: DataFrame) -> DataFrame:
    """The single weekday with the highest revenue; ties go to the first name in text order."""
    per_day = _weekday_totals(sales).select("weekday", F.col("total_sale").alias("total_sales"))
    best = top_k(per_day, [F.desc_nulls_last("total_sales"), F.asc_nulls_first("weekday")], 1)
    return best.select("weekday", F.col("total_sales").cast("double"))


SALES_TOP_WEEKDAY_SQL = f"""
SELECT dayname(date) AS weekday, {sql_money(f"sum({AMOUNT})")} AS total_sales
FROM supermarket_sales GROUP BY 1
ORDER BY total_sales DESC NULLS LAST, weekday ASC NULLS FIRST LIMIT 1
"""


@from_totals("branch", "product_line")
def sales_line_share_by_branch(sales: DataFrame, line: str = "Home and lifestyle") -> DataFrame:
    """One product line's whole-unit revenue as a percentage of each store's whole-unit revenue."""
    shares = share_of_total(
        sales, F.sum("amount"), part=["product_line"], by=["branch"], places=0, unit=0, names=("hl_sale", "total_sale", "proportion")
    )
    # Rows without a store have no store to take a share of.
    of_store = [F.when(F.col("branch").isNotNull(), F.col(name)).cast("double").alias(name) for name in ("total_sale", "proportion")]
    return shares.where(matches_text("product_line", line)).select("branch", "product_line", F.col("hl_sale").cast("double"), *of_store)


SALES_LINE_SHARE_BY_BRANCH_SQL = f"""
WITH p AS (SELECT branch, product_line, round(sum({AMOUNT}), 0) AS hl_sale FROM supermarket_sales
           WHERE lower(rtrim(product_line)) = 'home and lifestyle' GROUP BY branch, product_line),
     t AS (SELECT branch, round(sum({AMOUNT}), 0) AS total_sale FROM supermarket_sales GROUP BY branch)
SELECT p.branch, p.product_line, CAST(p.hl_sale AS DOUBLE) AS hl_sale,
       CAST(t.total_sale AS DOUBLE) AS total_sale,
       CAST({round_div(hugeint("p.hl_sale * 100"), hugeint("t.total_sale"))} AS DOUBLE) AS proportion
FROM p LEFT JOIN t ON p.branch = t.branch
"""


def _mean_quantity():
    """Truncated mean of the non-null quantities, as an aggregate."""
    return int_div(F.sum("units"), F.sum("quantities"))


def _line_orders_and_revenue(rows: DataFrame) -> DataFrame:
    return rows.groupBy("product_line").agg(
        F.sum("invoices").alias("no_of_ord"), money(F.sum("amount"), 0).alias("total_sale")
    )


@from_totals("product_line")
def sales_lines_above_avg_quantity(sales: DataFrame) -> DataFrame:
    """Invoices and revenue of lines whose total units exceed the mean units per row."""
    per_line = sales.groupBy("product_line").agg(
        F.sum("units").alias("__u"),
        F.sum("invoices").alias("no_of_ord"),
        money(F.sum("amount"), 0).alias("total_sale"),
    )
    return above_baseline(per_line, "__u", _mean_quantity(), of=sales).drop("__u")


_MEAN_QTY_SQL = "(SELECT CAST(sum(quantity) AS BIGINT) // NULLIF(count(quantity), 0) FROM supermarket_sales)"

SALES_LINES_ABOVE_AVG_QUANTITY_SQL = f"""
SELECT product_line, count(invoice_id) AS no_of_ord, {sql_money(f"sum({AMOUNT})", 0)} AS total_sale
FROM supermarket_sales GROUP BY product_line HAVING sum(quantity) > {_MEAN_QTY_SQL}
"""


@from_totals("product_line", "quantity")
def sales_above_avg_quantity_rows(sales: DataFrame) -> DataFrame:
    """Per line, invoices and revenue of the rows whose quantity exceeds the mean quantity."""
    return _line_orders_and_revenue(above_baseline(sales, "quantity", _mean_quantity()))


SALES_ABOVE_AVG_QUANTITY_ROWS_SQL = f"""
SELECT product_line, count(invoice_id) AS no_of_ord, {sql_money(f"sum({AMOUNT})", 0)} AS total_sale
FROM supermarket_sales WHERE quantity > {_MEAN_QTY_SQL} GROUP BY product_line
"""


def _whole_amounts(sales: DataFrame) -> DataFrame:
    return sales.select("invoice_id", "branch", "product_line", F.round(line_amount(), 0).alias("sale"))


def sales_lowest_invoices(sales: DataFrame) -> DataFrame:
    """All rows at the lowest whole-unit amount of the whole chain (refunds count)."""
    low = extreme_rows(_whole_amounts(sales), ["sale"], lowest=True)
    return low.select("invoice_id", "branch", "product_line", F.col("sale").cast("double"))


SALES_LOWEST_INVOICES_SQL = f"""
WITH r AS (SELECT invoice_id, branch, product_line, round({AMOUNT}, 0) AS sale FROM supermarket_sales)
SELECT invoice_id, branch, product_line, CAST(sale AS DOUBLE) AS sale FROM r
WHERE sale = (SELECT min(sale) FROM r)
"""


def sales_lowest_invoice_by_branch(sales: DataFrame) -> DataFrame:
    """The rows at each store's lowest whole-unit amount; ties and repeats kept."""
    low = extreme_rows(_whole_amounts(sales), ["sale"], ["branch"], lowest=True)
    return low.select("invoice_id", "branch", "product_line", F.col("sale").cast("double"))


SALES_LOWEST_INVOICE_BY_BRANCH_SQL = f"""
WITH r AS (SELECT invoice_id, branch, product_line, round({AMOUNT}, 0) AS sale FROM supermarket_sales
           WHERE branch IS NOT NULL AND {AMOUNT} IS NOT NULL)
SELECT r.invoice_id, r.branch, r.product_line, CAST(r.sale AS DOUBLE) AS sale FROM r
JOIN (SELECT branch, min(sale) AS m FROM r GROUP BY branch) x ON r.branch = x.branch AND r.sale = x.m
"""


@from_totals("payment")
def sales_most_used_payment(sales: DataFrame) -> DataFrame:
    """Payment methods on the most invoice rows; ties kept."""
    counts = _invoice_counts(sales.where(F.col("payment").isNotNull()), "payment", "count_invoice")
    return extreme_rows(counts, ["count_invoice"])


SALES_MOST_USED_PAYMENT_SQL = """
WITH c AS (SELECT payment, count(invoice_id) AS count_invoice FROM supermarket_sales
           WHERE payment IS NOT NULL GROUP BY payment)
SELECT payment, count_invoice FROM c WHERE count_invoice = (SELECT max(count_invoice) FROM c)
"""
