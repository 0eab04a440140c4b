"""Hand-built cases for the numeric, calendar, tie and join-root rules.

Every table here is made up for the test: a few rows chosen so that one rule decides the answer.
"""

import datetime as dt
from decimal import Decimal

from tillroll.plans import  retail_extremes, retail_ratios, retail_summaries, retail_trends
from tillroll.sources.tables import ORDER_DETAILS, PIZZA_ORDERS, PIZZA_TYPES, PIZZAS, SUPERMARKET_SALES, PizzaTables

D = dt.date(2025, 1, 6)  # a Monday


def sale(invoice_id="X-1", branch="A", price="10.00", qty=1, date=D, time="12:00:00", line="Food",
         city="Ashgrove", payment="Cash", customer_type="Member", gender="Female", cogs=None):
    return (invoice_id, branch, city, customer_type, gender, line,
            None if price is None else Decimal(price), qty, date, time, payment,
            None if cogs is None else Decimal(cogs))


def sales_df(spark, rows):
    return spark.createDataFrame(rows, SUPERMARKET_SALES)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_integer_means_truncate(spark):
    df = sales_df(spark, [sale("a", qty=5), sale("b", qty=6), sale("c", qty=-3, customer_type="Normal"),
                          sale("d", qty=-4, customer_type="Normal")])
    kpis = rows(retail_ratios.sales_monthly_kpis(df))
    assert kpis[0][3] == 1  # (5 + 6 - 3 - 4) // 4
    by_type = dict(rows(retail_ratios.sales_avg_quantity_by_type(df)))
    assert by_type == {"Member": 5, "Normal": -3}


def test_hour_span_counts_boundaries(spark):
    df = sales_df(spark, [sale("a", time="10:59:00"), sale("b", time="11:01:00")])
    assert rows(retail_ratios.sales_avg_orders_per_hour(df)) == [(2,)]
    one_hour = sales_df(spark, [sale("a", time="10:01:00"), sale("b", time="10:59:00")])
    assert rows(retail_ratios.sales_avg_orders_per_hour(one_hour)) == [(None,)]


def test_daily_average_spans(spark):
    df = sales_df(spark, [sale("a", price="100.00", date=dt.date(2025, 1, 1)),
                          sale("b", price="200.00", date=dt.date(2025, 1, 3)),
                          sale("c", branch="B", price="50.00", date=dt.date(2025, 1, 3))])
    assert dict(rows(retail_ratios.sales_avg_daily_by_branch(df))) == {"A": 150.0, "B": None}
    assert dict(rows(retail_ratios.sales_avg_daily_inclusive(df))) == {"A": 100.0, "B": 50.0}


def test_rounding_per_row_and_half_away_from_zero(spark):
    df = sales_df(spark, [sale("a", price="10.40"), sale("b", price="10.10"), sale("c", price="10.50")])
    assert sorted(rows(retail_extremes.sales_lowest_invoices(df))) == [("a", "A", "Food", 10.0), ("b", "A", "Food", 10.0)]
    pair = sales_df(spark, [sale("a", price="1.00"), sale("b", price="1.01")])
    assert rows(retail_ratios.sales_avg_order_by_branch(pair)) == [("A", 1.01)]
    refunds = sales_df(spark, [sale("a", price="2.50", qty=-1)])
    assert rows(retail_summaries.sales_by_payment(refunds)) == [("Cash", -3.0)]


def test_running_total_breaks_ties_by_invoice_then_amount(spark):
    df = sales_df(spark, [sale("b", price="20.00"), sale("a", price="10.00"),
                          sale("c", price="5.00", date=D + dt.timedelta(days=1)),
                          sale(None, price="1.00", date=None), sale("z", price=None)])
    out = sorted(rows(retail_trends.sales_cumulative_by_branch(df)), key=lambda r: (r[1] or dt.date.min, r[2] or 0))
    assert out == [("A", None, 1.0), ("A", D, 11.0), ("A", D, 31.0), ("A", D, 31.0), ("A", D + dt.timedelta(days=1), 36.0)]


def test_group_extremes_keep_ties_and_skip_nulls(spark):
    df = sales_df(spark, [sale("a", price="9.00"), sale("b", price="9.00"), sale("c", price="5.00"),
                          sale("d", price="20.00", city=None)])
    assert rows(retail_extremes.sales_top_price_by_city(df)) == [("Ashgrove", 9.0), ("Ashgrove", 9.0)]


def test_empty_input(spark):
    empty = sales_df(spark, [])
    assert rows(retail_summaries.sales_total(empty)) == [(None,)]
    assert rows(retail_trends.sales_first_last_month_change(empty)) == []
    assert rows(retail_extremes.sales_busiest_branch(empty)) == []


def test_invoice_tiers_rate_null_amounts_high(spark):
    df = sales_df(spark, [sale("a", price="10.00"), sale("b", price="20.00"), sale("c", price="30.00"),
                          sale("d", price=None)])
    assert dict(rows(retail_extremes.sales_invoice_tiers(df))) == {"Normal": 1, "High": 3}


def test_high_tier_share_truncates(spark):
    df = sales_df(spark, [sale("a", price="1.00", line="L1"), sale("b", price="90.00", line="L1"),
                          sale("c", price="90.00", line="L2"), sale("d", price="90.00", line="L3")])
    assert sorted(rows(retail_extremes.sales_high_tier_line_share(df))) == [("L1", 33), ("L2", 33), ("L3", 33)]


def test_top_invoice_by_line_matches_on_amount_alone(spark):
    df = sales_df(spark, [sale("x1", price="50.00", line="X"), sale("y1", price="50.00", line="Y"),
                          sale("y2", price="80.00", line="Y")])
    assert len(rows(retail_extremes.sales_top_invoice_by_line(df))) == 3
    assert sorted(rows(retail_extremes.sales_top_invoice_within_line(df))) == [("x1", "X", 50.0), ("y2", "Y", 80.0)]


def test_best_weekday_needs_both_leads(spark):
    tue = D + dt.timedelta(days=1)
    df = sales_df(spark, [sale("a", price="100.00"), sale("b", price="10.00", date=tue),
                          sale("c", price="10.00", date=tue)])
    assert rows(retail_extremes.sales_best_weekday_both(df)) == []
    assert rows(retail_extremes.sales_top_weekday(df)) == [("Monday", 100.0)]


def test_parameter_matching_ignores_case_and_trailing_spaces(spark):
    df = sales_df(spark, [sale("a", branch="A"), sale("b", branch="a "), sale("c", branch="B")])
    assert rows(retail_summaries.sales_branch_payment_mix(df)) == [("Cash", 2)]
    assert len(rows(retail_summaries.sales_by_branch(df))) == 3


def test_results_do_not_depend_on_partitioning(spark, sf001):
    from tillroll.sources.tables import read_sales

    sales = read_sales(spark, sf001)
    once = sorted(rows(retail_summaries.sales_by_branch(sales)), key=str)
    again = sorted(rows(retail_summaries.sales_by_branch(sales.repartition(13, "invoice_id"))), key=str)
    assert once == again


def pizza_tables(spark, orders, lines, menu, recipes):
    return PizzaTables(
        orders=spark.createDataFrame(orders, PIZZA_ORDERS),
        lines=spark.createDataFrame(lines, ORDER_DETAILS),
        menu=spark.createDataFrame(menu, PIZZAS),
        recipes=spark.createDataFrame(recipes, PIZZA_TYPES),
    )


RECIPES = [("r1", "The Ham Pizza", "Classic", "Ham"), ("r2", "The CHICKEN feast", "Supreme", "Chicken")]
MENU = [("r1_s", "r1", "S", Decimal("10.00")), ("r1_l", "r1", "L", Decimal("20.00")),
        ("r2_s", "r2", "S", Decimal("12.00"))]


def test_running_total_carries_across_batches_and_partitions(spark, odd):
    from tests.oracle import assert_matches_sql
    from tillroll.sources.tables import read_sales

    before = {k: spark.conf.get(k) for k in ("spark.sql.execution.arrow.maxRecordsPerBatch", "spark.sql.shuffle.partitions")}
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    spark.conf.set("spark.sql.shuffle.partitions", "13")
    try:
        result = retail_trends.sales_cumulative_by_branch(read_sales(spark, odd))
        assert_matches_sql(result, retail_trends.SALES_CUMULATIVE_BY_BRANCH_SQL, odd)
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_running_total_output_is_in_store_and_date_order(spark, sf001):
    from tillroll.sources.tables import read_sales

    got = [(r["branch"], r["date"]) for r in retail_trends.sales_cumulative_by_branch(read_sales(spark, sf001)).collect()]
    key = [(b is not None, b or "", d is not None, d or dt.date.min) for b, d in got]
    assert key == sorted(key)
