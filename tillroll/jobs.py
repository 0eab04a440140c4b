"""One callable per analysis, taking ``(spark, data_dir)``.

``data_dir`` is a folder holding the tables as ``<name>.parquet``.  Each job reads the tables it
needs with their declared schemas and returns the analysis as a lazy DataFrame; nothing is
collected.  Jobs that write (reports, loads, streams) place their output under the session's
shared work folder (see :mod:`tillroll.workspace`).
"""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillroll.plans import (
    pizza_checks,
    pizza_menu,
    pizza_orders,
    pizza_periods,
    pizza_planning,
    retail_checks,
    retail_extremes,
    retail_large,
    retail_ratios,
    retail_summaries,
    retail_trends,
)
from tillroll.plans.audits import audit_invoices, audit_pizza_tables
from tillroll.plans.clean_tables import clean_invoices, clean_order_lines
from tillroll.plans.pizza_fact import write_line_fact
from tillroll.plans.reports import pizza_report as write_pizza_report
from tillroll.plans.reports import supermarket_report as write_supermarket_report
from tillroll.plans.retail_cube import write_sales_cube
from tillroll.sources.tables import read_pizza_tables, read_sales
from tillroll.streaming.ingest import ingest_invoices, ingest_pizza_orders
from tillroll.streaming.running_totals import branch_day_totals, daily_pizza_revenue
from tillroll.workspace import new_run_dir

Job = Callable[[SparkSession, str], DataFrame]


def on_sales(analysis: Callable[[DataFrame], DataFrame]) -> Job:
    """Run an invoice analysis over ``supermarket_sales`` under ``data_dir``."""

    @functools.wraps(analysis)
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return analysis(read_sales(spark, data_dir))

    return job


def on_pizza(analysis: Callable[..., DataFrame]) -> Job:
    """Run a restaurant analysis over the four pizza tables under ``data_dir``."""

    @functools.wraps(analysis)
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return analysis(read_pizza_tables(spark, data_dir))

    return job


# Invoice checks.
sales_null_measures = on_sales(retail_checks.sales_null_measures)
sales_missing_invoice_id = on_sales(retail_checks.sales_missing_invoice_id)
sales_duplicate_invoices = on_sales(retail_checks.sales_duplicate_invoices)
sales_negative_measures = on_sales(retail_checks.sales_negative_measures)
sales_branch_coverage = on_sales(retail_checks.sales_branch_coverage)

# Invoice summaries.
sales_total = on_sales(retail_summaries.sales_total)
sales_by_branch = on_sales(retail_summaries.sales_by_branch)
sales_by_branch_month = on_sales(retail_summaries.sales_by_branch_month)
sales_orders_by_branch_month = on_sales(retail_summaries.sales_orders_by_branch_month)
sales_product_line_summary = on_sales(retail_summaries.sales_product_line_summary)
sales_branch_payment_mix = on_sales(retail_summaries.sales_branch_payment_mix)
sales_orders_by_hour = on_sales(retail_summaries.sales_orders_by_hour)
sales_quantity_by_line = on_sales(retail_summaries.sales_quantity_by_line)
sales_by_customer_type = on_sales(retail_summaries.sales_by_customer_type)
sales_city_branch_summary = on_sales(retail_summaries.sales_city_branch_summary)
sales_monthly_trend = on_sales(retail_summaries.sales_monthly_trend)
sales_by_city_line = on_sales(retail_summaries.sales_by_city_line)
sales_bulk_by_gender = on_sales(retail_summaries.sales_bulk_by_gender)
sales_bulk_by_gender_strict = on_sales(retail_summaries.sales_bulk_by_gender_strict)
sales_profit_by_line = on_sales(retail_summaries.sales_profit_by_line)
sales_orders_by_branch_city = on_sales(retail_summaries.sales_orders_by_branch_city)
sales_gender_summary = on_sales(retail_summaries.sales_gender_summary)
sales_orders_by_line_gender = on_sales(retail_summaries.sales_orders_by_line_gender)
sales_by_payment = on_sales(retail_summaries.sales_by_payment)
sales_orders_by_type_gender = on_sales(retail_summaries.sales_orders_by_type_gender)
sales_line_orders_by_gender = on_sales(retail_summaries.sales_line_orders_by_gender)
sales_hour_weekday_heatmap = on_sales(retail_summaries.sales_hour_weekday_heatmap)
sales_refunds_by_branch_line = on_sales(retail_summaries.sales_refunds_by_branch_line)

# Invoice ratios and rates.
sales_monthly_kpis = on_sales(retail_ratios.sales_monthly_kpis)
sales_avg_orders_per_hour = on_sales(retail_ratios.sales_avg_orders_per_hour)
sales_avg_order_by_branch = on_sales(retail_ratios.sales_avg_order_by_branch)
sales_avg_by_branch_line = on_sales(retail_ratios.sales_avg_by_branch_line)
sales_avg_daily_by_branch = on_sales(retail_ratios.sales_avg_daily_by_branch)
sales_avg_daily_inclusive = on_sales(retail_ratios.sales_avg_daily_inclusive)
sales_avg_order_by_city = on_sales(retail_ratios.sales_avg_order_by_city)
sales_avg_quantity_by_type = on_sales(retail_ratios.sales_avg_quantity_by_type)
sales_customer_type_basket_by_branch = on_sales(retail_ratios.sales_customer_type_basket_by_branch)

# Invoice comparisons with an extreme or a baseline.
sales_busiest_branch = on_sales(retail_extremes.sales_busiest_branch)
sales_busiest_branch_payment_mix = on_sales(retail_extremes.sales_busiest_branch_payment_mix)
sales_top_payment_by_branch = on_sales(retail_extremes.sales_top_payment_by_branch)
sales_best_month = on_sales(retail_extremes.sales_best_month)
sales_peak_hours = on_sales(retail_extremes.sales_peak_hours)
sales_invoice_tiers = on_sales(retail_extremes.sales_invoice_tiers)
sales_high_tier_line_share = on_sales(retail_extremes.sales_high_tier_line_share)
sales_top_invoice_by_line = on_sales(retail_extremes.sales_top_invoice_by_line)
sales_top_invoice_within_line = on_sales(retail_extremes.sales_top_invoice_within_line)
sales_above_branch_average = on_sales(retail_extremes.sales_above_branch_average)
sales_top_price_by_city = on_sales(retail_extremes.sales_top_price_by_city)
sales_best_weekday_both = on_sales(retail_extremes.sales_best_weekday_both)
sales_top_weekday = on_sales(retail_extremes.sales_top_weekday)
sales_line_share_by_branch = on_sales(retail_extremes.sales_line_share_by_branch)
sales_lines_above_avg_quantity = on_sales(retail_extremes.sales_lines_above_avg_quantity)
sales_above_avg_quantity_rows = on_sales(retail_extremes.sales_above_avg_quantity_rows)
sales_lowest_invoices = on_sales(retail_extremes.sales_lowest_invoices)
sales_lowest_invoice_by_branch = on_sales(retail_extremes.sales_lowest_invoice_by_branch)
sales_most_used_payment = on_sales(retail_extremes.sales_most_used_payment)

# Invoice trends over time.
sales_first_last_month_change = on_sales(retail_trends.sales_first_last_month_change)
sales_first_last_year_month_change = on_sales(retail_trends.sales_first_last_year_month_change)
sales_cumulative_by_branch = on_sales(retail_trends.sales_cumulative_by_branch)
sales_branch_year_over_year = on_sales(retail_trends.sales_branch_year_over_year)

# Store reports and approximate measures for large data.
sales_branch_scorecard = on_sales(retail_large.sales_branch_scorecard)
sales_distinct_invoices_approx = on_sales(retail_large.sales_distinct_invoices_approx)
sales_amount_quantiles_approx = on_sales(retail_large.sales_amount_quantiles_approx)

# Restaurant checks.
pizza_orphan_lines = on_pizza(pizza_checks.pizza_orphan_lines)
pizza_empty_orders = on_pizza(pizza_checks.pizza_empty_orders)
pizza_unknown_ids = on_pizza(pizza_checks.pizza_unknown_ids)
pizza_missing_prices = on_pizza(pizza_checks.pizza_missing_prices)
pizza_multi_line_orders = on_pizza(pizza_checks.pizza_multi_line_orders)
pizza_duplicate_menu_ids = on_pizza(pizza_checks.pizza_duplicate_menu_ids)

# Restaurant analyses rooted at the menu or the recipes.
pizza_quantity_by_name = on_pizza(pizza_menu.pizza_quantity_by_name)
pizza_top_revenue = on_pizza(pizza_menu.pizza_top_revenue)
pizza_quantity_by_size = on_pizza(pizza_menu.pizza_quantity_by_size)
pizza_avg_price_per_order = on_pizza(pizza_menu.pizza_avg_price_per_order)
pizza_quantity_by_category = on_pizza(pizza_menu.pizza_quantity_by_category)
pizza_menu_revenue_by_category_size = on_pizza(pizza_menu.pizza_menu_revenue_by_category_size)
pizza_quantity_revenue_by_category_size = on_pizza(pizza_menu.pizza_quantity_revenue_by_category_size)

# Restaurant analyses over orders and sold lines.
pizza_order_count = on_pizza(pizza_checks.pizza_order_count)
pizza_revenue_by_name = on_pizza(pizza_orders.pizza_revenue_by_name)
pizza_avg_quantity_per_order = on_pizza(pizza_orders.pizza_avg_quantity_per_order)
pizza_priciest_revenue = on_pizza(pizza_orders.pizza_priciest_revenue)
pizza_revenue_by_category_size = on_pizza(pizza_orders.pizza_revenue_by_category_size)
pizza_orders_containing = on_pizza(pizza_orders.pizza_orders_containing)
pizza_category_order_value = on_pizza(pizza_orders.pizza_category_order_value)
pizza_large_order_share = on_pizza(pizza_orders.pizza_large_order_share)
pizza_daily_kpis = on_pizza(pizza_orders.pizza_daily_kpis)
pizza_orders_by_hour = on_pizza(pizza_orders.pizza_orders_by_hour)
pizza_distinct_orders_approx = on_pizza(pizza_orders.pizza_distinct_orders_approx)
pizza_size_mix_by_hour = on_pizza(pizza_orders.pizza_size_mix_by_hour)

# Restaurant analyses of calendar periods.
pizza_peak_slice = on_pizza(pizza_periods.pizza_peak_slice)
pizza_trough_slice = on_pizza(pizza_periods.pizza_trough_slice)
pizza_peak_trough_by_size = on_pizza(pizza_periods.pizza_peak_trough_by_size)
pizza_top_latest_month = on_pizza(pizza_periods.pizza_top_latest_month)
pizza_top_latest_year_month = on_pizza(pizza_periods.pizza_top_latest_year_month)

# Restaurant planning.
pizza_bought_together = on_pizza(pizza_planning.pizza_bought_together)
pizza_ingredient_usage = on_pizza(pizza_planning.pizza_ingredient_usage)
pizza_demand_forecast = on_pizza(pizza_planning.pizza_demand_forecast)


# Jobs that write their results under a new folder of the session's shared work folder.


def supermarket_audit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every invoice check's flagged rows and return the per-check counts."""
    return audit_invoices(read_sales(spark, data_dir), new_run_dir(spark, "supermarket_audit"))


def pizza_audit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every restaurant check's flagged rows and return the per-check counts."""
    return audit_pizza_tables(read_pizza_tables(spark, data_dir), new_run_dir(spark, "pizza_audit"))


def supermarket_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every invoice check and analysis as its own result folder; list the folders."""
    return write_supermarket_report(read_sales(spark, data_dir), new_run_dir(spark, "supermarket_report"))


def pizza_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every restaurant check and analysis as its own result folder; list the folders."""
    return write_pizza_report(read_pizza_tables(spark, data_dir), new_run_dir(spark, "pizza_report"))


def pizza_line_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the order-line fact table and return it."""
    run = new_run_dir(spark, "pizza_line_fact")
    return write_line_fact(read_pizza_tables(spark, data_dir), f"{run}/line_fact")


def supermarket_clean_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean invoices, and apart from them those that fail a check; return the clean ones."""
    return clean_invoices(read_sales(spark, data_dir), new_run_dir(spark, "clean_invoices"))


def pizza_clean_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean order lines, and apart from them those without order or menu item; return the clean ones."""
    return clean_order_lines(read_pizza_tables(spark, data_dir), new_run_dir(spark, "clean_order_lines"))


def supermarket_sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the sales cube with all its subtotals and return it."""
    return write_sales_cube(read_sales(spark, data_dir), new_run_dir(spark, "sales_cube"))


def invoice_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the invoice files into a table, each distinct row once."""
    run = new_run_dir(spark, "invoice_ingest")
    return ingest_invoices(spark, data_dir, f"{run}/table", f"{run}/checkpoint")


def pizza_order_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream orders and order lines into tables, each id once; return the lines table."""
    run = new_run_dir(spark, "pizza_ingest")
    return ingest_pizza_orders(spark, data_dir, f"{run}/tables", f"{run}/checkpoint")


def supermarket_stream_branch_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep per-store daily revenue and invoice counts from the invoice stream."""
    run = new_run_dir(spark, "branch_day")
    return branch_day_totals(spark, data_dir, f"{run}/totals", f"{run}/checkpoint")


def pizza_stream_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep daily pizza revenue from the line and order streams joined to the menu."""
    run = new_run_dir(spark, "pizza_daily_revenue")
    return daily_pizza_revenue(spark, data_dir, f"{run}/tables", f"{run}/checkpoint")
