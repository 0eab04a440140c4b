"""Physical plans: no Python in the hot path, the menu is broadcast, filters reach the scan."""

import re

from tillroll import jobs


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_row_at_a_time_python(spark, sf001):
    for name in ["sales_cumulative_by_branch", "pizza_top_revenue", "sales_high_tier_line_share"]:
        text = plan(getattr(jobs, name)(spark, sf001))
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_python_only_in_the_running_total(spark, sf001):
    assert "MapInPandas" in plan(jobs.sales_cumulative_by_branch(spark, sf001))
    for name in ["pizza_top_revenue", "sales_high_tier_line_share", "sales_above_branch_average"]:
        assert "Python" not in plan(getattr(jobs, name)(spark, sf001)) and "Pandas" not in plan(
            getattr(jobs, name)(spark, sf001)
        )


def test_menu_is_broadcast_to_the_lines(spark, sf001):
    text = plan(jobs.pizza_revenue_by_name(spark, sf001))
    assert "BroadcastHashJoin" in text or "BroadcastExchange" in text


def test_only_needed_columns_are_read(spark, sf001):
    text = plan(jobs.sales_by_payment(spark, sf001))
    assert "ReadSchema: struct<unit_price:decimal(12,2),quantity:int,payment:string>" in text


def test_parameter_filter_reaches_the_scan(spark, sf001):
    text = plan(jobs.sales_bulk_by_gender(spark, sf001))
    assert "GreaterThanOrEqual(quantity,5)" in text


def test_running_total_has_no_final_shuffle(spark, sf001):
    text = plan(jobs.sales_cumulative_by_branch(spark, sf001))
    top = text.splitlines()[:4]
    assert not any("Exchange" in line for line in top)


def test_rows_with_negative_values_are_filtered_in_the_scan(spark, sf001):
    assert "LessThan(quantity,0)" in plan(jobs.sales_negative_measures(spark, sf001))


def executed(df):
    df.collect()
    return plan(df).split("== Initial Plan")[0]


def exchanges(text):
    return [line for line in text.splitlines() if re.search(r"(?<!Broadcast)(?<!Reused)Exchange ", line)]


def test_best_rows_of_groups_are_not_shuffled(spark, sf001):
    for name in ["sales_top_price_by_city", "sales_lowest_invoice_by_branch", "sales_top_invoice_within_line"]:
        text = executed(getattr(jobs, name)(spark, sf001))
        assert len(exchanges(text)) == 1 and "BroadcastHashJoin" in text and "Window" not in text


def test_counts_of_groups_are_shuffled_once_for_their_best(spark, sf001):
    assert "ReusedExchange" in executed(jobs.sales_top_payment_by_branch(spark, sf001))


def test_high_tier_share_deals_the_invoices_once(spark, sf001):
    text = executed(jobs.sales_high_tier_line_share(spark, sf001))
    assert sum("hashpartitioning(invoice_id" in line for line in exchanges(text)) == 1


def test_coverage_sorts_no_invoices(spark, sf001):
    text = plan(jobs.sales_branch_coverage(spark, sf001))
    below = text[text.rindex("SortAggregate") :]  # from the last sort to the scan
    assert below.count("HashAggregate") == 2 and "Exchange" in below


def test_building_a_query_starts_no_job(spark, sf001):
    spark.sparkContext.setJobGroup("building", "building")
    for name in ["sales_above_branch_average", "sales_top_invoice_by_line", "sales_branch_scorecard"]:
        getattr(jobs, name)(spark, sf001)
    assert not spark.sparkContext.statusTracker().getJobIdsForGroup("building")
    spark.sparkContext.setJobGroup("", "")
