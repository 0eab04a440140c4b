"""Jobs that write: check summaries, reports, the line fact table and the streaming jobs.

Each writes into a fresh folder under the session's shared folder and returns what it wrote,
which must agree with the DuckDB SQL beside it.
"""

import pytest

from tests.oracle import assert_matches_sql
from tillroll import jobs
from tillroll.plans import audits, pizza_fact, reports
from tillroll.streaming import ingest, running_totals

WRITERS = [
    pytest.param(jobs.supermarket_audit_summary, audits.SUPERMARKET_AUDIT_SUMMARY_SQL, id="supermarket_audit_summary"),
    pytest.param(jobs.pizza_audit_summary, audits.PIZZA_AUDIT_SUMMARY_SQL, id="pizza_audit_summary"),
    pytest.param(jobs.pizza_line_fact, pizza_fact.PIZZA_LINE_FACT_SQL, id="pizza_line_fact"),
    pytest.param(jobs.invoice_stream_ingest, ingest.INVOICE_STREAM_INGEST_SQL, id="invoice_stream_ingest"),
    pytest.param(jobs.pizza_order_stream_ingest, ingest.PIZZA_ORDER_STREAM_INGEST_SQL, id="pizza_order_stream_ingest"),
    pytest.param(
        jobs.supermarket_stream_branch_day,
        running_totals.SUPERMARKET_STREAM_BRANCH_DAY_SQL,
        id="supermarket_stream_branch_day",
    ),
    pytest.param(
        jobs.pizza_stream_daily_revenue, running_totals.PIZZA_STREAM_DAILY_REVENUE_SQL, id="pizza_stream_daily_revenue"
    ),
]


@pytest.mark.parametrize("job,sql", WRITERS)
def test_writer_matches_duckdb_sql_odd(spark, odd, job, sql):
    assert_matches_sql(job(spark, odd), sql, odd)


def test_audit_summary_has_every_check_on_empty_input(spark, tmp_path):
    from tillroll.sources.tables import SUPERMARKET_SALES

    empty = spark.createDataFrame([], SUPERMARKET_SALES)
    summary = audits.audit_invoices(empty, str(tmp_path / "audit"))
    assert sorted((r["check"], r["flagged"]) for r in summary.collect()) == sorted(
        (c, 0) for c in audits.INVOICE_CHECKS
    )
    assert {p.name for p in tmp_path.joinpath("audit").iterdir()} == set(audits.INVOICE_CHECKS) | {"summary"}


def test_reports_write_every_analysis(spark, odd):
    sales_report = jobs.supermarket_report(spark, odd).collect()
    pizza_report = jobs.pizza_report(spark, odd).collect()
    sales_names = {r["analysis"] for r in sales_report}
    pizza_names = {r["analysis"] for r in pizza_report}
    assert set(reports.analyses_in(reports.INVOICE_MODULES, "sales_")) == sales_names
    assert set(reports.analyses_in(reports.PIZZA_MODULES, "pizza_")) == pizza_names
    assert len(sales_names) >= 60 and len(pizza_names) >= 29
    assert all(r["rows"] is not None and r["rows"] >= 0 for r in sales_report + pizza_report)
