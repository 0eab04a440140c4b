"""Plans that keep the work of one task, and what is shuffled, from growing faster than the tables."""

import datetime as dt
import re
from decimal import Decimal

from tillroll.operators import joins
from tillroll.operators.quality import duplicate_keys
from tillroll.operators.snowflake import by_order, sold_lines
from tillroll.plans import reports
from tillroll.plans.audits import invoice_check_results
from tillroll.plans.clean_tables import deliveries_by_id
from tillroll.plans.invoice_totals import from_totals, totals_by
from tillroll.plans.pizza_periods import pizza_peak_slice
from tillroll.plans.pizza_planning import pizza_ingredient_usage
from tillroll.sources.tables import SCHEMAS, PizzaTables


def tables(spark, orders=100):
    rows = {
        "pizza_orders": [(i, dt.date(2025, 7, 4), "12:00:00") for i in range(orders)],
        "order_details": [(i, i, "ham_s", 1) for i in range(orders)],
        "pizzas": [("ham_s", "ham", "S", None)],
        "pizza_types": [("ham", "Ham", "Classic", "Ham, Cheese")],
    }
    return PizzaTables(*[spark.createDataFrame(r, SCHEMAS[name]) for name, r in rows.items()])


def test_dealing_many_rows_takes_no_memory_until_tasks_would_grow_too_large(spark, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 5)
    assert joins.tasks_for(spark.range(5_000)) == 200
    monkeypatch.setattr(joins, "MOST_ROWS_PER_TASK", 10)
    assert joins.tasks_for(spark.range(5_000)) == 500


def test_tables_dealt_once_are_not_dealt_again(spark):
    dealt = by_order(tables(spark))
    assert by_order(dealt) is dealt
    assert sold_lines(dealt).count() == 100


def test_report_gives_every_analysis_the_dealt_tables(spark, tmp_path, monkeypatch):
    seen = []
    monkeypatch.setattr(reports, "analyses_in", lambda *_: {"pizza_lines": lambda t: seen.append(t) or sold_lines(t)})
    written = reports.pizza_report(tables(spark), str(tmp_path / "report")).collect()
    assert [row["rows"] for row in written] == [100]
    assert seen[0].dealt


def test_whole_invoices_are_shuffled_once(spark, capsys):
    rows = [("A-1", "A", None, None, None, None, None, n, None, None, None, None) for n in range(3)]
    deliveries_by_id(spark.createDataFrame(rows, SCHEMAS["supermarket_sales"])).explain()
    plan = capsys.readouterr().out
    assert plan.count("REPARTITION_BY_NUM") == 1
    assert "SortMergeJoin" not in plan


def test_repeated_ids_are_counted_over_more_tasks_and_missing_ones_where_they_lie(spark, capsys, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 5)
    ids = [f"A-{n % 90}" for n in range(95)] + [None] * 5
    found = duplicate_keys(spark.createDataFrame([(i,) for i in ids], "invoice_id string"), ["invoice_id"])
    assert {row["invoice_id"]: row["occurrence_count"] for row in found.collect()} == {None: 5} | {f"A-{n}": 2 for n in range(5)}
    found.explain()
    assert re.search(r"hashpartitioning\(invoice_id#\d+, 20\), REPARTITION_BY_NUM", capsys.readouterr().out)


def test_audit_counts_repeated_invoices_over_more_tasks(spark, capsys, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 5)
    rows = [(f"A-{n}", "A", None, None, None, None, None, n, None, None, None, None) for n in range(100)]
    invoice_check_results(spark.createDataFrame(rows, SCHEMAS["supermarket_sales"]))["duplicate_invoices"].explain()
    assert re.search(r"hashpartitioning\(invoice_id#\d+, 20\), REPARTITION_BY_NUM", capsys.readouterr().out)


def invoices(spark):
    rows = [
        ("A-1", "A", "Ghent", "Member", "Female", "Toys", Decimal("2.50"), 3, dt.date(2025, 1, 3), "10:00:00", "Cash", Decimal("5.00")),
        ("A-1", "A", "Ghent", "Normal", "Male", "Toys", Decimal("-2.50"), 1, dt.date(2025, 3, 4), "11:30:00", "Card", None),
        ("B-2", "B", None, "Member", None, "Health and beauty", Decimal("7.05"), 9, dt.date(2026, 1, 5), "19:00:00", "Cash", Decimal("1.00")),
        (None, "A", "Ghent", None, "Male", "Electronic accessories", None, 8, None, "late", None, Decimal("1.00")),
        ("B-3", None, "Ghent", "Normal", "Male", "Home and lifestyle", Decimal("1.00"), None, dt.date(2026, 1, 5), None, "Card", None),
        ("A-4", "A", "Ghent", "Normal", "Male", "Electronic accessories", Decimal("4.00"), 6, dt.date(2026, 1, 5), "10:59:00", "Card", Decimal("9.00")),
    ]
    return spark.createDataFrame(rows, SCHEMAS["supermarket_sales"]).repartition(2)


def test_analyses_find_the_same_in_shared_totals_as_in_invoices(spark):
    sales = invoices(spark)
    shared = {columns: totals_by(sales, columns).persist() for columns in reports.SHARED_TOTALS}
    from_shared = [f for f in reports.analyses_in(reports.INVOICE_MODULES, "sales_").values() if hasattr(f, "totals_columns")]
    assert len(from_shared) >= 40
    for analysis in from_shared:
        totals = next(t for columns, t in shared.items() if analysis.totals_columns <= set(columns))
        assert sorted(map(str, analysis(totals).collect())) == sorted(map(str, analysis(sales).collect())), analysis.__name__


def test_report_reads_invoices_once_for_analyses_that_add_up(spark, tmp_path, monkeypatch):
    seen = []
    by_branch = from_totals("branch")(lambda sales: seen.append(sales) or sales.groupBy("branch").count())
    monkeypatch.setattr(reports, "analyses_in", lambda *_: {"sales_by_branch": by_branch})
    reports.supermarket_report(invoices(spark), str(tmp_path / "report"))
    assert "invoice_id" not in seen[0].columns
