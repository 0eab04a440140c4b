"""Clean tables, the sales cube and restaurant planning, on made-up rows and against plain Python over the given tables."""

import datetime as dt
import itertools
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from tillroll.plans import clean_tables, pizza_planning, retail_cube
from tillroll.sources import tables

DAY = dt.date(2025, 3, 4)


def invoice(number, branch="A", price="10.00", quantity=2, city="Ghent", **other):
    row = dict(invoice_id=number, branch=branch, city=city, customer_type="Member", gender="Female", product_line="Tea", unit_price=price and Decimal(price), quantity=quantity, date=DAY, time="10:00:00", payment="Cash", cogs=Decimal("5.00"))
    return row | other


def test_clean_invoices(spark, tmp_path):
    rows = [
        invoice("1"), invoice("1", branch="a "), invoice("2", branch="a"), invoice("3", city="ghent"), invoice("4", city=" Ghent"), invoice("5", price="0.00", branch=None),
        invoice("6", price=None, quantity=-1), invoice(None), invoice("7"), invoice("7", quantity=3), invoice("7 "), invoice("8", payment="card"), invoice("9", payment="Card  "),
    ]
    sales = spark.createDataFrame(rows, tables.SUPERMARKET_SALES)
    clean = clean_tables.clean_invoices(sales.unionAll(sales), str(tmp_path / "out"))
    assert clean.schema == sales.schema
    found = {r.invoice_id: (r.branch, r.city, r.payment) for r in clean.collect()}
    assert clean.count() == len(found) == 8
    assert found == {
        "1": ("A", "Ghent", "Cash"), "2": ("A", "Ghent", "Cash"), "3": ("A", "Ghent", "Cash"), "4": ("A", " Ghent", "Cash"),
        "5": (None, "Ghent", "Cash"), "7 ": ("A", "Ghent", "Cash"), "8": ("A", "Ghent", "Card"), "9": ("A", "Ghent", "Card"),
    }
    aside = spark.read.parquet(str(tmp_path / "out")).where("outcome = 'set_aside'")
    assert sorted((r.invoice_id or "", sorted(r.reasons)) for r in aside.collect()) == [
        ("", ["no_invoice_id"]), ("6", ["negative_quantity", "no_unit_price"]), ("7", ["repeated_invoice_id"]), ("7", ["repeated_invoice_id"]),
    ]
    assert clean_tables.clean_invoices(sales.limit(0), str(tmp_path / "none")).count() == 0


def restaurant(spark, orders, lines, menu, recipes):
    return tables.PizzaTables(
        orders=spark.createDataFrame(orders, tables.PIZZA_ORDERS), lines=spark.createDataFrame(lines, tables.ORDER_DETAILS),
        menu=spark.createDataFrame(menu, tables.PIZZAS), recipes=spark.createDataFrame(recipes, tables.PIZZA_TYPES),
    )


def test_order_lines_pairs_and_ingredients(spark, tmp_path):
    orders = [(1, DAY, "12:00:00"), (1, DAY, "12:00:00"), (2, None, None), (3, DAY, "13:00:00"), (4, DAY, "14:00:00")]
    lines = [(1, 1, "ham_s", 2), (1, 1, "ham_s", 2), (2, 1, "HAM_L ", 1), (3, 1, "veg_s", None), (4, 2, "Twin", 1), (5, 2, None, 1), (6, 9, "gone", 0), (7, 2, "ham_l", 3), (8, 3, "ham_s", 1), (9, 3, "veg_s", 1)]
    menu = [("ham_s", "ham", "S", None), ("ham_s", "ham", "S", Decimal(9)), ("ham_l", "ham", "L", None), ("veg_s", "veg", "S", None), ("twin", "veg", "S", None), ("TWIN", "veg", "L", None)]
    recipes = [("ham", "Ham", "Classic", "Ham, Cheese,,Ham"), ("veg", "Veg", "Veggie", " Cheese ,Kale")]
    t = restaurant(spark, orders, lines, menu, recipes)
    clean = clean_tables.clean_order_lines(t, str(tmp_path / "out"))
    assert sorted(tuple(r) for r in clean.collect()) == [(1, 1, "ham_s", 2), (2, 1, "ham_l", 1), (3, 1, "veg_s", None), (7, 2, "ham_l", 3), (8, 3, "ham_s", 1), (9, 3, "veg_s", 1)]
    aside = spark.read.parquet(str(tmp_path / "out")).where("outcome = 'set_aside'")
    assert sorted((r.order_details_id, r.reasons) for r in aside.collect()) == [(4, ["not_on_menu"]), (5, ["no_pizza_id"]), (6, ["not_on_menu", "no_order"])]
    assert [tuple(r) for r in pizza_planning.pizza_bought_together(t).collect()] == [("Ham", "Veg", 3, 2, 2, pytest.approx(2 * 4 / 6))]
    used = {(r.month, r.ingredient): (r.portions, r.orders) for r in pizza_planning.pizza_ingredient_usage(t).collect()}
    march = DAY.replace(day=1)
    assert used == {(march, "Ham"): (3, 2), (march, "Cheese"): (4, 2), (march, "Kale"): (1, 2), (None, "Ham"): (3, 1), (None, "Cheese"): (3, 1)}


def test_cube_matches_sums_over_all_subsets(spark, odd):
    sales = tables.read_sales(spark, odd)
    sums = defaultdict(lambda: [None, 0, None])
    for r in sales.collect():
        members = [r.date and r.date.replace(day=1), *(text if text is None else text.rstrip(" ").lower() for text in (r.branch, r.product_line, r.customer_type))]
        for kept in itertools.product([True, False], repeat=4):
            name = ",".join(d for d, keep in zip(retail_cube.DIMENSIONS, kept) if keep)
            cell = sums[(name, *(m if keep else None for m, keep in zip(members, kept)))]
            if r.unit_price is not None and r.quantity is not None:
                cell[0] = (cell[0] or 0) + r.unit_price * r.quantity
            cell[1] += r.invoice_id is not None
            if r.quantity is not None:
                cell[2] = (cell[2] or 0) + r.quantity
    cube = retail_cube.sales_cube(sales).collect()
    assert len(cube) == len(sums)
    for row in cube:
        amount, invoices, units = sums[tuple(row[:5])]
        assert (row.total_sale, row.invoice_count, row.units) == (None if amount is None else pytest.approx(float(amount)), invoices, units)


def test_forecast_is_close_and_uses_no_later_orders(spark, sf001):
    t = tables.read_pizza_tables(spark, sf001)
    rows = pizza_planning.pizza_demand_forecast(t).collect()
    last = max(r.date for r in rows) - dt.timedelta(days=28)
    size_of = {r.pizza_id: r["size"] for r in t.menu.collect()}
    dates = {r.order_id: r.date for r in t.orders.collect()}
    sold = Counter()
    for r in t.lines.distinct().collect():
        if dates.get(r.order_id) and r.pizza_id in size_of:
            sold[dates[r.order_id], size_of[r.pizza_id]] += r.quantity or 0
    assert last == max(d for d in dates.values() if d)
    days = {last + dt.timedelta(days=i) for i in range(-27, 29)}
    assert {(r.date, r["size"]) for r in rows} == set(itertools.product(days, set(size_of.values()))) and len(rows) == 56 * len(set(size_of.values()))
    check = [r for r in rows if r.phase == "check"]
    assert all(r.actual == sold[r.date, r["size"]] and r.date <= last for r in check)
    assert all(r.actual is None and r.forecast >= 0 for r in rows if r.phase == "future")
    means = {size: sum(sold[last - dt.timedelta(days=i), size] for i in range(28, 84)) / 56 for size in set(size_of.values())}
    plain = sum(abs(means[r["size"]] - r.actual) for r in check)
    assert sum(abs(r.forecast - r.actual) for r in check) <= 1.1 * plain
    before = t.orders.where(f"date < date'{last - dt.timedelta(days=27)}' or date = date'{last}'")
    again = pizza_planning.pizza_demand_forecast(tables.PizzaTables(before, t.lines, t.menu, t.recipes)).where("phase = 'check'").collect()
    assert {(r.date, r["size"]): r.forecast for r in again} == {(r.date, r["size"]): r.forecast for r in check}
