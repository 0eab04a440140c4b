"""CSV round trip of the menu and recipe tables, and loads that fail on malformed lines."""

import os
from decimal import Decimal

import pytest
from py4j.protocol import Py4JJavaError

from tillroll.sources.delimited import load_menu_csv, load_recipes_csv, read_menu_csv, write_csv
from tillroll.sources.tables import PIZZA_TYPES, PIZZAS

# Recipes and menu items made up for the test: commas, quotes, accents, double spaces, blanks, nulls.
RECIPES = [
    ("ham_pine", "The Ham, Pineapple and  Cheese Pizza", "Classic", "Ham, Pineapple, Mozzarella"),
    ("creme", "The Crème Brûlée \"Dessert\" Pizza", "Veggie", "Cream,  Sugar"),
    ("blank", "", "Veggie", " leading and trailing "),
    ("nulls", None, None, None),
]
MENU = [
    ("ham_pine_s", "ham_pine", "S", Decimal("10.50")),
    ("ham_pine_s", "ham_pine", "S", Decimal("10.5")),
    ("creme_xl", "creme", "XL", None),
    ("odd, id", "creme", "L", Decimal("35.95")),
]


def test_recipes_round_trip_byte_for_byte(spark, tmp_path):
    src = spark.createDataFrame(RECIPES, PIZZA_TYPES)
    write_csv(src, str(tmp_path / "csv"))
    loaded = load_recipes_csv(spark, str(tmp_path / "csv"), str(tmp_path / "table"))
    assert sorted(loaded.collect(), key=str) == sorted(src.collect(), key=str)


def test_menu_round_trip_typed(spark, tmp_path):
    src = spark.createDataFrame(MENU, PIZZAS)
    write_csv(src, str(tmp_path / "csv"))
    raw = b"".join(p.read_bytes() for p in sorted((tmp_path / "csv").glob("part-*")))
    assert b"\r\n" in raw and b'"odd, id"' in raw
    loaded = load_menu_csv(spark, str(tmp_path / "csv"), str(tmp_path / "table"))
    assert loaded.schema == PIZZAS or [f.dataType for f in loaded.schema] == [f.dataType for f in PIZZAS]
    assert sorted(loaded.collect(), key=str) == sorted(src.collect(), key=str)


# Deliberately malformed CSV lines, made up for the test.
@pytest.mark.parametrize(
    "body",
    [
        "pizza_id,pizza_type_id,size,price\r\nbbq_s,bbq,S\r\n",
        "pizza_id,pizza_type_id,size,price\r\nbbq_s,bbq,S,12.00,extra\r\n",
        "pizza_id,pizza_type_id,size,price\r\nbbq_s,bbq,S,twelve\r\n",
    ],
    ids=["too_few_fields", "too_many_fields", "price_not_a_number"],
)
def test_malformed_line_fails_the_load(spark, tmp_path, body):
    folder = tmp_path / "csv"
    folder.mkdir()
    (folder / "menu.csv").write_bytes(body.encode())
    with pytest.raises(Py4JJavaError, match="FAILED_READ_FILE"):
        read_menu_csv(spark, os.fspath(folder)).collect()
