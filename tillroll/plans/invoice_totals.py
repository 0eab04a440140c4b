"""Invoice measures that add up, and totals of them which many analyses can share.

An analysis that only adds up measures per group gives the same result over invoice rows as over totals of
them, as long as the totals keep the columns it groups or filters by.  :func:`from_totals` names these columns,
so that a report reads all invoices once for many such analyses instead of once for each.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import line_amount


def _filled(column: Column) -> Column:
    return F.when(column.isNotNull(), 1).otherwise(0).cast("long")


def measures() -> dict[str, Column]:
    """What one invoice row adds to each measure; a null amount, quantity or profit adds nothing."""
    amount = line_amount()
    return {
        "amount": amount,
        "amounts": _filled(amount),
        "units": F.col("quantity").cast("long"),
        "quantities": _filled(F.col("quantity")),
        "profit": F.round(amount - F.col("cogs"), 2),
        "invoices": _filled(F.col("invoice_id")),
        "rows": F.lit(1).cast("long"),
    }


def measured(sales: DataFrame) -> DataFrame:
    """Invoice rows with their measures and ``hour``, the hour's text in their time; totals, which have them, as they are."""
    return sales if "amount" in sales.columns else sales.withColumns(measures() | {"hour": F.substring("time", 1, 2)})


def totals_by(sales: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Every measure summed for each combination of ``columns``."""
    return measured(sales).groupBy(*columns).agg(*[F.sum(name).alias(name) for name in measures()])


def from_totals(*columns: str) -> Callable:
    """Mark an analysis that only adds up measures, and groups or filters by ``columns`` alone.

    It takes invoice rows, or totals by these and any other columns.
    """

    def mark(analysis: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
        @functools.wraps(analysis)
        def run(sales: DataFrame, *args, **options) -> DataFrame:
            return analysis(measured(sales), *args, **options)

        run.totals_columns = frozenset(columns)
        return run

    return mark
