"""Reusable analytic operators: extremes, baselines, shares, spans, changes and running totals.

Design rules that hold for every operator here:

* Aggregate before joining.  A per-group maximum, mean or total is computed with partial
  (map-side) aggregation, and only that key-sized result is joined back, so a hot key never
  gathers its rows in one task.
* Global baselines are scalar subqueries (``df.agg(...).scalar()``): evaluated once, then used
  as a literal -- no cross join, and equality filters are pushed into the Parquet scan.
* Exact comparisons with a mean are done as ``value * count`` against ``sum``.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.columns import int_div, ratio
from tillroll.operators.joins import broadcast_dimension


def summarize(df: DataFrame, by: Sequence[str | Column], measures: dict[str, Column]) -> DataFrame:
    """Named measures per group (or over everything when ``by`` is empty); nulls form a group."""
    named = [m.alias(name) for name, m in measures.items()]
    return df.groupBy(*by).agg(*named) if by else df.agg(*named)


def tier_by_mean(
    df: DataFrame, measure: Column, below: str, other: str, out: str = "tier"
) -> DataFrame:
    """Label each row ``below`` when ``measure`` is under the exact mean of all non-null values,
    else ``other`` (equal and null values included).

    The mean is one scalar subquery holding the sum and count; ``value * n < sum`` is exact.
    """
    stats = df.agg(F.struct(F.sum(measure).alias("s"), F.count(measure).alias("n"))).scalar()
    under = measure * stats.getField("n") < stats.getField("s")
    return df.withColumn(out, F.when(under, F.lit(below)).otherwise(F.lit(other)))


def span_between(first: Column, last: Column, unit: str, inclusive: bool = False) -> Column:
    """Calendar boundaries crossed from ``first`` to ``last``: ``'day'`` for dates, ``'hour'`` for
    ``HH:mm:ss`` times (10:59 to 11:01 is one hour); plus one when ``inclusive``."""
    if unit == "day":
        span = F.datediff(last, first)
    elif unit == "hour":
        span = F.substring(last, 1, 2).try_cast("long") - F.substring(first, 1, 2).try_cast("long")
    else:
        raise ValueError(f"unknown unit {unit!r}")
    return span + 1 if inclusive else span


def calendar_slice(df: DataFrame, date_col: str, month: str, weekday: str) -> DataFrame:
    """Rows whose date falls on ``weekday`` (full English name) in ``month`` of any year."""
    return df.where(
        (F.date_format(F.col(date_col), "MMMM") == month) & (F.date_format(F.col(date_col), "EEEE") == weekday)
    )


def basket_share(
    orders: DataFrame, lines: DataFrame, key: str, measure: str, threshold: float
) -> DataFrame:
    """One row: the percentage of ``orders`` rows whose basket total of ``measure`` exceeds
    ``threshold``; orders without lines count in the divisor only.

    Both sides are reduced to one row per ``key`` before they meet (copies of each order, and the
    basket total of its lines), so the join carries one row per order, never one per line.  An
    order delivered twice doubles its basket, as pairing every copy with every line would.
    """
    copies = orders.groupBy(key).agg(F.count(F.lit(1)).alias("__copies"))
    basket = lines.groupBy(key).agg(F.sum(measure).alias("__basket"))
    joined = copies.join(basket, on=key, how="left")
    total = F.col("__copies") * F.col("__basket")
    sums = joined.agg(
        F.sum(F.when(total > threshold, F.col("__copies")).otherwise(0)).alias("__large"),
        F.sum("__copies").alias("__all"),
    )
    return sums.select(F.try_divide(F.col("__large").cast("double") * 100, F.col("__all")).alias("percentage"))


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """At most ``k`` rows in ``order``; Spark plans this as a top-k without a full sort."""
    return df.orderBy(*order).limit(k)


def extreme_rows(df: DataFrame, measures: Sequence[str], by: Sequence[str] = (), lowest: bool = False) -> DataFrame:
    """All rows at the maximum (or minimum) of every one of ``measures``, overall or within their ``by`` group.

    Ties are kept; rows with a null group key or measure never qualify.  The extremes are aggregated first and
    meet the rows where they lie -- as a scalar subquery, or as a broadcast of one row per group -- so tied rows
    stay spread over the tasks, however many there are.
    """
    extreme = F.min if lowest else F.max
    best = [extreme(m).alias(f"__best_{m}") for m in measures]
    at_best = reduce(lambda a, b: a & b, [F.col(m) == F.col(f"__best_{m}") for m in measures])
    if not by:
        found = df.agg(F.struct(*best)).scalar()
        return df.where(reduce(lambda a, b: a & b, [F.col(m) == found.getField(f"__best_{m}") for m in measures]))
    return df.join(broadcast_dimension(df.groupBy(*by).agg(*best)), on=list(by)).where(at_best).select(*df.columns)


def above_baseline(
    df: DataFrame, measure: str, baseline: Column, by: Sequence[str] = (), times: Column | None = None, of: DataFrame | None = None
) -> DataFrame:
    """Rows whose ``measure`` is strictly above ``baseline``, overall or within their ``by`` group.

    ``baseline`` is an aggregate over ``df``, or over ``of`` if given.  ``times``, another one, multiplies the
    measure first: ``baseline=F.sum(x), times=F.count(x)`` compares with the exact mean, without dividing.  Rows
    with a null group key or measure never qualify, and a null baseline has none above it.
    """
    aggregates = [baseline.alias("__baseline"), (F.lit(1) if times is None else times).alias("__times")]
    source = df if of is None else of
    if not by:
        base = source.agg(F.struct(*aggregates)).scalar()
        return df.where(F.col(measure) * base.getField("__times") > base.getField("__baseline"))
    joined = df.join(broadcast_dimension(source.groupBy(*by).agg(*aggregates)), on=list(by))
    return joined.where(F.col(measure) * F.col("__times") > F.col("__baseline")).select(*df.columns)


def ratios(df: DataFrame, by: Sequence[str | Column], specs: dict[str, tuple[Column, Column, int | None]], keep: dict[str, Column] | None = None) -> DataFrame:
    """Ratios of aggregates per group, all from one aggregation.

    Each of ``specs`` names a ``(numerator, denominator, places)``: rounded half away from zero to ``places``
    and reported as a double, or truncated to a whole number if ``places`` is None.  A zero or null denominator
    gives null.  Aggregates in ``keep`` come out as they are, before the ratios.
    """
    keep = keep or {}
    sides = {f"__{side}_{name}": spec[i] for name, spec in specs.items() for i, side in enumerate(("num", "den"))}
    totals = summarize(df, by, keep | sides)
    keys = totals.columns[: len(by)]

    def divided(name: str, places: int | None) -> Column:
        num, den = f"__num_{name}", f"__den_{name}"
        return int_div(num, den) if places is None else ratio(num, den, places)

    return totals.select(*keys, *keep, *[divided(name, spec[2]).alias(name) for name, spec in specs.items()])


def rate_over_span(
    df: DataFrame, measure: Column, over: str, unit: str, out: str, by: Sequence[str] = (), places: int | None = None, inclusive: bool = False
) -> DataFrame:
    """``measure`` per ``unit`` (``'day'`` or ``'hour'``) that column ``over`` spans, overall or per group.

    The span is counted as :func:`span_between` does, and divided by as :func:`ratios` does; no span gives null.
    """
    span = span_between(F.min(over), F.max(over), unit, inclusive)
    return ratios(df, by, {out: (measure, span, places)})


def share_of_total(
    df: DataFrame, measure: Column, part: Sequence[str | Column], by: Sequence[str | Column] = (), places: int = 2, unit: int | None = None,
    names: tuple[str, str, str] = ("part", "total", "share"),
) -> DataFrame:
    """``measure`` of each ``part`` of a ``by`` group, of the whole group, and the first as a percentage of the second.

    ``measure`` is a sum.  Both sides are rounded to ``unit`` decimals, if given, before they are divided; the
    percentage has ``places``.  Rows are aggregated once, and totals are taken over one row per part.
    """
    own, total, share = names
    cells = summarize(df, [*by, *part], {own: measure})
    keys = cells.columns[:-1]
    cells = cells.withColumn(total, F.sum(own).over(Window.partitionBy(*keys[: len(by)])))
    if unit is not None:
        cells = cells.withColumns({name: F.round(name, unit) for name in (own, total)})
    return cells.withColumn(share, percentage(F.col(own), F.col(total), places))


def percentage(part: Column, total: Column, places: int) -> Column:
    """``part / total * 100`` rounded half away from zero; null for a zero or null total.

    Amounts are taken in hundredths.  The remainder is subtracted before dividing, so the quotient is a
    whole number and nothing is rounded twice.
    """
    whole = "decimal(38,0)"
    above = (part.cast("decimal(36,2)") * 100).cast(whole) * (100 * 10**places)
    below = F.nullif((total.cast("decimal(36,2)") * 100).cast(whole), F.lit(0).cast(whole))
    doubled = (F.abs(below) * 2).cast(whole)
    shifted = (F.abs(above.cast(whole)) * 2 + F.abs(below)).cast(whole)
    units = ((shifted - shifted % doubled).cast(whole) / doubled).cast("decimal(30,0)")
    return units * F.signum(above.cast(whole)).cast("int") * F.signum(below).cast("int") / F.lit(10**places)


def first_last_change(df: DataFrame, period: str, value: str) -> DataFrame:
    """Percentage change of ``value`` from the earliest to the latest non-null ``period``.

    ``df`` holds one row per period (already aggregated, so it is small).  One output row with
    ``first_period``, ``last_period`` and ``percentage_change = (l - f) / f * 100``; null when
    ``f`` is zero or either value is null; no row when there is no non-null period.
    """
    ends = (
        df.where(F.col(period).isNotNull())
        .agg(
            F.min(period).alias("first_period"),
            F.max(period).alias("last_period"),
            F.min_by(value, period).alias("__f"),
            F.max_by(value, period).alias("__l"),
        )
        .where(F.col("first_period").isNotNull())
    )
    change = F.try_divide((F.col("__l") - F.col("__f")).cast("decimal(38,4)") * 100, F.col("__f"))
    return ends.select("first_period", "last_period", change.cast("double").alias("percentage_change"))


def _running_sums_in_partition():
    """Per-partition running sums of ``__cents`` by ``__group``, for rows already sorted by group.

    Consecutive Arrow batches of one partition continue each other, so the running values of the
    last group of a batch carry into the next batch.
    """
    import numpy as np

    def run(batches):
        carry_group, carry_sum, carry_n = None, 0, 0
        for pdf in batches:
            if pdf.empty:
                yield pdf.assign(__within=pdf["__cents"], __within_n=pdf["__cents"])
                continue
            group = pdf["__group"].to_numpy()
            starts = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
            lengths = np.diff(np.r_[starts, len(group)])

            def within(values, carried):
                sums = np.cumsum(values)
                before = sums[starts] - values[starts]
                before[0] -= carried
                return sums - np.repeat(before, lengths)

            goes_on = group[0] == carry_group
            sums = within(pdf["__cents"].to_numpy(), carry_sum if goes_on else 0)
            counts = within(pdf["__filled"].to_numpy().astype("int64"), carry_n if goes_on else 0)
            carry_group, carry_sum, carry_n = group[-1], sums[-1], counts[-1]
            yield pdf.assign(__within=sums, __within_n=counts)

    return run


def running_total(
    df: DataFrame,
    value: str,
    by: Sequence[str],
    order: Sequence[str],
    out: str = "running_total",
    rows_per_partition: int = 2_000_000,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Row-level cumulative sum of the 2-decimal ``value`` per ``by`` group, in ``order``.

    Nulls sort first in every key and null group keys form a group; the sum is null while every
    value so far is null.  Only ``by`` and ``order`` are kept, or of ``order`` only ``keep`` if given, and rows
    come out sorted by ``by`` and ``order``.

    A window partitioned by the group would put a whole group -- a store holding a third of all
    rows -- into one task.  Instead the rows are range-partitioned on ``(by, order)``, so every
    partition holds a similar share of rows and a contiguous key range, and that copy is written
    as a reliable checkpoint (which fixes which rows each partition holds).  Each partition then
    computes running sums over its own rows in Arrow batches, and a small table of per-partition
    group totals -- at most (partitions + groups) rows -- gives every partition the sum of the
    rows before it.  Amounts are summed as whole cents in 64-bit integers, exactly.

    The number of partitions follows the number of rows, so that each holds about ``rows_per_partition`` at
    most; small tables get as many as the session shuffles into.
    """
    spark = df.sparkSession
    from tillroll.workspace import shared_dir

    shared_dir(spark)
    kept = order if keep is None else keep
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-df.count() // rows_per_partition))
    # Groups are numbered in their order: numbers are sorted and handed to Python much faster than texts.
    names = [F.col(k).alias(f"__name_{k}") for k in by]
    in_order = Window.orderBy(*[F.col(f"__name_{k}").asc_nulls_first() for k in by])
    groups = df.select(*names).distinct().withColumn("__group", F.row_number().over(in_order)).checkpoint(eager=True)
    same_group = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"__name_{k}")) for k in by])
    keys = [F.col(k).asc_nulls_first() for k in ("__group", *order)]
    cents = F.coalesce((F.col(value) * 100).cast("long"), F.lit(0)).alias("__cents")
    ranged = (
        df.join(F.broadcast(groups), on=same_group)
        .select("__group", *dict.fromkeys([*order, value]))
        .repartitionByRange(parts, *keys)
        .sortWithinPartitions(*keys)
        .select("__group", *kept, cents, F.col(value).isNotNull().alias("__filled"), F.spark_partition_id().alias("__part"))
        .checkpoint(eager=True)
    )
    totals = ranged.groupBy("__part", "__group").agg(F.sum("__cents").alias("__sum"), F.count_if("__filled").alias("__n"))
    before = Window.partitionBy("__group").orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.join(F.broadcast(groups), on="__group").select(
        "__part",
        "__group",
        *[F.col(f"__name_{k}").alias(k) for k in by],
        F.coalesce(F.sum("__sum").over(before), F.lit(0)).alias("__offset"),
        F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset_n"),
    )
    schema = T.StructType(
        [*ranged.schema.fields, T.StructField("__within", T.LongType()), T.StructField("__within_n", T.LongType())]
    )
    within = ranged.mapInPandas(_running_sums_in_partition(), schema)
    # The offsets hold one row per (partition, group) present: bounded by partitions + groups.
    joined = within.join(F.broadcast(offsets), on=["__part", "__group"])
    so_far = (F.col("__offset") + F.col("__within")).cast("decimal(20,0)") * F.lit(Decimal("0.01"))
    total = F.when(F.col("__offset_n") + F.col("__within_n") > 0, so_far)
    return joined.select(*by, *kept, total.cast("decimal(38,2)").alias(out))


def latest_year_and_month(df: DataFrame, date_col: str = "date") -> tuple[int | None, int | None]:
    """The largest year and, independently, the largest month number among non-null dates.

    Returned as two scalars (one bounded aggregate row) so callers can filter on a date range
    that reaches the Parquet scan.
    """
    row = df.agg(F.max(F.year(date_col)), F.max(F.month(date_col))).first()
    return row[0], row[1]


def latest_month_start(df: DataFrame, date_col: str = "date"):
    """First day of the latest calendar month (year and month together) among non-null dates."""
    return df.agg(F.max(F.trunc(date_col, "month"))).first()[0]
