"""Data-quality checks: rows with gaps or impossible values, repeated keys and orphans.

Each check returns the flagged rows or keys as a DataFrame, so the same expression can feed a
report folder, a count, or a test.  Row-level checks are narrow filters (pushed into the scan);
key checks deal the keys over more tasks the more rows there are.  Nearly every key is on one row, so
counting before dealing would only fill memory; rows without a key, which can be many, are counted so.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.joins import deal, keys_present_in, tasks_for


def any_of(predicates: Sequence[Column]) -> Column:
    """OR of several predicates; null, which neither passes a filter nor is counted, if none holds for sure."""
    return reduce(lambda a, b: a | b, predicates)


def null_flag(cols: Sequence[str]) -> Column:
    """True where any of ``cols`` is null."""
    return any_of([F.col(c).isNull() for c in cols])


def negative_flag(cols: Sequence[str]) -> Column:
    """True where any of ``cols`` is below zero (zero and null pass)."""
    return any_of([F.col(c) < 0 for c in cols])


def null_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows with a null in any of ``cols``; all columns pass through, repeats kept."""
    return df.where(null_flag(cols))


def negative_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows with a value below zero in any of ``cols``."""
    return df.where(negative_flag(cols))


def duplicate_keys(df: DataFrame, keys: Sequence[str], count_name: str = "occurrence_count", dealt: bool = False) -> DataFrame:
    """Keys on more than one row, with the number of rows; a null key is one key.

    ``dealt`` says that equal keys already lie together.
    """
    missing = null_flag(keys)
    parts = [df] if dealt else [deal(df.where(~missing), tasks_for(df), *keys), df.where(missing)]
    counts = [part.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name)) for part in parts]
    return reduce(DataFrame.union, counts).where(F.col(count_name) > 1)


def orphans(df: DataFrame, other: DataFrame, key: str, other_key: str | None = None) -> DataFrame:
    """Rows of ``df`` whose ``key`` is null or matches no ``other_key`` of ``other``.

    ``other`` is first reduced to its distinct keys, which is a partial aggregation and keeps
    the anti join's build side as small as the key domain.
    """
    present = keys_present_in(other, other_key or key, key)
    return df.join(present, on=key, how="left_anti").select(*df.columns)


def coverage(df: DataFrame, by: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Smallest and largest non-null value of each of ``cols`` per group, found independently.

    Spark sorts rows to find the extremes of texts.  So rows are grouped by their texts first, in hash tables, and
    only one row per group and text is left to sort; texts should have few values, as times of day do.
    """
    texts = [c for c, kind in df.dtypes if c in cols and kind == "string"]
    others = [c for c in cols if c not in texts]
    extremes = [(side, f"{name}_{c}", c) for c in others for name, side in (("min", F.min), ("max", F.max))]
    narrowed = df.groupBy(*by, *texts).agg(F.count(F.lit(1)).alias("__rows"), *[side(c).alias(name) for side, name, c in extremes])
    found = {f"{name}_{c}": side(f"{name}_{c}" if c in others else c) for c in cols for name, side in (("min", F.min), ("max", F.max))}
    return narrowed.groupBy(*by).agg(*[extreme.alias(name) for name, extreme in found.items()])
