"""Join helpers: broadcasts of dimensions and left joins rooted at a small table.

Spark cannot broadcast the preserved side of a left outer join, so ``small LEFT JOIN big`` would
shuffle the big table on the join key -- and a key that holds a large share of the rows (a best
selling menu item) would land in one task.  :func:`left_join_from_small` computes the same rows as
``matched`` (big rows joined to the broadcast small side: no shuffle of the big side, no hot task)
plus ``unmatched`` (small rows whose key never occurs, found against the distinct keys of the big
side, which is a partially aggregated, key-domain-sized relation).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROWS_PER_TASK = 250_000
MOST_ROWS_PER_TASK = 2_000_000
# Rows for up to so many tasks go straight into files; for more, Spark first gathers all that a task deals in its
# memory (spark.shuffle.sort.bypassMergeThreshold).
TASKS_DEALT_WITHOUT_MEMORY = 200


def broadcast_dimension(df: DataFrame) -> DataFrame:
    """Broadcast a side with one row per menu item, recipe, store, city, line or calendar period.

    The number of these does not grow with the sales, so the plan is the same at every data size.  Sides
    with a row per order, invoice or customer must be joined without it.
    """
    return F.broadcast(df)


def tasks_for(df: DataFrame) -> int:
    """How many tasks share the rows of ``df``, so that the memory of one stays bounded however many rows there are."""
    rows = df.count()
    few = min(-(-rows // ROWS_PER_TASK), TASKS_DEALT_WITHOUT_MEMORY)
    return max(df.sparkSession.sparkContext.defaultParallelism, few, -(-rows // MOST_ROWS_PER_TASK))


def deal(df: DataFrame, parts: int, *keys: str | Column) -> DataFrame:
    """Bring rows with equal ``keys`` together in one of ``parts`` tasks; what groups or joins by the keys needs no other shuffle."""
    return df.repartition(parts, *keys)


def keys_present_in(df: DataFrame, key: str, as_name: str | None = None) -> DataFrame:
    """Distinct non-null values of ``key`` in ``df``, optionally renamed."""
    return df.where(F.col(key).isNotNull()).select(F.col(key).alias(as_name or key)).distinct()


def left_join_from_small(small: DataFrame, big: DataFrame, key: str) -> DataFrame:
    """Rows of ``small LEFT JOIN big USING (key)`` without shuffling ``big`` onto ``small``.

    Both inputs must share only the column ``key``.  Repeated rows on either side multiply
    exactly as in the outer join; small rows with a null or unmatched key appear once with nulls
    in the big side's columns.
    """
    matched = big.join(broadcast_dimension(small), on=key, how="inner")
    present = keys_present_in(big, key)
    unmatched = small.join(present, on=key, how="left_anti")
    return matched.unionByName(unmatched, allowMissingColumns=True)
