"""Building blocks for clean tables: merged spellings, and rows set aside with their reasons."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.joins import broadcast_dimension


def spelling_key(c: str | Column) -> Column:
    """What spellings of one value have in common: lower case, without trailing spaces."""
    return F.lower(F.rtrim(F.col(c) if isinstance(c, str) else c))


def merge_spellings(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Write values of ``cols`` that differ only in case or trailing spaces in one spelling.

    It is the one on most rows, without trailing spaces; ties go to the smallest text by code point.  Nulls
    stay.  Spellings of all columns are counted in one pass; as the columns name stores, cities, lines and the
    like, their spellings are few and are broadcast.
    """
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("name"), F.rtrim(c).alias("text")) for c in cols]))
    counts = df.select(pairs.alias("v")).where("v.text is not null").groupBy("v.name", "v.text").count()
    best = counts.groupBy("name", spelling_key("text").alias("key")).agg(F.min(F.struct((-F.col("count")).alias("rows"), "text")).alias("best"))
    merged = df
    for c in cols:
        spelling = best.where(F.col("name") == c).select(F.col("key").alias("__key"), F.col("best.text").alias("__text"))
        merged = merged.join(broadcast_dimension(spelling), spelling_key(merged[c]) == F.col("__key"), "left")
        merged = merged.withColumn(c, F.col("__text")).drop("__key", "__text")
    return merged.select(*df.columns)


def set_aside(df: DataFrame, checks: dict[str, Column], out_path: str) -> DataFrame:
    """Write ``df`` in two folders under ``out_path`` and return the clean rows, as read back.

    ``outcome=clean`` holds the rows that fail none of ``checks``; ``outcome=set_aside`` the others, with the names
    of all that they fail in ``reasons``.  A check that is null does not fail.  Rows are worked out once for both.
    """
    reasons = F.array_compact(F.array(*[F.when(failed, F.lit(name)) for name, failed in checks.items()]))
    outcome = F.when(F.size("reasons") == 0, "clean").otherwise("set_aside")
    rows = df.withColumn("reasons", reasons).withColumn("outcome", outcome)
    rows.select(*df.columns, "reasons", "outcome").write.partitionBy("outcome").parquet(out_path)
    written = df.sparkSession.read.schema(rows.schema).parquet(out_path)
    return written.where("outcome = 'clean'").select(*df.columns)
