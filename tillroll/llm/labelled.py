"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, max_rows: int, where: Column | None = None) -> DataFrame:
    """``(doc_id, text, label)`` of at most ``max_rows`` rows of ``labels`` that have a label.

    Rows are drawn by a hash of their id, so the sample spreads over all ids and is the same on every
    run.  As it has at most ``max_rows`` ids, it is broadcast and the documents' texts stay in place.
    """
    chosen = labels.select(F.col("doc_id"), F.col(label).alias("label")).where("doc_id is not null and label is not null")
    if where is not None:
        chosen = chosen.where(where)
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(chosen), "doc_id")
