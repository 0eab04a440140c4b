"""A number of its own for each row of a table, for ids that may be missing or repeated."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.workspace import new_run_dir


def numbered(docs: DataFrame) -> DataFrame:
    """``(doc, number)``: every row of ``docs`` as a struct, and a number that no other row has.

    The table is written to the shared folder first, so a task that is run again finds the same numbers.
    """
    path = new_run_dir(docs.sparkSession, "numbered")
    docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("number")).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def texts_of(rows: DataFrame) -> DataFrame:
    """``(doc_id, text)`` of numbered rows, where ``doc_id`` is different for each row.

    It is a struct that sorts by the document's own id, with missing ids last, and ends with ``number``.
    """
    own = F.col("doc.doc_id")
    return rows.select(F.struct(own.isNull().alias("unnamed"), own.alias("own"), "number").alias("doc_id"), F.col("doc.text").alias("text"))
