"""Streaming reads of the tables as growing sets of Parquet files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

from tillroll.sources.tables import SCHEMAS, table_path


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether there is a folder at ``path``."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def read_table_stream(spark: SparkSession, data_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """Stream table ``name`` under ``data_dir`` with its declared schema.

    A table stored as a folder is streamed from that folder (every new file is new rows); a
    table stored as a single ``<name>.parquet`` file is streamed from its parent folder,
    restricted to files of that name.
    """
    path = table_path(data_dir, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    try:
        is_dir = is_directory(spark, path)
    except AnalysisException:
        is_dir = False
    if is_dir:
        return reader.parquet(path)
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
