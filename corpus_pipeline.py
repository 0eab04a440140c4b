"""Prepares the documents of a corpus for training: five stages, each written before the next one reads it."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import bpe, decontamination, line_dedup, quality, rows, simhash
from tillroll.llm.jobs import MULTILINGUAL_RANKS
from tillroll.sources.tables import table_path
from tillroll.workspace import new_run_dir


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier, trained on the rated ones among them, does not reject."""
    model = quality.train(docs, spark.read.parquet(table_path(sf_dir, "labels")), "quality")
    return quality.rate(docs, model).where(quality.is_good(model)).select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each repeated line only where it occurs first; ``n_chars`` follows the text."""
    kept = line_dedup.drop_repeated_lines(docs)
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates: that with the smallest id, or one without if none has any."""
    numbered = rows.numbered(docs)
    found = simhash.near_duplicates(rows.texts_of(numbered), shingle_words=3, max_bits=2).where("doc_id = component_id")
    return numbered.join(found.select("doc_id.number"), "number", "left_semi").select("doc.*")


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of which less than a twentieth is benchmark text."""
    found = decontamination.find_benchmark_text(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))
    return found.where(~decontamination.is_contaminated()).select(*docs.columns)


def encode_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, and whether they decode to its text."""
    encode, decode = bpe.coders(spark, os.path.join(os.environ["TOKENIZER_DIR"], MULTILINGUAL_RANKS))
    encoded = docs.select("doc_id", "lang", "source", "text", encode("text").alias("token_ids"))
    same = decode("token_ids") == F.coalesce("text", F.lit("")).cast("binary")
    return encoded.select("doc_id", "lang", "source", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"), "token_ids", same.alias("round_trip"))


STAGES = [
    ("quality classifier", keep_good_text),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate documents", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_text),
    ("byte-level BPE", encode_text),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` in ``sf_dir``, writing each stage's result to the shared folder."""
    docs, folder = spark.read.parquet(table_path(sf_dir, "documents")), new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
