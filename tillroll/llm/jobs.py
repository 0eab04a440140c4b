"""One callable per corpus operator, taking ``(spark, data_dir)`` and returning its whole result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import bpe, chat, collocations, decontamination, html_text, language, line_dedup, neighbours, quality, secrets, simhash, toxicity
from tillroll.sources.tables import table_path

MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def _hex(fingerprint: str):
    return F.lower(F.lpad(F.hex(fingerprint), 16, "0"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate component of every document."""
    found = simhash.near_duplicates(_table(spark, data_dir, "documents"), shingle_words=3, max_bits=2)
    return found.select("doc_id", _hex("fingerprint").alias("fingerprint"), "component_id")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document is text of the benchmark, and of which items."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    found = decontamination.find_benchmark_text(docs, _table(spark, data_dir, "benchmark"), window=13)
    return found.select(
        "doc_id",
        "found.n_words",
        "found.n_hit",
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"),
        decontamination.is_contaminated().alias("contaminated"),
    )


def token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of the token ids and of the decoded bytes of every document.

    The rank file lies in the folder that the environment variable ``TOKENIZER_DIR`` names.
    """
    encode, decode = bpe.coders(spark, os.path.join(os.environ["TOKENIZER_DIR"], MULTILINGUAL_RANKS))
    encoded = _table(spark, data_dir, "documents").select("doc_id", encode("text").alias("ids"))
    return encoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(decode("ids"), 256).alias("decoded_sha256"),
    )


def quality_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected quality grade of every document, and whether it is good enough to keep."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    model = quality.train(docs, _table(spark, data_dir, "labels"), "quality")
    rated = quality.rate(docs, model)
    return rated.select("doc_id", F.col("rated.expected").alias("expected_grade"), "rated.above", quality.is_good(model).alias("good"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the ids, by checksum, is held out of training."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    letters = toxicity.letter_model(docs)
    toxic = toxicity.train(docs, _table(spark, data_dir, "labels"), letters, usable=~held_out)
    scored = toxicity.score(docs, letters, toxic)
    return scored.select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted")
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spans of secrets in every document: of known forms, and strings that look random."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    found = secrets.find_secrets(docs, secrets.train(secrets.labelled_strings(docs)))
    counts = [F.size(F.filter("known", secrets.is_kind(name))).cast("long").alias(f"n_{name}") for name in secrets.KNOWN_FORMS]
    return found.select(
        "doc_id",
        *counts,
        F.sha2(secrets.listed(F.col("known")), 256).alias("base_sha256"),
        secrets.listed(F.array_sort(F.concat("known", "random"))).alias("spans"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    found = html_text.extract(_table(spark, data_dir, "pages").select("page_id", "url", "html"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def repaired_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation with its roles repaired, in pieces ready to be written in the chat format."""
    return chat.repair(_table(spark, data_dir, "conversations"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest other vectors of every hundredth one."""
    return neighbours.nearest(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0, k=10)


def repeated_document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each line of every document occurs first, exactly or with up to two edits."""
    return line_dedup.repeated_lines(_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; a quarter of the ids, by checksum, is held out of training."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    found = language.identify(docs.select("doc_id", "text"), language.train(docs, ~held_out))
    return found.select("doc_id", held_out.alias("held_out"), F.col("language.lang").alias("lang_pred"), F.col("language.share").alias("score"))


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two thousand phrases of each language whose words hold together most closely."""
    return collocations.collocations(_table(spark, data_dir, "documents"))
