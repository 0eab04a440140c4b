"""Phrases whose words stand together more often than apart.

A phrase can't occur more often than its words.  So a first pass counts the words of each language and numbers
those that reach ``support``.  A second one passes each place in the texts on at most twice: as the pair of words that
starts there, and with up to two more words, which hold its phrases of three and four.  Equal ones are added up within a
task's portion of text first.  What is passed on thus grows with the text, however many phrases reach ``support``.

Pairs and longer phrases are dealt by their first two and three words, so that the many continuations of a very
common pair don't meet in one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm import text_bytes
from tillroll.workspace import shared_dir

LONGEST = 4
PLACES = ["w1", "w2", "w3", "w4"]
BLANKS, BREAKS = b" \t", b".,;:!?\n\x0b\x0c\r"
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], dtype=np.uint8)
KIND = np.array([1 if b in BLANKS else 2 if b in BREAKS else 0 for b in range(256)], dtype=np.uint8)


class Shard(NamedTuple):
    lang: str
    words: pa.Array  # different words
    codes: np.ndarray  # number of each word in reading order, with -1 before each piece


def words_of(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of ``texts`` in lower case, and the positions of those that start a piece."""
    data = LOWER[text_bytes.joined(texts)]
    kind = KIND[data]
    words, starts = text_bytes.words_in(data, kind == 0)
    pieces = np.searchsorted(np.flatnonzero(kind == 2), starts)
    return words, np.flatnonzero(np.diff(pieces, prepend=-1))


def shards(batches: Iterator[pa.RecordBatch], most_words: int) -> Iterator[Shard]:
    """The texts of a task by language, in shards that close once they hold ``most_words`` words."""
    held: dict[str, list[tuple[pa.Array, np.ndarray]]] = {}
    for batch in batches:
        langs = batch.column("lang").dictionary_encode()
        for number, lang in enumerate(langs.dictionary.to_pylist()):
            for texts in text_bytes.portions(batch.column("text").filter(pc.equal(langs.indices, number)), 2 * most_words):
                words, pieces = words_of(texts)
                held.setdefault(lang, []).append((words.dictionary_encode(), pieces))
                if sum(len(words) for parts in held.values() for words, _ in parts) >= most_words:
                    yield from map(_shard, held, held.values())
                    held = {}
    yield from map(_shard, held, held.values())


def _shard(lang: str, parts: list[tuple[pa.Array, np.ndarray]]) -> Shard:
    chunks = pa.chunked_array([words for words, _ in parts]).unify_dictionaries().chunks
    codes = [np.insert(chunk.indices.to_numpy(), pieces, -1) for chunk, (_, pieces) in zip(chunks, parts)]
    return Shard(lang, chunks[-1].dictionary, np.concatenate(codes))


def added_up(words: list[np.ndarray], counts: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Different phrases in order, with the sums of their ``counts``; ``words`` has a column of numbers for each place."""
    wide = [column.astype(np.int64) for column in words]
    keys = [wide[0] << 32 | wide[1], *([wide[2] << 32 | wide[3] & 0xFFFFFFFF] if len(wide) == LONGEST else wide[2:])]
    order = np.lexsort(keys[::-1])
    new = np.zeros(len(order), dtype=bool)
    new[:1] = True
    for key in keys:
        new[1:] |= np.diff(key[order]) != 0
    starts = np.flatnonzero(new)
    sums = np.add.reduceat(counts[order], starts, dtype=np.int64) if len(starts) else np.zeros(0, dtype=np.int64)
    return [column[order[starts]] for column in words], sums


def _dealt(words: list[np.ndarray], counts: np.ndarray, by: int, blocks: int, first: int) -> pa.RecordBatch:
    """Phrases and counts in ``blocks`` rows, numbered from ``first``, by a hash of their first ``by`` words."""
    mixed = np.zeros(len(counts), dtype=np.uint64)
    for column in words[:by]:
        mixed = (mixed ^ column.astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(32)
    block = (mixed % np.uint64(blocks)).astype(np.uint16)
    order = np.argsort(block, kind="stable")
    cuts = np.searchsorted(block[order], np.arange(blocks + 1))
    columns = {"block": pa.array(np.arange(first, first + blocks, dtype=np.int32))}
    for name, column in zip(["n", *PLACES], [counts.astype(np.int32), *words]):
        column = column[order]
        columns[name] = pa.array([column[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary())
    for name in PLACES[len(words) :]:
        columns[name] = pa.array([b""] * blocks, pa.binary())
    return pa.record_batch(columns).select(["block", *PLACES, "n"])


def phrase_counts(docs: DataFrame, support: int = 30, shard_words: int = 1 << 21, bitmap_bytes: int | None = None) -> DataFrame:
    """``(lang, phrase, size, n)``: every phrase of one to four words that occurs ``support`` times in its language.

    ``phrase`` has its words joined by blanks, ``size`` is their number.  A phrase without words stands for
    all words of the language, whatever their number.  ``docs`` has ``text`` and ``lang``; see :func:`collocations`.
    Words that occur ``support`` times are held by the driver and every task.  ``bitmap_bytes`` has no effect any more.
    """
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    counted = "lang string, phrase string, size int, n long"

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in shards(batches, shard_words):
            counts = np.bincount(shard.codes[shard.codes >= 0], minlength=len(shard.words))
            yield _counted(pa.array([shard.lang]), pa.array([""]), 0, counts.sum(keepdims=True))
            yield _counted(pa.array([shard.lang] * len(counts), pa.string()), shard.words, 1, counts)

    words = texts.mapInArrow(count_words, counted).groupBy("lang", "phrase", "size").agg(F.sum("n").alias("n"))
    words = words.where((F.col("n") >= support) | (F.col("size") == 0)).toArrow().sort_by([("lang", "ascending"), ("size", "ascending")]).combine_chunks()
    known = docs.sparkSession.sparkContext.broadcast(words.select(["lang", "phrase"]))
    total = pc.sum(words.filter(pc.equal(words["size"], 0))["n"]).as_py() or 0
    blocks = 1 << min(max((total >> 21).bit_length(), 4), 15)

    def pass_on(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in shards(batches, shard_words):
            numbers = _numbers(shard, known.value)
            at = np.flatnonzero((numbers[:-3] >= 0) & (numbers[1:-2] >= 0))
            yield _dealt(*added_up([numbers[at], numbers[at + 1]], np.ones(len(at), np.int32)), 2, blocks, 0)
            at = at[numbers[at + 2] >= 0]
            yield _dealt(*added_up([numbers[at + i] for i in range(LONGEST)], np.ones(len(at), np.int32)), 3, blocks, blocks)

    def add_up(rows: pa.Table) -> pa.Table:
        *columns, counts = (np.frombuffer(b"".join(rows.column(name).to_pylist()), np.int32) for name in [*PLACES, "n"])
        found = []
        for size in (3, 4) if rows.column("block")[0].as_py() >= blocks else (2,):
            phrases, sums = added_up(columns[:size], counts)
            often = (sums >= support) & (phrases[-1] >= 0)
            texts = [known.value["phrase"].take(pa.array(column[often])).combine_chunks() for column in phrases]
            langs = known.value["lang"].take(pa.array(phrases[0][often])).combine_chunks()
            found.append(_counted(langs, pc.binary_join_element_wise(*texts, " "), size, sums[often]))
        return pa.Table.from_batches(found)

    passed = texts.mapInArrow(pass_on, "block int, " + ", ".join(f"{name} binary" for name in [*PLACES, "n"]))
    return passed.groupBy("block").applyInArrow(add_up, counted).union(docs.sparkSession.createDataFrame(words, counted))


def _numbers(shard: Shard, known: pa.Table) -> np.ndarray:
    """The rows in ``known`` of the words of a shard, -1 for others, between pieces and three times at the end."""
    langs = known["lang"].to_numpy()
    start, end = np.searchsorted(langs, shard.lang), np.searchsorted(langs, shard.lang, "right")
    # The first row of a language is its number of words.
    rows = pc.index_in(shard.words, value_set=known["phrase"][start + 1 : end].cast(shard.words.type))
    rows = pc.fill_null(pc.add(rows, int(start) + 1), -1).to_numpy(zero_copy_only=False).astype(np.int32)
    return np.append(np.append(rows, np.int32(-1))[shard.codes], np.full(3, -1, np.int32))


def _counted(langs: pa.Array, phrases: pa.Array, size: int, counts: np.ndarray) -> pa.RecordBatch:
    sizes = pa.array(np.full(len(counts), size, np.int32))
    return pa.record_batch({"lang": langs.cast(pa.string()), "phrase": phrases.cast(pa.string()), "size": sizes, "n": pa.array(counts.astype(np.int64))})


def collocations(docs: DataFrame, support: int = 30, top: int = 2000, contained: int = 80, **mining: int) -> DataFrame:
    """The ``top`` phrases of two to four words of each language of ``docs(text, lang)`` by how closely they hold together.

    Texts are lower-cased (A-Z) and end pieces at sentence marks and line breaks; words lie between blanks
    and tabs.  A phrase must occur ``support`` times within pieces.  It is cut in two where its parts occur
    most often, ``l`` and ``r`` times, and its ``score`` is two million times its own count ``a`` over
    ``l + r``, rounded down.  Phrases found within a longer one that occurs at least ``contained`` percent as
    often are left out.

    Returns ``lang``, ``rank`` (from 1, by score, then count, then phrase), ``phrase``, ``a``, ``l``, ``r``, ``n``
    (all words of the language) and ``score``.  Null texts are empty, a null ``lang`` is ``und``, repeated
    rows count as often as they occur, and an empty table gives no rows.  Other columns are ignored.
    """
    shared_dir(docs.sparkSession)
    counts = phrase_counts(docs, support, **mining).checkpoint()
    phrases = counts.where("size > 1").withColumnRenamed("n", "a")
    parts = counts.where("size > 0")
    cut = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    cut = cut.withColumns({"left": F.expr("substring_index(phrase, ' ', k)"), "right": F.expr("substring_index(phrase, ' ', k - size)")})
    cut = cut.join(parts.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
    cut = cut.join(parts.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"])
    score = F.expr("cast(a as decimal(20, 0)) * 2000000 div (l + r)")
    scored = cut.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    within = "flatten(transform(sequence(2, size - 1), m -> transform(sequence(1, size - m + 1), s -> array_join(slice(split(phrase, ' '), s, m), ' '))))"
    longer = phrases.where("size > 2").select("lang", F.explode(F.expr(within)).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    apart = scored.join(longer, ["lang", "phrase"], "left").where(f"longer is null or cast(longer as decimal(20, 0)) * 100 < cast(a as decimal(20, 0)) * {contained}")
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = apart.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    totals = counts.where("size = 0").select("lang", "n")
    return ranked.join(F.broadcast(totals), "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
