"""The tree of beginnings that conversations share, built from the deepest turns upwards.

Each prefix of a conversation is a node.  From the greatest depth up, conversations that end at a depth
join the nodes that survive from below; the last turn is stripped off, and what then begins alike is one
node.  Counts are summed as nodes merge, so a node is complete once it is found.

Deeper than the longest prefix that two different conversations share, nothing merges any more.  There all
turns are stripped in one step, so the number of rounds follows that prefix, not the longest conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.workspace import new_run_dir, shared_dir

WORDS = r"[^\x20\x09-\x0D]+"
DIGEST_OF_NONE = hashlib.sha256().hexdigest()


def _toggle(prefix: Column, step: Column) -> Column:
    """The prefix with a turn put on or, if it has it, taken off."""
    return F.struct(*[prefix[half].bitwiseXOR(step[half]).alias(half) for half in ("a", "b")])


def _steps(turns: DataFrame) -> DataFrame:
    """``(conv_id, depth, prefix, parent, words)`` of each turn: 128-bit hashes of the turns up to it and before it."""
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    told = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))
    hashed = turns.where("conv_id is not null").select("conv_id", "turn", role.alias("role"), told.alias("told"), F.regexp_count(text, F.lit(WORDS)).alias("words"))
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "told")
    placed = hashed.withColumn("depth", F.row_number().over(order))
    step = F.struct(F.xxhash64("depth", "told").alias("a"), F.xxhash64(F.lit("b"), "depth", "told").alias("b"))
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)  # repeated rows are turns one after another
    upto = F.struct(*[F.bit_xor(step[half]).over(so_far).alias(half) for half in ("a", "b")])
    return placed.select("conv_id", "depth", upto.alias("prefix"), step.alias("step"), F.col("words").cast("long").alias("words")).select(
        "conv_id", "depth", "prefix", _toggle(F.col("prefix"), F.col("step")).alias("parent"), "words"
    )


def _digests(ends: DataFrame) -> DataFrame:
    """``(depth, prefix, ends_sha256)``: digest of the ids of the conversations that end at each node, in order.

    Ids are joined in pieces of a bounded range first, so even a node where very many end is one short stream.
    """
    piece = F.shiftright("conv_id", 10).alias("piece")
    ids = F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")
    pieces = ends.groupBy("depth", F.col("prefix.a").alias("a"), F.col("prefix.b").alias("b"), piece).agg(ids)
    ordered = pieces.repartition("depth", "a", "b").sortWithinPartitions("depth", "a", "b", "piece").select("depth", "a", "b", "ids")

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, running = None, hashlib.sha256()
        for batch in batches:
            done = []
            for *own, text in zip(*(column.to_pylist() for column in batch.columns)):
                if own == node:
                    running.update(b"," + text.encode())
                    continue
                if node is not None:
                    done.append((*node, running.hexdigest()))
                node, running = own, hashlib.sha256(text.encode())
            yield _batch(done)
        if node is not None:
            yield _batch([(*node, running.hexdigest())])

    def _batch(rows: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*rows)) or [()] * 4
        kinds = {"depth": pa.int32(), "a": pa.int64(), "b": pa.int64(), "ends_sha256": pa.string()}
        return pa.record_batch({name: pa.array(column, kind) for (name, kind), column in zip(kinds.items(), columns)})

    found = ordered.mapInArrow(digest, "depth int, a long, b long, ends_sha256 string")
    return found.select("depth", F.struct("a", "b").alias("prefix"), "ends_sha256")


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Nodes of the prefix tree of ``turns(conv_id, turn, role, text)``.

    A node is a sequence of turns, equal in role and text, with which one or more conversations start; the
    root has none, and all start with it.  ``conversations(conv_id)`` may name further ones without turns.
    Returns for each node: ``conv_id``, the smallest that starts with it; ``depth``, its number of turns;
    ``parent_conv_id``, its parent's ``conv_id`` (null for the root); ``n_convs`` that start with it;
    ``n_children``; ``n_leaves``, the childless nodes in its subtree, itself included; ``saved_tokens``, the
    words that need not be read again if each turn in the subtree is read once; and ``ends_sha256`` of the
    ids, ascending and joined by commas, of the conversations that end with it.

    Turns are ordered by number, null first, then by role and a digest of the text; each row is a turn, also a
    repeated one.  Null roles and texts are empty.  Rows without ``conv_id`` are left out, as nothing tells
    their conversations apart.  Other columns are ignored.  An empty table has no nodes.
    """
    spark = turns.sparkSession
    shared_dir(spark)
    steps = _steps(turns).checkpoint()
    last = F.max_by(F.struct("depth", "prefix"), "depth").alias("last")
    ends = steps.groupBy("conv_id").agg(last).select("conv_id", "last.*")
    if conversations is not None:
        nothing = F.struct(F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b"))
        without = conversations.select("conv_id").where("conv_id is not null").distinct().join(ends, "conv_id", "left_anti")
        ends = ends.unionByName(without.select("conv_id", F.lit(0).alias("depth"), nothing.alias("prefix")))
    ends = ends.checkpoint()

    # Copies of a conversation go on as one path.
    paths = ends.groupBy("depth", "prefix").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("copies")).checkpoint()
    told = steps.join(paths.select("conv_id", "copies", F.col("depth").alias("length")), "conv_id").checkpoint()
    met = told.groupBy("depth", "prefix").agg((F.min("conv_id") != F.max("conv_id")).alias("met")).where("met")
    shared = met.agg(F.max("depth")).first()[0] or 0

    # Below that depth each path runs alone, so its turns are stripped in one step.
    upwards = Window.partitionBy("conv_id").orderBy(F.desc("depth"))
    alone = told.where(F.col("depth") > shared).select(
        "depth", "prefix", "parent", "conv_id", F.col("copies").alias("n_convs"), (F.col("length") > F.col("depth")).cast("long").alias("n_children"),
        F.lit(1).cast("long").alias("n_leaves"), F.sum((F.col("copies") - 1) * F.col("words")).over(upwards).alias("saved_tokens"),
    )
    levels = new_run_dir(spark, "prefix-levels")
    root = paths.where("depth = 0").select("conv_id", "depth", "prefix", F.lit(None).cast(told.schema["prefix"].dataType).alias("parent"), F.lit(0).cast("long").alias("words"), "copies", F.lit(0).alias("length"))
    told.where(F.col("depth") <= shared).unionByName(root).write.partitionBy("depth").parquet(f"{levels}/turns")
    alone.write.parquet(f"{levels}/alone")
    alone = spark.read.parquet(f"{levels}/alone")
    below, nodes = alone.where(F.col("depth") == shared + 1), [alone]
    for depth in range(shared, -1, -1):
        turns_here = spark.read.schema(root.schema).parquet(f"{levels}/turns").where(F.col("depth") == depth)
        below = _strip(below, turns_here, depth).checkpoint()
        nodes.append(below)
    found = nodes[0]
    for more in nodes[1:]:
        found = found.unionByName(more)

    top = below.select("conv_id").first()
    parents = found.where(F.col("depth").between(1, shared)).select((F.col("depth") + 1).alias("depth"), F.col("prefix").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    named = found.join(parents, ["depth", "parent"], "left").join(_digests(ends), ["depth", "prefix"], "left")
    parent = F.when(F.col("depth") == 1, F.lit(top and top[0])).when(F.col("depth") > shared + 1, F.col("conv_id")).otherwise(F.col("parent_conv_id"))
    return named.select(
        "conv_id", F.col("depth").cast("long").alias("depth"), parent.cast(dict(turns.dtypes)["conv_id"]).alias("parent_conv_id"),
        "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.lit(DIGEST_OF_NONE)).alias("ends_sha256"),
    )


def _strip(below: DataFrame, turns: DataFrame, depth: int) -> DataFrame:
    """Nodes at ``depth``: those ``below`` without their last turn, merged with the paths that end here."""
    none, ended = F.lit(0).cast("long"), F.when(F.col("length") == depth, F.col("copies")).otherwise(0)
    here = turns.select("prefix", "parent", "words", "conv_id", ended.alias("n_convs"), none.alias("n_children"), none.alias("n_leaves"), none.alias("saved_tokens"))
    stripped = below.select(F.col("parent").alias("prefix"), F.lit(None).alias("parent"), none.alias("words"), "conv_id", "n_convs", F.lit(1).cast("long").alias("n_children"), "n_leaves", "saved_tokens")
    sums = [F.sum(name).alias(name) for name in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    merged = here.unionByName(stripped).groupBy("prefix").agg(F.max("parent").alias("parent"), F.max("words").alias("words"), F.min("conv_id").alias("conv_id"), *sums)
    return merged.select(
        F.lit(depth).alias("depth"), "prefix", "parent", "conv_id", "n_convs", "n_children", F.greatest("n_leaves", F.lit(1)).alias("n_leaves"),
        (F.col("saved_tokens") + (F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens"),
    )
