"""Approximate nearest neighbours by stable projections, a kd-tree, and a chi-square stopping test.

Vectors are projected to a few dimensions with normal random weights.  The squared projected distance of
two vectors, divided by their squared true distance, then follows a chi-square distribution.  A query takes
neighbours in the order of projected distance and checks their true distance, until that distribution says
that a closer one would hardly lie as far out as the next projected neighbour.

The projected space is cut by a kd-tree into cells of similar size, which are the groups Spark works on.  A
query searches its own cell first; the distance found there and the stopping test then rule out most others.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.workspace import shared_dir

DIMENSIONS = 8  # of the projected space; even, so that the distribution has a closed form


def chance_below(ratio: np.ndarray) -> np.ndarray:
    """Chi-square distribution function with ``DIMENSIONS`` degrees of freedom."""
    half = np.minimum(ratio, 1e4) / 2
    return 1 - np.exp(-half) * sum(half**i / math.factorial(i) for i in range(DIMENSIONS // 2))


def stop_ratio(confidence: float) -> float:
    """The ratio of squared distances from which on the stopping test holds."""
    ratios = np.linspace(0, 100, 100_001)
    return float(ratios[np.searchsorted(chance_below(ratios), confidence)])


@dataclass(frozen=True)
class Tree:
    """kd-tree of cells: ``axis`` and ``cut`` of each inner node in heap order, and each cell's box."""

    depth: int
    axis: np.ndarray
    cut: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def cells(self, points: np.ndarray) -> np.ndarray:
        node = np.zeros(len(points), np.int64)
        for _ in range(self.depth):
            above = points[np.arange(len(points)), self.axis[node]] > self.cut[node]
            node = 2 * node + 1 + above
        return node - (2**self.depth - 1)

    def squared_gaps(self, point: np.ndarray) -> np.ndarray:
        """Squared projected distance of ``point`` from each cell."""
        return (np.maximum(0, np.maximum(self.low - point, point - self.high)) ** 2).sum(axis=1)


def grow_tree(sample: np.ndarray, depth: int) -> Tree:
    """Cut ``sample`` at medians along the axis on which each part spreads most."""
    inner, leaves = 2**depth - 1, 2**depth
    axis, cut = np.zeros(inner, np.int64), np.zeros(inner)
    low, high = np.full((inner + leaves, DIMENSIONS), -np.inf), np.full((inner + leaves, DIMENSIONS), np.inf)
    parts = {0: sample}
    for node in range(inner):
        part = parts.pop(node)
        if len(part):
            axis[node] = np.argmax(part.max(axis=0) - part.min(axis=0))
            cut[node] = np.median(part[:, axis[node]])
        above = part[:, axis[node]] > cut[node]
        for child, own in ((2 * node + 1, part[~above]), (2 * node + 2, part[above])):
            parts[child], low[child], high[child] = own, low[node], high[node]
        high[2 * node + 1, axis[node]] = low[2 * node + 2, axis[node]] = cut[node]
    return Tree(depth, axis, cut, low[inner:], high[inner:])


def usable(vector: Column) -> Column:
    """Whether a vector has components, all of them finite, and not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(vector) > 0) & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _search(query: np.ndarray, shadow: np.ndarray, vectors: np.ndarray, shadows: np.ndarray, ids: list[np.ndarray], k: int, ratio: float, within: float) -> list[tuple[float, int]]:
    """The ``k`` nearest ids of one cell; ``within`` is a squared distance known to hold ``k`` ids."""
    projected = ((shadows - shadow) ** 2).sum(axis=1)
    order = np.argsort(projected, kind="stable")
    found: list[tuple[float, int]] = []
    for at in range(0, len(order), 256):
        if projected[order[at]] > ratio * within:
            break
        near = order[at : at + 256]
        distances = ((vectors[near] - query) ** 2).sum(axis=1)
        for i in np.flatnonzero(distances <= within):
            found += [(float(distances[i]), int(own)) for own in ids[near[i]]]
        found = sorted(found)[:k]
        if len(found) == k:
            within = min(within, found[-1][0])
    return found


def nearest(vectors: DataFrame, is_query: Column, k: int = 10, confidence: float = 0.98, cell_rows: int = 2000, sample_rows: int = 50_000) -> DataFrame:
    """The ``k`` nearest found of each query among all other rows of ``vectors(vec_id, embedding)``.

    ``is_query`` is a condition on ``vec_id``.  Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``,
    the Euclidean distance in double precision; ties go to the smaller ``vec_id``, and a query gets all others
    if there are fewer than ``k``.  Each true neighbour is found with a chance of about ``confidence`` at least.

    Vectors that are null, empty, zero or hold a null or non-finite component take no part, nor do those whose
    length is not the most common one.  Equal vectors are searched once: only their ``k + 1`` smallest ids can be
    in a result, so a vector that very many rows share is no hot spot.  Repeated ids count once.

    The tree is grown on at most ``sample_rows`` vectors, drawn by a hash of their id; every row is indexed.
    """
    spark = vectors.sparkSession
    shared_dir(spark)
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("v")).where(usable(F.col("v")) & F.col("vec_id").isNotNull())
    sizes = rows.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if sizes is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    length, count = sizes
    rows = rows.where(F.size("v") == length).dropDuplicates(["vec_id"])
    weights = np.random.default_rng(7).standard_normal((length, DIMENSIONS))
    depth = min(max(0, math.ceil(math.log2(count / cell_rows))), int(math.log2(sample_rows / 16)))

    first = F.row_number().over(Window.partitionBy("v").orderBy("vec_id"))
    ids = rows.withColumn("n", first).where(F.col("n") <= k + 1).groupBy("v").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
    asked = rows.where(is_query).select("v").distinct().withColumn("asked", F.lit(True))
    distinct = ids.join(asked, "v", "left").select("v", "ids", F.coalesce("asked", F.lit(False)).alias("asked")).checkpoint()

    drawn = distinct.select("v", F.xxhash64("v").alias("h")).orderBy("h").limit(sample_rows).select("v").toPandas()
    tree = spark.sparkContext.broadcast(grow_tree(np.array(drawn["v"].tolist()).reshape(-1, length) @ weights, depth))
    ratio = stop_ratio(confidence)

    @F.arrow_udf("int")
    def cell_of(batch: pa.Array) -> pa.Array:
        return pa.array(tree.value.cells(_matrix(batch) @ weights).astype(np.int32))

    @F.arrow_udf("array<int>")
    def cells_within(batch: pa.Array, reach: pa.Array, own: pa.Array) -> pa.Array:
        points = _matrix(batch) @ weights
        return pa.array([[int(c) for c in np.flatnonzero(tree.value.squared_gaps(p) <= ratio * r.as_py()) if c != o.as_py()] for p, r, o in zip(points, reach, own)], pa.list_(pa.int32()))

    def search_cell(key: tuple, own: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if own.empty or queries.empty:
            return pd.DataFrame({"v": [], "found": []}, dtype=object)
        matrix, sought = np.array(own["v"].tolist()), np.array(queries["v"].tolist())
        shadows, shades = matrix @ weights, sought @ weights
        found = [_search(q, s, matrix, shadows, own["ids"].tolist(), k + 1, ratio, r) for q, s, r in zip(sought, shades, queries["reach"])]
        return pd.DataFrame({"v": queries["v"], "found": [[{"d": d, "vec_id": i} for d, i in f] for f in found]})

    placed = distinct.withColumn("cell", cell_of("v")).checkpoint()
    result = "v array<double>, found array<struct<d:double,vec_id:long>>"
    cells = placed.select("cell", "v", "ids").groupBy("cell")
    start = placed.where("asked").select("cell", "v", F.lit(float("inf")).alias("reach"))
    near = cells.cogroup(start.groupBy("cell")).applyInPandas(search_cell, result).checkpoint()
    reach = F.when(F.size("found") == k + 1, F.element_at("found", -1)["d"]).otherwise(F.lit(1e300))
    wider = near.select("v", reach.alias("reach")).withColumn("cell", F.explode(cells_within("v", "reach", cell_of("v"))))
    far = cells.cogroup(wider.groupBy("cell")).applyInPandas(search_cell, result)

    every = near.unionAll(far).select("v", F.explode("found").alias("f")).join(rows.where(is_query).select(F.col("vec_id").alias("query_id"), "v"), "v")
    ranked = every.where("query_id <> f.vec_id").withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy("f.d", "f.vec_id")))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "f.vec_id", F.sqrt("f.d").alias("score"))


def _matrix(batch: pa.Array) -> np.ndarray:
    return np.asarray(batch.flatten()).reshape(len(batch), -1) if len(batch) else np.zeros((0, 1))
