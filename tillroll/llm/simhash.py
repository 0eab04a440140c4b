"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

A fingerprint is the bitwise majority of the 64-bit hashes of a text's word shingles.  Texts whose
fingerprints differ in few bits are linked, and linked texts form a component.

Fingerprints are cut into segments, and each segment has a table of its values.  If two fingerprints
differ in few bits, at least one segment differs in very few.  So each distinct fingerprint looks up,
segment by segment, all values in a small Hamming ball around its own, and whole distances are
verified for what it finds.

Near copies of one text share most segment values, so some table entries would be looked up by very
many fingerprints.  Those fingerprints are matched by shared neighbours instead: each looks up the
whole values around its own and is linked to one fingerprint found there.  Such an entry can't hold
more fingerprints than a ball has values, so no pairs within a group are listed.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.components import smallest_reachable
from tillroll.workspace import shared_dir

SEED = 42
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """SimHash of UTF-8 ``text`` as a signed 64-bit integer; 0 if it has no words.

    A-Z are lower-cased, words lie between ASCII white space, and a text of fewer words than
    ``shingle_words`` is a single shingle.
    """
    words = (text or b"").translate(LOWER).split()
    if not words:
        return 0
    joined, width = b" ".join(words), min(shingle_words, len(words))
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate(([0], ends[:-1]))[: len(words) - width + 1]
    digest = xxhash.xxh64_intdigest
    hashes = [digest(joined[s:e], SEED) for s, e in zip(starts.tolist(), (ends[width - 1 :] - 1).tolist())]
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = np.array(hashes[at : at + (1 << 16)], dtype="<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint_column(shingle_words: int) -> Callable[[Column], Column]:
    """Column function from a binary column of UTF-8 text to its fingerprint."""

    @F.arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t.as_py(), shingle_words) for t in texts], pa.int64())

    return fingerprints


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """Fingerprint and component of every row of ``docs(doc_id, text)``.

    Returns ``doc_id``, ``fingerprint`` (long) and ``component_id``, the smallest ``doc_id`` that
    can be reached over links of at most ``max_bits`` differing bits.  A null text counts as empty;
    texts without words all have fingerprint 0 and are linked like any others.  Other columns are
    ignored, repeated rows are returned as often as they occur, a null ``doc_id`` gets the component
    of its fingerprint, and an empty table gives no rows.
    """
    shared_dir(docs.sparkSession)
    text = F.col("text").cast("binary")
    prints = docs.select("doc_id", fingerprint_column(shingle_words)(text).alias("fingerprint")).checkpoint()
    nodes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    named = nodes.where("node is not null")
    links = near_fingerprints(named.select("fingerprint"), max_bits)
    for end in ("a", "b"):
        links = links.join(named.select(F.col("fingerprint").alias(end), F.col("node").alias(f"{end}_node")), end)
    roots = smallest_reachable(links.select(F.col("a_node").alias("a"), F.col("b_node").alias("b")))
    components = nodes.join(roots, "node", "left").select("fingerprint", F.coalesce("root", "node").alias("component_id"))
    return prints.join(components, "fingerprint").select("doc_id", "fingerprint", "component_id")


def near_fingerprints(prints: DataFrame, max_bits: int, segments: int = 2, crowd: int = 64) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct ``prints(fingerprint)`` within ``max_bits`` of each other.

    Every link is within ``max_bits``.  Pairs found in a table entry that more than ``crowd`` fingerprints
    look up may be linked through others instead of directly.  Higher distances need more ``segments``, as the
    balls grow, and fewer fingerprints, as the segments get shorter.

    Spark estimates table sizes without the many entries of each fingerprint.  So the tables are always
    joined by sorting; a broadcast would gather all entries in the driver.
    """
    tables = segment_balls(max_bits, segments)
    own = F.array(*[_entry(number, mask) for number, (mask, _) in enumerate(tables)])
    around = F.array(*[_entry(number, mask, flip) for number, (mask, ball) in enumerate(tables) for flip in ball])
    index = prints.select(F.col("fingerprint").alias("b"), F.inline(own))
    probes = prints.select(F.col("fingerprint").alias("a"), F.inline(around))
    entry = ["segment", "value"]
    crowded = probes.groupBy(entry).count().where(F.col("count") > crowd).select(entry)
    near = (F.col("a") != F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)
    same = [F.col(f"probes.{name}") == F.col(f"index.{name}") for name in entry]
    sparse = index.join(crowded, entry, "left_anti").hint("merge")
    found = probes.hint("merge").alias("probes").join(sparse.alias("index"), [*same, near]).select("a", "b")
    rest = probes.join(crowded, entry, "left_semi").select(F.col("a").alias("fingerprint")).distinct()
    return found.unionByName(links_by_neighbours(rest, max_bits))


def segment_balls(max_bits: int, segments: int) -> list[tuple[int, list[int]]]:
    """Mask of each segment, and the bits to flip in it to reach every value that has to be looked up.

    The radii of the balls add up to ``max_bits + 1 - segments``.  If each segment differed in more bits than
    its radius, the whole would differ in more than ``max_bits``.
    """
    segments = min(segments, max_bits + 1)
    cuts = [64 * number // segments for number in range(segments + 1)]
    radii = [(max_bits + 1 + number) // segments - 1 for number in range(segments)]
    return [((1 << stop) - (1 << start), hamming_ball(range(start, stop), radius)) for start, stop, radius in zip(cuts, cuts[1:], radii)]


def hamming_ball(bits: range, radius: int) -> list[int]:
    """All ways to flip up to ``radius`` of ``bits``, fewest first."""
    return [sum(1 << bit for bit in flipped) for size in range(radius + 1) for flipped in combinations(bits, size)]


def _signed(bits: int) -> Column:
    return F.lit(bits - (1 << 64) if bits >> 63 else bits).cast("long")


def _entry(number: int, mask: int, flip: int = 0) -> Column:
    value = F.col("fingerprint").bitwiseAND(_signed(mask)).bitwiseXOR(_signed(flip))
    return F.struct(F.lit(number).alias("segment"), value.alias("value"))


def links_by_neighbours(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links ``(a, b)`` within ``max_bits`` that connect all distinct ``prints(fingerprint)`` that close to each other.

    Two such fingerprints share a value that is at most half the distance, rounded down, away from one of them
    and the rest away from the other.  At each value, all are linked to the smallest of the nearer ones.
    """
    inner, outer = max_bits // 2, max_bits - max_bits // 2
    flips = F.explode(F.array(*[_signed(flip) for flip in hamming_ball(range(64), outer)])).alias("flip")
    probes = prints.select(F.col("fingerprint").alias("a"), flips)
    nearer = F.when(F.bit_count("flip") <= inner, F.col("a"))
    hub = F.min(nearer).over(Window.partitionBy(F.col("a").bitwiseXOR(F.col("flip"))))
    return probes.select("a", hub.alias("b")).where("a <> b").distinct()
