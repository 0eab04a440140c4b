"""Lines that repeat across documents, exactly or but for a few edits, in Spark functions only.

A line within ``edits`` edits of another shares one of ``edits + 1`` segments of it unchanged.  So each
different line is cut into that many segments, which are indexed by the line's length, the segment's
number and its text; and each line looks up those of its own substrings that such a segment can have
become, for its own length and the few lengths below.  Candidates whose character counts differ by more
than the edits allow are skipped; the others are verified by edit distance, computed in a band along the
diagonal.  Many different lines made from one template share segments, so the candidates among them
still grow with the square of their number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm import rows
from tillroll.llm.components import smallest_reachable
from tillroll.workspace import shared_dir

# The most frequent classes of lines, whose few facts are sent to every task instead of their many lines to one.
FREQUENT_CLASSES = 1000

# Characters that are counted in each line: an edit changes two of their counts by one at most.
COUNTED = "etaoinshrdlcumgb"


def probe_cuts(edits: int) -> list[tuple[int, int, int]]:
    """``(less, number, shift)`` of every substring that a line looks up.

    Segment ``number`` of a line that is ``less`` characters shorter can stand ``shift`` characters further
    on in this line, if the edits before it and after it are not more than ``edits`` together.
    """
    return [
        (less, number, shift)
        for less in range(edits + 1)
        for number in range(edits + 1)
        for shift in range(max(-number, less - (edits - number)), min(number, less + (edits - number)) + 1)
    ]


def segment_keys(texts: DataFrame, cuts: list[tuple[int, int, int]], edits: int) -> DataFrame:
    """``(key, line_id, counts)`` for each of ``cuts`` in each of ``texts(line_id, line)``; longer segments come last."""
    cut = F.explode(F.array(*[F.struct(*map(F.lit, c)).cast("struct<less:int,number:int,shift:int>") for c in cuts])).alias("cut")
    sized = texts.select("line_id", "line", F.length("line").alias("length"), character_counts(F.col("line")).alias("counts"))
    placed = sized.select("line_id", "line", "counts", "length", cut).withColumn("length", F.col("length") - F.col("cut.less"))
    parts, number = edits + 1, F.col("cut.number")
    longer = F.greatest(F.lit(0), number - parts + F.col("length") % parts)
    start = F.floor(F.col("length") / parts).cast("int") * number + longer
    size = F.floor((F.col("length") + number) / parts).cast("int")
    key = F.xxhash64("length", number, F.substring("line", start + F.col("cut.shift") + 1, size))
    return placed.select(key.alias("key"), "line_id", "counts")


def character_counts(line: Column) -> Column:
    """How often each of ``COUNTED`` occurs in ``line``, modulo 16, in four bits each of a long."""
    counts = F.lit(0).cast("long")
    for char in COUNTED:
        count = F.octet_length(line) - F.octet_length(F.replace(line, F.lit(char), F.lit("")))
        counts = F.shiftleft(counts, 4).bitwiseOR(count.bitwiseAND(15))
    return counts


def may_be_similar(a: Column, b: Column, edits: int) -> Column:
    """Whether lines with these character counts can be within ``edits`` edits of each other.

    Counts are compared around a circle of 16, where they are never further apart than they really are.
    """
    apart = F.lit(0)
    for at in range(0, 4 * len(COUNTED), 4):
        ahead = (F.shiftright(a, at).bitwiseAND(15) - F.shiftright(b, at).bitwiseAND(15)).bitwiseAND(15)
        apart = apart + F.least(ahead, 16 - ahead)
    return apart <= 2 * edits


def lines_of(docs: DataFrame) -> DataFrame:
    """``(doc_id, line_no, line, line_id)`` of all lines that are not blank; numbers start at 0."""
    lines = docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
    return lines.where(F.col("line").rlike(r"\S")).withColumn("line_id", F.xxhash64("line"))


def full_id(line_id: str, line: str) -> Column:
    """128 bits that tell ``line`` apart from every other line: ``line_id`` and a second hash.

    Lines that share their ``line_id`` alone stay apart, but only one of them is compared with near copies.
    """
    return F.struct(F.col(line_id).alias("low"), F.xxhash64(F.lit(1), line).alias("high"))


def similar_lines(texts: DataFrame, edits: int) -> DataFrame:
    """Links ``(a, b)`` between the full ids of all ``texts(line_id, line)`` within ``edits`` edits of each other."""
    index = segment_keys(texts, [(0, number, 0) for number in range(edits + 1)], edits).withColumnsRenamed({"line_id": "b", "counts": "b_counts"})
    probes = segment_keys(texts, probe_cuts(edits), edits).withColumnRenamed("line_id", "a")
    near = (F.col("a") != F.col("b")) & may_be_similar(F.col("counts"), F.col("b_counts"), edits)
    # Spark estimates both sides without their many keys a line, so it might broadcast one that is large.
    pairs = probes.join(index.hint("merge"), (probes["key"] == index["key"]) & near).select("a", "b").distinct()
    found = pairs.join(texts.select(F.col("line_id").alias("a"), F.col("line").alias("long")), "a")
    found = found.join(texts.select(F.col("line_id").alias("b"), F.col("line").alias("short")), "b")
    once = found.where((F.length("long") != F.length("short")) | (F.col("a") < F.col("b")))
    return once.where(F.levenshtein("long", "short", edits) >= 0).select(full_id("a", "long").alias("a"), full_id("b", "short").alias("b"))


def with_class_facts(lines: DataFrame) -> DataFrame:
    """``lines(doc_id, line_no, class_id, links)`` with ``first`` and ``copies`` of each line's class.

    The lines of a frequent class meet its facts where they are, and are then dealt by their own place.
    """
    by_class = [F.col("class_id.low").alias("low"), F.col("class_id.high").alias("high")]
    facts = lines.groupBy(*by_class).agg(F.min(F.struct("doc_id", "line_no")).alias("first"), F.count("*").alias("copies"))
    frequent = facts.orderBy(F.desc("copies")).limit(FREQUENT_CLASSES).select(F.struct("low", "high").alias("class_id"), F.struct("first", "copies").alias("known"))
    dealt = lines.join(F.broadcast(frequent), "class_id", "left")
    dealt = dealt.select(
        "doc_id", "line_no", "links", "known",
        F.when(F.col("known").isNull(), F.col("class_id.low")).otherwise(F.xxhash64("doc_id", "line_no")).alias("low"),
        F.when(F.col("known").isNull(), F.col("class_id.high")).alias("high"),
    )
    return dealt.join(facts, ["low", "high"], "left").select(
        "doc_id", "line_no", "links", F.coalesce("known.first", "first").alias("first"), F.coalesce("known.copies", "copies").alias("copies")
    )


def repeated_lines(docs: DataFrame, edits: int = 2, min_chars: int = 20) -> DataFrame:
    """Class of every line of ``docs(doc_id, text)`` that is not blank.

    Equal lines are of one class.  Lines of ``min_chars`` characters or more that are within ``edits`` edits
    of each other are linked, and lines that links connect form a class; in shorter ones an edit changes the
    meaning.
    Returns ``doc_id``, ``line_no`` (from 0), ``first_doc_id`` and ``first_line_no`` (where the class occurs
    first), ``links``, the number of different lines that this one is linked to, and ``copies``, the number
    of lines in the class.  Null texts have no lines, and an empty table gives an empty one.  Other columns
    are ignored.  Rows with the same ``doc_id`` count as the same document.
    """
    if min_chars <= 2 * edits:
        raise ValueError("min_chars must be more than twice the edits")
    shared_dir(docs.sparkSession)
    lines = lines_of(docs)
    texts = lines.groupBy("line_id").agg(F.min("line").alias("line"))
    links = similar_lines(texts.where(F.length("line") >= min_chars), edits).checkpoint()
    ends = links.select(F.col("a").alias("full_id")).unionAll(links.select(F.col("b").alias("full_id")))
    linked = ends.groupBy("full_id").agg(F.count("*").alias("links"))
    classes = linked.join(smallest_reachable(links).withColumnRenamed("node", "full_id"), "full_id", "left").checkpoint()
    places = lines.select("doc_id", "line_no", full_id("line_id", "line").alias("full_id")).join(classes, "full_id", "left")
    named = with_class_facts(places.select("doc_id", "line_no", F.coalesce("root", "full_id").alias("class_id"), F.coalesce("links", F.lit(0)).alias("links")))
    return named.select(
        "doc_id", "line_no", F.col("first.doc_id").alias("first_doc_id"), F.col("first.line_no").alias("first_line_no"), "links", "copies"
    )


def drop_repeated_lines(docs: DataFrame, edits: int = 2, min_chars: int = 20) -> DataFrame:
    """``docs`` with each class of repeated lines kept only where it occurs first.

    A document that consisted of repeated lines only is left out; all others keep their columns, with
    ``text`` shortened.  Each row counts as a document of its own, also if its ``doc_id`` is null or repeated,
    and rows come in the order of the table.  An empty table stays empty.
    """
    numbered = rows.numbered(docs)
    found = repeated_lines(numbered.select(F.col("number").alias("doc_id"), "doc.text"), edits, min_chars).where("copies > 1 and (doc_id <> first_doc_id or line_no <> first_line_no)")
    extra = found.groupBy(F.col("doc_id").alias("number")).agg(F.collect_set("line_no").alias("extra"))
    joined = numbered.join(extra, "number", "left")
    kept = F.filter(F.split("doc.text", "\n"), lambda _, at: ~F.array_contains("extra", at))
    text = F.when(F.col("extra").isNull(), F.col("doc.text")).otherwise(F.array_join(kept, "\n"))
    short = joined.select(text.alias("text"), "doc", F.col("extra").isNotNull().alias("cut")).where(r"not cut or text rlike r'\S'")
    return short.select(*[F.col("text") if name == "text" else F.col("doc")[name].alias(name) for name in docs.columns])
