"""Find benchmark passages in documents with Wu-Manber multi-pattern search over words.

Every run of ``window`` consecutive words of a benchmark item is a test string (an item with fewer
words is one test string).  For each length of test string, a shift table over pairs of words says
how far the search may jump ahead; where it may not, the pair selects a bucket of test strings with
the same last two words, their first two words narrow it down, and a word-by-word comparison
confirms the occurrence.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

FOUND = T.StructType(
    [
        T.StructField("n_words", T.LongType()),
        T.StructField("n_hit", T.LongType()),
        T.StructField("items", T.ArrayType(T.StringType())),
    ]
)
# Bytes of words: digits, lower-cased letters and everything beyond ASCII; others separate words.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(WORD_BYTES).split()


class WordSearch:
    """Wu-Manber tables for test strings that all have ``length`` words."""

    def __init__(self, length: int):
        self.length = length
        self.block = min(2, length)
        self.jump = length - self.block + 1
        self.shifts: dict[tuple[bytes, ...], int] = {}
        self.buckets: dict[tuple[bytes, ...], dict[tuple[bytes, ...], list[tuple[list[bytes], int, str | None]]]] = {}

    def add(self, words: list[bytes], start: int, item: str | None) -> None:
        block, end = self.block, start + self.length
        for stop in range(start + block, end + 1):
            key = tuple(words[stop - block : stop])
            self.shifts[key] = min(self.shifts.get(key, self.jump), end - stop)
        bucket = self.buckets.setdefault(tuple(words[end - block : end]), {})
        bucket.setdefault(tuple(words[start : start + block]), []).append((words, start, item))

    def occurrences(self, words: list[bytes]) -> Iterator[tuple[int, set[str | None]]]:
        """Start and items of each occurrence in ``words``, in order."""
        length, block, jump, shift_of = self.length, self.block, self.jump, self.shifts.get
        stop, n = length, len(words)
        while stop <= n:
            key = tuple(words[stop - block : stop])
            shift = shift_of(key, jump)
            if shift:
                stop += shift
                continue
            start = stop - length
            tests = self.buckets[key].get(tuple(words[start : start + block]), ())
            here = words[start:stop] if tests else []
            items = {item for own, at, item in tests if own[at : at + length] == here}
            if items:
                yield start, items
            stop += 1


def build_searches(items: list[tuple[str | None, bytes | None]], window: int) -> list[WordSearch]:
    """Search tables for all windows of ``items``, one for each length of test string."""
    searches: dict[int, WordSearch] = {}
    for item, text in items:
        words = words_of(text)
        length = min(window, len(words))
        if length:
            search = searches.setdefault(length, WordSearch(length))
            for start in range(len(words) - length + 1):
                search.add(words, start, item)
    return list(searches.values())


def covered(spans: list[tuple[int, int]]) -> int:
    """Number of positions inside any of the half-open ``spans``."""
    total = reached = 0
    for start, stop in sorted(spans):
        total += max(0, stop - max(start, reached))
        reached = max(reached, stop)
    return total


def item_blocks(benchmark: DataFrame, block_chars: int) -> Iterator[list[tuple[str | None, bytes]]]:
    """Benchmark items in lists of about ``block_chars`` characters of text."""
    block, size = [], 0
    for item, text in benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("binary")).where("text is not null").toLocalIterator():
        block.append((item, bytes(text)))
        size += len(text)
        if size >= block_chars:
            yield block
            block, size = [], 0
    if block:
        yield block


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, window: int = 13, block_chars: int = 2_000_000) -> DataFrame:
    """Add ``found`` to ``docs``: how many words its ``text`` has and how many lie in benchmark text.

    ``found.n_words`` counts the words of the whole text, ``found.n_hit`` those inside any occurrence
    of a test string, and ``found.items`` lists the ids (as strings, sorted) of the items with a test
    string that occurs.  Null and empty texts have no words.  A repeated item counts once; an item
    with a null id marks words but is not listed.  All other columns are kept as they are; a column
    named ``found`` is replaced.

    The benchmark is sent to the executors in blocks of about ``block_chars`` characters, each its own
    broadcast, and a worker holds the (much larger) search tables of one block at a time.
    """
    context = docs.sparkSession.sparkContext
    blocks = [context.broadcast(block) for block in item_blocks(benchmark, block_chars)]

    @F.arrow_udf(FOUND)
    def search_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kept: list[WordSearch] | None = None
        for texts in batches:
            spans: list[list[tuple[int, int]]] = [[] for _ in texts]
            items: list[set[str | None]] = [set() for _ in texts]
            counts = [0] * len(texts)
            for block in blocks or [None]:
                searches = kept if kept is not None else build_searches(block.value if block else [], window)
                kept = searches if len(blocks) <= 1 else None
                for i, text in enumerate(texts):
                    words = words_of(text.as_py())
                    counts[i] = len(words)
                    for search in searches:
                        for start, names in search.occurrences(words):
                            spans[i].append((start, start + search.length))
                            items[i] |= names
            rows = [{"n_words": n, "n_hit": covered(s), "items": sorted(x for x in names if x is not None)} for n, s, names in zip(counts, spans, items)]
            yield pa.array(rows, pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.string()))]))

    return docs.withColumn("found", search_texts(F.col("text").cast("binary")))


def is_contaminated(found: str = "found"):
    """Whether at least one in twenty words lies in benchmark text."""
    n_hit, n_words = F.col(f"{found}.n_hit"), F.col(f"{found}.n_words")
    return (n_hit > 0) & (20 * n_hit >= n_words)
