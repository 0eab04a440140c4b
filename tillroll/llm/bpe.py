"""Byte-level BPE encoding and decoding by a rank file.

Pieces of text are merged with a queue of their adjacent pairs.  The queue has a bucket of positions for
each merge rank and a two-level bitmap of the ranks whose buckets are filled; the lowest set bit is the
next merge.  Pairs that an earlier merge has broken up stay in their bucket and are skipped when met.  As
merges in one piece never touch another, all new pieces of many texts share one queue, and each bucket is
merged at once.  A single piece may be of any length.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import text_bytes

# How the public byte-level vocabularies split text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ASCII_SPACE = np.array([chr(b) in " \t\n\v\f\r" for b in range(256)])
# White space of both kinds side by side: further kinds that the pattern knows, next to those in ASCII.
MIXED_SPACE = "[{0}][\\t-\\r ]|[\\t-\\r ][{0}]".format("\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000")


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks of a ``.tiktoken`` file: base64 token, blank, rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def runs_of(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """``texts`` cut into runs, and the number of the first run of each text, with that of all runs last.

    A run is a stretch without ASCII white space, with the blank before it, or white space as the pattern divides
    it.  No piece goes on past the end of one, so a run has the same token ids wherever it stands.
    """
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    space, first = ASCII_SPACE[data], np.zeros(len(data) + 1, dtype=bool)
    first[offsets] = True
    after_space, before_word = np.append(True, space[:-1])[: len(data)], ~np.append(space[1:], True)[: len(data)] & ~first[1:]
    after_blank = np.append(False, data[:-1] == 32)[: len(data)]
    begins = first[:-1] | np.where(space, ~after_space | before_word, after_space & ~after_blank)
    for text in np.flatnonzero(pc.match_substring_regex(texts, MIXED_SPACE).to_numpy(zero_copy_only=False)):
        begins[offsets[text] + 1 : offsets[text + 1]] = False  # such white space is divided as a whole
    starts = np.append(np.flatnonzero(begins), len(data)).astype(np.int32)
    return pa.StringArray.from_buffers(len(starts) - 1, pa.py_buffer(starts), pa.py_buffer(data)), np.searchsorted(starts, offsets)


def put_together(parts: pa.Array, firsts: np.ndarray) -> pa.Array:
    """Binary values made of the ``parts`` from each of ``firsts`` up to the next."""
    offsets = np.frombuffer(parts.buffers()[1], np.int32)[parts.offset : parts.offset + len(parts) + 1]
    return pa.Array.from_buffers(pa.binary(), len(firsts) - 1, [None, pa.py_buffer(offsets[firsts]), parts.buffers()[2] or pa.py_buffer(b"")])


PORTION_BYTES = 1 << 21  # of text, or of ids, that a task works on at a time


class Codec:
    """Encodes text with the token ``ranks`` of a vocabulary, as byte-pair training gives them.

    The ids of ``remembered`` to twice as many short pieces are kept, those met lately.
    """

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN, remembered: int = 60_000):
        self.ranks = ranks
        self.pieces = regex.compile(pattern).findall
        self.remembered = remembered
        self.lately: dict[str, bytes] = {}
        self.before: dict[str, bytes] = {}
        self.none = max(ranks.values()) + 1  # stands between pieces
        self.single = np.array([ranks.get(bytes([b]), self.none) for b in range(256)])
        halves = [(ranks[a] * (self.none + 1) + ranks[b], rank) for token, rank in ranks.items() for i in range(1, len(token)) if (a := token[:i]) in ranks and (b := token[i:]) in ranks]
        self.pairs, self.merged = np.array(sorted(halves), dtype=np.int64).reshape(-1, 2).T.copy()

    def rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank at which tokens merge with those to their right, or -1."""
        keys = left * (self.none + 1) + right
        at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        return np.where(self.pairs[at] == keys, self.merged[at], -1)

    def merge(self, pieces: list[bytes]) -> list[bytes]:
        """Token ids of each piece, as little-endian unsigned 32-bit integers."""
        if not pieces:
            return []
        gaps = np.cumsum([0, *(len(piece) + 1 for piece in pieces)])
        ids = np.append(self.single[np.frombuffer(b"\0" + b"\0".join(pieces) + b"\0", np.uint8)], self.none)
        ids[gaps] = self.none
        after, before = np.arange(1, len(ids) + 1), np.arange(-1, len(ids) - 1)
        rank_at = np.append(self.rank_of(ids[:-1], ids[1:]), -1)
        queue = RankQueue()
        queue.add(np.flatnonzero(rank_at >= 0), rank_at[rank_at >= 0])
        while queue.filled:
            rank, at = queue.take()
            at = at[rank_at[at] == rank]  # others were broken up by an earlier merge
            right = after[at]
            if (at[1:] == right[:-1]).any():  # of pairs that overlap, every second one from the left is merged
                starts = np.flatnonzero(np.append(True, at[1:] != right[:-1]))
                place = np.arange(len(at)) - np.repeat(starts, np.diff(np.append(starts, len(at))))
                at, right = at[place % 2 == 0], right[place % 2 == 0]
            ids[at], ids[right], rank_at[right] = rank, -1, -1
            after[at] = after[right]
            before[after[at]] = at
            left = before[at]
            changed = np.concatenate((left[left != np.append(-1, at[:-1])], at))  # a neighbour may have been merged too
            rank_at[changed] = found = self.rank_of(ids[changed], ids[after[changed]])
            queue.add(changed[found >= 0], found[found >= 0])
        ids[gaps] = -1
        ids = ids[:-1]
        stops = np.cumsum(ids >= 0)[gaps] * 4
        packed = ids[ids >= 0].astype("<u4").tobytes()
        return [packed[a:b] for a, b in zip(stops.tolist(), stops[1:].tolist())]

    def encode(self, texts: pa.Array) -> pa.Array:
        """Ids of each text as little-endian unsigned 32-bit integers.  Each different run is looked at once."""
        runs, firsts = runs_of(texts)
        encoded = runs.dictionary_encode()
        pieces = [self.pieces(run) for run in encoded.dictionary.to_pylist()]
        if len(self.lately) >= self.remembered:
            self.lately, self.before = {}, self.lately
        known, before = self.lately, self.before
        missing = {piece for own in pieces for piece in own if piece not in known}
        known.update((piece, before[piece]) for piece in missing if piece in before)
        new = [piece for piece in missing if piece not in before]
        known.update(zip(new, self.merge([piece.encode() for piece in new])))
        ids = pa.array([b"".join(map(known.__getitem__, own)) for own in pieces], pa.binary())
        for piece in new:
            if len(piece) > 40:
                del known[piece]
        return put_together(ids.take(encoded.indices), firsts)


class RankQueue:
    """Positions in buckets by rank, lowest rank first."""

    def __init__(self) -> None:
        self.buckets: dict[int, list[np.ndarray]] = {}
        self.words: dict[int, int] = {}  # by rank // 256: the ranks among these 256 that have positions
        self.filled = 0  # the keys of words that have any

    def add(self, positions: np.ndarray, ranks: np.ndarray) -> None:
        order = np.argsort(ranks, kind="stable")
        positions, ranks = positions[order], ranks[order]
        starts = np.flatnonzero(np.diff(ranks, prepend=-1)).tolist()
        for rank, start, stop in zip(ranks[starts].tolist(), starts, [*starts[1:], len(ranks)]):
            if rank in self.buckets:
                self.buckets[rank].append(positions[start:stop])
            else:
                self.buckets[rank] = [positions[start:stop]]
                self.words[rank >> 8] = self.words.get(rank >> 8, 0) | 1 << (rank & 255)
                self.filled |= 1 << (rank >> 8)

    def take(self) -> tuple[int, np.ndarray]:
        """The lowest rank that has positions, and these in order."""
        word = (self.filled & -self.filled).bit_length() - 1
        bits = self.words[word]
        rank = word << 8 | (bits & -bits).bit_length() - 1
        self.words[word] = bits & (bits - 1)
        if not self.words[word]:
            self.filled &= self.filled - 1
        found = self.buckets.pop(rank)
        return rank, np.sort(np.concatenate(found))


_latest: Codec | None = None


def _codec(ranks: dict[bytes, int]) -> Codec:
    """The codec for ``ranks``; a Python worker keeps it, and what it remembers, from one task to the next."""
    global _latest
    if _latest is None or _latest.ranks is not ranks:
        _latest = None  # its memory is free before that of the next is taken
        _latest = Codec(ranks)
    return _latest


def coders(spark: SparkSession, path: str) -> tuple[Callable[[Column], Column], Callable[[Column], Column]]:
    """Column functions ``(encode, decode)`` for the rank file at ``path``.

    ``encode`` takes whole texts (null counts as empty) and gives their token ids as a binary column of
    little-endian unsigned 32-bit integers; no special tokens are recognised or added.  ``decode``
    gives back the UTF-8 bytes.  The file is read once by the driver and its ranks, at most as many as
    the vocabulary has tokens, are broadcast.
    """
    ranks = spark.sparkContext.broadcast(read_ranks(path))

    @F.arrow_udf("binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = _codec(ranks.value)
        for texts in batches:
            yield pa.concat_arrays([codec.encode(portion) for portion in text_bytes.portions(texts.fill_null(""), PORTION_BYTES)])

    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        by_rank = {rank: token for token, rank in ranks.value.items()}
        tokens = pa.array([by_rank.get(rank, b"") for rank in range(max(by_rank) + 1)], pa.binary())

        def decoded(coded: pa.Array) -> pa.Array:
            ends = np.cumsum(pc.binary_length(coded).to_numpy(zero_copy_only=False)) // 4
            ids = np.frombuffer(b"".join(coded.to_pylist()), "<u4")
            return put_together(tokens.take(pa.array(ids)), np.append(0, ends))

        for coded in batches:
            yield pa.concat_arrays([decoded(portion) for portion in text_bytes.portions(coded.fill_null(b""), PORTION_BYTES)])

    return encode, decode
