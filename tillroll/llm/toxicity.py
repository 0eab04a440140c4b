"""Toxicity of texts whose insults may be disguised.

A disguised word (digits and signs for letters, letters set apart, letters repeated) is taken as the
output of a noisy channel.  The Viterbi algorithm picks the letters that most likely went in, weighing
what each character may stand for against a character trigram model of the whole corpus.  Restored
words are then scored by word beginnings that labelled texts have shown to be toxic.
"""

from __future__ import annotations

import math
import re
import unicodedata
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.labelled import labelled_sample
from tillroll.workspace import shared_dir

# Letters that a digit or sign may stand for.
LOOKALIKES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s", "!": "i", "|": "il", "+": "t"}
# Natural-log costs of the channel: a letter written as a sign, a repeated letter, a separator between letters.
SIGN_COST, REPEAT_COST, KEPT_REPEAT_COST = 1.0, 0.5, 2.0
LETTERS = 28  # 0 is any gap between words, 1 to 26 are a to z, 27 is any other letter

LETTER = "[^\\W\\d_]"
# i d i o t and 1  d  1  0  t
SET_APART = re.compile(r"(?<![^\W_])(?:[^\W26_]|[@$!|+])(?:[\s.*_-]++(?:[^\W26_]|[@$!|+])){3,}(?![^\W_])").finditer
# 1d1ot and idiooot, within a run without white space
DISGUISED = re.compile(rf"{LETTER}[0134578@$!|+]+{LETTER}|(?<!\w)[0134578@$!|+]{LETTER}{{2}}|({LETTER})\1\1").search
STRETCHES = re.compile(r"(?:[^\W_]|[@$!|+])+").findall
WORDS = re.compile(f"{LETTER}+").findall
# Lengths of word beginnings that are looked at; whole words are too, marked by a blank at their end.
BEGINNINGS = range(4, 11)


def _letter_codes() -> np.ndarray:
    """Letter number of each character below U+0250; accents are dropped."""
    codes = np.zeros(0x250, np.uint8)
    for point in range(0x250):
        base = unicodedata.normalize("NFKD", chr(point).lower())[:1]
        codes[point] = ord(base) - 96 if "a" <= base <= "z" else 27 if chr(point).isalpha() else 0
    return codes


CODES = _letter_codes()


def letter_code(char: str) -> int:
    return int(CODES[ord(char)]) if ord(char) < len(CODES) else 27 if char.isalpha() else 0


def trigram_counts(texts: Iterable[str]) -> np.ndarray:
    """How often each run of three letter numbers occurs, as an array of ``LETTERS`` cubed."""
    total = np.zeros(LETTERS**3, np.int64)
    for text in texts:
        points = np.frombuffer(f" {text} ".encode("utf-32-le"), "<u4")
        codes = np.where(points < len(CODES), CODES[np.minimum(points, len(CODES) - 1)], 27).astype(np.int32)
        total += np.bincount((codes[:-2] * LETTERS + codes[1:-1]) * LETTERS + codes[2:], minlength=LETTERS**3)
    return total


def letter_model(docs: DataFrame) -> np.ndarray:
    """Log-probability of a letter after the two before it, counted over every text of ``docs``.

    Each task adds up its own texts, so ``LETTERS`` cubed rows at most leave a task or reach the driver.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(LETTERS**3, np.int64)
        for batch in batches:
            total += trigram_counts(t.as_py() for t in batch.column(0))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int32()), pa.array(total[seen], pa.int64())], ["run", "n"])

    counted = docs.where("text is not null").select("text").mapInArrow(count, "run int, n long").groupBy("run").agg(F.sum("n"))
    counts = np.zeros(LETTERS**3)
    for run, n in counted.collect():
        counts[run] = n
    cube = counts.reshape(LETTERS, LETTERS, LETTERS)
    pairs = cube.sum(axis=0) + 0.1
    backed = 5 * pairs / pairs.sum(axis=1, keepdims=True)
    return np.log((cube + backed) / (cube.sum(axis=2, keepdims=True) + 5))


def restore(written: str, model: np.ndarray) -> str:
    """The most likely letters behind one disguised word (accents dropped)."""
    # Cost and letters, last first, of the best way to each pair of last letters.
    best: dict[tuple[int, int], tuple[float, tuple]] = {(0, 0): (0.0, ())}
    shown = ""
    for char in written.lower():
        plain = letter_code(char)
        options = [(plain, char if plain == 27 else chr(96 + plain), 0.0)] if plain else [(ord(x) - 96, x, SIGN_COST) for x in LOOKALIKES.get(char, "")]
        if not options:
            continue  # a separator
        after: dict[tuple[int, int], tuple[float, tuple]] = {}
        for (a, b), (cost, text) in best.items():
            if char == shown and ((a, b) not in after or cost + REPEAT_COST < after[a, b][0]):
                after[a, b] = cost + REPEAT_COST, text
            for code, letter, price in options:
                total = cost + price + (KEPT_REPEAT_COST if char == shown else 0.0) - model[a, b, code]
                if (b, code) not in after or total < after[b, code][0]:
                    after[b, code] = total, (letter, text)
        best, shown = after, char
    _, text = min(((cost - model[a, b, 0], text) for (a, b), (cost, text) in best.items()), key=lambda found: found[0])
    letters = []
    while text:
        letter, text = text
        letters.append(letter)
    return "".join(reversed(letters))


class Reader:
    """Reads the words of texts, with disguised ones restored; runs of characters it has met are remembered."""

    def __init__(self, model: np.ndarray, remembered: int = 300_000):
        self.model = model
        self.remembered = remembered
        self.known: dict[str, tuple[str, ...]] = {}

    def words(self, run: str) -> tuple[str, ...]:
        """Words of a lower-cased run without white space."""
        words = WORDS(run)
        if DISGUISED(run):
            words += [restore(stretch.rstrip("@$!|+"), self.model) for stretch in STRETCHES(run) if DISGUISED(stretch)]
        return tuple(words)

    def lookup(self, text: str) -> set[str]:
        """What :meth:`words` gives for all of ``text``."""
        runs = set(text.lower().split())
        known, out = self.known, set()
        for run in runs:
            words = known.get(run)
            if words is None:
                if len(known) >= self.remembered:
                    known.clear()
                words = known[run] = self.words(run)
            if words:
                out.update(words)
        for found in SET_APART(text):
            if WORDS(found[0]):
                # One-letter words before it look like part of the word, so it may start at any letter.
                letters = restore(found[0], self.model)
                for at in range(len(letters) - 3):
                    out.update(self.words(letters[at : at + BEGINNINGS.stop]))
        return out


class TellingReader(Reader):
    """Reads only the word beginnings that are in ``telling``."""

    def __init__(self, model: np.ndarray, telling: Iterable[str]):
        super().__init__(model)
        self.telling = frozenset(telling)

    def words(self, run: str) -> tuple[str, ...]:
        return tuple(self.telling & beginnings(super().words(run)))


def beginnings(words: Iterable[str]) -> set[str]:
    found = {f"{word} " for word in words}
    for length in BEGINNINGS:
        found |= {word[:length] for word in words if len(word) >= length}
    return found


@dataclass(frozen=True)
class ToxicStarts:
    """Chance that a text is toxic, by the word beginning that shows it, and without any."""

    chances: dict[str, float]
    otherwise: float

    def score(self, shown: Iterable[str]) -> float:
        return max((self.chances[s] for s in shown), default=self.otherwise)


def unlike(texts: list[frozenset[str]]) -> list[frozenset[str]]:
    """Word sets without near copies: of those with the same four words of least checksum, the first."""
    kept: dict[tuple, frozenset[str]] = {}
    for words in texts:
        kept.setdefault(tuple(sorted((crc32(word.encode()), word) for word in words)[:4]), words)
    return list(kept.values())


def choose_starts(toxic: list[set[str]], clean: dict[str, int], n_clean: int) -> ToxicStarts:
    """Word beginnings that tell toxic texts from clean ones.

    ``toxic`` has the beginnings in each toxic text, and ``clean`` counts the clean texts that have each.
    One is taken if nine in ten texts with it are toxic, and if it is in so many toxic texts that not even
    one in all would be there by chance.
    """
    counts = Counter(start for starts in toxic for start in starts)
    share = min(0.5, (len(toxic) + 1) / (len(toxic) + n_clean + 2))
    least = max(3, math.ceil(math.log(0.05 / (len(counts) + 1)) / math.log(share)))
    chances = {s: (n + 0.1) / (n + clean.get(s, 0) + 0.2) for s, n in counts.items() if n >= max(least, 9 * clean.get(s, 0))}
    silent = sum(chances.keys().isdisjoint(starts) for starts in toxic)
    return ToxicStarts(chances, (silent + 0.1) / (silent + n_clean + 1))


def train(docs: DataFrame, labels: DataFrame, model: np.ndarray, usable: Column | None = None, max_rows: int = 10_000) -> ToxicStarts:
    """Learn from at most ``max_rows`` documents labelled in ``labels(doc_id, toxic)``.

    ``usable`` is a condition on ``doc_id`` that keeps rows out of the training sample.  The driver receives
    the words of the toxic texts in the sample; clean texts are only counted, where they are.
    """

    @F.arrow_udf("array<string>")
    def words_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        reader = Reader(model)
        for texts in batches:
            yield pa.array([sorted(reader.lookup(t.as_py())) for t in texts], pa.list_(pa.string()))

    shared_dir(docs.sparkSession)
    sample = labelled_sample(docs, labels, "toxic", max_rows, usable).select("label", words_of("text").alias("words")).checkpoint()
    toxic = [frozenset(words) for (words,) in sample.where("label = 1").select("words").toLocalIterator()]
    toxic = [beginnings(words) for words in unlike(toxic)]
    common = Counter(start for starts in toxic for start in starts)
    common = frozenset(start for start, n in common.items() if n >= 3)
    toxic = [starts & common for starts in toxic]

    @F.arrow_udf("array<string>")
    def common_starts(texts: pa.Array) -> pa.Array:
        return pa.array([sorted(common & beginnings(words.as_py())) for words in texts], pa.list_(pa.string()))

    clean = sample.where("label = 0")
    counts = clean.select(F.explode(common_starts("words")).alias("start")).groupBy("start").count()
    return choose_starts(toxic, dict(counts.collect()), clean.count())


def score(docs: DataFrame, model: np.ndarray, toxic: ToxicStarts) -> DataFrame:
    """Add ``toxicity``, a chance from 0 to 1, to every row of ``docs``.

    Null and empty texts have the chance of a text without any telling word.  All other columns are kept;
    a column named ``toxicity`` is replaced.
    """

    @F.arrow_udf("double")
    def score_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        reader = TellingReader(model, toxic.chances)
        for texts in batches:
            yield pa.array([toxic.score(reader.lookup(t.as_py() or "")) for t in texts], pa.float64())

    return docs.withColumn("toxicity", score_texts("text"))
