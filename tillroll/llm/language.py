"""Languages of texts, word by word, with a linear-chain conditional random field.

Each word is described by its affixes, by the n-grams in it, and by the languages whose lexicon has it.
Weights of these features and of going from one language to another are learnt together, and
forward-backward gives the chance of each language at each word, given the whole text.  So a text may
switch language anywhere; the language of a text is that of most of its words.

All texts of a batch are worked through as one chain that starts afresh at each text.  The chain is cut into
blocks that advance side by side, so one very long text takes no longer than many short ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm import text_bytes

UNKNOWN = "und"
LETTERS = np.array([b >= 128 or chr(b).isalpha() for b in range(256)])
HASHED_BITS = 16
GRAMS = (2, 3)
AFFIX = 3


@dataclass
class Model:
    langs: list[str]
    lexicon: pa.Array  # words
    listed: np.ndarray  # of each word and each language: whether its lexicon has the word; the last row is for all others
    grams: np.ndarray  # weight of each hashed affix or n-gram for each language
    lexical: np.ndarray  # weight of being listed in a language (rows) for each language
    moves: np.ndarray  # weight of going from one language (rows) to another


def words_of(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of ``texts``, and how many each text has."""
    data = text_bytes.joined(texts)
    words, starts = text_bytes.words_in(data, LETTERS[data])
    stops = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False) + 1)
    return words, np.diff(np.searchsorted(starts, stops), prepend=0)


def features(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of words, and of the hashed affixes and n-grams in them, side by side."""
    framed = pc.binary_join_element_wise("\x02", words, "\x03", "")
    offsets = np.frombuffer(framed.buffers()[1], np.int32)[framed.offset : framed.offset + len(framed) + 1]
    data = np.frombuffer(framed.buffers()[2], np.uint8)[offsets[0] : offsets[-1]] if len(framed) else np.zeros(0, np.uint8)
    stops = np.repeat(offsets[1:] - offsets[0], np.diff(offsets))
    owner = np.repeat(np.arange(len(framed)), np.diff(offsets))
    found = []
    for size in (*GRAMS, AFFIX + 1):
        at = np.flatnonzero(np.arange(len(data)) + size <= stops)
        if size == AFFIX + 1:  # the frame is its first or last byte
            at = at[(data[at] == 2) | (data[at + size - 1] == 3)]
        gram = np.full(len(at), size, dtype=np.uint64)
        for i in range(size):
            gram = gram << np.uint64(8) | data[at + i]
        found.append((owner[at], (gram * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - HASHED_BITS)))
    return np.concatenate([own for own, _ in found]), np.concatenate([gram for _, gram in found]).astype(np.int64)


def word_scores(model: Model, words: pa.Array) -> np.ndarray:
    """Weight of each language for each of ``words``."""
    words = pc.utf8_lower(words)
    owner, grams = features(words)
    scores = np.stack([np.bincount(owner, weights=model.grams[grams, lang], minlength=len(words)) for lang in range(len(model.langs))], axis=1)
    listed = pc.index_in(words, value_set=model.lexicon).fill_null(len(model.lexicon)).to_numpy()
    return scores + model.listed[listed] @ model.lexical


def advance(chances: np.ndarray, fresh: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """Chances of each state at each step of a chain, given all steps up to it.

    ``chances`` has those by the step alone, ``fresh`` says where the chain starts anew.  Blocks of steps are
    first summed up as matrices, side by side; then each is worked through from the state that it starts with.
    """
    steps, states = chances.shape
    blocks = max(1, int(np.sqrt(steps)))
    width = -(-steps // blocks)
    padded, anew = np.ones((blocks * width, states)), np.ones(blocks * width, dtype=bool)
    padded[:steps], anew[:steps] = chances, fresh
    padded = np.ascontiguousarray(padded.reshape(blocks, width, states).transpose(1, 2, 0))  # step, state, block
    anew = [np.flatnonzero(row) for row in anew.reshape(blocks, width).T]
    through = np.repeat(np.eye(states)[:, :, None], blocks, axis=2)  # state, state before the block, block
    for i in range(width):
        moved = (moves.T @ through.reshape(states, -1)).reshape(through.shape)
        moved[:, :, anew[i]] = through[:, :, anew[i]].sum(axis=0)
        through = moved * padded[i][:, None]
        if i % 4 == 3:
            through /= through.max(axis=(0, 1))
    before = np.ones((states, blocks))
    for block in range(1, blocks):
        state = through[:, :, block - 1] @ before[:, block - 1]
        before[:, block] = state / state.sum()
    out = np.empty_like(padded)
    for i in range(width):
        state = moves.T @ before
        state[:, anew[i]] = 1.0
        state *= padded[i]
        before = out[i] = state / state.sum(axis=0)
    return out.transpose(2, 0, 1).reshape(-1, states)[:steps]


def forward_backward(scores: np.ndarray, starts: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Chance of each language at each word; and, up to a factor, those given the words up to it, and from it on."""
    chances = np.exp(np.maximum(scores - scores.max(axis=1, keepdims=True), -30.0))
    ends = np.append(starts[1:], True)
    upto = advance(chances, starts, np.exp(moves))
    onwards = advance(chances[::-1], ends[::-1], np.exp(moves).T)[::-1]
    both = upto * onwards / chances
    return both / both.sum(axis=1, keepdims=True), upto, onwards


def sample_words(docs: DataFrame, usable: Column, per_lang: int, stretches: int, stretch_words: int) -> DataFrame:
    """``(lang, half, words)``: stretches from all over the texts of about ``per_lang`` documents of each language.

    Documents are drawn by a hash of their id, which also deals them into two halves.
    """
    named = docs.where(usable & F.col("lang").isNotNull() & F.col("doc_id").isNotNull() & F.col("text").isNotNull())
    sizes = named.groupBy("lang").agg(F.count("*").alias("size"))  # one row for each language
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30))
    chosen = named.select("lang", "text", place.alias("place")).join(F.broadcast(sizes), "lang").where(F.col("place") < F.lit(per_lang << 30) / F.col("size"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, counts = words_of(batch.column("text"))
            rows, taken = [], []
            for row, (stop, count) in enumerate(zip(np.cumsum(counts), counts)):
                for start in np.unique(np.linspace(0, max(0, count - stretch_words), stretches).astype(int)):
                    piece = words.slice(stop - count + start, min(stretch_words, count - start))
                    if len(piece):
                        rows.append(row)
                        taken.append(piece.to_pylist())
            chosen_rows = pa.array(rows, pa.int64())
            own = {name: batch.column(name).take(chosen_rows) for name in ("lang", "half")}
            yield pa.record_batch(own | {"words": pa.array(taken, pa.list_(pa.string()))})

    return chosen.select("lang", (F.col("place") % 2).cast("int").alias("half"), "text").mapInArrow(cut, "lang string, half int, words array<string>")


def train(docs: DataFrame, usable: Column, per_lang: int = 1000, stretches: int = 16, stretch_words: int = 16, rounds: int = 100, seed: int = 1) -> Model:
    """Fit the model on ``docs(doc_id, text, lang)`` for which ``usable`` holds and that have a ``lang``.

    About ``per_lang`` documents of each language are sampled, with up to ``stretches`` times ``stretch_words``
    words of each.  One half of them gives the lexicons, the other half the weights.  As labelled texts keep to
    one language, sequences that switch are put together from words of several.  Without usable
    documents, the model knows no language.
    """
    pools: dict[str, tuple[list[str], list[str]]] = {}
    for lang, half, words in sample_words(docs, usable, per_lang, stretches, stretch_words).orderBy("lang", "half", "words").collect():
        pools.setdefault(lang, ([], []))[half].extend(words)
    langs = sorted(pools)
    lexicon, listed = _lexicon([pools[lang][0] for lang in langs])
    model = Model(langs, lexicon, listed, np.zeros((1 << HASHED_BITS, len(langs))), np.zeros((len(langs), len(langs))), np.zeros((len(langs), len(langs))))
    if len(langs) > 1:
        _fit(model, [pools[lang][1] or pools[lang][0] for lang in langs], rounds, np.random.default_rng(seed))
    return model


def _lexicon(pools: list[list[str]]) -> tuple[pa.Array, np.ndarray]:
    """Words that occur at least twice in a pool, and which pools have them."""
    own = [pc.value_counts(pc.utf8_lower(pa.array(pool, pa.string()))) for pool in pools]
    often = [counts.field("values").filter(pc.greater(counts.field("counts"), 1)) for counts in own]
    lexicon = pc.unique(pa.concat_arrays(often)) if often else pa.array([], pa.string())
    listed = np.zeros((len(lexicon) + 1, len(pools)))
    for lang, words in enumerate(often):
        listed[pc.index_in(words, value_set=lexicon).to_numpy(zero_copy_only=False), lang] = 1.0
    return lexicon, listed


def _fit(model: Model, pools: list[list[str]], rounds: int, draw: np.random.Generator, sequences: int = 256, length: int = 48, stay: float = 0.95, pace: float = 0.3) -> None:
    """Climb the likelihood of the languages of drawn sequences, with steps scaled by past gradients."""
    langs, sizes = len(pools), np.array([len(pool) for pool in pools])
    words = pc.utf8_lower(pa.array([word for pool in pools for word in pool], pa.string())).dictionary_encode()
    codes, begins = words.indices.to_numpy(), np.cumsum(sizes) - sizes
    owner, grams = features(words.dictionary)
    order = np.argsort(owner, kind="stable")
    owner, grams = owner[order], grams[order]
    first = np.searchsorted(owner, np.arange(len(words.dictionary) + 1))
    listed = model.listed[pc.index_in(words.dictionary, value_set=model.lexicon).fill_null(len(model.lexicon)).to_numpy()]
    weights, steepness = (model.grams, model.lexical, model.moves), [np.full(w.shape, 1e-6) for w in (model.grams, model.lexical, model.moves)]
    starts = np.zeros(sequences * length, dtype=bool)
    starts[::length] = True
    for _ in range(rounds):
        told = draw.integers(0, langs, (sequences, length))
        for i in range(1, length):
            told[:, i] = np.where(draw.random(sequences) < stay, told[:, i - 1], told[:, i])
        told = told.ravel()
        at = np.repeat(draw.integers(0, 1 << 40, sequences), length) + np.tile(np.arange(length), sequences)
        used, row = np.unique(codes[begins[told] + at % sizes[told]], return_inverse=True)
        spans = first[used + 1] - first[used]
        mine = np.repeat(np.arange(len(used)), spans)
        gram = grams[np.arange(spans.sum()) - np.repeat(np.cumsum(spans) - spans, spans) + np.repeat(first[used], spans)]
        scores = np.stack([np.bincount(mine, weights=model.grams[gram, lang], minlength=len(used)) for lang in range(langs)], axis=1)
        likely, upto, onwards = forward_backward((scores + listed[used] @ model.lexical)[row], starts, model.moves)
        missed = np.eye(langs)[told] - likely
        by_word = np.stack([np.bincount(row, weights=missed[:, lang], minlength=len(used)) for lang in range(langs)], axis=1)
        by_gram = np.stack([np.bincount(gram, weights=by_word[mine, lang], minlength=1 << HASHED_BITS) for lang in range(langs)], axis=1)
        later = np.flatnonzero(~starts)
        pairs = upto[later - 1][:, :, None] * np.exp(model.moves) * onwards[later][:, None, :]
        moved = np.zeros((langs, langs))
        np.add.at(moved, (told[later - 1], told[later]), 1.0)
        slopes = (by_gram, listed[used].T @ by_word, moved - (pairs / pairs.sum(axis=(1, 2), keepdims=True)).sum(axis=0))
        for weight, steep, slope in zip(weights, steepness, slopes):
            slope = slope / len(told) - 1e-6 * weight
            steep += slope**2
            weight += pace * slope / np.sqrt(steep)


RESULT = "struct<lang: string, share: double, runs: array<struct<word: int, lang: string>>>"


def identify(docs: DataFrame, model: Model, most_words: int = 1 << 19) -> DataFrame:
    """Add ``language`` to ``docs``: what the words of its ``text`` are written in.

    ``lang`` is the language with the greatest total chance over all words, ``share`` is its part of that total,
    and ``runs`` names the words, counted from 0, from which the most likely language is another one than before.
    A text that is null or has no letter, or any text if the model knows no language, is ``und``, with share 0
    and no runs.  Whole texts are read, about ``most_words`` words at a time.  All other columns are kept; one named
    ``language`` is replaced.
    """
    known = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf(RESULT)
    def labelled(texts: pa.Array) -> pa.Array:
        texts, model = texts.fill_null(""), known.value
        return pa.concat_arrays([_label(model, portion) for portion in text_bytes.portions(texts, 6 * most_words)])

    told = F.when(F.col("text").rlike(r"\p{L}"), F.col("text"))
    return docs.withColumn("language", labelled(told))


def _label(model: Model, texts: pa.Array) -> pa.Array:
    words, counts = words_of(texts)
    names = pa.array([*model.langs, UNKNOWN], pa.string())
    if not model.langs or not len(words):
        best, share, changes, labels = np.full(len(texts), len(model.langs)), np.zeros(len(texts)), np.zeros(0, int), np.zeros(0, int)
        counts = np.zeros(len(texts), dtype=int)
    else:
        encoded = words.dictionary_encode()
        starts = np.zeros(len(words), dtype=bool)
        firsts = (np.cumsum(counts) - counts)[counts > 0]
        starts[firsts] = True
        likely, _, _ = forward_backward(word_scores(model, encoded.dictionary)[encoded.indices.to_numpy()], starts, model.moves)
        totals = np.zeros((len(texts), len(model.langs)))
        totals[counts > 0] = np.add.reduceat(likely, firsts)
        best = np.where(counts > 0, totals.argmax(axis=1), len(model.langs))
        share = np.minimum(1.0, totals.max(axis=1) / np.maximum(counts, 1))
        labels = likely.argmax(axis=1)
        changes = np.flatnonzero(starts | (np.diff(labels, prepend=-1) != 0))
    begins = np.cumsum(counts) - counts
    lists = np.searchsorted(changes, [*begins, len(words)]).astype(np.int32)
    owner = np.repeat(np.arange(len(texts)), np.diff(lists))
    runs = pa.StructArray.from_arrays([pa.array((changes - begins[owner]).astype(np.int32)), names.take(pa.array(labels[changes]))], names=["word", "lang"])
    return pa.StructArray.from_arrays([names.take(pa.array(best)), pa.array(share), pa.ListArray.from_arrays(pa.array(lists), runs)], names=["lang", "share", "runs"])
