"""Language labels against a sum over all paths, and on held-out and mixed texts.  All texts are made up for the tests."""

import itertools
import random

import numpy as np
from pyspark.sql import functions as F

from tillroll.llm import language

SOUNDS = {"aa": ["th", "ing", "er", "and", "wh", "o"], "bb": ["sch", "ung", "ei", "ü", "der", "z"], "cc": ["eau", "é", "tion", "le", "qu", "oi"]}


def word(draw, lang):
    return "".join(draw.choices(SOUNDS[lang], k=draw.randint(1, 3)))


def test_chances_match_a_sum_over_all_paths():
    draw = np.random.default_rng(3)
    for states, lengths in ((3, [4, 1, 5]), (2, [7, 2]), (1, [3])):
        scores, moves = draw.normal(size=(sum(lengths), states)), draw.normal(size=(states, states))
        starts = np.zeros(sum(lengths), dtype=bool)
        starts[np.cumsum(lengths) - lengths] = True
        found, _, _ = language.forward_backward(scores, starts, moves)
        for begin, length in zip(np.cumsum(lengths) - lengths, lengths):
            expected = np.zeros((length, states))
            for path in itertools.product(range(states), repeat=length):
                weight = np.exp(sum(scores[begin + i, s] for i, s in enumerate(path)) + sum(moves[a, b] for a, b in zip(path, path[1:])))
                expected[range(length), path] += weight
            assert np.allclose(found[begin : begin + length], expected / expected.sum(axis=1, keepdims=True))


def test_held_out_and_mixed_texts_get_their_language(spark):
    draw = random.Random(17)
    rows = [(i, " ".join(word(draw, lang) for _ in range(draw.randint(5, 60))) + ".", lang, 1, "x") for i, lang in enumerate(draw.choices(list(SOUNDS), [6, 2, 1], k=400))]
    rows += [(1000, None, "aa", 1, "x"), (1001, "", "aa", 1, "x"), (1002, "12 -- 3\n", "bb", 1, "x"), (1003, rows[0][1], None, 1, "x"), (None, "lost", "aa", 1, "x")]
    mixed = [[word(draw, lang) for _ in range(count)] for lang, count in (("aa", 30), ("bb", 20), ("aa", 12))]
    rows += [(1004, ", ".join(sum(mixed, [])), None, 1, "x"), (1005, " ".join(word(draw, "cc") for _ in range(60_000)), None, 1, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, place int, half string")
    model = language.train(docs, F.col("doc_id") % 4 != 2)
    assert model.langs == ["aa", "bb", "cc"]
    found = {r.doc_id: r for r in language.identify(docs, model, most_words=4000).collect()}
    held_out = [row for row in rows[:400] if row[0] % 4 == 2]
    assert np.mean([found[row[0]].language.lang == row[2] for row in held_out]) > 0.98
    assert all(0 <= r.language.share <= 1 for r in found.values())
    for odd in (1000, 1001, 1002):
        assert (found[odd].language.lang, found[odd].language.share, found[odd].language.runs) == ("und", 0.0, [])
    assert found[1003].language.lang == rows[0][2] and found[1005].language.lang == "cc"
    runs = [(run.word, run.lang) for run in found[1004].language.runs]
    assert [lang for _, lang in runs] == ["aa", "bb", "aa"]
    assert all(abs(at - expected) <= 1 for (at, _), expected in zip(runs, (0, 30, 50)))
    assert found[1004].language.lang == "aa" and abs(found[1004].language.share - 42 / 62) < 0.05


def test_no_or_one_known_language(spark):
    docs = spark.createDataFrame([(1, "some words", "aa"), (2, "more words", None)], "doc_id long, text string, lang string")
    none = language.train(docs.limit(0), F.lit(True))
    assert [tuple(r.language) for r in language.identify(docs, none).collect()] == [("und", 0.0, [])] * 2
    one = language.train(docs, F.lit(True))
    assert [(r.language.lang, r.language.share) for r in language.identify(docs, one).collect()] == [("aa", 1.0)] * 2
    assert language.identify(docs.limit(0), one).count() == 0
