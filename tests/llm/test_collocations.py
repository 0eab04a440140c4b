"""Collocations against a brute-force count of every phrase.  All texts are made up for the tests."""

import random
import re
from collections import Counter

import pytest

from tillroll.llm.collocations import collocations, phrase_counts


def brute(rows, support, top=2000):
    """Rows as ``collocations`` returns them, counted phrase by phrase."""
    counts, totals = Counter(), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, 5):
                counts.update((lang, tuple(words[i : i + size])) for i in range(len(words) - size + 1))
    frequent = {key: n for key, n in counts.items() if n >= support and len(key[1]) > 1}
    longest = Counter()
    for (lang, words), n in frequent.items():
        for size in range(2, len(words)):
            for i in range(len(words) - size + 1):
                longest[lang, words[i : i + size]] = max(n, longest[lang, words[i : i + size]])
    found = {}
    for (lang, words), a in frequent.items():
        if 100 * longest[lang, words] < 80 * a:
            cuts = [(counts[lang, words[:k]], counts[lang, words[k:]], k) for k in range(1, len(words))]
            score, _, left, right = min((2_000_000 * a // (left + right), k, left, right) for left, right, k in cuts)
            found.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), left, right))
    return {
        (lang, rank, phrase.decode(), -a, left, right, totals[lang], -score)
        for lang, ranked in found.items()
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:top], 1)
    }


@pytest.mark.parametrize("mining", [{}, {"shard_words": 200, "bitmap_bytes": 1 << 16}])
def test_phrases_match_a_count_of_all(spark, mining):
    draw = random.Random(11)
    words = ["a", "B", "été", "new", "York", "state", "of", "the", "the", "art", "中文", "x y"]
    rows = []
    for i in range(600):
        text = "".join(draw.choice(words) + draw.choice([" ", " ", " ", "  ", "\t", ", ", "\n", ". "]) for _ in range(draw.randint(0, 40)))
        rows.append((text + draw.choice(["", "New York state", "state of the art!"]), draw.choice(["en", "en", "en", "fr", None, "und"])))
    rows += [(None, "en"), ("", None), (" ,\n", "fr"), ("word " * 5000, "long"), ("ab", "en"), ("cd", "en")]
    rows += rows[:9]
    docs = spark.createDataFrame([(*row, 1, "x") for row in rows], "text string, lang string, n int, phrase string").repartition(5)
    found = {tuple(r) for r in collocations(docs, support=12, **mining).collect()}
    assert found == brute(rows, 12)
    assert len(found) > 100
    assert {tuple(r) for r in collocations(docs, support=12, top=3).collect()} == brute(rows, 12, top=3)


def test_tables_without_words_give_no_phrases(spark):
    docs = spark.createDataFrame([(None, None), ("", "en"), (" \n", "en")], "text string, lang string")
    assert collocations(docs).count() == 0
    assert collocations(docs.limit(0)).count() == 0
    assert phrase_counts(docs.limit(0)).count() == 0


def bytes_passed_on(counts):
    """Counts the phrases; returns how many bytes the last pass over the texts passed on."""
    counts.collect()
    nodes, total = [counts._jdf.queryExecution().executedPlan()], 0
    while nodes:
        node = nodes.pop()
        name = node.nodeName()
        if name == "AdaptiveSparkPlan":
            nodes.append(node.executedPlan())
        elif name.endswith("QueryStage"):
            nodes.append(node.plan())
        elif name == "MapInArrow":
            total += node.metrics().apply("pythonDataReceived").value()
        children = node.children()
        nodes += [children.apply(i) for i in range(children.size())]
    return total


def test_what_is_passed_on_grows_with_the_text(spark):
    draw = random.Random(5)
    rows = [(" ".join(f"w{draw.randrange(60)}" for _ in range(20)), "en") for _ in range(300)]
    texts = spark.createDataFrame(rows, "text string, lang string").coalesce(1)
    # All words reach the support in one copy of the texts, but longer phrases only in twenty.
    copies = texts
    for _ in range(19):
        copies = copies.union(texts)
    assert 0 < bytes_passed_on(phrase_counts(copies)) < 25 * bytes_passed_on(phrase_counts(texts))
