"""The prefix tree against a tree built node by node.  All turns are made up for the tests."""

import hashlib
import random
import re

from tillroll.llm.prefix_tree import prefix_tree

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def brute(talks):
    """Nodes of ``talks``, a list of turns for each id, as ``prefix_tree`` returns them."""
    members = {}
    for own, talk in talks.items():
        for depth in range(len(talk) + 1):
            members.setdefault(tuple(talk[:depth]), []).append(own)

    def below(node):
        return [other for other in members if other[: len(node)] == node]

    rows = set()
    for node, convs in members.items():
        children = [other for other in below(node) if len(other) == len(node) + 1]
        leaves = [other for other in below(node) if not any(len(more) == len(other) + 1 for more in below(other))]
        saved = sum((len(members[other]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", other[-1][1])) for other in below(node) if other)
        ends = ",".join(str(own) for own in sorted(convs) if len(talks[own]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        rows.add((min(convs), len(node), parent, len(convs), len(children), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def as_rows(talks):
    return [(own, turn, role, text, "x", 1) for own, talk in talks.items() for turn, (role, text) in enumerate(talk)]


SCHEMA = "conv_id long, turn int, role string, text string, prefix string, depth int"


def test_tree_matches_one_built_node_by_node(spark):
    draw = random.Random(13)
    turns = [("user", "hello you"), ("user", "hello  you "), ("assistant", ""), ("", "a b c"), ("assistant", "é 中文 x"), ("a", "b c"), ("ab", " c")]
    talks = {i: [draw.choice(turns[: draw.choice([2, 7])]) for _ in range(draw.choice([1, 2, 3, 3, 6]))] for i in range(-5, 200)}
    talks |= {own: talks[7] for own in range(5000, 7500)}  # copies in several pieces of ids
    talks |= {8000: talks[3] + [("user", f"turn {i} of a long one") for i in range(60)], 8001: [("user", "alone")] * 9}
    talks[8002] = talks[8000]
    turns = spark.createDataFrame(as_rows(talks), SCHEMA).repartition(6)
    without = spark.createDataFrame([(9000,), (9001,), (9001,), (7,), (None,)], "conv_id long")
    found = prefix_tree(turns, without)
    assert found.columns == COLUMNS
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(set(rows))
    assert set(rows) == brute(talks | {9000: [], 9001: []})


def test_missing_values_and_repeated_rows(spark):
    rows = [(1, None, "user", "first"), (1, 0, None, None), (1, 0, None, None), (2, 5, "user", "first"), (2, 6, "", ""), (None, 0, "user", "lost")]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    found = {tuple(r) for r in prefix_tree(turns).collect()}
    assert found == brute({1: [("user", "first"), ("", ""), ("", "")], 2: [("user", "first"), ("", "")]})
    assert prefix_tree(turns.limit(0)).count() == 0
    one = spark.createDataFrame([(3,)], "conv_id long")
    assert {tuple(r) for r in prefix_tree(turns.limit(0), one).collect()} == brute({3: []})
