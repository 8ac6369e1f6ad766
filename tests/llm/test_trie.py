"""The prefix tree of conversations against a dictionary of all their prefixes. All turns are made up."""

from __future__ import annotations

import random
from collections import defaultdict

from pyspark.sql import functions as F

from aerolake.llm import trie
from aerolake.llm.storage import stored

TURNS = "conv_id long, turn int, role string, text string"


def tree(spark, rows):
    turns = spark.createDataFrame(rows, TURNS).withColumns({"node": F.lit("mine"), "depth": F.lit(1)})
    nodes = trie.prefix_tree(stored(trie.turn_blocks(turns.repartition(3)), "tree_test")).collect()
    assert len({r["node"] for r in nodes}) == len(nodes)
    return {(r["conv_id"], r["depth"]): (r["parent_conv_id"], r["n_convs"], r["n_children"], r["n_leaves"], r["saved_tokens"]) for r in nodes}


def expected(paths):
    members = defaultdict(list)
    for c, path in sorted(paths.items()):
        for d in range(len(path) + 1):
            members[path[:d]].append(c)
    found = {}
    for node, inside in members.items():
        below = [n for n in members if n[:len(node)] == node]
        leaves = [n for n in below if not any(m[:-1] == n for m in members if m)]
        found[inside[0], len(node)] = (
            members[node[:-1]][0] if node else None, len(inside), sum(bool(m) and m[:-1] == node for m in members),
            len(leaves), sum((len(members[n]) - 1) * len(n[-1]) for n in below if n))
    return found


def test_random_trees(spark):
    rng = random.Random(8)
    paths = {c: tuple(rng.choice(("a", "bb")) if d < 6 else "ccc" for d in range(rng.choice((0, 1, 4, 5, 8, 9, 13)))) for c in range(-5, 60)}
    rows = [(c, d, "user", text) for c, path in paths.items() for d, text in enumerate(path)]
    rows += [(c, None, None, None) for c in paths]
    assert tree(spark, rows) == expected(paths)


def test_odd_rows(spark):
    # a role and text that read alike when joined are different turns; missing ones are empty
    rows = [(1, 0, "user", "x"), (2, 0, "use", "rx"), (3, 0, None, None), (4, 0, "", ""), (4, 0, "", ""), (None, 0, "user", "x")]
    assert tree(spark, rows) == {(1, 0): (None, 4, 3, 3, 0), (1, 1): (1, 1, 0, 1, 0), (2, 1): (1, 1, 0, 1, 0), (3, 1): (1, 2, 1, 1, 0), (4, 2): (3, 1, 0, 1, 0)}
    assert tree(spark, []) == {}


def test_common_long_conversation(spark):
    rows = [(c, d, "user", "word " * 50) for c in range(300) for d in range(41)]
    got = tree(spark, rows)
    assert len(got) == 42 and got[0, 0] == (None, 300, 1, 1, 41 * 299 * 250) and got[0, 41] == (0, 300, 0, 1, 299 * 250)
