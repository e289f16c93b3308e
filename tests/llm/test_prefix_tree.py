"""The tree of conversation openings against one built in plain Python."""

import re
from collections import defaultdict
from hashlib import sha256

import numpy as np

from starloom.llm import prefix_tree


def brute_force(conversations):
    """Rows of the tree from ``{conv_id: [(role, text), ...]}``."""
    members, ends = defaultdict(set), defaultdict(list)
    for c, turns in conversations.items():
        ends[tuple(turns)].append(c)
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].add(c)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        below = children[node]
        leaves[node] = sum(leaves[n] for n in below) or 1
        words = len(re.findall("[^ \t-\r]+", node[-1][1])) if node else 0
        saved[node] = sum(saved[n] for n in below) + (len(members[node]) - 1) * words
    return {(min(m), len(n), min(members[n[:-1]]) if n else None, len(m), len(children[n]), leaves[n], saved[n],
             sha256(",".join(map(str, sorted(ends[n]))).encode()).hexdigest()) for n, m in members.items()}


def test_tree_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(prefix_tree, "IDS_PER_LIST", 16)
    # Made-up chat turns.
    rng = np.random.default_rng(2)
    said = ["hello there", "yes", "", "no\tnot  now", "é x"]
    conversations = {int(c): [(["user", "bot", ""][int(r)], said[int(t)]) for r, t in
                              zip(rng.integers(0, 3, n), rng.integers(0, 5, n), strict=True)]
                     for c, n in zip(range(-20, 200), rng.integers(0, 5, 220), strict=True)}
    conversations |= {c: [("user", "hello there"), ("bot", "yes")] for c in range(300, 400)}
    conversations[500] = [("user", f"turn {i}") for i in range(300)]
    rows = [(c, i or None, r or None, t or None, 1, "x") for c, turns in conversations.items()
            for i, (r, t) in enumerate(turns)] + [(None, 1, "user", "lost", 1, "x")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth int, a string")
    ids = spark.createDataFrame([(c,) for c in [*conversations, None, 300]], "conv_id long")
    got = [tuple(r) for r in prefix_tree.prefix_tree(turns, ids).collect()]
    assert len(got) == len(set(got)) and set(got) == brute_force(conversations)
    some = {c: t for c, t in conversations.items() if t}
    assert {tuple(r) for r in prefix_tree.prefix_tree(turns).collect()} == brute_force(some)


def test_repeated_rows_are_repeated_turns_and_no_conversation_gives_no_rows(spark):
    turns = spark.createDataFrame([(1, 0, "user", "hi")] * 2 + [(2, 0, "user", "hi")],
                                  "conv_id long, turn long, role string, text string")
    assert {(r.conv_id, r.depth, r.n_convs) for r in prefix_tree.prefix_tree(turns).collect()} == {
        (1, 0, 2), (1, 1, 2), (1, 2, 1)}
    assert prefix_tree.prefix_tree(turns.limit(0)).count() == 0
