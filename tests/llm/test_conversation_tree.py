"""The tree of common beginnings against a listing of all beginnings."""

import hashlib
import random
from collections import defaultdict

from pyspark.sql import functions as F

from lotwatch.llm import conversation_tree as trees

SCHEMA = "conv_id long, turn int, role string, text string, depth string, a int"


def listed(conversations):
    """Figures of every beginning of the conversations, keyed by id and depth."""
    members, ends, children = defaultdict(set), defaultdict(list), defaultdict(set)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].add(c)
            if d:
                children[tuple(turns[: d - 1])].add(tuple(turns[:d]))
        ends[tuple(turns)].append(c)
    leaves, saved = {}, {}
    for path in sorted(members, key=len, reverse=True):
        leaves[path] = sum(leaves[c] for c in children[path]) or 1
        own = (len(members[path]) - 1) * len(path[-1][1]) if path else 0
        saved[path] = own + sum(saved[c] for c in children[path])
    return {
        (min(m), len(p), min(members[p[:-1]]) if p else None, len(m), len(children[p]), leaves[p], saved[p],
         hashlib.sha256(",".join(map(str, sorted(ends[p]))).encode()).hexdigest())
        for p, m in members.items()
    }


def test_nodes_equal_a_listing_however_the_ranges_fall(spark, monkeypatch):
    # Made-up turns for the test.
    rng = random.Random(3)
    conversations = {
        c: [(rng.choice(["user", "assistant"]), rng.choice(["hé", "ok", "why"])) for _ in range(rng.randrange(5))]
        for c in range(90)
    } | {c: [("user", "same")] * 4 for c in range(90, 130)}
    rows = [(c, t, *turn, "x", 1) for c, turns in conversations.items() for t, turn in enumerate(turns)]
    turns = spark.createDataFrame(rows, SCHEMA).repartition(3)
    every = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    for turns_per_range in (1 << 19, 40, 1):
        monkeypatch.setattr(trees, "RANGE_TURNS", turns_per_range)
        nodes = trees.conversation_tree(turns, every).collect()
        assert len(nodes) == len(set(nodes))
        assert {tuple(n) for n in nodes} == listed(conversations)


def test_odd_and_missing_rows(spark):
    # Made-up turns for the test.
    rows = [(1, None, None, "a", "x", 1), (1, 0, "", None, "x", 1), (1, 0, "", None, "x", 1),
            (2, 5, "", "a", "x", 1), (None, 1, "user", "b", "x", 1)]
    turns = spark.createDataFrame(rows, SCHEMA)
    assert {tuple(n) for n in trees.conversation_tree(turns).collect()} == listed(
        {1: [("", "a"), ("", ""), ("", "")], 2: [("", "a")]}
    )
    assert trees.conversation_tree(turns.where(F.lit(False))).count() == 0
