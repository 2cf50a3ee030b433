"""The tree of shared beginnings against a plain recount; all turns are made up for the tests."""

from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest

from daylake.llm import prefix_tree

TURNS = "conv_id long, turn long, role string, text string"


def recount(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members, following = defaultdict(list), defaultdict(set)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
            following[tuple(turns[:d])] |= {tuple(turns[:d + 1])} - {tuple(turns[:d])}
    rows = set()
    for node, held in members.items():
        below = [m for m in members if m[:len(node)] == node]
        ends = ",".join(str(c) for c in sorted(held) if len(conversations[c]) == len(node))
        rows.add((min(held), len(node), min(members[node[:-1]]) if node else None, len(held), len(following[node]),
                  sum(not following[m] for m in below), sum((len(members[m]) - 1) * len(m[-1][1]) for m in below if m),
                  sha256(ends.encode()).hexdigest()))
    return rows


@pytest.mark.parametrize("shard", [7, 4096])
def test_tree_equals_a_recount(spark, monkeypatch, shard):
    monkeypatch.setattr(prefix_tree, "SHARD", shard)
    g = np.random.default_rng(0)
    said = ["", "hi", "漢字🙂", "a longer turn"]
    conversations = {int(c): [("user" if t % 2 == 0 else "", said[g.integers(0, 1 + min(3, t + 1))]) for t in range(g.integers(0, 6))]
                     for c in g.choice(1000, 120, replace=False)}
    conversations[5000] = [("user", "hi")] * 300
    rows = [(c, t if t else None, role or None, text or None) for c, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    rows += [(None, 1, "user", "belongs to no conversation")]
    found = prefix_tree.prefix_tree(spark.createDataFrame(rows, TURNS).repartition(5),
                                    spark.createDataFrame([(c,) for c in conversations], "conv_id long")).collect()
    assert len(found) == len(set(found)) and {tuple(r) for r in found} == recount(conversations)


def test_no_conversations_give_no_nodes(spark):
    assert prefix_tree.prefix_tree(spark.createDataFrame([], TURNS)).count() == 0
