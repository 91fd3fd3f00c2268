"""The trie of conversations against a brute-force count.  All turns are made up."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from lakeprep.llm import prefix_trie

SCHEMA = "conv_id long, turns array<struct<role:string,text:string>>"


def brute_force(conversations):
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(set)
    for conv_id, turns in conversations:
        plain = tuple((r or "", t or "") for r, t in turns or [])
        for depth in range(len(plain) + 1):
            members[plain[:depth]].append(conv_id)
            if depth:
                children[plain[: depth - 1]].add(plain[:depth])
        ends[plain].append(conv_id)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = own + sum(saved[c] for c in children[node])

    def smallest(node):
        return min((c for c in members[node] if c is not None), default=None)

    return sorted(
        (
            (
                smallest(node), len(node), smallest(node[:-1]) if node else None, len(members[node]), len(children[node]), leaves[node], saved[node],
                hashlib.sha256(",".join(str(c) for c in sorted(c for c in ends[node] if c is not None)).encode()).hexdigest(),
            )
            for node in members
        ),
        key=repr,
    )


def nodes(spark, conversations, **options):
    table = spark.createDataFrame(conversations, SCHEMA).repartition(5)
    return sorted(map(tuple, prefix_trie.prefix_nodes(table, **options).collect()), key=repr)


@pytest.mark.parametrize("count, shard_turns", [(0, 10), (1, 1), (250, 1), (250, 7), (1500, 60), (1500, 1 << 18)])
def test_nodes_whatever_the_shards(spark, count, shard_turns):
    draw = random.Random(count)
    conversations = [
        (i, [(draw.choice("ua"), draw.choice(["x", "yy", "é", ""])) for _ in range(draw.choice([0, 1, 2, 3, 3, 6]))]) for i in range(count)
    ]
    assert nodes(spark, conversations, shard_turns=shard_turns) == brute_force(conversations)


def test_odd_rows(spark):
    one = [("user", "hello"), ("assistant", None)]
    conversations = [(1, one), (1, one), (2, None), (3, []), (None, [(None, "hello")]), (None, one), (4, [("", "hello")])]
    assert nodes(spark, conversations) == brute_force(conversations)


def test_many_copies_and_a_very_long_conversation(spark):
    copies = [(i, [("user", "same"), ("assistant", "words")]) for i in range(3000)]
    long = [(5000, [("user", str(i % 7)) for i in range(20_000)])]
    found = nodes(spark, copies + long, shard_turns=500)
    by_place = {(n[0], n[1]): n for n in found}
    ids = hashlib.sha256(",".join(map(str, range(3000))).encode()).hexdigest()
    assert by_place[0, 2] == (0, 2, 0, 3000, 0, 1, 2999 * 5, ids)
    assert by_place[0, 0][3:7] == (3001, 2, 2, 2999 * 9)
    assert len(found) == 3 + 20_000


def test_double_array_keeps_every_child():
    draw = np.random.default_rng(1)
    trie, parents, known = prefix_trie.DoubleArray(300), np.zeros(1, np.int64), {}
    for _ in range(4):
        own = [(p, s) for p in parents.tolist() for s in draw.choice(300, draw.integers(1, 12), replace=False).tolist()]
        above, symbols = (np.array(x) for x in zip(*own, strict=True))
        trie.add(above, symbols)
        parents = trie.step(above, symbols)
        known |= dict(zip(own, parents.tolist(), strict=True))
    assert len(set(known.values())) == len(known)
    assert all(trie.step(np.array([p]), np.array([s]))[0] == child for (p, s), child in known.items())
