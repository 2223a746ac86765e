"""Conversation tries against a plain trie, and the perfect hash below them."""

import hashlib
import random

import numpy as np
import pytest

from matchmart.llm import prefix_trie


def _plain(turns, ids):
    """Expected rows per node by walking every conversation's beginnings."""
    told = {number: [] for number in ids}
    for number, turn, role, text in sorted(turns, key=lambda row: (row[0], row[1] is not None, row[1] or 0)):
        told[number].append((role or "", text or ""))
    members = {}
    for number, path in told.items():
        for depth in range(len(path) + 1):
            members.setdefault(tuple(path[:depth]), []).append(number)
    rows = []
    for node, inside in members.items():
        below = [other for other in members if other[: len(node)] == node]
        ends = ",".join(str(number) for number in sorted(inside) if len(told[number]) == len(node))
        rows.append(
            (
                min(inside),
                len(node),
                min(members[node[:-1]]) if node else None,
                len(inside),
                sum(len(other) == len(node) + 1 for other in below),
                sum(not any(more[:-1] == other and more for more in members) for other in below),
                sum((len(members[other]) - 1) * len(other[-1][1].split()) for other in below if other),
                hashlib.sha256(ends.encode()).hexdigest(),
            )
        )
    return sorted(rows)


def _turns(seed):
    """Made-up chats with shared openings, repeats, NULLs and one very long chat."""
    random.seed(seed)
    rows = []
    for number in range(-3, 60):
        for turn in range(random.choice((1, 2, 3, 6))):
            rows.append((number, turn or None, random.choice(("user", None)), random.choice(("a b", "a", None, "c\nd  e"))))
    rows += [(9000, turn, "user", "on and on") for turn in range(300)]
    rows += [(9001, turn, "user", "on and on") for turn in range(200)]
    return rows


@pytest.mark.parametrize("shard", [1 << 20, 5])
def test_trie_equals_a_plain_one(spark, monkeypatch, shard):
    monkeypatch.setattr(prefix_trie, "SHARD", shard)
    monkeypatch.setattr(prefix_trie, "IDS", 7)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "11")
    try:
        turns = _turns(shard)
        ids = {row[0] for row in turns} | {77, 20}
        frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
        found = prefix_trie.prefix_trie(frame, spark.createDataFrame([(i,) for i in ids], "id long"))
        assert sorted(map(tuple, found.collect())) == _plain(turns, ids)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_no_conversations(spark):
    assert prefix_trie.prefix_trie(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0


def test_perfect_hash():
    keys = np.random.default_rng(3).integers(0, 1 << 64, (5000, 2), np.uint64)
    slots = prefix_trie.Slots(np.concatenate([keys, keys[:2000], keys[:1]]))
    assert sorted(slots.find(keys)) == list(range(5000))
    assert (slots.find(keys + np.uint64(1)) == -1).all()
    assert len(prefix_trie.Slots(keys[:0]).find(keys[:0])) == 0
