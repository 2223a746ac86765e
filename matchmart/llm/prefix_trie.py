"""The trie of conversation beginnings, and the words saved by storing each once.

A node is a distinct sequence of first turns; its members are the conversations
that begin with it.  Every turn extends a running digest, so a node is known by
16 bytes and texts never leave the task that reads them.

Counts per node are plain aggregates.  Sums over subtrees need the tree itself:

1. A node's own values belong to its smallest member, so each conversation holds
   the values of the lower end of its path.
2. Conversations are dealt out by id and gathered into shards of about ``SHARD``
   rows.  A shard holds whole paths, hence every ancestor of the nodes it values.
3. A minimal perfect hash gives the shard's distinct digests the slots 0, 1, 2 ...
   of flat arrays.  Values are scattered there and added to the parents' slots,
   deepest nodes first.
4. What the shards found for the same node is added up.

So a beginning that a third of all conversations share costs one slot in each
shard, and no task depends on the size of a subtree.

Odd rows: a NULL role or text counts as empty, a NULL position comes first, and
turns at the same position follow the order of their digests.  Turns without a
conversation id are left out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchmart.llm.tables import count_words, stored

# Rows of paths that a shard gathers before it is worked out.
SHARD = 1 << 20
# Range of conversation ids whose ends at one node are listed together.
IDS = 1 << 12

NODE = ["a", "b"]
PATHS = pa.schema(
    {name: pa.int64() for name in ("conv_id", "depth", "a", "b", "parent_a", "parent_b", "words")} | {"is_end": pa.bool_()}
)
ENDS = pa.schema({"a": pa.int64(), "b": pa.int64(), "ends_sha256": pa.string()})
PARTS = ["a", "b", "n_children", "n_leaves", "saved_tokens"]
MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)


class Slots:
    """A minimal perfect hash of 16-byte digests, checked for collisions.

    Digests that no other one meets in their cell of a table get the next slots;
    the rest go on to the next table.  Equal digests share a slot.
    """

    def __init__(self, keys: np.ndarray) -> None:
        self.tables: list[np.ndarray] = []
        self.keys = np.empty((0, 2), np.uint64)
        while len(keys):
            size = 2 * len(keys)
            cells = self._cells(keys, size, len(self.tables))
            holder = np.full(size, -1)
            holder[cells] = np.arange(len(keys))
            clash = np.zeros(size, bool)
            clash[cells[(keys[holder[cells]] != keys).any(1)]] = True
            settled = (holder >= 0) & ~clash
            self.tables.append(np.where(settled, np.cumsum(settled) - 1 + len(self.keys), -1))
            self.keys = np.concatenate([self.keys, keys[holder[settled]]])
            keys = keys[clash[cells]]

    @staticmethod
    def _cells(keys: np.ndarray, size: int, table: int) -> np.ndarray:
        mixed = (keys + np.uint64(table)) * MIX
        mixed ^= mixed >> np.uint64(32)
        return ((mixed[:, 0] * MIX[1] + mixed[:, 1]) >> np.uint64(16)) % np.uint64(size)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The slot of every digest; -1 if it has none."""
        found = np.full(len(keys), -1)
        rest = np.arange(len(keys))
        for number, table in enumerate(self.tables):
            slots = table[self._cells(keys[rest], len(table), number)]
            right = (slots >= 0) & (self.keys[slots] == keys[rest]).all(1)
            found[rest[right]] = slots[right]
            rest = rest[~right]
        return found


def _digest(role: str, text: str) -> Column:
    """16 bytes in hex that tell a turn's role and text."""
    role, text = (F.coalesce(F.col(name), F.lit("")) for name in (role, text))
    return F.md5(F.concat(F.length(role).cast("string"), F.lit(" "), role, text))


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[]] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(values, kind) for values, kind in zip(columns, schema.types)], schema=schema)


def _paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes on every conversation's way from the root, from turns in order."""
    last = None
    for batch in batches:
        out = []
        for conversation, turn, words in zip(*(column.to_pylist() for column in batch.columns[:3])):
            if last is None or last[0] != conversation:
                if last:
                    out.append((*last, True))
                state = bytes(16)
                last = (conversation, 0, 0, 0, 0, 0, 0)
            if turn is not None:
                out.append((*last, False))
                state = hashlib.blake2b(state + bytes.fromhex(turn), digest_size=16).digest()
                halves = (int.from_bytes(half, "little", signed=True) for half in (state[:8], state[8:]))
                last = (conversation, last[1] + 1, *halves, last[2], last[3], words)
        yield _batch(out, PATHS)
    if last:
        yield _batch([(*last, True)], PATHS)


def _work_out(shard: pa.Table) -> pa.RecordBatch:
    """Sums over the shard's part of every subtree.

    Rows are nodes on paths; ``valued`` marks those whose own values count here.
    """
    column = {name: shard.column(name).to_numpy() for name in shard.column_names}
    keys, parents = (np.stack([column[a], column[b]], 1).view(np.uint64) for a, b in (("a", "b"), ("parent_a", "parent_b")))
    slots = Slots(keys)
    at, above = slots.find(keys), slots.find(parents)
    size = len(slots.keys)
    depth, parent = np.zeros(size, np.int64), np.zeros(size, np.int64)
    depth[at], parent[at] = column["depth"], above
    children, leaves, saved = np.zeros((3, size), np.int64)
    valued = column["valued"] & (column["depth"] > 0)
    np.add.at(children, above[valued], 1)
    np.add.at(leaves, at, column["leaf"])
    np.add.at(saved, at, column["saved"])
    order = np.argsort(-depth, kind="stable")
    for level in np.split(order, np.flatnonzero(np.diff(depth[order])) + 1)[:-1]:
        np.add.at(leaves, parent[level], leaves[level])
        np.add.at(saved, parent[level], saved[level])
    used = (children > 0) | (leaves > 0) | (saved > 0)
    found = [*slots.keys[used].view(np.int64).T, children[used], leaves[used], saved[used]]
    return pa.RecordBatch.from_arrays([pa.array(values) for values in found], names=PARTS)


def _shards(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Works out whole conversations, about ``size`` rows at a time."""
    held: list[pa.RecordBatch] = []
    rows = 0
    for batch in batches:
        if rows >= size and batch.num_rows:
            # The last conversation so far may go on in this batch.
            ids = batch.column("conv_id").to_numpy()
            stop = int(np.searchsorted(ids, held[-1].column("conv_id")[-1].as_py(), side="right"))
            held.append(batch.slice(0, stop))
            batch = batch.slice(stop)
            if batch.num_rows:
                yield _work_out(pa.Table.from_batches(held))
                held, rows = [], 0
        if batch.num_rows:
            held.append(batch)
            rows += batch.num_rows
    if held:
        yield _work_out(pa.Table.from_batches(held))


def _hash_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's list, whose pieces come one after the other."""
    node, digest = None, None
    for batch in batches:
        out = []
        for a, b, ids in zip(*(column.to_pylist() for column in batch.columns)):
            if node != (a, b):
                if node:
                    out.append((*node, digest.hexdigest()))
                node, digest = (a, b), hashlib.sha256(ids.encode())
            else:
                digest.update(b"," + ids.encode())
        yield _batch(out, ENDS)
    if node:
        yield _batch([(*node, digest.hexdigest())], ENDS)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node of the trie over ``turns``: ``conv_id``, ``turn``, ``role``, ``text``.

    ``conversations``, one column of ids, adds conversations that may have no
    turn; those are members of the root alone.  A node's ``conv_id`` is its
    smallest member, ``n_convs`` counts members, ``n_children`` children,
    ``n_leaves`` childless nodes below or at it, ``saved_tokens`` the words of last
    turns below or at it that need not be stored again, and ``ends_sha256`` digests
    the rising, comma-joined ids of the members that end there.
    """
    told = turns.select("conv_id", _digest("role", "text").alias("digest"), count_words(F.col("text")).alias("words"), "turn")
    if conversations is not None:
        ids = conversations.toDF("conv_id")
        nothing = [F.lit(None).cast(told.schema[name].dataType).alias(name) for name in ("digest", "words", "turn")]
        told = told.unionByName(ids.select("conv_id", *nothing))
    ordered = told.where("conv_id is not null").repartition("conv_id").sortWithinPartitions(
        "conv_id", F.col("turn").asc_nulls_first(), "digest"
    )
    fields = ", ".join(f"{name} bigint" for name in PATHS.names[:-1])
    paths = stored(ordered.mapInArrow(_paths, f"{fields}, is_end boolean"), "conversation-paths")

    nodes = paths.groupBy(*NODE).agg(
        *[F.min(name).alias(name) for name in ("conv_id", "depth", "parent_a", "parent_b", "words")],
        F.count("*").alias("n_convs"),
        F.count_if("is_end").alias("n_ends"),
    )
    nodes = stored(nodes, "trie-nodes")

    place = ["conv_id", "depth", *NODE, "parent_a", "parent_b"]
    none = F.lit(0).cast("long")
    values = nodes.select(
        *place,
        F.lit(True).alias("valued"),
        (F.col("n_ends") == F.col("n_convs")).cast("long").alias("leaf"),
        ((F.col("n_convs") - 1) * F.col("words")).alias("saved"),
    )
    rows = paths.select(*place, F.lit(False).alias("valued"), none.alias("leaf"), none.alias("saved")).unionByName(values)
    size = SHARD
    shards = rows.repartition("conv_id").sortWithinPartitions("conv_id")
    parts = shards.mapInArrow(lambda batches: _shards(batches, size), ", ".join(f"{name} bigint" for name in PARTS))
    sums = parts.groupBy(*NODE).agg(*[F.sum(name).alias(name) for name in PARTS[2:]])

    piece = F.floor(F.col("conv_id") / IDS).alias("piece")
    lists = paths.where("is_end").groupBy(*NODE, piece).agg(F.array_sort(F.collect_list("conv_id")).alias("ids"))
    lists = lists.select(*NODE, F.array_join(F.col("ids").cast("array<string>"), ",").alias("ids"), "piece")
    in_order = lists.repartition(*NODE).sortWithinPartitions(*NODE, "piece").drop("piece")
    ends = in_order.mapInArrow(_hash_lists, "a bigint, b bigint, ends_sha256 string")

    # The root has no parent; most nodes may be its children, which adaptive execution splits.
    parents = nodes.select(F.col("a").alias("parent_a"), F.col("b").alias("parent_b"), F.col("conv_id").alias("parent_conv_id"))
    whole = nodes.join(sums, NODE).join(ends, NODE, "left").join(parents, ["parent_a", "parent_b"])
    return whole.select(
        "conv_id",
        "depth",
        F.when(F.col("depth") > 0, F.col("parent_conv_id")).alias("parent_conv_id"),
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
