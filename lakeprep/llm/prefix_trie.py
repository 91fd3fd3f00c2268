"""Trie of conversations: which first turns are shared, by how many, and what storing them once saves.

Conversations are sorted by the hashes of their turns and cut into shards, so a shard holds neighbours that
begin alike.  In a task each shard becomes a double-array trie over its turns, numbered densely: the child
of node s by turn c is s's BASE + c, and CHECK there names s.  Level by level the task walks the trie and
sums up its nodes.  Only nodes on the first and last path of a shard can lie in others too; their sums are
added up over all shards, less what two neighbours both counted.
"""

import hashlib
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeprep.functions.shipping import ship_with_functions
from lakeprep.llm.common import sized, written

ship_with_functions(sys.modules[__name__])

SHARD_TURNS = 1 << 18  # a shard ends with the conversation that reaches so many turns
SEARCHED_PLACES = 1 << 10
PART_IDS = 1 << 15

NODE = pa.struct(
    [
        ("key", pa.binary()),  # of nodes that other shards may have too: a digest of their turns
        ("parent_key", pa.binary()),
        ("depth", pa.int64()),
        ("conv_id", pa.int64()),
        ("parent_conv_id", pa.int64()),
        ("n_convs", pa.int64()),
        ("n_children", pa.int64()),
        ("n_leaves", pa.int64()),
        ("saved_tokens", pa.int64()),
        ("ends_sha256", pa.string()),
    ]
)
EDGES = pa.struct([(side, pa.list_(pa.struct([("key", pa.binary()), ("size", pa.int64())]))) for side in ("first", "last")])
ENDS = pa.struct([("key", pa.binary()), ("part", pa.int64()), ("ids", pa.string())])
SHARD = pa.schema([("shard", pa.int64()), ("node", NODE), ("edges", EDGES), ("ends", ENDS)])
SHARD_TYPE = (
    "shard long, node struct<key:binary,parent_key:binary,depth:long,conv_id:long,parent_conv_id:long,n_convs:long,n_children:long,"
    "n_leaves:long,saved_tokens:long,ends_sha256:string>, edges struct<first:array<struct<key:binary,size:long>>,"
    "last:array<struct<key:binary,size:long>>>, ends struct<key:binary,part:long,ids:string>"
)
NO_ENDS = hashlib.sha256(b"").hexdigest()


class DoubleArray:
    """A trie in two arrays.  Node 0 is the root; CHECK is -1 where no node is."""

    def __init__(self, symbols: int):
        self.base = np.zeros(2 * symbols + 2, np.int64)
        self.check = np.full(2 * symbols + 2, -1, np.int64)
        self.check[0] = 0
        self.free = 1  # no place before this one is free

    def reserve(self, size: int) -> None:
        if size > len(self.check):
            more = max(size, 2 * len(self.check)) - len(self.check)
            self.base = np.concatenate([self.base, np.zeros(more, np.int64)])
            self.check = np.concatenate([self.check, np.full(more, -1, np.int64)])

    def free_places(self, count: int) -> np.ndarray:
        """The first ``count`` free places."""
        width = 2 * count + SEARCHED_PLACES
        while True:
            self.reserve(self.free + width)
            places = np.flatnonzero(self.check[self.free : self.free + width] < 0) + self.free
            if len(places) >= count:
                self.free = int(places[0])
                return places[:count]
            width *= 2

    def base_for(self, symbols: np.ndarray) -> int:
        """A base at which the places of all ``symbols`` are free: the first fit among the first free
        places, or behind all nodes."""
        apart = symbols - symbols.min()
        fit = self.free_places(SEARCHED_PLACES)
        self.reserve(int(fit[-1] + apart.max()) + 1)
        for distance in apart:
            fit = fit[self.check[fit + distance] < 0]
            if not len(fit):
                break
        if len(fit):
            return int(fit[0] - symbols.min())
        end = int(np.flatnonzero(self.check >= 0)[-1]) + 1
        self.reserve(end + int(apart.max()) + 1)
        return int(end - symbols.min())

    def add(self, parents: np.ndarray, symbols: np.ndarray) -> None:
        """Add children; those of one parent stand together, and it has no others."""
        starts = np.flatnonzero(np.concatenate([[True], parents[1:] != parents[:-1]]))
        counts = np.diff(np.append(starts, len(parents)))
        for start, count in zip(starts[counts > 1].tolist(), counts[counts > 1].tolist(), strict=True):
            parent, own = parents[start], symbols[start : start + count]
            self.base[parent] = self.base_for(own)
            self.check[self.base[parent] + own] = parent
        alone = starts[counts == 1]
        if len(alone):
            places = self.free_places(len(alone))
            self.base[parents[alone]] = places - symbols[alone]
            self.check[places] = parents[alone]

    def step(self, nodes: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        children = self.base[nodes] + symbols
        if (self.check[children] != nodes).any():
            raise KeyError("no such child")
        return children


def dense(turns: np.ndarray, levels: np.ndarray) -> tuple[np.ndarray, int]:
    """Number distinct turns from 0, by the level where they come first, so that siblings get near numbers."""
    order = np.argsort(levels, kind="stable")
    _, first, number = np.unique(turns[order], return_index=True, return_inverse=True)
    rank = np.empty(len(first), np.int64)
    rank[np.argsort(first)] = np.arange(len(first))
    out = np.empty(len(turns), np.int64)
    out[order] = rank[number]
    return out, len(first)


def path_keys(turns: np.ndarray) -> list[bytes]:
    """Digests of the first 0, 1, ... turns."""
    keys = [b""]
    for turn in turns:
        keys.append(hashlib.blake2b(keys[-1] + turn.tobytes(), digest_size=16).digest())
    return keys


def joined_ids(ids: np.ndarray) -> str:
    return ",".join(map(str, ids[ids != NO_ID].tolist()))


NO_ID = np.iinfo(np.int64).max  # sorts last, as a missing id names nothing


def shard_rows(shard: int, ids: np.ndarray, turns: np.ndarray, sizes: np.ndarray, lengths: np.ndarray) -> Iterator[dict]:
    """The trie of one shard: rows for its nodes, its two edges and the ends at these.

    ``ids`` and ``lengths`` are those of the conversations, sorted by turns, then id; ``turns`` and
    ``sizes`` (bytes) are those of all their turns.
    """
    starts = np.cumsum(lengths) - lengths
    symbols, distinct = dense(turns, np.arange(len(turns)) - np.repeat(starts, lengths))
    trie = DoubleArray(distinct)
    levels, state, active = [], np.zeros(len(ids), np.int64), np.arange(len(ids))
    depth = 0
    while len(active):
        # Conversations of one node stand together, those that end there first.
        nodes = state[active]
        begin = np.flatnonzero(np.concatenate([[True], nodes[1:] != nodes[:-1]]))
        ending = lengths[active] == depth
        levels.append(
            {
                "node": nodes[begin],
                "conv_id": np.minimum.reduceat(ids[active], begin),
                "n_convs": np.diff(np.append(begin, len(active))),
                "n_ends": np.add.reduceat(ending.astype(np.int64), begin),
                "begin": active[begin],
                "size": sizes[starts[active[begin]] + depth - 1] if depth else np.zeros(1, np.int64),
            }
        )
        active = active[~ending]
        if len(active):
            nodes, taken = state[active], symbols[starts[active] + depth]
            new = np.flatnonzero(np.concatenate([[True], (nodes[1:] != nodes[:-1]) | (taken[1:] != taken[:-1])]))
            trie.add(nodes[new], taken[new])
            state[active] = trie.step(nodes, taken)
        depth += 1

    children, leaves, saved, smallest = (np.zeros(len(trie.check), np.int64) for _ in range(4))
    for depth, level in reversed(list(enumerate(levels))):
        node = level["node"]
        leaves[node] += children[node] == 0
        saved[node] += (level["n_convs"] - 1) * level["size"]
        smallest[node] = level["conv_id"]
        if depth:
            parent = trie.check[node]
            np.add.at(children, parent, 1)
            np.add.at(leaves, parent, leaves[node])
            np.add.at(saved, parent, saved[node])

    edges, keys = {}, {}
    for side, conversation in (("first", 0), ("last", len(ids) - 1)):
        own = slice(starts[conversation], starts[conversation] + lengths[conversation])
        digests = path_keys(turns[own])
        edges[side] = [{"key": k, "size": s} for k, s in zip(digests, [0, *sizes[own].tolist()], strict=True)]
        node = 0
        for key, symbol in zip(digests, [*symbols[own].tolist(), None], strict=True):
            keys[node] = key
            if symbol is not None:
                node = int(trie.base[node]) + symbol
    yield {"shard": shard, "edges": edges}

    for depth, level in enumerate(levels):
        for node, low, n, n_ends, begin in zip(*(level[c].tolist() for c in ("node", "conv_id", "n_convs", "n_ends", "begin")), strict=True):
            key, parent = keys.get(node), int(trie.check[node])
            ends = ids[begin : begin + n_ends]
            if key is not None:
                for part, at in enumerate(range(0, n_ends, PART_IDS)):
                    yield {"shard": shard, "ends": {"key": key, "part": part, "ids": joined_ids(ends[at : at + PART_IDS])}}
            yield {
                "shard": shard,
                "node": {
                    "key": key,
                    "parent_key": keys.get(parent) if depth else None,
                    "depth": depth,
                    "conv_id": None if low == NO_ID else low,
                    "parent_conv_id": None if not depth or smallest[parent] == NO_ID else int(smallest[parent]),
                    "n_convs": n,
                    "n_children": int(children[node]),
                    "n_leaves": int(leaves[node]),
                    "saved_tokens": int(saved[node]),
                    "ends_sha256": None if key is not None else hashlib.sha256(joined_ids(ends).encode()).hexdigest() if n_ends else NO_ENDS,
                },
            }


def shard_builder(shard_turns: int):
    def flat(column: pa.Array, kind: type) -> np.ndarray:
        return column.flatten().to_numpy(zero_copy_only=False).astype(kind, copy=False)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, waiting, shard = [], 0, TaskContext.get().partitionId() << 32

        def rows() -> Iterator[pa.RecordBatch]:
            ids, turns, sizes, lengths = (np.concatenate(part) for part in zip(*held, strict=True))
            out = []
            for row in shard_rows(shard, ids, turns, sizes, lengths):
                out.append(row)
                if len(out) == 10_000:
                    yield pa.RecordBatch.from_pylist(out, SHARD)
                    out = []
            yield pa.RecordBatch.from_pylist(out, SHARD)

        for batch in batches:
            lengths = batch.column("sizes").value_lengths().to_numpy()
            ids = batch.column("conv_id").fill_null(int(NO_ID)).to_numpy()
            turns = np.ascontiguousarray(flat(batch.column("path"), np.int64)).view("V16")
            sizes = flat(batch.column("sizes"), np.int64)
            ends = np.cumsum(lengths)
            start = turn = 0
            while start < len(ids):
                stop = min(int(np.searchsorted(ends, turn + shard_turns - waiting)) + 1, start + shard_turns, len(ids))
                held.append((ids[start:stop], turns[turn : ends[stop - 1]], sizes[turn : ends[stop - 1]], lengths[start:stop]))
                waiting += int(ends[stop - 1]) - turn + stop - start
                start, turn = stop, int(ends[stop - 1])
                if waiting >= shard_turns:
                    yield from rows()
                    held, waiting, shard = [], 0, shard + 1
        if held:
            yield from rows()

    return build


def counted_twice(edges: DataFrame) -> DataFrame:
    """What to add to the sums of nodes that lie in two neighbouring shards, by key.

    Both counted the bytes of such a node once, so they are saved once more; both counted a child that
    they share; and if the earlier shard ends with the node, it took it for a leaf."""

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for before, after in zip(batch.column("before"), batch.column("first"), strict=True):
                last, first = before.as_py(), after.as_py()
                shared = 0
                while shared < min(len(last), len(first)) and last[shared]["key"] == first[shared]["key"]:
                    shared += 1
                sizes = np.array([turn["size"] for turn in last[:shared]], np.int64)
                yield pa.RecordBatch.from_pydict(
                    {
                        "key": [turn["key"] for turn in last[:shared]],
                        "n_children": np.where(np.arange(shared) < shared - 1, -1, 0),
                        "n_leaves": np.full(shared, -1 if shared == len(last) else 0),
                        "saved_tokens": np.cumsum(sizes[::-1])[::-1],
                    }
                )

    neighbours = edges.select("edges.first", F.lag("edges.last").over(Window.orderBy("shard")).alias("before"))
    return neighbours.where("before is not null").mapInArrow(pairs, "key binary, n_children long, n_leaves long, saved_tokens long")


def end_digests(ends: DataFrame) -> DataFrame:
    """Digest of the ids that end at each key.  The parts of a list pass in order, so a list of any length
    takes no more memory than a part."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, running, empty = None, hashlib.sha256(), True
        for batch in batches:
            done = []
            for own, ids in zip(batch.column("key").to_pylist(), batch.column("ids"), strict=True):
                if own != key:
                    if key is not None:
                        done.append((key, running.hexdigest()))
                    key, running, empty = own, hashlib.sha256(), True
                if text := ids.as_py():
                    running.update(text.encode() if empty else b"," + text.encode())
                    empty = False
            yield pa.RecordBatch.from_pydict({"key": [d[0] for d in done], "digest": [d[1] for d in done]}, pa.schema([("key", pa.binary()), ("digest", pa.string())]))
        if key is not None:
            yield pa.RecordBatch.from_pydict({"key": [key], "digest": [running.hexdigest()]})

    ordered = ends.repartition("key").sortWithinPartitions("key", "shard", "part")
    return ordered.select("key", "ids").mapInArrow(digest, "key binary, digest string")


def prefix_nodes(conversations: DataFrame, conv_id: str = "conv_id", turns: str = "turns", shard_turns: int = SHARD_TURNS) -> DataFrame:
    """One row for each distinct sequence of first turns of ``conversations``, from the empty one on.

    ``turns`` is an array of structs with ``role`` and ``text``.  A node stands for the first ``depth`` turns
    of conversation ``conv_id``, the smallest of the ``n_convs`` that begin with them; ``parent_conv_id`` is
    that of the node one turn up.  ``n_children`` counts the nodes one turn down, ``n_leaves`` those without
    children from this one down.  ``saved_tokens`` is the number of bytes that repeat in the last turns of
    all nodes from this one down, which a cache of prefixes need not process again.  ``ends_sha256`` is the
    SHA-256 digest of the ids that have no further turn, in order, with commas between them.

    NULL turns count as none; a NULL role or text as empty.  A missing id counts as a conversation but is
    never named.  Rows that share an id are conversations of their own.  Other columns don't matter.  An
    empty table gives no nodes.
    """

    def hashes(turn: Column) -> Column:
        parts = [F.coalesce(turn[c], F.lit("")) for c in ("role", "text")]
        return F.array(F.xxhash64(*parts), F.xxhash64(F.lit(1), *reversed(parts)))

    whole = F.coalesce(F.col(turns), F.array().cast(conversations.schema[turns].dataType))
    paths = conversations.select(
        F.col(conv_id).cast("long").alias("conv_id"),
        F.flatten(F.transform(whole, hashes)).alias("path"),
        F.transform(whole, lambda t: F.octet_length(F.coalesce(t["text"], F.lit(""))).cast("long")).alias("sizes"),
    )
    # Written first, for the sort reads it twice: to find borders, and to deal out the rows.
    order = "path", F.col("conv_id").asc_nulls_last()
    ordered = written(paths, "paths").repartitionByRange(*order).sortWithinPartitions(*order)
    shards = written(ordered.mapInArrow(shard_builder(shard_turns), SHARD_TYPE), "shards")

    nodes = shards.where("node is not null").select("node.*")
    sums = ["n_children", "n_leaves", "saved_tokens"]
    twice = counted_twice(shards.where("edges is not null").select("shard", "edges"))
    totals = nodes.where("key is not null").unionByName(twice, allowMissingColumns=True).groupBy("key")
    merged = totals.agg(*(F.max(c).alias(c) for c in ("parent_key", "depth")), F.min("conv_id").alias("conv_id"), *(F.sum(c).alias(c) for c in ["n_convs", *sums]))
    digests = end_digests(shards.where("ends is not null").select("shard", "ends.*"))
    shared = written(merged.join(digests, "key", "left").withColumn("ends_sha256", F.coalesce("digest", F.lit(NO_ENDS))).drop("digest"), "shared-nodes")

    parents = sized(shared.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("above")), 64)
    every = nodes.where("key is null").unionByName(shared, allowMissingColumns=True).join(parents, "parent_key", "left")
    parent = F.when(F.col("parent_key").isNull(), F.col("parent_conv_id")).otherwise(F.col("above"))
    return every.select("conv_id", "depth", parent.alias("parent_conv_id"), "n_convs", *sums, "ends_sha256")
