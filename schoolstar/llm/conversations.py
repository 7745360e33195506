"""The tree of conversations that begin alike.

A node stands for a sequence of first turns; its members are the conversations
that begin with it. Tasks insert conversations in batches into z-fast tries of
bounded size, expand the edges and add up their nodes: a common opening leaves
a task as one row. Equal nodes of all tasks then meet under their key, a digest
of the sequence.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import accumulate

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from schoolstar.llm.tables import lookup, stored

# Turns that a task holds in its trie before it starts a new one.
TRIE_TURNS = 200_000
ROOT = b""


def ordered_turns(table: DataFrame) -> DataFrame:
    """(conv_id, turns) from rows (conv_id, turn, role, text): turns by number, NULL first, then by role and text.

    NULL roles and texts become empty; rows without conv_id belong to no conversation.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    turns = F.array_sort(F.collect_list(turn))
    return table.where("conv_id IS NOT NULL").groupBy("conv_id").agg(turns.alias("turns")).select(
        "conv_id", F.transform("turns", lambda t: F.struct(t["role"], t["text"])).alias("turns")
    )


def fattest(low: int, high: int) -> int:
    """The number above ``low`` and up to ``high`` that ends in most binary zeros."""
    return high & -(1 << ((low ^ high).bit_length() - 1))


class Node:
    """A compacted node: the keys of a path to it, the depth its edge begins below, its own depth, and sums."""

    __slots__ = ("depth", "keys", "sums", "top")

    def __init__(self, keys: list[bytes], top: int, depth: int, sums: tuple):
        self.keys, self.top, self.depth, self.sums = keys, top, depth, sums


class ZFastTrie:
    """Paths of keys, where equal keys mean equal paths up to them.

    Nodes are found by their handle, the key at the fattest depth of their edge,
    and by the first key of their edge. ``add`` merges the sums of two paths.
    """

    def __init__(self, add):
        self.add = add
        self.root = Node([ROOT], -1, 0, None)
        self.handles: dict[bytes, Node] = {}
        self.edges: dict[bytes, Node] = {}

    def place(self, node: Node) -> None:
        self.handles[node.keys[fattest(node.top, node.depth)]] = node
        self.edges[node.keys[node.top + 1]] = node

    def exit_node(self, keys: list[bytes]) -> Node:
        """The node on whose edge the path ends or leaves the trie, by binary search over fat depths."""
        node, low, high = self.root, 0, len(keys) - 1
        while low < high:
            middle = fattest(low, high)
            found = self.handles.get(keys[middle])
            if found is None:
                high = middle - 1
            elif found.depth < len(keys) and found.keys[found.depth] == keys[found.depth]:
                node, low = found, found.depth
            else:
                return found
        return self.edges.get(keys[node.depth + 1], node) if node.depth + 1 < len(keys) else node

    def insert(self, keys: list[bytes], sums: tuple) -> None:
        node = self.exit_node(keys)
        # The depth down to which the path follows the edge.
        low, high = max(node.top, 0), min(node.depth, len(keys) - 1)
        while low < high:
            middle = (low + high + 1) // 2
            low, high = (middle, high) if node.keys[middle] == keys[middle] else (low, middle - 1)
        if low < node.depth:
            del self.handles[node.keys[fattest(node.top, node.depth)]]
            upper = Node(node.keys, node.top, low, None)
            node.top = low
            self.place(node)
            self.place(upper)
            node = upper
        if low < len(keys) - 1:
            self.place(Node(keys, low, len(keys) - 1, sums))
        else:
            node.sums = sums if node.sums is None else self.add(node.sums, sums)

    def expanded(self) -> Iterator[tuple]:
        """(keys, depth, sums of all paths through it) for every key of every edge, deepest first."""
        below: dict[bytes, tuple] = {}
        for node in sorted([*self.edges.values(), self.root], key=lambda node: -node.depth):
            sums = [s for s in (node.sums, below.pop(node.keys[node.depth], None)) if s is not None]
            if not sums:
                continue
            total = sums[0] if len(sums) == 1 else self.add(*sums)
            for depth in range(node.depth, node.top, -1):
                yield node.keys, depth, total
            if node.top >= 0:
                parent = node.keys[node.top]
                below[parent] = self.add(below[parent], total) if parent in below else total


def path_keys(conversations: DataFrame) -> DataFrame:
    """(conv_id, keys, sizes, total): a digest and the text's bytes for each number of first turns, the root first."""

    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, sizes = [], []
            for turns in batch.column("turns").to_pylist():
                path, size = [ROOT], [0]
                for turn in turns or ():
                    role, text = turn["role"].encode(), turn["text"].encode()
                    path.append(hashlib.blake2b(b"%b%d:%b%b" % (path[-1], len(role), role, text), digest_size=16).digest())
                    size.append(len(text))
                keys.append(path)
                sizes.append(size)
            data = [batch.column("conv_id"), pa.array(keys, pa.list_(pa.binary())), pa.array(sizes, pa.list_(pa.int64())), pa.array(map(sum, sizes), pa.int64())]
            yield pa.RecordBatch.from_arrays(data, ["conv_id", "keys", "sizes", "total"])

    return conversations.select("conv_id", "turns").mapInArrow(digest, "conv_id long, keys array<binary>, sizes array<long>, total long")


def members(paths: DataFrame) -> DataFrame:
    """Each node (key, parent, depth, size, above) with its members' number, smallest id and bytes.

    ``size`` is the bytes of the node's last text, ``above`` those of the texts before it.
    """

    def add(a: tuple, b: tuple) -> tuple:
        return a[0] + b[0], min(a[1], b[1]), a[2] + b[2]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pd.DataFrame]:
        columns = ["key", "parent", "depth", "size", "above", "n_convs", "conv_id", "total"]
        for trie, sizes in tries(batches, add, lambda row: (1, row["conv_id"], row["total"])):
            above = {path: [0, *accumulate(own)] for path, own in sizes.items()}
            yield pd.DataFrame(
                [(keys[d], keys[d - 1] if d else None, d, sizes[keys[-1]][d], above[keys[-1]][d], *sums) for keys, d, sums in trie.expanded()],
                columns=columns,
            )

    counted = from_pandas(paths, run, "key binary, parent binary, depth long, size long, above long, n_convs long, conv_id long, total long")
    return counted.groupBy("key", "parent", "depth", "size", "above").agg(
        F.sum("n_convs").alias("n_convs"), F.min("conv_id").alias("conv_id"), F.sum("total").alias("total")
    )


def from_pandas(paths: DataFrame, run, schema: str) -> DataFrame:
    def convert(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for frame in run(batches):
            yield pa.RecordBatch.from_pandas(frame, preserve_index=False)

    return paths.mapInArrow(convert, schema)


def tries(batches: Iterable[pa.RecordBatch], add, sums) -> Iterator[tuple[ZFastTrie, dict[bytes, list[int]]]]:
    """Tries over the paths of a task, one after the other, each with the sizes of its paths by their last key."""
    trie, sizes, turns = ZFastTrie(add), {ROOT: [0]}, 0
    for batch in batches:
        for row in batch.to_pylist():
            trie.insert(row["keys"], sums(row))
            # A repeated path adds sums only.
            turns += 0 if row["keys"][-1] in sizes and turns else len(row["keys"])
            sizes[row["keys"][-1]] = row["sizes"]
        if turns > TRIE_TURNS:
            yield trie, sizes
            trie, sizes, turns = ZFastTrie(add), {ROOT: [0]}, 0
    if turns:
        yield trie, sizes


def id_digests(paths: DataFrame) -> DataFrame:
    """(key, ends_sha256) for each node at which conversations end: the digest of their ids in order.

    A digest must read its ids one after the other, so the ids of equal
    conversations stream through one task, which holds none of them.
    """

    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, digest = None, hashlib.sha256()
        for batch in batches:
            done = []
            for own, ids in batch.groupby("key", sort=False)["conv_id"]:
                text = ",".join(map(str, ids)).encode()
                if own == key:
                    digest.update(b"," + text)
                    continue
                if key is not None:
                    done.append((key, digest.hexdigest()))
                key, digest = own, hashlib.sha256(text)
            yield pd.DataFrame(done, columns=["key", "ends_sha256"])
        if key is not None:
            yield pd.DataFrame([(key, digest.hexdigest())], columns=["key", "ends_sha256"])

    ends = paths.select(F.element_at("keys", -1).alias("key"), "conv_id")
    return ends.repartition("key").sortWithinPartitions("key", "conv_id").mapInPandas(run, "key binary, ends_sha256 string")


def prefix_tree(conversations: DataFrame) -> DataFrame:
    """One row per distinct sequence of first turns of ``conversations`` (conv_id, turns), one row each.

    conv_id is the smallest member, parent_conv_id that of the node one turn
    shorter (root: NULL). n_leaves and saved_tokens cover the subtree:
    childless nodes, and the text bytes that members share with an earlier one.
    ends_sha256 is the digest of the ids that end at the node. Conversations
    without turns are members of the root; an empty table has no nodes.
    """
    paths = stored(path_keys(conversations), "paths")
    nodes = stored(members(paths), "nodes")
    children = nodes.where("parent IS NOT NULL").groupBy(F.col("parent").alias("key")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = stored(nodes.join(children, "key", "left").fillna(0, ["n_children"]), "nodes")
    # A member is the smallest one from some depth of its path on: it owns these
    # nodes, so whatever is counted once per node can be summed over owners.
    owners = nodes.groupBy("conv_id").agg(F.min("above").alias("begin"), F.count_if(F.col("n_children") == 0).alias("leaves"))

    def add(a: tuple, b: tuple) -> tuple:
        return a[0] + b[0], a[1] + b[1]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pd.DataFrame]:
        for trie, _ in tries(batches, add, lambda row: (row["total"] - row["begin"], row["leaves"])):
            yield pd.DataFrame([(keys[d], *sums) for keys, d, sums in trie.expanded()], columns=["key", "owned", "n_leaves"])

    owned = from_pandas(paths.join(owners, "conv_id"), run, "key binary, owned long, n_leaves long")
    owned = owned.groupBy("key").agg(F.sum("owned").alias("owned"), F.sum("n_leaves").alias("n_leaves"))
    nodes = nodes.join(owned, "key").join(owners.select("conv_id", "begin"), "conv_id").join(id_digests(paths), "key", "left")
    once = F.col("owned") - (F.col("above") - F.col("begin"))
    result = nodes.select(
        "key", "parent", "conv_id", "depth", "n_convs", "n_children", "n_leaves",
        (F.col("total") - F.col("n_convs") * F.col("above") - once).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
    result = stored(result, "nodes")
    inner = result.where("n_children > 0").select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"), F.col("n_children").alias("rows"))
    below = lookup(result.where("parent IS NOT NULL"), inner, "parent", "rows")
    every = below.unionByName(result.where("parent IS NULL").withColumn("parent_conv_id", F.lit(None).cast("long")))
    return every.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"
    )
