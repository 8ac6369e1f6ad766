"""The prefix tree of a table of conversations.

Conversations that start with the same turns share nodes, one for each distinct
sequence of first turns. The tree shows which openings are common and how much
text a model needn't read twice.

A node is known by a digest chained over its turns, so equal digests mean
equal openings. Turns are first taken ``BLOCK`` at a time: conversations are
grouped by the digests at the ends of their blocks, and any number of them that
share a block become one row. Only where different blocks follow the same
opening are single turns compared; elsewhere all turns of a block have the same
members, and its nodes follow from that one row.

Sums over subtrees need no walk from level to level. Each node belongs to its
smallest member, and what a conversation's own nodes hold counts for every node
that it passes. So a second pass adds up one number for each conversation, along
the same blocks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerolake.llm.rowstream import batched, groups
from aerolake.llm.storage import stored

BLOCK = 4
ROOT = bytes(16)
#: Ids are written out in pieces of this many neighbours before a long list of them is hashed.
PIECE_BITS = 12

_BLOCK = "conv_id long, depth int, start binary, turns array<struct<node:binary,length:int>>, stop binary, last boolean"
_BLOCK_SCHEMA = pa.schema([
    ("conv_id", pa.int64()), ("depth", pa.int32()), ("start", pa.binary()),
    ("turns", pa.list_(pa.struct([("node", pa.binary()), ("length", pa.int32())]))), ("stop", pa.binary()), ("last", pa.bool_())])


def _cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def blocks() -> Iterator[tuple]:
        for conv_id, rows in groups(batches):
            node = start = ROOT
            depth, turns = 0, []
            for _, turn, role, text in rows:
                if turn is None:
                    continue
                if len(turns) == BLOCK:
                    yield conv_id, depth, start, turns, node, False
                    depth, start, turns = depth + BLOCK, node, []
                role = role.encode()
                node = hashlib.sha256(b"%b%d:%b%b" % (node, len(role), role, text.encode())).digest()[:16]
                turns.append({"node": node, "length": len(text)})
            yield conv_id, depth, start, turns, node, True

    return batched(blocks(), _BLOCK_SCHEMA)


def turn_blocks(turns: DataFrame) -> DataFrame:
    """Cut conversations into blocks of turns, each with its nodes and the nodes at both ends.

    ``turns`` has conv_id, turn, role and text; other columns are ignored. Turns
    are taken by number, equal numbers by role and text; a missing role or
    text is empty. A row without a turn number is no turn, but its conversation
    is in the tree even if it has no others. Rows without a conv_id are left out.
    """
    clean = [F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")]
    rows = turns.filter("conv_id IS NOT NULL").select("conv_id", "turn", *clean)
    return (rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
            .select("conv_id", F.col("turn").cast("long").alias("turn"), "role", "text").mapInArrow(_cut, _BLOCK))


def _per_node(blocks: DataFrame, totals: dict[str, Column]) -> DataFrame:
    """Aggregates over the conversations that pass each node: by blocks first, by turns where blocks part.

    The aggregates are sums or minima, so groups of rows can be merged in any order.
    """
    again = {name: (F.min if name == "conv_id" else F.sum)(name).alias(name) for name in totals}
    shared = stored(blocks.groupBy("depth", "start", "turns").agg(*[t.alias(n) for n, t in totals.items()]), "shared_blocks")
    steps = F.posexplode("turns").alias("place", "turn")
    before = F.when(F.col("place") == 0, F.col("start")).otherwise(F.get("turns", F.col("place") - 1)["node"])
    node = [(F.col("depth") + F.col("place") + 1).alias("depth"), "turn.node", before.alias("parent"), "turn.length"]

    def nodes(rows: DataFrame) -> DataFrame:
        return rows.select("depth", "start", "turns", *totals, steps).select(*node, *totals)

    # everything follows the root, so only later blocks are looked up
    parting = shared.filter("depth > 0").groupBy("start").agg(F.count("*").alias("ways")).filter("ways > 1").select("start")
    later = shared.filter("depth > 0").join(parting.withColumn("parts", F.lit(True)), "start", "left")
    compared = nodes(shared.filter("depth = 0")).unionByName(nodes(later.filter("parts")))
    return (compared.groupBy("depth", "node", "parent", "length").agg(*again.values())
            .unionByName(nodes(later.filter("parts IS NULL"))))


def prefix_tree(blocks: DataFrame) -> DataFrame:
    """Every node of the tree of stored ``turn_blocks``.

    Returns node and parent (digests; the root has no parent), depth, conv_id
    (the smallest member), parent_conv_id, n_convs, n_children, n_leaves (nodes
    without children from here down) and saved_tokens: for all nodes from here
    down, the length of the node's turn times the members beyond the first.
    An empty table has no tree.
    """
    every = blocks.filter("depth = 0")
    root = every.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).filter("n_convs > 0").select(
        F.lit(0).alias("depth"), F.lit(ROOT).alias("node"), F.lit(None).cast("binary").alias("parent"), F.lit(0).alias("length"), "conv_id", "n_convs")
    found = stored(_per_node(blocks, {"conv_id": F.min("conv_id"), "n_convs": F.count("*")}).unionByName(root), "tree_nodes")

    children = found.filter("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    earlier = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)
    saved = (F.col("n_convs") - 1) * F.col("length")
    nodes = stored(found.join(children, "node", "left").withColumns({
        "n_children": F.coalesce("n_children", F.lit(0)), "saved": saved, "saved_above": F.coalesce(F.sum(saved).over(earlier), F.lit(0))}), "tree_children")

    owners = nodes.groupBy("conv_id").agg(F.sum("saved").alias("saved"), F.count_if(F.col("n_children") == 0).alias("leaves"))
    totals = {"n_leaves": F.sum("leaves"), "saved_below": F.sum("saved")}
    below = _per_node(blocks.join(owners, "conv_id"), totals).select("node", *totals)
    below = below.unionByName(owners.agg(F.lit(ROOT).alias("node"), F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved_below")))
    above = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return nodes.join(below, "node").join(above, "parent", "left").select(
        "node", "parent", "depth", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves",
        (F.col("saved_below") - F.col("saved_above")).alias("saved_tokens"))


def _listed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def digests() -> Iterator[tuple]:
        for node, rows in groups(batches):
            digest, comma = hashlib.sha256(), ""
            for _, ids in rows:
                digest.update((comma + ids).encode())
                comma = ","
            yield node, digest.hexdigest()

    return batched(digests(), pa.schema([("node", pa.binary()), ("ends_sha256", pa.string())]))


def tree_report(turns: DataFrame) -> DataFrame:
    """The prefix tree of conversations, with a digest of the ids that end at each node."""
    blocks = stored(turn_blocks(turns), "turn_blocks")
    piece = F.shiftright("conv_id", PIECE_BITS).alias("piece")
    ids = F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",")
    pieces = blocks.filter("last").groupBy(F.col("stop").alias("node"), piece).agg(ids.alias("ids"))
    ends = pieces.repartition("node").sortWithinPartitions("node", "piece").select("node", "ids").mapInArrow(_listed, "node binary, ends_sha256 string")
    return prefix_tree(blocks).join(ends, "node", "left").select(
        "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"))
