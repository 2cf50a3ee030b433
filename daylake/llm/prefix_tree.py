"""Build the tree of shared conversation beginnings, to see what a prefix cache would save.

A node is a distinct sequence of first turns; its members are the conversations
that begin with it. Conversations are cut, in order of conv_id, into shards of a
bounded number. Within a shard every (position, turn) is indexed with a bitmap of
the conversations that hold it, and a depth-first walk meets each node's bitmap with
the next position's: the results are its children, their bits the members. The
shards' nodes are then added up by a digest of their turns, so a beginning that
very many conversations share is spread over all of them. Sums over subtrees come
from a second walk, where each node counts in the shard of its smallest member,
which holds all the nodes above it.

Turns are ordered by `turn` (null first), then by role and by a digest of the text;
repeated rows are turns of their own. Null roles and texts count as empty. Rows
without a conv_id belong to no conversation. An empty table gives no nodes, not even a root.
"""

from __future__ import annotations

from hashlib import blake2b, sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daylake.llm.common import stored, tasks

SHARD, SHARD_TURNS = 4096, 100_000  # conversations, and turns, of a shard; one conversation may have more turns
LOCAL_NODE = {"shard": pa.int64(), "place": pa.int32(), "node": pa.binary(), "depth": pa.int32(), "size": pa.int64(),
              "first": pa.int64(), "chars": pa.int64(), "inner": pa.bool_(), "ends": pa.binary()}
TOP = bytes(16)


def _bits(bitmap: int):
    """Places of the set bits, ascending."""
    while bitmap:
        low = bitmap & -bitmap
        yield low.bit_length() - 1
        bitmap ^= low


def _walk(ids: list[int], turns: list[list[tuple[bytes, int]]]):
    """Nodes of one shard from the top down, as rows of LOCAL_NODE; turns: digest and length of each turn."""
    holders: dict[tuple[int, bytes], int] = {}
    ended: dict[int, int] = {}
    for i, own in enumerate(turns):
        ended[len(own)] = ended.get(len(own), 0) | 1 << i
        for at, (turn, _) in enumerate(own):
            holders[at, turn] = holders.get((at, turn), 0) | 1 << i
    open_nodes = [((1 << len(ids)) - 1, 0, TOP, 0)]
    place = 0
    while open_nodes:
        members, depth, node, chars = open_nodes.pop()
        ends = members & ended.get(depth, 0)
        left, children = members ^ ends, []
        while left:
            turn, length = turns[next(_bits(left))][depth]
            child = left & holders[depth, turn]
            left ^= child
            children.append((child, depth + 1, blake2b(node + turn, digest_size=16).digest(), length))
        yield (ids[0], place, node, depth, members.bit_count(), ids[next(_bits(members))], chars, bool(children),
               ",".join(str(ids[i]) for i in _bits(ends)).encode() if ends else None)
        open_nodes += reversed(children)
        place += 1


def _local_nodes(turns: DataFrame) -> DataFrame:
    """The nodes of each shard; turns: conv_id, digest (null for a conversation without turns), chars, in order."""

    def rows(ids, held):
        found = zip(*_walk(ids, held))
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(found, LOCAL_NODE.values())], names=[*LOCAL_NODE])

    def run(batches):
        ids, held, n_turns = [], [], 0
        for batch in batches:
            for conv_id, turn, chars in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "digest", "chars"))):
                if not ids or conv_id != ids[-1]:
                    if len(ids) >= SHARD or n_turns >= SHARD_TURNS:
                        yield rows(ids, held)
                        ids, held, n_turns = [], [], 0
                    ids.append(conv_id)
                    held.append([])
                if turn is not None:
                    held[-1].append((turn, chars))
                    n_turns += 1
        if ids:
            yield rows(ids, held)

    return turns.mapInArrow(run, "shard long, place int, node binary, depth int, size long, first long, chars long, "
                                 "inner boolean, ends binary")


def _subtree_sums(local: DataFrame) -> DataFrame:
    """What each shard adds to its nodes' children, leaves and saved characters, and the parent's smallest member.

    local: shard, place, node, depth, first, chars, inner, with the whole tree's n_convs and conv_id of the node.
    """
    names = ["node", "n_children", "n_leaves", "saved_tokens", "parent_conv_id"]

    def run(batches):
        path: list[list] = []  # the nodes above: depth, conv_id, then a row of the result
        shard, done = None, []

        def close(depth: int):
            while path and path[-1][0] >= depth:
                row = path.pop()[2]
                if path:
                    above = path[-1][2]
                    above[2] += row[2]
                    above[3] += row[3]
                done.append(row)

        def batch_of_done():
            columns = zip(*done)
            types = [pa.binary(), *[pa.int64()] * 4]
            out = pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)
            done.clear()
            return out

        for batch in batches:
            for now, node, depth, first, chars, inner, n_convs, conv_id in zip(*(batch.column(c).to_pylist() for c in (
                    "shard", "node", "depth", "first", "chars", "inner", "n_convs", "conv_id"))):
                close(0 if now != shard else depth)
                shard, row = now, [node, 0, 0, 0, None]
                if first == conv_id:
                    row[2:4] = int(not inner), (n_convs - 1) * chars
                    if path:
                        row[4] = path[-1][1]
                        path[-1][2][1] += 1
                path.append([depth, conv_id, row])
            if done:
                yield batch_of_done()
        close(0)
        if done:
            yield batch_of_done()

    return (local.repartition(tasks(local.sparkSession), "shard").sortWithinPartitions("shard", "place").mapInArrow(
        run, "node binary, n_children long, n_leaves long, saved_tokens long, parent_conv_id long"))


def _end_digests(local: DataFrame) -> DataFrame:
    """SHA-256 of the ids of the conversations that end at each node; the shards' lists are in order already."""

    def run(batches):
        node, digest = None, None
        for batch in batches:
            nodes, digests = [], []
            for now, ends in zip(batch.column("node").to_pylist(), batch.column("ends").to_pylist()):
                if now == node:
                    digest.update(b"," + ends)
                    continue
                if node is not None:
                    nodes.append(node)
                    digests.append(digest.hexdigest())
                node, digest = now, sha256(ends)
            yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.binary()), pa.array(digests, pa.string())],
                                             names=["node", "ends_sha256"])
        if node is not None:
            yield pa.RecordBatch.from_arrays([pa.array([node]), pa.array([digest.hexdigest()])], names=["node", "ends_sha256"])

    return (local.where("ends IS NOT NULL").select("node", "shard", "ends").repartition(tasks(local.sparkSession), "node")
            .sortWithinPartitions("node", "shard").mapInArrow(run, "node binary, ends_sha256 string"))


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each node of the tree over turns (conv_id, turn, role, text).

    conversations: conv_ids to count even if they have no turns.

    conv_id is the smallest member, so a node's turns are the first `depth` turns
    of that conversation, and parent_conv_id the parent's. n_convs counts members,
    n_children the next nodes, n_leaves the nodes below (or the node itself) without
    any. saved_tokens adds up what caching saves below and at the node: the
    characters of each last turn for all members but one. ends_sha256 digests the
    ids of members with no further turn.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.unhex(F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(" "), role, text)))
    listed = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", role.alias("role"), digest.alias("digest"),
        F.length(text).cast("long").alias("chars"))
    if conversations is not None:
        none = {"turn": F.lit(None), "role": F.lit(""), "digest": F.lit(None), "chars": F.lit(0)}
        listed = listed.unionByName(conversations.where("conv_id IS NOT NULL").select(
            "conv_id", *[v.cast(listed.schema[c].dataType).alias(c) for c, v in none.items()]))
    listed = stored(listed, "turn-digests")
    local = stored(_local_nodes(listed.repartitionByRange(tasks(turns.sparkSession), "conv_id")
                                .sortWithinPartitions("conv_id", "turn", "role", "digest")), "shard-nodes")
    nodes = stored(local.groupBy("node").agg(
        F.min("first").alias("conv_id"), F.sum("size").alias("n_convs"), F.max("inner").alias("inner"),
        F.first("depth").cast("long").alias("depth")), "tree-nodes")
    whole = local.select("shard", "place", "node", "first", "chars").join(nodes, "node")
    sums = _subtree_sums(whole).groupBy("node").agg(
        *[F.sum(c).alias(c) for c in ("n_children", "n_leaves", "saved_tokens")], F.max("parent_conv_id").alias("parent_conv_id"))
    return (nodes.join(sums, "node").join(_end_digests(local), "node", "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.lit(sha256(b"").hexdigest())).alias("ends_sha256")))
