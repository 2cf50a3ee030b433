"""Shard documents through a fixed set of virtual slots.

A row's key hashes into one of `n_slots` virtual slots, for good. A small map
says which shard each slot lives in. The map is planned from the bytes in each
slot and stored by version; rebalancing edits the map, so only the rows of the
moved slots move.

Rows with a null key hash like any other value and share one slot. An empty
table gives an empty result and a map that spreads the empty slots evenly.
Input columns named like an output column are replaced.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daylake.llm.common import stored
from daylake.session import read_table, work_dir

N_SLOTS = 4096


@dataclass(frozen=True)
class SlotSize:
    """What one virtual slot holds."""

    slot: int
    n_rows: int
    n_bytes: int


def virtual_slot(key: Column, n_slots: int = N_SLOTS) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(n_slots)).cast("int")


def slot_sizes(df: DataFrame, key: str, size: str, n_slots: int = N_SLOTS) -> list[SlotSize]:
    """Rows and bytes per slot: at most `n_slots` rows reach the caller, whatever the table's size."""
    found = {r[0]: SlotSize(r[0], r[1], r[2] or 0) for r in
             df.groupBy(virtual_slot(F.col(key), n_slots).alias("s"))
               .agg(F.count(F.lit(1)), F.sum(size)).collect()}
    return [found.get(s, SlotSize(s, 0, 0)) for s in range(n_slots)]


def plan_map(sizes: list[SlotSize], n_shards: int) -> dict[int, int]:
    """A first slot-to-shard map: largest slots first, each to the lightest shard so far."""
    shards = [(0, 0, i) for i in range(n_shards)]
    placed = {}
    for s in sorted(sizes, key=lambda s: (-s.n_bytes, s.slot)):
        n_bytes, n_slots, shard = heapq.heappop(shards)
        placed[s.slot] = shard
        heapq.heappush(shards, (n_bytes + s.n_bytes, n_slots + 1, shard))
    return placed


def rebalance_map(placed: dict[int, int], sizes: list[SlotSize], n_shards: int,
                  tolerance: float = 0.01) -> dict[int, int]:
    """Edit a map so that no shard is over the mean by more than `tolerance`, moving few slots.

    Slots leave the heaviest shard for the lightest one (a new, empty shard at
    first) while a move narrows the gap between the two.
    """
    out = dict(placed)
    size = {s.slot: s.n_bytes for s in sizes}
    load = {i: 0 for i in range(n_shards)}
    members: dict[int, list[int]] = {i: [] for i in range(n_shards)}
    for slot, shard in out.items():
        load[shard] += size[slot]
        members[shard].append(slot)
    limit = (1 + tolerance) * sum(load.values()) / n_shards
    while True:
        heavy, light = max(load, key=lambda i: (load[i], -i)), min(load, key=lambda i: (load[i], i))
        gap = load[heavy] - load[light]
        fitting = [s for s in members[heavy] if 0 < size[s] < gap]
        if load[heavy] <= limit or not fitting:
            return out
        move = min(fitting, key=lambda s: (abs(size[s] - gap / 2), s))
        members[heavy].remove(move)
        members[light].append(move)
        load[heavy] -= size[move]
        load[light] += size[move]
        out[move] = light


def save_map(spark: SparkSession, placed: dict[int, int], path: str, version: int) -> None:
    """Add one version of the map; a version that exists already is an error."""
    rows = sorted(placed.items())
    (spark.createDataFrame(rows, "virtual_slot int, shard int").coalesce(1)
     .write.parquet(f"{path}/version={version}"))


def load_map(spark: SparkSession, path: str, version: int) -> DataFrame:
    return spark.read.schema("virtual_slot int, shard int").parquet(f"{path}/version={version}")


def assign_shards(df: DataFrame, slot_map: DataFrame, key: str, n_slots: int = N_SLOTS) -> DataFrame:
    """Add `virtual_slot` and `shard` to every row without moving it.

    The map has `n_slots` rows by construction, which bounds the broadcast.
    """
    return (df.drop("shard").withColumn("virtual_slot", virtual_slot(F.col(key), n_slots))
            .join(F.broadcast(slot_map), "virtual_slot"))


def number_rows(df: DataFrame, placed: dict[int, int], sizes: list[SlotSize], key: str,
                ties: list[str]) -> DataFrame:
    """Add `slot`, the row's place in its shard, gapless from 0.

    Rows are numbered inside their virtual slot; the rows of the slots before it
    in the same shard come first. No task sorts a whole shard.
    """
    before, seen = {}, {}
    for s in sorted(sizes, key=lambda s: s.slot):
        shard = placed[s.slot]
        before[s.slot] = seen.get(shard, 0)
        seen[shard] = before[s.slot] + s.n_rows
    offsets = df.sparkSession.createDataFrame(sorted(before.items()), "virtual_slot int, _before long")
    in_slot = Window.partitionBy("virtual_slot").orderBy(key, *ties)
    return (df.withColumn("_nth", F.row_number().over(in_slot))
            .join(F.broadcast(offsets), "virtual_slot")
            .withColumn("slot", F.col("_before") + F.col("_nth") - 1)
            .drop("_before", "_nth"))


def run_shard_documents(spark: SparkSession, tables_dir: str, n_shards: int = 16) -> DataFrame:
    """Deal all documents into shards of near equal bytes.

    `shard_after_growth` is the shard under the next version of the map, edited
    for one more shard.
    """
    text = F.coalesce("text", F.lit(""))
    rows = read_table(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"))
    rows = stored(rows, "document-sizes")
    sizes = slot_sizes(rows, "doc_id", "size")
    first = plan_map(sizes, n_shards)
    grown = rebalance_map(first, sizes, n_shards + 1)
    path = work_dir(spark, "slot-map")
    save_map(spark, first, path, 1)
    save_map(spark, grown, path, 2)
    placed = assign_shards(rows, load_map(spark, path, 1), "doc_id")
    after = load_map(spark, path, 2).withColumnRenamed("shard", "shard_after_growth")
    return (number_rows(placed, first, sizes, "doc_id", ["text_crc32", "size"])
            .join(F.broadcast(after), "virtual_slot")
            .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                    F.lit(None).cast("int").alias("grown_shard"), "virtual_slot", "shard_after_growth"))
