"""Link embeddings of high cosine by lattice hashing.

Each table projects the vectors at random to eight dimensions and decodes them
to the nearest point of the E8 lattice; a vector also looks into its runner-up
cell. Vectors that share a cell in any table are compared exactly, in double
precision, one block of a cell against another at a time. A pair that shares
several cells counts only in the first, so no list of pairs is ever made.

With the defaults a pair at the threshold itself shares a cell in 99.9 of 100
cases, closer pairs more often. Equal vectors are linked without hashing.
Vectors of each length are compared among themselves. Vectors that are null, all
zero or hold null or non-finite components link with nothing.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daylake.llm.common import stored, tasks
from daylake.llm.components import connected_components
from daylake.session import read_table

THRESHOLD = 0.9
TABLES, SCALE, SEED = 14, 1.5, 7
BLOCK = 2000


def _nearest_even(x: np.ndarray) -> np.ndarray:
    """The nearest whole points whose coordinates sum to an even number."""
    near = np.rint(x)
    error = x - near
    odd = np.flatnonzero(near.sum(1) % 2 != 0)
    worst = np.abs(error[odd]).argmax(1)
    near[odd, worst] += np.where(error[odd, worst] >= 0, 1, -1)
    return near


def lattice_cells(x: np.ndarray) -> np.ndarray:
    """The nearest E8 points of rows of eight numbers, and the nearest points of E8's other half, as hashes."""
    whole, half = _nearest_even(x), _nearest_even(x - 0.5) + 0.5
    first = (((x - whole) ** 2).sum(1) <= ((x - half) ** 2).sum(1))[:, None]
    weights = np.random.default_rng(SEED).integers(1, 2 ** 62, 8)
    return np.stack([(2 * np.where(c, whole, half)).astype(np.int64) @ weights for c in (first, ~first)], 1)


def _projections(dims: int, tables: int) -> np.ndarray:
    """For each table, eight random directions that keep squared lengths on average, times SCALE."""
    g = np.random.default_rng(SEED).standard_normal((tables, dims, 8))
    if dims < 8:
        return g / np.sqrt(8) * SCALE
    return np.stack([np.linalg.qr(m)[0] for m in g]) * np.sqrt(dims / 8) * SCALE


def _units(packed: list[bytes]) -> np.ndarray:
    x = np.frombuffer(b"".join(packed), np.float64).reshape(len(packed), -1)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _first_shared(a: np.ndarray, b: np.ndarray, table: int, cell: int) -> np.ndarray:
    """Whether (table, cell) is the first cell that each pair of rows shares; a, b: rows x tables x 2."""
    ok = np.ones(len(a), bool)
    for t in range(table + 1):
        rest = np.flatnonzero(ok)
        for i in (0, 1):
            for j in (0, 1):
                same = a[rest, t, i] == b[rest, t, j]
                ok[rest] &= ~(same & ((a[rest, t, i] < cell) if t == table else True))
    return ok


def _link_block(x, cells, ids, copies, side, table, cell, threshold):
    """Links inside one block, or between its two sides: ids, neighbours (with copies) and the smallest id reached."""
    n = len(ids)
    found = np.zeros(n, np.int64)
    pairs_a, pairs_b = [], []
    left = np.flatnonzero(side == 0)
    right = np.flatnonzero(side == 1)
    within = not len(right)
    right = left if within else right
    for at in range(0, len(left), 500):
        rows = left[at:at + 500]
        i, j = np.nonzero(x[rows] @ x[right].T >= threshold)
        i, j = rows[i], right[j]
        if within:
            i, j = i[i < j], j[i < j]
        if len(i):
            new = _first_shared(cells[i], cells[j], table, cell)
            i, j = i[new], j[new]
            np.add.at(found, i, copies[j])
            np.add.at(found, j, copies[i])
            pairs_a.append(i)
            pairs_b.append(j)
    i, j = (np.concatenate(p) if p else np.empty(0, int) for p in (pairs_a, pairs_b))
    low = ids.copy()
    while True:
        before = low.copy()
        np.minimum.at(low, i, low[j])
        np.minimum.at(low, j, low[i])
        if (low == before).all():
            break
    some = found > 0
    return ids[some], found[some], low[some]


def link_vectors(vectors: DataFrame, threshold: float = THRESHOLD, tables: int = TABLES) -> DataFrame:
    """vec_id, n_links and component_id of every row of `vectors` (vec_id, embedding)."""
    v = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("e"))
    sound = F.coalesce(F.forall("e", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
                       & F.exists("e", lambda c: c != 0), F.lit(False))
    v = v.withColumn("dims", F.when(sound, F.size("e")))
    out = v.where("dims IS NULL").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    for row in v.where("dims IS NOT NULL").select("dims").distinct().orderBy("dims").collect():
        out = out.unionByName(_link_one_length(v.where(F.col("dims") == row.dims), row.dims, threshold, tables))
    return out


def _link_one_length(usable: DataFrame, dims: int, threshold: float, tables: int) -> DataFrame:
    """vec_id, n_links and component_id of sound vectors `e` that all have `dims` components."""
    spark = usable.sparkSession
    same = usable.groupBy("e").agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies"))
    projections = _projections(dims, tables)

    def hashed(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                n = part.num_rows
                raw = part.column(0).flatten().to_numpy().astype(np.float64)
                raw = raw.reshape(n, dims) / np.abs(raw.reshape(n, dims)).max(1, keepdims=True)
                x = raw / np.linalg.norm(raw, axis=1, keepdims=True)
                cells = np.stack([lattice_cells(x @ p) for p in projections], 1)
                order = np.repeat(np.arange(n), 2 * tables)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.tile(np.repeat(np.arange(tables, dtype=np.int32), 2), n)), pa.array(cells.reshape(-1)),
                     part.column(1).take(pa.array(order)), part.column(2).take(pa.array(order)),
                     pa.array([r.tobytes() for r in raw], pa.binary()).take(pa.array(order)),
                     pa.array([c.tobytes() for c in cells], pa.binary()).take(pa.array(order))],
                    names=["tab", "cell", "id", "copies", "raw", "cells"])

    same = stored(same, "distinct-vectors")
    rows = same.select("e", "id", "copies").repartition(tasks(spark)).mapInArrow(
        hashed, "tab int, cell long, id long, copies long, raw binary, cells binary")
    # A cell of many vectors is cut into blocks, and each pair of blocks is compared by itself.
    sizes = stored(rows.groupBy("tab", "cell").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
                   .where("blocks > 1"), "large-cells")
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    dealt = (rows.join(sizes, ["tab", "cell"], "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
             .withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other"))
             .withColumn("side", F.when(F.col("own") == F.col("low"), 0).otherwise(1)))
    keys = ["tab", "cell", "low", "high"]

    def linked(batches):
        held, key = [], None

        def done():
            t = pa.Table.from_batches(held)
            ids = t.column("id").to_numpy()
            if len(ids) < 2 or key[2] != key[3] and len(set(t.column("side").to_pylist())) < 2:
                return None
            cells = np.frombuffer(b"".join(t.column("cells").to_pylist()), np.int64).reshape(len(ids), tables, 2)
            out = _link_block(_units(t.column("raw").to_pylist()), cells, ids, t.column("copies").to_numpy(),
                              t.column("side").to_numpy(), key[0], key[1], threshold)
            return pa.RecordBatch.from_arrays([pa.array(c) for c in out], names=["id", "n", "low"]) if len(out[0]) else None

        for batch in batches:
            k = np.stack([batch.column(i).to_numpy().astype(np.int64) for i in range(4)], 1)
            cuts = [0, *(np.flatnonzero((k[1:] != k[:-1]).any(1)) + 1), len(k)]
            for a, b in zip(cuts, cuts[1:]):
                if b > a:
                    now = tuple(k[a].tolist())
                    if now != key and held:
                        if (out := done()) is not None:
                            yield out
                        held = []
                    key = now
                    held.append(batch.slice(a, b - a))
        if held and (out := done()) is not None:
            yield out

    found = stored(dealt.select(*keys, "side", "id", "copies", "raw", "cells").repartition(4 * tasks(spark), *keys)
                   .sortWithinPartitions(*keys).mapInArrow(linked, "id long, n long, low long"), "vector-links")
    groups = connected_components(found.select(F.col("id").alias("a"), F.col("low").alias("b")))
    near = found.groupBy("id").agg(F.sum("n").alias("near")).join(groups, "id", "left")
    distinct = same.join(near, "id", "left").select(
        "e", (F.coalesce("near", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "id").alias("component_id"))
    return usable.join(distinct, "e").select("vec_id", "n_links", "component_id")


def run_link_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and components of all embeddings, whatever their labels; one vector of each component is kept."""
    found = link_vectors(read_table(spark, tables_dir, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))
