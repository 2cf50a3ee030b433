"""Find documents that are nearly the same by BagMinHash.

A document is the multiset of its five-word shingles, and two documents are
alike by the weighted Jaccard index: shared shingles over all shingles, both
with their counts. Signatures come from Poisson processes: every shingle sends
points in ascending time to random registers, and a register keeps the earliest.
The weights of a shingle are cut into levels, grouped by powers of two; each
group is one process whose rate is its width, and a point that falls above the
shingle's count is skipped. So frequent shingles cost a logarithm of their
count, and two registers agree with exactly the probability of the index.

Signatures are cut into bands. Documents that share a band are candidates and
are compared exactly, first each with the smallest doc_id in its band. Where that
leaves a band in several groups, every document is compared with all those of
other groups, save pairs inside the band's largest group: blocks of shingle sets
meet in one task, which counts what they share, so no list of pairs is ever made.
Links join documents into classes.

A text of one to four words has one shingle, all its words. Null and empty texts
are alike only to each other. Every doc_id must occur once; other columns are
ignored. An empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daylake.llm.common import SHINGLE_WORDS, spread_join, stored, tasks
from daylake.llm.components import connected_components
from daylake.llm.hashing import grams, in_slices, mix, ranges, word_hashes
from daylake.session import read_table

THRESHOLD = 0.8
BANDS, ROWS = 32, 4
REGISTERS = BANDS * ROWS
BLOCK, BLOCK_SHINGLES = 2000, 1_000_000  # documents, and shingles, that a block holds on average at most
COUNTED, COLUMNS = 250_000, 512  # shingles counted at a time, and columns of a matrix product


def _multisets(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text: the text's index, the shingle's hash and its count."""
    shingles, at = grams(*word_hashes(texts), SHINGLE_WORDS)
    doc = np.repeat(np.arange(len(texts)), np.diff(at))
    order = np.lexsort((shingles, doc))
    doc, shingles = doc[order], shingles[order]
    new = np.ones(len(doc), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (shingles[1:] != shingles[:-1])
    starts = np.flatnonzero(new)
    return doc[starts], shingles[starts], np.diff(np.append(starts, len(doc)))


def _uniform(x: np.ndarray) -> np.ndarray:
    """Numbers in (0, 1) from 64-bit hashes."""
    return ((x >> np.uint64(11)).astype(np.float64) + 0.5) / 2.0 ** 53


def signatures(texts: list[bytes | None]) -> np.ndarray:
    """One row of REGISTERS numbers for each text; zeros for a text without words."""
    doc, shingle, count = _multisets(texts)
    # Level group 0 is the first occurrence; group g holds the occurrences above 2^(g-1), up to 2^g.
    groups = 1 + np.ceil(np.log2(count)).astype(np.int64)
    group = np.arange(groups.sum()) - np.repeat(np.concatenate([[0], np.cumsum(groups)[:-1]]), groups)
    doc, shingle, count = (np.repeat(x, groups) for x in (doc, shingle, count))
    width = np.where(group == 0, 1, 1 << np.maximum(group - 1, 0))
    seed = mix(shingle + group.astype(np.uint64) * np.uint64(0xD1342543DE82EF95))
    time = np.zeros(len(doc))
    first = np.full(len(texts) * REGISTERS, np.inf)
    while len(doc):
        seed = mix(seed + np.uint64(0x9E3779B97F4A7C15))
        time = time - np.log(_uniform(seed)) / width
        place = mix(seed ^ np.uint64(0x632BE59BD9B4E019))
        level = np.where(group == 0, 0, width) + ((place >> np.uint64(32)) % width.astype(np.uint64)).astype(np.int64)
        hit = level < count
        np.minimum.at(first, doc[hit] * REGISTERS + (place[hit] % np.uint64(REGISTERS)).astype(np.int64), time[hit])
        going = time < first.reshape(-1, REGISTERS).max(1)[doc]
        doc, count, group, width, seed, time = (x[going] for x in (doc, count, group, width, seed, time))
    first[np.isinf(first)] = 0
    return mix(first.view(np.uint64)).reshape(-1, REGISTERS)


def overlap(a: list[bytes | None], b: list[bytes | None]) -> np.ndarray:
    """Weighted Jaccard index of each text of `a` with that of `b`; 1 for two texts without words."""
    n = len(a)
    doc, shingle, count = _multisets([*a, *b])
    pair, right = doc % n, doc >= n
    order = np.lexsort((right, shingle, pair))
    pair, shingle, count = pair[order], shingle[order], count[order]
    both = np.flatnonzero((pair[1:] == pair[:-1]) & (shingle[1:] == shingle[:-1]))
    shared = np.bincount(pair[both], np.minimum(count[both], count[both + 1]), n)
    total = np.bincount(pair, count, n) - shared
    return np.where(total == 0, 1.0, shared / np.maximum(total, 1))


def _bands(docs: DataFrame) -> DataFrame:
    """Band hashes of every text, each mixed with the band's number."""
    salt = mix(np.arange(1, BANDS + 1, dtype=np.uint64))

    def run(batches):
        for part in in_slices(batches, 1):
            rows = signatures(part.column(1).cast(pa.binary()).to_pylist()).reshape(part.num_rows, BANDS, ROWS)
            bands = salt.copy()[None, :]
            for r in range(ROWS):
                bands = mix(bands + rows[:, :, r])
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.FixedSizeListArray.from_arrays(pa.array(bands.reshape(-1).view(np.int64)), BANDS).cast(
                    pa.list_(pa.int64()))], names=["id", "bands"])

    return docs.select("id", "text").mapInArrow(run, "id long, bands array<long>")


def _verified(pairs: DataFrame, docs: DataFrame, threshold: float) -> DataFrame:
    """The pairs (a, b) whose texts reach the threshold."""
    texts = docs.select("id", "text")
    sides = (pairs.join(texts.withColumnsRenamed({"id": "a", "text": "text_a"}), "a")
             .join(texts.withColumnsRenamed({"id": "b", "text": "text_b"}), "b").select("a", "b", "text_a", "text_b"))

    def run(batches):
        for batch in batches:
            sizes = [pc.fill_null(pc.binary_length(batch.column(i)), 0).to_numpy(zero_copy_only=False) for i in (2, 3)]
            for a, b in ranges(sizes[0].astype(np.int64) + sizes[1]):
                left, right = (batch.column(i).slice(a, b - a).cast(pa.binary()).to_pylist() for i in (2, 3))
                yield batch.slice(a, b - a).select(["a", "b"]).filter(pa.array(overlap(left, right) >= threshold))

    return sides.mapInArrow(run, "a long, b long")


def _shingle_sets(texts: DataFrame) -> DataFrame:
    """Each text's shingles as a set of packed hashes, where a shingle's second occurrence is an element of its own."""

    def run(batches):
        for part in in_slices(batches, 1):
            doc, shingle, count = _multisets(part.column(1).cast(pa.binary()).to_pylist())
            nth = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            packed = mix(np.repeat(shingle, count) + nth.astype(np.uint64) * np.uint64(0xD1342543DE82EF95))
            sizes = np.bincount(doc, count, part.num_rows).astype(np.int64)
            cuts = np.cumsum(sizes)[:-1]
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(sizes), pa.array([x.tobytes() for x in np.split(packed, cuts)], pa.binary())],
                names=["id", "size", "shingles"])

    return texts.select("id", "text").mapInArrow(run, "id long, size long, shingles binary")


def shared_counts(sets: list[np.ndarray], left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """How many elements each set listed in `left` shares with each other one listed in `right`."""
    n = len(sets)
    held_in = np.repeat(np.arange(n, dtype=np.int32), [len(x) for x in sets])
    elements = np.concatenate(sets)
    out = np.zeros((len(left), len(right)))
    row, column = np.full(n, -1), np.full(n, -1)
    row[left], column[right] = np.arange(len(left)), np.arange(len(right))
    # Hashes are even, so shares of their range are counted one by one in a bounded working memory.
    shares = 1 + len(elements) // COUNTED
    share = (elements >> np.uint64(48)) * np.uint64(shares) >> np.uint64(16)
    for s in range(shares):
        here = share == s
        _count_shared(elements[here], held_in[here], n, left, right, row, column, out)
    return out


def _count_shared(element, doc, n, left, right, row, column, out) -> None:
    """Add to `out` what the sets share of some elements, given with the sets that hold them."""
    order = np.argsort(element)
    doc, element = doc[order], element[order]
    starts = np.flatnonzero(np.append(True, element[1:] != element[:-1])) if len(element) else np.empty(0, int)
    held_by = np.diff(np.append(starts, len(element)))
    # Elements of many sets are counted by matrix products, those of few sets pair by pair.
    many = held_by > max(8, n // 16)
    common = np.repeat(many, held_by)
    place, at = np.repeat(np.cumsum(many) - 1, held_by)[common], doc[common]
    for k in range(0, int(many.sum()), COLUMNS):
        a, b = np.searchsorted(place, [k, k + COLUMNS])
        has = np.zeros((n, COLUMNS), np.float32)
        has[at[a:b], place[a:b] - k] = 1
        out += has[left] @ has[right].T
    few = np.repeat(~many & (held_by > 1), held_by)
    doc, element = doc[few], element[few]
    i = np.arange(len(doc))
    step = 1
    while len(i):
        i = i[i + step < len(doc)]
        i = i[element[i] == element[i + step]]
        for a, b in ((doc[i], doc[i + step]), (doc[i + step], doc[i])):
            on = (row[a] >= 0) & (column[b] >= 0)
            np.add.at(out.reshape(-1), row[a[on]] * len(right) + column[b[on]], 1)
        step += 1


def _links_between_groups(members: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """Groups (a, b) that hold two alike documents of one band; members: band, id, component."""
    groups = members.groupBy("band", "component").agg(F.count(F.lit(1)).alias("n"))
    split = (groups.groupBy("band").agg(F.max_by("component", F.struct("n", "component")).alias("largest"),
                                        F.count(F.lit(1)).alias("groups")).where("groups > 1").select("band", "largest"))
    members = stored(members.join(split, "band").select("band", "id", "component", (F.col("component") == F.col("largest")).alias("main")),
                     "split-bands")
    sets = stored(_shingle_sets(texts.join(members.select("id").distinct(), "id", "left_semi")), "shingle-sets")
    members = members.join(sets.select("id", "size"), "id")

    def blocks(main):
        n, size = F.count(F.when(main, 1)), F.coalesce(F.sum(F.when(main, F.col("size"))), F.lit(0))
        return F.greatest(F.ceil(n / BLOCK), F.least(n, F.ceil(size / BLOCK_SHINGLES))).cast("int")

    # Blocks of the largest group come after the others and meet only those.
    dealt = (members.join(members.groupBy("band").agg(blocks(~F.col("main")).alias("others"), blocks(F.col("main")).alias("mains")), "band")
             .withColumn("own", F.when(F.col("main"), F.col("others") + F.pmod(F.xxhash64("id"), "mains"))
                         .otherwise(F.pmod(F.xxhash64("id"), "others")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("others") + F.when(F.col("main"), 0).otherwise(F.col("mains")) - 1)))
             .select("band", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
                     (F.col("own") > F.col("other")).alias("second"), "id", "component"))
    keys = ["band", "low", "high"]

    def compared(held: list[pa.RecordBatch]):
        t = pa.Table.from_batches(held)
        key = np.stack([t.column(k).to_numpy() for k in keys], 1)
        part = np.cumsum(np.append(False, (key[1:] != key[:-1]).any(1)))
        second, component = t.column("second").to_numpy(), t.column("component").to_numpy()
        within = key[:, 1] == key[:, 2]
        left, right = np.flatnonzero(~second), np.flatnonzero(second | within)
        if not len(left) or not len(right):
            return
        salt = mix(part.astype(np.uint64) + np.uint64(1))  # sets of different parts share nothing
        sets = [np.frombuffer(x.as_buffer(), np.uint64) ^ s for x, s in zip(t.column("shingles"), salt)]
        size = np.array([len(x) for x in sets])
        shared = shared_counts(sets, left, right)
        found = set()
        for k in range(0, len(left), 500):
            rows = left[k:k + 500, None]
            total = size[rows] + size[right] - shared[k:k + 500]
            alike = np.where(total == 0, 1.0, shared[k:k + 500] / np.maximum(total, 1)) >= threshold
            i, j = np.nonzero(alike & (part[rows] == part[right]) & (component[rows] != component[right]))
            a, b = component[rows[i, 0]], component[right[j]]
            found.update(zip(np.minimum(a, b).tolist(), np.maximum(a, b).tolist()))
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*found)], names=["a", "b"])

    def run(batches):
        held, rows, elements, last = [], 0, 0, None
        for batch in batches:
            key = np.stack([batch.column(k).to_numpy() for k in keys], 1)
            cuts = [0, *(np.flatnonzero((key[1:] != key[:-1]).any(1)) + 1), len(key)]
            sizes = np.append(0, np.cumsum(batch.column("size").to_numpy()))
            for a, b in zip(cuts, cuts[1:]):
                if b > a:
                    now = tuple(key[a].tolist())
                    # Small parts are compared together, a part never in two pieces.
                    if now != last and (rows >= BLOCK // 4 or elements >= COUNTED):
                        yield from compared(held)
                        held, rows, elements = [], 0, 0
                    last = now
                    held.append(batch.slice(a, b - a))
                    rows, elements = rows + b - a, elements + sizes[b] - sizes[a]
        if held:
            yield from compared(held)

    spark = members.sparkSession
    return (dealt.join(sets, "id").select(*keys, "second", "id", "component", "size", "shingles")
            .repartition(4 * tasks(spark), *keys).sortWithinPartitions(*keys).mapInArrow(run, "a long, b long"))


def duplicate_classes(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """doc_id and class_id, the smallest doc_id linked to it by any path, for each row of `docs` (doc_id, text)."""
    docs = docs.select(F.col("doc_id").alias("id"), "text")
    keyed = stored(docs.select("id", F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("key")), "text-keys")
    # Equal texts share every band, so the smallest id stands for all of them.
    equal = stored(keyed.groupBy("key").agg(F.min("id").alias("same"), F.count(F.lit(1)).alias("n")), "text-groups")
    copies = stored(spread_join(keyed, equal, ["key"], keyed.count()).select("id", "same"), "equal-texts")
    bands = stored(_bands(docs).join(copies.where("id = same"), "id").select("id", F.explode("bands").alias("band")),
                   "bands")
    shared = bands.groupBy("band").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    members = stored(bands.join(shared.select("band", "first"), "band"), "shared-bands")
    texts = stored(docs.join(members.select("id").distinct(), "id", "left_semi"), "candidate-texts")

    pairs = stored(members.where("id <> first").select(F.col("first").alias("a"), F.col("id").alias("b")).distinct(),
                   "first-pairs")
    links = stored(_verified(pairs, texts, threshold), "first-links")
    groups = connected_components(links)

    now = stored(members.join(groups, "id", "left").select("band", "id", F.coalesce("component", "id").alias("component")),
                 "grouped-bands")
    more = stored(_links_between_groups(now, texts, threshold), "further-links")
    if not more.isEmpty():
        groups = connected_components(links.unionByName(more))
    return (copies.join(groups.withColumnRenamed("id", "same"), "same", "left")
            .select(F.col("id").alias("doc_id"), F.coalesce("component", "same").alias("class_id")))


def run_document_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate class of every document; the document that gives its class the id is kept."""
    found = duplicate_classes(read_table(spark, tables_dir, "documents"))
    return found.withColumn("kept", F.col("doc_id") == F.col("class_id"))
