"""Remove passages that an earlier document holds already.

A passage is a run of at least `length` words (50 by default) that also occurs,
word for word, in a document with a smaller doc_id. Suffix automata of the
earlier documents find the passages: a later document streams through the
automaton, which tells at each word how long a run ending there the reference
holds, and every maximal run of enough words is cut. Passages are judged on the
input, not on what is left of it.

Only references that matter are built. Two documents that share a window of
`length` words share its smallest 25-word fingerprint, so documents without a
shared fingerprint drop out early. For the others the first holder of each
shared window is a reference for all later holders. A reference that many
documents need is built in several tasks, each for a part of them. Long texts are
matched in pieces that overlap by one word less than a window, so that each window
lies in one piece and an automaton's size is bounded.

A document equal to an earlier one goes whole if it has enough words. Null and
empty texts have no words and stay. Every doc_id must occur once. All other
columns are kept; an empty table gives an empty result.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daylake.llm.common import split_by_ids, stored, tasks
from daylake.llm.hashing import grams, in_slices, word_hashes
from daylake.session import read_table

LENGTH = 50
READERS = 200  # pieces of text that one copy of an automaton serves
PIECE_WORDS = 20_000


class SuffixAutomaton:
    """All runs of words of one text, as a minimal automaton."""

    def __init__(self, words: list[bytes]):
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        last = 0
        for word in words:
            last = self._append(last, word)

    def _append(self, last: int, word: bytes) -> int:
        follow, link, length = self.next, self.link, self.length
        new = len(follow)
        follow.append({})
        link.append(0)
        length.append(length[last] + 1)
        state = last
        while state >= 0 and word not in follow[state]:
            follow[state][word] = new
            state = link[state]
        if state >= 0:
            target = follow[state][word]
            if length[target] != length[state] + 1:
                copy = len(follow)
                follow.append(dict(follow[target]))
                link.append(link[target])
                length.append(length[state] + 1)
                while state >= 0 and follow[state].get(word) == target:
                    follow[state][word] = copy
                    state = link[state]
                link[target] = copy
                target = copy
            link[new] = target
        return new

    def runs(self, words: list[bytes], least: int) -> list[int]:
        """Starts and ends, in turn, of the places of `words` covered by runs of `least` words that the text holds."""
        follow, link, length = self.next, self.link, self.length
        state = matched = 0
        out: list[int] = []
        for i, word in enumerate(words, 1):
            to = follow[state].get(word)
            while to is None and state:
                state = link[state]
                matched = length[state]
                to = follow[state].get(word)
            if to is None:
                continue
            state, matched = to, matched + 1
            if matched >= least:
                if out and out[-1] >= i - matched:
                    out[-1] = i
                    out[-2] = min(out[-2], i - matched)
                else:
                    out += [i - matched, i]
        return out


def _windows(texts: list[bytes | None], length: int):
    """For every window of `length` words: its fingerprint, its own hash and the offsets of the texts in both."""
    part = length // 2
    hashes, offsets = word_hashes(texts)
    whole, at = grams(hashes, offsets, length, short=False)
    parts, parts_at = grams(hashes, offsets, part, short=False)
    low, width = parts, 1
    span = length - part + 1
    while 2 * width <= span:
        low = np.minimum(low, np.append(low[width:], low[-1:].repeat(width))[:len(low)])
        width *= 2
    sizes = np.diff(at)
    starts = np.arange(at[-1]) + np.repeat(parts_at[:-1] - at[:-1], sizes)
    return np.minimum(low[starts], low[starts + span - width]), whole, at


def _fingerprints(docs: DataFrame, length: int) -> DataFrame:
    """The distinct window fingerprints of each text."""

    def run(batches):
        for part in in_slices(batches, 1):
            low, _, at = _windows(part.column(1).cast(pa.binary()).to_pylist(), length)
            doc = np.repeat(np.arange(part.num_rows), np.diff(at))
            new = np.ones(len(low), bool)  # neighbours mostly share one
            new[1:] = (low[1:] != low[:-1]) | (doc[1:] != doc[:-1])
            yield pa.RecordBatch.from_arrays(
                [part.column(0).take(pa.array(doc[new])), pa.array(low[new].view(np.int64))], names=["id", "print"])

    return docs.mapInArrow(run, "id long, print long")


def _pieces(docs: DataFrame, length: int, piece_words: int) -> DataFrame:
    """Cut docs (id, text, prints) at every `piece_words` words; each piece also holds the `length` - 1 words after it."""
    short = F.octet_length("text") < 2 * piece_words  # a word takes at least two bytes

    def run(batches):
        for batch in batches:
            ids, texts, prints = (batch.column(c) for c in ("id", "text", "prints"))
            for i in range(batch.num_rows):
                words = texts[i].as_py().encode().split()
                for piece, a in enumerate(range(0, max(1, len(words) - length + 1), piece_words)):
                    text = b" ".join(words[a:a + piece_words + length - 1])
                    yield pa.RecordBatch.from_arrays(
                        [ids.slice(i, 1), pa.array([piece], pa.int32()), pa.array([text.decode()]), prints.slice(i, 1)],
                        names=["id", "piece", "text", "prints"])

    return (docs.where(short).select("id", F.lit(0).alias("piece"), "text", "prints")
            .unionByName(docs.where(~short).select("id", "text", "prints")
                         .mapInArrow(run, "id long, piece int, text string, prints array<long>")))


def _shared_windows(pieces: DataFrame, length: int) -> DataFrame:
    """Hashes of the windows of pieces (id, piece, text, prints) whose fingerprint is in `prints`."""

    def run(batches):
        for part in in_slices(batches, 2):
            low, whole, at = _windows(part.column(2).cast(pa.binary()).to_pylist(), length)
            found = []
            for i in range(part.num_rows):
                shared = part.column(3)[i].values.to_numpy().view(np.uint64)
                found.append(np.unique(whole[at[i]:at[i + 1]][np.isin(low[at[i]:at[i + 1]], shared)]))
            row = pa.array(np.repeat(np.arange(part.num_rows), [len(f) for f in found]))
            yield pa.RecordBatch.from_arrays(
                [part.column(0).take(row), part.column(1).take(row), pa.array(np.concatenate(found).view(np.int64))],
                names=["id", "piece", "window"])

    return pieces.select("id", "piece", "text", "prints").mapInArrow(run, "id long, piece int, window long")


def _match(pairs: DataFrame, pieces: DataFrame, length: int, piece_words: int) -> DataFrame:
    """The runs (id, runs) of each document that its references hold; pairs: id, piece, ref (a struct of id and piece)."""
    crowd = pairs.groupBy("ref").agg(F.ceil(F.count(F.lit(1)) / READERS).cast("int").alias("parts"))
    readers = (pairs.join(crowd, "ref").withColumn("part", F.pmod(F.xxhash64("id", "piece"), F.col("parts")).cast("int"))
               .select("ref", "part", F.lit(1).alias("reads"), "id", "piece"))
    references = crowd.select("ref", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"),
                              F.lit(0).alias("reads"), F.col("ref.id").alias("id"), F.col("ref.piece").alias("piece"))
    sides = references.unionByName(readers).join(pieces, ["id", "piece"]).select("ref", "part", "reads", "id", "piece", "text")

    def run(batches):
        automaton = None
        for batch in in_slices(batches, 5):
            ids, runs = [], []
            for reads, i, piece, text in zip(*(batch.column(c).to_pylist() for c in (2, 3, 4, 5))):
                words = text.encode().split()
                if not reads:
                    automaton = SuffixAutomaton(words)
                elif found := automaton.runs(words, length):
                    ids.append(i)
                    runs.append([at + piece * piece_words for at in found])
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(runs, pa.list_(pa.int32()))],
                                             names=["id", "runs"])

    key = ["ref", "part"]
    return (sides.repartition(2 * tasks(pieces.sparkSession), *key)
            .sortWithinPartitions(*key, "reads").mapInArrow(run, "id long, runs array<int>"))


def _cut(docs: DataFrame, length: int) -> DataFrame:
    """Drop the words of docs (..., text, same, runs) that `runs` covers, or all if an earlier text is the same."""
    fields = docs.drop("same", "runs").schema.add("n_words", "long").add("n_removed", "long")

    def run(batches):
        for batch in in_slices(batches, "text"):
            at = batch.schema.get_field_index("text")
            texts, n_words, n_removed = [], [], []
            for text, same, runs in zip(*(batch.column(c).to_pylist() for c in ("text", "same", "runs"))):
                words = (text or "").encode().split()
                gone = np.zeros(len(words), bool)
                if same and len(words) >= length:
                    gone[:] = True
                for a, b in zip(runs[::2], runs[1::2]) if runs else ():
                    gone[a:b] = True
                removed = int(gone.sum())
                texts.append(b" ".join([w for w, g in zip(words, gone) if not g]).decode() if removed else text)
                n_words.append(len(words))
                n_removed.append(removed)
            columns = batch.drop_columns(["same", "runs"]).set_column(at, "text", pa.array(texts, pa.string()))
            yield pa.RecordBatch.from_arrays([*columns.columns, pa.array(n_words), pa.array(n_removed)], names=fields.names)

    return docs.mapInArrow(run, fields)


def remove_repeats(docs: DataFrame, length: int = LENGTH, piece_words: int = PIECE_WORDS) -> DataFrame:
    """`docs` (doc_id, text, ...) without repeated passages, with n_words before and n_removed.

    A text that loses words keeps the others joined by one space; a text that
    loses none is unchanged.
    """
    docs = docs.drop("n_words", "n_removed", "same", "runs")
    texts = docs.select(F.col("doc_id").alias("id"), F.coalesce("text", F.lit("")).alias("text"))
    keyed = texts.select("id", F.xxhash64("text").alias("x"), F.crc32(F.col("text").cast("binary")).alias("y"),
                         F.octet_length("text").alias("n"))
    # Joined by id, so that a text with very many copies spreads over all tasks.
    firsts = keyed.groupBy("x", "y", "n").agg(F.min("id").alias("id")).select("id")
    copies = stored(texts.select("id").join(firsts, "id", "left_anti"), "text-copies")

    prints = stored(_fingerprints(texts, length).join(copies, "id", "left_anti"), "passage-prints")
    # Both are much smaller than the texts; once stored, their sizes tell the planner whether a join must move the texts.
    shared = stored(prints.groupBy("print").agg(F.min("id").alias("a"), F.max("id").alias("b")).where("a < b").select("print"),
                    "shared-prints")
    holders = stored(prints.join(shared, "print").groupBy("id").agg(F.collect_set("print").alias("prints")), "print-holders")
    candidates = stored(_pieces(split_by_ids(texts, holders, "id")[0].join(holders, "id"), length, piece_words), "passage-candidates")

    windows = _shared_windows(candidates, length)
    first = (windows.groupBy("window").agg(F.min(F.struct("id", "piece")).alias("ref"), F.max("id").alias("last"))
             .where("ref.id < last").select("window", "ref"))
    pairs = stored(windows.join(first, "window").where("id <> ref.id").select("id", "piece", "ref").distinct(), "passage-pairs")
    runs = (_match(pairs, candidates.select("id", "piece", "text"), length, piece_words).groupBy("id")
            .agg(F.flatten(F.collect_list("runs")).alias("runs")))
    marks = stored(runs.join(copies.withColumn("same", F.lit(True)), "id", "full")
                   .select(F.col("id").alias("doc_id"), "same", "runs"), "passages")
    marked, whole = split_by_ids(docs, marks, "doc_id")  # texts that lose nothing stay where they are
    whole = whole.withColumns({c: F.lit(None).cast(marks.schema[c].dataType) for c in ("same", "runs")})
    return _cut(marked.join(marks, "doc_id", "left").unionByName(whole), length)


def run_remove_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove repeated passages from all documents and return what is left as a digest."""
    out = remove_repeats(read_table(spark, tables_dir, "documents").select("doc_id", "text"))

    def digest(batches):
        for batch in in_slices(batches, 1):
            kept = [sha256(b" ".join((t or b"").split())).hexdigest() for t in batch.column(1).cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("doc_id", "n_words", "n_removed")), pa.array(kept)],
                                             names=["doc_id", "n_words", "n_removed", "kept_sha256"])

    return out.mapInArrow(digest, "doc_id long, n_words long, n_removed long, kept_sha256 string")
