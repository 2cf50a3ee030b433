"""Encode and decode texts with a SentencePiece BPE model.

The encoder finds the model's exact segmentation by backtracking instead of
merging a whole text: an Aho-Corasick automaton lists the pieces that start at
each position, the longest is tried first, and a piece may follow another only
if merging the two pieces' characters from scratch gives these two pieces
again. A bitfield remembers positions from which no valid rest was found.

No piece holds a line end, or a space after another character, so a text falls
apart into units that are encoded on their own; each worker keeps the units it
has met in a bounded cache.

Null texts encode like empty ones, to no ids. Characters outside the
vocabulary become byte pieces. Input columns named like an output column are
replaced, others are kept.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from string import punctuation

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daylake.llm.common import shipped
from daylake.llm.hashing import kept, release_memory
from daylake.session import read_table

SPACE = "▁"  # stands for a space in pieces
OUTSIDE, NONE = 0, -1
CACHED_UNITS = 250_000
KNOWN_PAIRS = 300_000
BATCH_CHARS = 1_000_000
UNIT = re.compile(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+")


class PieceEncoder:
    """Exact encoder for one BPE model with byte fallback, identity normalisation and a space in front."""

    def __init__(self, model_file: str):
        self.library = sentencepiece.SentencePieceProcessor(model_file=model_file)
        sp, n = self.library, self.library.vocab_size()
        if sp.unk_id() != OUTSIDE:
            raise ValueError("the unknown piece must have id 0")
        plain = [i for i in range(n) if not (sp.is_byte(i) or sp.is_control(i) or sp.is_unknown(i) or sp.is_unused(i))]
        self.ids = {sp.id_to_piece(i): i for i in plain}
        self.scores = {sp.id_to_piece(i): sp.get_score(i) for i in plain}
        self.byte_ids = [sp.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        inner = [p for p in self.ids if SPACE in p.lstrip(SPACE) or "\n" in p]
        if inner:
            raise ValueError(f"pieces that span words or lines are not supported: {inner[:3]}")
        self.line_end = array("i", [self.byte_ids[10]]).tobytes()
        lone = {c for p in self.ids for c in p} - self.ids.keys()
        if lone:
            raise ValueError(f"characters that are no pieces of their own are not supported: {sorted(lone)[:3]}")
        # others never come out of merging
        found = {p: i for p, i in self.ids.items() if len(p) == 1 or self._merge(p) == [p]}
        self.pieces = ahocorasick.Automaton()
        for p, i in found.items():
            self.pieces.add_word(p, i)
        self.pieces.make_automaton()
        #: by id, the piece's text and length and the id of the next shorter piece it starts with, or NONE;
        #: id OUTSIDE stands for a character outside the vocabulary
        self.texts, self.lengths, self.shorter = [""] * n, [1] * n, [NONE] * n
        for p, i in found.items():
            self.texts[i], self.lengths[i] = p, len(p)
            self.shorter[i] = next((found[p[:k]] for k in range(len(p) - 1, 0, -1) if p[:k] in found), NONE)
        self.adjacent = {p[k:k + 2] for p in self.ids for k in range(len(p) - 1)}
        self.compatible: dict[int, bool] = {}
        self.cache: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def _merge(self, text: str) -> list[str]:
        """Join the best-scored adjacent pair, leftmost first, until no join gives a piece."""
        parts: list[str | None] = list(text)
        left, right = list(range(-1, len(parts) - 1)), list(range(1, len(parts) + 1))
        scores = self.scores

        def pair(i: int, j: int):
            joined = parts[i] + parts[j]
            return (-scores[joined], i, j, joined) if joined in scores else None

        queue = [p for i in range(len(parts) - 1) if (p := pair(i, i + 1))]
        heapify(queue)
        while queue:
            _, i, j, joined = heappop(queue)
            if parts[i] is None or parts[j] is None or right[i] != j or parts[i] + parts[j] != joined:
                continue
            parts[i], parts[j] = joined, None
            right[i] = right[j]
            if right[j] < len(parts):
                left[right[j]] = i
                if p := pair(i, right[i]):
                    heappush(queue, p)
            if left[i] >= 0 and (p := pair(left[i], i)):
                heappush(queue, p)
        return [p for p in parts if p is not None]

    def _fits(self, a: int, b: int) -> bool:
        """Whether merging the characters of both pieces from scratch gives the two again."""
        if a == OUTSIDE or b == OUTSIDE:
            return True
        if len(self.compatible) >= KNOWN_PAIRS:
            self.compatible.clear()
        pair = [self.texts[a], self.texts[b]]
        fits = self.compatible[a << 32 | b] = self._merge("".join(pair)) == pair
        return fits

    def segment(self, unit: str) -> list[int]:
        """The ids of one unit's pieces."""
        n = len(unit)
        longest = [OUTSIDE] * n
        lengths, shorter, known = self.lengths, self.shorter, self.compatible
        for end, i in self.pieces.iter(unit):
            longest[end - lengths[i]] = i  # the entry before a piece's start; ends ascend, so the longest stays
        out: list[int] = []
        failed, at, i, last = 0, 0, longest[-1], NONE
        while at < n:
            while i != NONE:
                if not failed or not failed >> at + lengths[i] & 1:
                    if last == NONE or known.get(last << 32 | i) or last << 32 | i not in known and self._fits(last, i):
                        break
                i = shorter[i]
            if i != NONE:
                out.append(i)
                last = i
                at += lengths[i]
                i = longest[at - 1]
            else:
                failed |= 1 << at
                i = out.pop()
                at -= lengths[i]
                last, i = out[-1] if out else NONE, shorter[i]
        return out

    def _unit_ids(self, unit: str) -> bytes:
        found = self.older.get(unit)
        if found is None:
            core = unit.rstrip(punctuation)
            at = len(core)
            if 0 < at < len(unit) < 100 and unit[at - 1:at + 1] not in self.adjacent:
                # No piece spans the place where the marks begin, so both sides are encoded on their own.
                marks = unit[at:]
                found = (self.cache.get(core) or self._unit_ids(core)) + (self.cache.get(marks) or self._unit_ids(marks))
                self.cache[unit] = found
                return found
            if unit.startswith(SPACE * 2):
                # Runs of spaces merge at equal scores, where neighbours alone do not settle the order.
                ids = [self.ids.get(p, OUTSIDE) for p in self._merge(unit)]
            else:
                ids = self.segment(unit)
            if OUTSIDE in ids:
                ids = self._with_bytes(unit, ids)
            found = array("i", ids).tobytes()
        if len(self.cache) >= CACHED_UNITS:  # units not met for a while go
            self.older, self.cache = self.cache, {}
        if len(unit) < 100:
            self.cache[unit] = found
        return found

    def _with_bytes(self, unit: str, ids: list[int]) -> list[int]:
        """Spell the characters outside the vocabulary as bytes."""
        out, at = [], 0
        for i in ids:
            out += [self.byte_ids[b] for b in unit[at].encode()] if i == OUTSIDE else [i]
            at += self.lengths[i]
        return out

    def encode(self, text: str | None) -> np.ndarray:
        if not text:
            return np.empty(0, np.int32)
        get, make = self.cache.get, self._unit_ids
        found = []
        for i, line in enumerate((SPACE + text.replace(" ", SPACE)).split("\n")):
            if i:
                found.append(self.line_end)
            if SPACE * 2 in line:
                units = UNIT.findall(line)
            else:
                start, *rest = line.split(SPACE)
                units = [SPACE + w for w in rest]
                if start:
                    units.insert(0, start)
            for unit in units:
                if (ids := get(unit)) is None:
                    ids, get = make(unit), self.cache.get
                found.append(ids)
        return np.frombuffer(b"".join(found), np.int32)


def _encoder(name: str) -> PieceEncoder:
    """The worker's encoder, kept between tasks."""
    return kept(f"pieces of {name}", lambda: PieceEncoder(SparkFiles.get(name)))


def _in_slices(batch: pa.RecordBatch, sizes: np.ndarray, most: int) -> Iterator[pa.RecordBatch]:
    """Cut a batch where the running size passes a multiple of `most`; a longer row stays whole."""
    cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // most)) + 1
    for a, b in zip([0, *cuts], [*cuts, batch.num_rows]):
        if b > a:
            yield batch.slice(a, b - a)


def _map_column(df: DataFrame, source: str, target: str, kind: T.DataType, convert) -> DataFrame:
    """Add `target`, made from the values of `source` a slice of rows at a time."""
    others = df.drop(*[c for c in df.columns if c.lower() == target.lower() and c != source])
    if target == source:
        raise ValueError(f"{target} would replace its own input")
    schema = T.StructType([*others.schema.fields, T.StructField(target, kind)])

    def run(batches):
        for batch in batches:
            at = batch.schema.get_field_index(source)
            lengths = pa.compute.fill_null(
                pa.compute.binary_length(batch.column(at)) if pa.types.is_string(batch.schema.types[at])
                else pa.compute.list_value_length(batch.column(at)), 0).to_numpy(zero_copy_only=False)
            for part in _in_slices(batch, lengths, BATCH_CHARS):
                yield pa.RecordBatch.from_arrays([*part.columns, convert(part.column(at))],
                                                 names=[*part.schema.names, target])
            release_memory()

    return others.mapInArrow(run, schema)


def encode_texts(df: DataFrame, model_file: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """Add the piece ids of a text column as array<int>."""
    name = shipped(df.sparkSession, model_file)

    def convert(texts: pa.Array) -> pa.Array:
        encode = _encoder(name).encode
        found = [encode(t) for t in texts.to_pylist()]
        offsets = np.concatenate([[0], np.cumsum([len(x) for x in found])]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(found)))

    return _map_column(df, text, ids, T.ArrayType(T.IntegerType()), convert)


def decode_ids(df: DataFrame, model_file: str, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """Add the text that an array of piece ids stands for; null ids give an empty text."""
    name = shipped(df.sparkSession, model_file)

    def convert(lists: pa.Array) -> pa.Array:
        decode = _encoder(name).library.decode
        return pa.array([decode(x) if x else "" for x in lists.to_pylist()], pa.string())

    return _map_column(df, ids, text, T.StringType(), convert)


def run_encode_documents(spark: SparkSession, tables_dir: str, model_file: str | None = None) -> DataFrame:
    """Encode all documents, decode them again and return digests of both."""
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    out = decode_ids(encode_texts(docs, model_file).drop("text"), model_file)
    return out.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                      F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                      F.sha2("decoded", 256).alias("decoded_sha256"))
