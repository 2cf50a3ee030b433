"""Write documents as files of token ids and read them back.

Ids are replaced by their frequency rank, so that frequent tokens get small
numbers, and stored in a byte-aligned variable-length code: two bits a token in
a stream of control bytes say how many data bytes (1 to 4) it takes in a second
stream. Both streams are built and decoded with numpy, the control bytes by
table lookup, for many documents at once.

A token folder holds `vocabulary` (rank, id, count) and `tokens`, one row per
document (doc_id, start, n_tokens, control, data) in folders part=0, part=1, ...
that ascend by doc_id, as do the rows in each; `start` counts the tokens of all
documents before.

Null and empty texts hold only the end id. Null doc_ids come first. Documents that share a doc_id
are ordered by their tokens.
"""

from __future__ import annotations

import os
import zlib
from string import ascii_lowercase, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

from daylake.llm.common import shipped, tasks
from daylake.llm.hashing import IS_SPACE, kept, ranges
from daylake.session import read_table, work_dir

END_ID = 1
CACHED_WORDS = 500_000
JOINED_WORDS = 1000
SLICE_BYTES = 8_000_000  # long slices repeat more of their words
LENGTHS_OF = (1 + (np.arange(256)[:, None] >> np.arange(0, 8, 2) & 3)).astype(np.uint8).view("V4")[:, 0]  # four a control byte
LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)
IS_LETTER = np.isin(LOWER, list(ascii_lowercase.encode()))
IS_MARK = np.isin(np.arange(256), list(punctuation.encode()))


def _offsets(sizes: np.ndarray) -> np.ndarray:
    at = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=at[1:])
    return at


def _binary(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Binary values that lie end to end in `data`."""
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1,
                                 [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data))])


def _flat(column: pa.Array, dtype) -> np.ndarray:
    """The bytes of a null-free binary column in a row, as numbers of one type."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype)


def _used(sizes: np.ndarray) -> np.ndarray:
    """Which places hold a value when each group of `sizes` values starts at a multiple of four."""
    ends = 4 * np.cumsum(-(-sizes // 4))
    used = np.ones(ends[-1] if len(ends) else 0, bool)
    for k in (1, 2, 3):
        used[ends[-sizes % 4 >= k] - k] = False
    return used


def encode(values: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Code groups of `sizes` values: control bytes, data bytes and the offsets of the groups in both."""
    length = np.ones(len(values), np.uint8)
    for most in (0xFF, 0xFFFF, 0xFFFFFF):
        length += values > most
    used = _used(sizes)
    codes = np.zeros(len(used), np.uint8)
    codes[used] = length - 1
    control = codes[::4] | codes[1::4] << 2 | codes[2::4] << 4 | codes[3::4] << 6
    at = _offsets(length)
    data = np.empty(at[-1], np.uint8)
    data[at[:-1]] = values.astype(np.uint8)
    for k in (1, 2, 3):
        longer = np.flatnonzero(length > k)
        data[at[longer] + k] = (values[longer] >> 8 * k).astype(np.uint8)
    return control, data, _offsets(-(-sizes // 4)), at[_offsets(sizes)]


def decode(control: np.ndarray, data: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The values of groups of `sizes` whose control and data bytes lie end to end."""
    length = LENGTHS_OF[control].view(np.uint8)[_used(sizes)]
    starts = _offsets(length)[:-1]
    values = data[starts].astype(np.uint32)
    for k in (1, 2, 3):
        longer = np.flatnonzero(length > k)
        values[longer] |= data[starts[longer] + k].astype(np.uint32) << 8 * k
    return values


class WordTokenizer:
    """Ids of whole texts from a tokenizer that drops white space and never joins across it."""

    def __init__(self, tokenizer_file: str):
        self.library = Tokenizer.from_file(tokenizer_file)
        self.dtype = np.dtype("<u2" if self.library.get_vocab_size() <= 1 << 16 else "<u4")
        one, *parts = (e.ids for e in self._library_ids(["Abc.,", "abc", ".,"]))
        self.parts_words = one == [*parts[0], *parts[1]]  # lowers case and parts letters from marks
        self.added = [t.content.lower().encode() for t in self.library.get_added_tokens_decoder().values()]
        # The same model without the steps that change nothing about words of a to z, which take half of the time.
        self.plain = Tokenizer(self.library.model)
        self.plain.pre_tokenizer = WhitespaceSplit()
        if self.plain.encode("plain words").ids != self.library.encode("plain words", add_special_tokens=False).ids:
            self.plain = self.library
        self.ends_word = np.zeros(self.library.get_vocab_size(), bool)
        for token, i in self.library.get_vocab().items():
            self.ends_word[i] = token.endswith("</w>")
        self.cache: dict[str, bytes] = {}

    def _library_ids(self, texts: list[str]):
        return self.library.encode_batch_fast(texts, add_special_tokens=False)

    def _words(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """The words of all texts in a row, and how many there are up to the end of each text.

        Capitals A to Z are lowered and marks that follow a letter start a word of
        their own. The tokenizer does the same itself, so this only makes fewer
        words differ. All texts are cut at once, as bytes.
        """
        texts = pc.fill_null(texts, "").cast(pa.binary())
        at = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[at[0]:at[-1]]
        at = at - at[0]
        inside = ~IS_SPACE[data]
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        low = LOWER[data]
        lowered = low.tobytes()
        if self.parts_words and not any(t in lowered for t in self.added):
            first[1:] |= IS_LETTER[data[:-1]] & IS_MARK[data[1:]]
            # An accent that follows may join the small letter but not the capital.
            data = np.where(np.append(data[1:], 0) < 128, low, data)
        starts_text = at[:-1][np.diff(at) > 0]
        first[starts_text] = inside[starts_text]
        starts, spaces = np.flatnonzero(first), np.flatnonzero(~inside)
        offsets = np.append(starts - np.searchsorted(spaces, starts), len(data) - len(spaces)).astype(np.int32)
        words = pa.Array.from_buffers(pa.string(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data[inside])])
        return words, np.searchsorted(starts, at[1:])

    def _parted(self, word: str) -> tuple[str, str]:
        """A word of letters in lower case, and the marks after it; other words whole.

        The tokenizer does the same itself, so this only lets more words share
        a cache entry.
        """
        core = word.rstrip(punctuation)
        low = core.lower()
        # A final capital sigma has a lower case of its own; a dotted capital I leaves a mark that is no letter.
        if self.parts_words and core.isalpha() and low.isalpha() and "\u03a3" not in core:
            return low, word[len(core):]
        return word, ""

    def _packed(self, words: list[str], tokenizer: Tokenizer) -> list[bytes]:
        """The ids of each word; words of letters go to the library in one text, which costs half as much."""
        ids = np.array(tokenizer.encode_batch_fast([" ".join(words)], add_special_tokens=False)[0].ids, self.dtype)
        ends = (np.flatnonzero(self.ends_word[ids]) + 1) * self.dtype.itemsize
        if len(ends) != len(words):  # some word is more than one to the tokenizer
            return [np.array(e.ids, self.dtype).tobytes() for e in self._library_ids(words)]
        data, ends = ids.tobytes(), ends.tolist()
        return [data[a:b] for a, b in zip([0, *ends], ends)]

    def _learn(self, words: list[str]) -> None:
        """Put the ids of new words into the cache."""
        cache = self.cache
        cache[""] = b""  # the marks of a word without any
        self._store([w for w in words if w.isascii() and w.isalpha() and w.islower()], self.plain)
        words = [w for w in words if w not in cache]
        parted = [*map(self._parted, words)]
        letters, others = {}, {}  # dictionaries for their order: words learned together lie together in memory
        for (core, marks), word in zip(parted, words):
            (letters if marks or core is not word else others)[core] = None
            others[marks] = None
        self._store([w for w in letters if w not in cache], self.library)
        others = [w for w in others if w not in cache]
        for p, e in zip(others, self._library_ids(others)):
            cache[p] = np.array(e.ids, self.dtype).tobytes()
        cache.update(zip(words, [cache[core] + cache[marks] for core, marks in parted]))

    def _store(self, words: list[str], tokenizer: Tokenizer) -> None:
        """Put the ids of words of letters into the cache."""
        for a in range(0, len(words), JOINED_WORDS):
            self.cache.update(zip(words[a:a + JOINED_WORDS], self._packed(words[a:a + JOINED_WORDS], tokenizer)))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, each followed by the end id, and the number of ids of each text."""
        words, ends = self._words(texts)
        coded = words.dictionary_encode()
        distinct, which = coded.dictionary.to_numpy(zero_copy_only=False).tolist(), coded.indices.to_numpy()
        found = [*map(self.cache.get, distinct)]
        if None in found:
            if len(self.cache) >= CACHED_WORDS:  # words in use are likely to come again
                self.cache = {w: f for w, f in zip(distinct, found) if f is not None}
            self._learn([w for w, f in zip(distinct, found) if f is None])
            found = [self.cache[w] if f is None else f for w, f in zip(distinct, found)]
        found.append(np.array([END_ID], self.dtype).tobytes())
        ids = np.frombuffer(b"".join(found), self.dtype)
        length = np.fromiter(map(len, found), np.int64, len(found)) // self.dtype.itemsize
        which = np.insert(which, ends, len(distinct))  # the end id comes after the last word of each text
        sizes = length[which]
        at = _offsets(sizes)
        out = ids[np.arange(at[-1]) + np.repeat(_offsets(length)[which] - at[:-1], sizes)]
        return out, np.diff(at[np.append(0, ends + np.arange(1, len(ends) + 1))])


def _tokenizer(name: str) -> WordTokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs the tasks in parallel
    return kept(f"words of {name}", lambda: WordTokenizer(SparkFiles.get(name)))


def tokenize(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """doc_id, n_tokens and the ids of each text, the end id included, as packed unsigned numbers."""
    name = shipped(docs.sparkSession, tokenizer_file)

    def run(batches):
        for batch in batches:
            texts = batch.column(1)
            for a, b in ranges(pc.fill_null(pc.binary_length(texts), 0).to_numpy(), SLICE_BYTES):
                own = _tokenizer(name)
                ids, sizes = own.encode(texts.slice(a, b - a))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(a, b - a), pa.array(sizes.astype(np.int32)),
                     _binary(ids.view(np.uint8), _offsets(sizes) * own.dtype.itemsize)], names=["doc_id", "n_tokens", "packed"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_tokens int, packed binary")


def _packing(ids: DataFrame) -> str:
    """Number type of a tokenized table."""
    row = ids.where("n_tokens > 0").selectExpr("octet_length(packed) / n_tokens AS width").first()
    return "<u4" if row and row[0] == 4 else "<u2"


def _count_ids(ids: DataFrame, packing: str) -> DataFrame:
    """How often each id occurs; every task sends a row per id that it has met."""

    def run(batches):
        total = np.zeros(1, np.int64)
        for batch in batches:
            found = np.bincount(_flat(batch.column(0), packing))
            if len(found) > len(total):
                total, found = found, total
            total[:len(found)] += found
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen.astype(np.int32)), pa.array(total[seen])], names=["id", "n"])

    return ids.select("packed").mapInArrow(run, "id int, n long").groupBy("id").agg(F.sum("n").alias("count"))


def write_token_files(docs: DataFrame, tokenizer_file: str, path: str) -> None:
    """Write the tokens of all documents (doc_id, text) to a new token folder."""
    spark = docs.sparkSession
    held = work_dir(spark, "token-ids")
    tokenize(docs, tokenizer_file).write.option("compression", "zstd").parquet(held)
    ids = spark.read.parquet(held)
    packing = _packing(ids)
    counts = _count_ids(ids, packing).collect()  # no more rows than the vocabulary
    ranked = [(r, i, n) for r, (i, n) in enumerate(sorted(counts, key=lambda c: (-c[1], c[0])))]
    spark.createDataFrame(ranked, "rank int, id int, count long").coalesce(1).write.parquet(f"{path}/vocabulary")
    rank_of = np.zeros(max((i for _, i, _ in ranked), default=0) + 1, np.uint32)
    for r, i, _ in ranked:
        rank_of[i] = r

    def run(batches):
        for batch in batches:
            sizes = batch.column(1).to_numpy()
            control, data, control_at, data_at = encode(rank_of[_flat(batch.column(2), packing)], sizes)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), _binary(control, control_at), _binary(data, data_at)],
                names=["doc_id", "n_tokens", "control", "data"])

    coded = ids.mapInArrow(run, "doc_id long, n_tokens int, control binary, data binary")
    n_parts = 2 * tasks(spark)
    bounds = sorted(set(ids.approxQuantile("doc_id", [i / n_parts for i in range(1, n_parts)], 0.2 / n_parts)))
    part = F.size(F.filter(F.array(*map(F.lit, bounds)), lambda b: b <= F.col("doc_id"))) if bounds else F.lit(0)
    part = F.when(F.col("doc_id").isNull(), 0).otherwise(part)
    before, total = {}, 0
    for p, n in sorted(ids.groupBy(part.alias("part")).agg(F.sum("n_tokens")).collect()):  # one row a part
        before[p], total = total, total + n
    earlier = Window.partitionBy("part").orderBy("doc_id", "n_tokens", "data").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    offset = F.element_at(F.create_map(*[F.lit(x) for kv in before.items() for x in kv]), F.col("part")) \
        if before else F.lit(0)
    (coded.withColumn("part", part)
     .withColumn("start", F.sum("n_tokens").over(earlier) - F.col("n_tokens") + offset)
     .select("doc_id", "start", "n_tokens", "control", "data", "part")
     .write.option("compression", "zstd").partitionBy("part").parquet(f"{path}/tokens"))


def _read(spark: SparkSession, path: str, column: str, kind: str, convert) -> DataFrame:
    """doc_id, start, n_tokens and `column`, made by `convert` from the ids and sizes of many documents."""
    table = spark.read.parquet(f"{path}/vocabulary").orderBy("rank").select("id").collect()  # the vocabulary at most
    id_of = np.array([r[0] for r in table] or [0], np.uint32)

    def run(batches):
        for batch in batches:
            sizes = batch.column(2).to_numpy()
            ids = id_of[decode(_flat(batch.column(3), np.uint8), _flat(batch.column(4), np.uint8), sizes)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], convert(ids, _offsets(sizes))],
                                             names=["doc_id", "start", "n_tokens", column])

    schema = "doc_id long, start long, n_tokens int, control binary, data binary, part int"
    return (spark.read.schema(schema).parquet(f"{path}/tokens").drop("part")
            .mapInArrow(run, f"doc_id long, start long, n_tokens int, {column} {kind}"))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a token folder: doc_id, start, n_tokens and ids as array<int>."""
    return _read(spark, path, "ids", "array<int>",
                 lambda ids, at: pa.ListArray.from_arrays(pa.array(at.astype(np.int32)), pa.array(ids.astype(np.int32))))


def read_checksums(spark: SparkSession, path: str) -> DataFrame:
    """As `read_token_files`, with the CRC-32 of the ids as little-endian 32-bit numbers in their place."""
    return _read(spark, path, "ids_crc32", "long", lambda ids, at: pa.array(
        [zlib.crc32(ids[a:b].astype("<u4")) for a, b in zip(at, at[1:])], pa.int64()))


def run_write_document_tokens(spark: SparkSession, tables_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Write the tokens of all documents and report on what the files hold."""
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    path = work_dir(spark, "tokens")
    write_token_files(read_table(spark, tables_dir, "documents"), tokenizer_file, path)
    return read_checksums(spark, path).withColumn("n_tokens", F.col("n_tokens").cast("long"))
