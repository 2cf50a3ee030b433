"""Score documents with two classifiers that teach each other.

One classifier sees what a text says: which words and runs of marks occur. The
other sees the page around it: source, language, length and layout (line
lengths, shares of capitals, digits and marks, repetition). Both start from the
labelled documents of a sample. In every round each labels the sample's
unlabelled documents that it is sure of, and the other learns from them. Each
view is then calibrated on labelled documents held out of its training, and the
final score adds up what both views say.

Fitting reads a bounded sample (`sample_rows` documents by hash of their id), at
least half of it labelled if there are as many, however large the corpus is;
scoring covers every document. A document is kept when it is more likely good
than not. Null texts count as empty; an empty text has no words, so its page
view decides. Null sources and languages are values of their own. Without
labels of both kinds in the sample, every document scores 0.5 and is kept.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daylake.llm.common import stored
from daylake.llm.hashing import in_slices, word_hashes
from daylake.session import read_table

SAMPLE_ROWS = 30_000
ROUNDS = 3
SURE = 0.97
BUCKETS = 1 << 18  # of words
SIGNIFICANT = 4.0  # standard errors by which a word's share of bad documents must differ from chance
STEPS = 16  # a layout number is cut at the sample's quantiles
GROUPS = 512  # hash buckets for sources and languages
MARKS = re.compile(r"([^\w\s]+)")


def text_features(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed words and mark runs of each text, text after text, and the texts' offsets."""
    hashes, at = word_hashes([MARKS.sub(r" \1 ", (t or "").lower()).encode() for t in texts])
    rows = np.repeat(np.arange(len(texts)), np.diff(at))
    found = np.unique(rows * BUCKETS + (hashes % np.uint64(BUCKETS)).astype(np.int64))
    return (found % BUCKETS).astype(np.int32), np.searchsorted(found, np.arange(len(texts) + 1) * BUCKETS)


def layout(text: str | None) -> list[float]:
    """Length, line lengths, shares of capitals, digits and marks, and repetition of one text."""
    text = text or ""
    raw, words = text.encode(), text.split()
    chars, count, lines = max(len(text), 1), max(len(words), 1), text.count("\n") + 1
    capitals = len(raw) - len(raw.translate(None, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
    digits = len(raw) - len(raw.translate(None, b"0123456789"))
    marks = sum(map(len, MARKS.findall(text)))
    twice = sum(map(str.__eq__, words, words[1:]))
    return [np.log1p(chars), np.log1p(lines), np.log1p(chars / lines), capitals / chars, digits / chars, marks / chars,
            marks / count, text.count("|") / count, twice / count, len(set(words)) / count, count / chars]


def _logistic(rows, columns, width, y, epochs=200, rate=0.1, decay=1e-4) -> tuple[np.ndarray, float]:
    """Weights and offset of a logistic regression on 0/1 features, listed as (row, column), by Adam."""
    n = len(y)
    w, mean, square = (np.zeros(width + 1) for _ in range(3))
    for e in range(1, epochs + 1):
        error = 1 / (1 + np.exp(-np.clip(np.bincount(rows, w[columns], n) + w[-1], -30, 30))) - y
        g = np.append(np.bincount(columns, error[rows], width) / n + decay * w[:-1], error.mean())
        mean, square = 0.9 * mean + 0.1 * g, 0.99 * square + 0.01 * g * g
        w -= rate * (1 - 0.9 * e / epochs) * mean / (1 - 0.9 ** e) / (np.sqrt(square / (1 - 0.99 ** e)) + 1e-8)
    return w[:-1], w[-1]


@dataclass
class View:
    """A linear classifier over hashed features."""

    weights: np.ndarray
    offset: float

    def logits(self, columns: np.ndarray, at: np.ndarray) -> np.ndarray:
        n = len(at) - 1
        return np.bincount(np.repeat(np.arange(n), np.diff(at)), self.weights[columns], n) + self.offset


def _fit_view(columns: np.ndarray, at: np.ndarray, width: int, rows: np.ndarray, y: np.ndarray) -> View:
    """Fit on the documents `rows`, with the features that tell good from bad there."""
    place = np.full(len(at) - 1, -1)
    place[rows] = np.arange(len(rows))
    row = place[np.repeat(np.arange(len(at) - 1), np.diff(at))]
    row, column = row[row >= 0], columns[row >= 0]
    seen, bad, share = np.bincount(column, minlength=width), np.bincount(column, 1 - y[row], width), 1 - y.mean()
    apart = np.abs(bad - seen * share) / np.sqrt(np.maximum(seen * share * (1 - share), 1e-9))
    used = np.flatnonzero((apart > SIGNIFICANT) & (seen >= 10))
    to = np.full(width, -1)
    to[used] = np.arange(len(used))
    on = to[column] >= 0
    weights = np.zeros(width)
    weights[used], offset = _logistic(row[on], to[column[on]], len(used), y)
    return View(weights, offset)


@dataclass
class QualityModel:
    """Both views, the cuts of the layout numbers and the weights that combine the views."""

    text: View
    page: View
    cuts: np.ndarray
    blend: np.ndarray

    def scores(self, texts, pages, groups) -> np.ndarray:
        """Chance that each document is good."""
        t = self.text.logits(*text_features(texts))
        p = self.page.logits(*_page_columns(pages, groups, self.cuts))
        return 1 / (1 + np.exp(-np.clip(_views(t, p) @ self.blend, -30, 30)))


def _views(t: np.ndarray, p: np.ndarray) -> np.ndarray:
    """What the blend sees: both logits, the lower one, since one bad side is enough, and a constant."""
    t, p = np.clip(t, -10, 10), np.clip(p, -10, 10)
    return np.stack([t, p, np.minimum(t, p), np.ones(len(t))], 1)


def _page_columns(pages: np.ndarray, groups: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    n, k = pages.shape
    steps = np.stack([np.searchsorted(cuts[j], pages[:, j]) + j * STEPS for j in range(k)], 1)
    columns = np.concatenate([steps, groups + k * STEPS], 1)
    return columns.reshape(-1), np.arange(n + 1) * columns.shape[1]


def fit(columns, at, pages, groups, labels: np.ndarray, rounds: int = ROUNDS) -> QualityModel | None:
    """Co-train both views; labels: 1 good, 0 bad, -1 unknown. None unless both kinds are there."""
    known = np.flatnonzero(labels >= 0)
    train, held = known[np.arange(len(known)) % 5 > 0], known[np.arange(len(known)) % 5 == 0]
    if len({*labels[train]}) < 2 or len({*labels[held]}) < 2:
        return None
    cuts = np.quantile(pages[train], np.arange(1, STEPS) / STEPS, axis=0).T
    sides = [(columns, at, BUCKETS), (*_page_columns(pages, groups, cuts), pages.shape[1] * STEPS + 2 * GROUPS)]
    unknown = np.flatnonzero(labels < 0)
    taught = [(train, labels[train].astype(float))] * 2
    for _ in range(rounds):
        views = [_fit_view(*side, rows, y) for side, (rows, y) in zip(sides, taught)]
        taught = []
        for other, side in ((1, sides[1]), (0, sides[0])):
            chance = 1 / (1 + np.exp(-np.clip(views[other].logits(*side[:2])[unknown], -30, 30)))
            sure = (chance > SURE) | (chance < 1 - SURE)
            taught.append((np.concatenate([train, unknown[sure]]),
                           np.concatenate([labels[train], np.round(chance[sure])])))
    views = [_fit_view(*side, rows, y) for side, (rows, y) in zip(sides, taught)]
    seen = _views(*(v.logits(*side[:2])[held] for v, side in zip(views, sides)))
    blend, y = np.array([0.5, 0.5, 0.0, 0.0]), labels[held]
    for _ in range(30):  # Newton steps, lightly drawn to zero
        p = 1 / (1 + np.exp(-np.clip(seen @ blend, -30, 30)))
        blend -= np.linalg.solve((seen.T * (p * (1 - p))) @ seen + 0.1 * np.eye(4), seen.T @ (p - y) + 0.1 * blend)
    return QualityModel(*views, cuts, blend)


def _inputs(batch: pa.RecordBatch):
    """Texts, layout numbers and hashed source and language of a batch from `_with_groups`."""
    texts = batch.column("text").to_pylist()
    groups = batch.column("quality_score").flatten().to_numpy().reshape(-1, 2)
    return texts, np.array([layout(t) for t in texts]), groups


def _with_groups(docs: DataFrame) -> DataFrame:
    """Hashed source and language in place of the score to come, so that no other column can clash."""
    return docs.withColumn("quality_score", F.array(F.pmod(F.xxhash64("source"), F.lit(GROUPS)),
                                                    F.pmod(F.xxhash64("lang"), F.lit(GROUPS)) + GROUPS))


def train(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> QualityModel | None:
    """Fit the model on a sample of docs (doc_id, text, source, lang); labels: doc_id, good (0 or 1)."""
    known = labels.where("good IS NOT NULL").groupBy("doc_id").agg(F.min("good").alias("good"))
    ids = docs.select("doc_id").join(known, "doc_id", "left")
    n_labelled, n_all = ids.agg(F.count("good"), F.count(F.lit(1))).first()
    from_labelled = min(n_labelled, max(sample_rows // 2, sample_rows - (n_all - n_labelled)))

    def cut(rows: int, of: int):
        return F.lit(min(int((min(1.0, rows / max(of, 1)) - 0.5) * 2 ** 64), 2 ** 63 - 1))

    most = F.when(F.col("good").isNull(), cut(sample_rows - from_labelled, n_all - n_labelled)).otherwise(cut(from_labelled, n_labelled))
    chosen = stored(ids.where(F.xxhash64("doc_id", F.lit("sample")) <= most).distinct(), "quality-sample")
    sample = (_with_groups(docs.select("doc_id", "text", "source", "lang")).join(chosen, "doc_id")
              .select("doc_id", "text", "quality_score", "good"))

    def run(batches):
        for part in in_slices(batches, "text"):
            texts, pages, groups = _inputs(part)
            columns, at = text_features(texts)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("good").cast(pa.int32()),
                 pa.ListArray.from_arrays(pa.array(at.astype(np.int32)), pa.array(columns)),
                 pa.array(list(pages), pa.list_(pa.float64())), pa.array(list(groups), pa.list_(pa.int64()))],
                names=["doc_id", "good", "words", "page", "groups"])

    rows = sample.mapInArrow(run, "doc_id long, good int, words array<int>, page array<double>, groups array<long>")
    table = rows.toArrow().sort_by("doc_id").combine_chunks()  # at most about `sample_rows` rows
    if not table.num_rows:
        return None
    words, page, groups = (table.column(c).combine_chunks() for c in ("words", "page", "groups"))
    at = np.concatenate([[0], np.cumsum(words.value_lengths().to_numpy())])
    n = table.num_rows
    return fit(words.flatten().to_numpy(), at, page.flatten().to_numpy().reshape(n, -1),
               groups.flatten().to_numpy().reshape(n, -1), table.column("good").fill_null(-1).to_numpy())


def score_documents(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """Add `quality_score`, the chance that a document is good, to docs (text, source, lang, ...)."""
    docs = docs.drop("quality_score")
    if model is None:
        return docs.withColumn("quality_score", F.lit(0.5))
    fields = docs.schema.add("quality_score", "double")

    def run(batches):
        for part in in_slices(batches, "text"):
            yield pa.RecordBatch.from_arrays(
                [*part.drop_columns(["quality_score"]).columns, pa.array(model.scores(*_inputs(part)))],
                names=fields.names)

    return _with_groups(docs).mapInArrow(run, fields)


def good_labels(labels: DataFrame) -> DataFrame:
    """Documents of good quality that are not toxic are good."""
    return labels.select("doc_id", ((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)).cast("int").alias("good"))


def run_score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, and whether it is good enough to keep."""
    docs = read_table(spark, tables_dir, "documents")
    model = train(docs, good_labels(read_table(spark, tables_dir, "labels")))
    return (score_documents(docs.select("doc_id", "text", "source", "lang"), model)
            .select("doc_id", "quality_score", (F.col("quality_score") >= 0.5).alias("kept")))
