"""Whiten embeddings: turn them so that their components are uncorrelated and scale each to variance 1.

Vectors are first put on a grid of whole numbers, so that counts, sums and
distances from the mean are exact. The principal components come from
Golub-Kahan-Lanczos bidiagonalisation of the centred distinct vectors X. Each step
multiplies X with a direction v and the result u with X', both in one pass over
the table, and makes the new u and v orthogonal to all earlier ones. The
vectors u are as long as the table, but each is X times a short vector, so none
is ever stored. The singular vectors of the small bidiagonal matrix then give the
components. Steps end when the wanted components no longer change and what lies
outside the directions seen is too little to hold a larger one.

Null vectors and those with null, non-finite or very large entries are left out.
Repeated vectors count once in the fit, and all of them are whitened. Vectors of
different lengths are fitted and whitened apart. Components without variance are
left out, so a single distinct vector has none. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daylake.llm.common import stored
from daylake.session import read_table

STEPS_PER_UNIT, ZERO = 64, 1_000_000
LARGEST = 2.0 ** 40
COMPONENTS = 16
ROWS = 2000
EPSILON = np.finfo(float).eps


@dataclass(frozen=True)
class Whitening:
    """How to whiten vectors of one length; components are rows, by falling variance."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float = 0.0

    def centred(self, x: np.ndarray) -> np.ndarray:
        whole, rest = np.divmod(self.sums, self.n)
        return (x - whole) - rest / self.n

    def whiten(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ self.components.T / np.sqrt(self.variances)

    def deviations(self, x: np.ndarray) -> pa.Array:
        """Squared distance from the mean, times n squared; null beyond 64 bits."""
        whole, rest = np.divmod(self.sums, self.n)
        about = ((self.n * self.centred(x)) ** 2).sum(1)
        return pa.array((((x - whole) * self.n - rest) ** 2).sum(1), mask=about > 2.0 ** 63 * (1 - 1e-9))


def on_grid(embedding: Column) -> Column:
    """Each entry c as floor(64 c) + 1000000; null for a vector that can't be used."""
    usable = F.forall(embedding, lambda c: F.coalesce(F.abs(c.cast("double")) < LARGEST, F.lit(False)))
    return F.when(usable, F.transform(embedding, lambda c: F.floor(c.cast("double") * STEPS_PER_UNIT) + ZERO))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _summed(vectors: DataFrame, work: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum of the arrays that `work` makes of blocks of vectors; every task sends one."""

    def run(batches):
        total = None
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                part = work(_matrix(batch.column(0).slice(at, ROWS)))
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], names=["at", "value"])

    rows = vectors.mapInArrow(run, "at long, value double").groupBy("at").agg(F.sum("value").alias("value")).collect()
    return np.array([value for _, value in sorted(rows)])


def principal_components(product: Callable[[np.ndarray], tuple[np.ndarray, float]], dims: int, total: float,
                         wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The `wanted` leading right singular vectors of a matrix A, as rows, and its squared singular values.

    product(w) gives A'Aw and |Aw|^2; total is the sum of all squared singular values.
    """
    # Rows of `right` are v; a row w of `short` stands for u = Aw, and `back` holds A'u.
    right, short, back = (np.empty((0, dims)) for _ in range(3))
    diagonal, above = [], []
    random = np.random.default_rng(0)
    tiny = EPSILON * np.sqrt(total)

    def unit(v: np.ndarray, least: float) -> tuple[np.ndarray, float]:
        """v made orthogonal to `right`, and its length; a new direction and 0 if hardly anything is left."""
        for _ in range(2):
            v = v - (right @ v) @ right
        size = np.linalg.norm(v)
        return (v / size, size) if size > least else (unit(random.standard_normal(dims), 0.0)[0], 0.0)

    v, beta = unit(random.standard_normal(dims), 0.0)[0], 0.0
    while True:
        w = v - beta * short[-1] if len(short) else v
        g, size = product(w)
        seen = short @ g  # the products of Aw with each earlier u
        w, g = w - seen @ short, g - seen @ back
        alpha = np.sqrt(max(size - seen @ seen, 0.0))
        scale = 1 / alpha if alpha > tiny else 0.0
        right, short, back = np.vstack([right, v]), np.vstack([short, w * scale]), np.vstack([back, g * scale])
        diagonal.append(alpha if scale else 0.0)
        bidiagonal = np.diag(diagonal) + np.diag(above, 1)
        full = len(right) == dims
        if not full:
            v, beta = unit(back[-1], tiny)
        if full or len(right) >= wanted:
            left, values, turned = np.linalg.svd(bidiagonal)
            still = beta * np.abs(left[-1, :wanted]).max() > 4 * EPSILON * values[0]
            outside = total - (bidiagonal ** 2).sum()
            if full or not still and outside < values[wanted - 1] ** 2:
                return (turned @ right)[:wanted], values[:wanted] ** 2
        above.append(beta)


def fit_whitening(grid: DataFrame, components: int = COMPONENTS) -> dict[int, Whitening]:
    """A whitening by length of vector; grid: `x`, an array<long> from `on_grid`."""
    distinct = stored(grid.where("size(x) > 0").select("x").distinct(), "distinct-vectors")
    sums: dict[int, list[tuple[int, int, int]]] = {}
    per_entry = distinct.select(F.size("x").alias("dims"), F.posexplode("x").alias("at", "x"))
    for dims, *entry in per_entry.groupBy("dims", "at").agg(F.sum("x"), F.count(F.lit(1))).collect():  # a row an entry
        sums.setdefault(dims, []).append(tuple(entry))
    models = {}
    for dims, entries in sums.items():
        vectors = distinct.where(F.size("x") == dims)
        start = Whitening(entries[0][2], np.array([s for _, s, _ in sorted(entries)]), np.eye(dims), np.ones(dims), 0.0)
        models[dims] = _fit_one_length(vectors, start, min(components, dims))
    return models


def _fit_one_length(vectors: DataFrame, start: Whitening, wanted: int) -> Whitening:
    n, dims = start.n, len(start.sums)
    total = _summed(vectors, lambda x: (start.centred(x) ** 2).sum(keepdims=True).reshape(1))[0] / n

    def product(w: np.ndarray) -> tuple[np.ndarray, float]:
        def work(x):
            x = start.centred(x)
            u = x @ w
            return np.append(u @ x, u @ u)

        found = _summed(vectors, work) / n
        return found[:-1], found[-1]

    found, variances = principal_components(product, dims, total, wanted) if total else (np.empty((0, dims)), np.empty(0))
    some = variances > dims * EPSILON * total
    found = found[some] * np.sign(found[some][np.arange(some.sum()), np.abs(found[some]).argmax(1)])[:, None]
    model = Whitening(n, start.sums, found, variances[some], total)
    if not some.any():
        return model
    # The fitted vectors have mean 0, so their products are the whitened covariance.
    covariance = _summed(vectors, lambda x: (model.whiten(x).T @ model.whiten(x)).reshape(-1)) / n
    error = np.abs(covariance.reshape(len(found), -1) - np.eye(len(found))).max()
    return Whitening(n, start.sums, found, variances[some], total, float(error))


def whiten(vectors: DataFrame, models: dict[int, Whitening]) -> DataFrame:
    """Add `whitened` and `deviation`, n^2 times the squared distance from the mean, to vectors (x, ...) on the grid.

    Input columns of these names are replaced.
    """
    vectors = vectors.drop("whitened", "deviation").where(F.size("x").isin([*models]))
    fields = T.StructType([*vectors.schema, T.StructField("whitened", T.ArrayType(T.DoubleType())),
                           T.StructField("deviation", T.LongType())])

    def run(batches):
        for batch in batches:
            lengths = batch.column("x").value_lengths().to_numpy()
            for dims in np.unique(lengths).tolist():
                same = batch.filter(pa.array(lengths == dims))
                for at in range(0, same.num_rows, ROWS):
                    part = same.slice(at, ROWS)
                    x, model = _matrix(part.column("x")), models[dims]
                    yield pa.RecordBatch.from_arrays(
                        [*part.columns, pa.array([*model.whiten(x)], pa.list_(pa.float64())), model.deviations(x)],
                        names=fields.names)

    return vectors.mapInArrow(run, fields)


def run_whiten_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The leading whitened components of every usable embedding, a row each, with how well the fit worked."""
    grid = read_table(spark, tables_dir, "embeddings").select("vec_id", on_grid(F.col("embedding")).alias("x"))
    models = fit_whitening(grid)
    fitted = [(dims, k, m.n, float(e / m.total_variance), m.identity_error)
              for dims, m in models.items() for k, e in enumerate(m.variances)]
    about = spark.createDataFrame(fitted, "dims int, k int, n long, explained double, identity_error double")
    return (whiten(grid, models).select("vec_id", F.size("x").alias("dims"), "deviation", F.posexplode("whitened").alias("k", "whitened"))
            .join(F.broadcast(about), ["dims", "k"])  # at most 16 rows a length
            .select("vec_id", (F.col("k") + 1).alias("component"), "n", "deviation", "whitened", "explained", "identity_error"))
