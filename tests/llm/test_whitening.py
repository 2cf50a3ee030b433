"""Whitening against a dense solver."""

import numpy as np
from pyspark.sql import functions as F

from daylake.llm import whitening


def test_components_of_a_matrix_with_equal_singular_values():
    g = np.random.default_rng(0)
    turned = np.linalg.qr(g.standard_normal((500, 12)))[0] * [3, 3, 3, 2, 2, 1, 1, 1, 1, 1, 0, 0]
    found, squares = whitening.principal_components(lambda w: (turned.T @ (turned @ w), ((turned @ w) ** 2).sum()),
                                                    12, (turned ** 2).sum(), 12)
    assert np.allclose(squares, [9, 9, 9, 4, 4, 1, 1, 1, 1, 1, 0, 0], atol=1e-12)
    assert np.allclose(turned.T @ turned @ found.T, found.T * squares, atol=1e-12)


def test_whitened_vectors_equal_a_dense_solution(spark, scratch):
    g = np.random.default_rng(1)
    v = g.standard_normal((400, 20)) * np.geomspace(3, 0.1, 20)
    v = np.concatenate([v, v[:50]])
    rows = [(i, x.tolist()) for i, x in enumerate(v)]
    rows += [(900, None), (901, [None] * 20), (902, [float("nan")] * 20), (903, [float("inf")] * 20), (904, []),
             (905, [1e300] * 20), (910, [1.0, 2.0]), (911, [1.0, 4.0]), (920, [5.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    table.write.parquet(f"{scratch}/embeddings.parquet")
    out = whitening.run_whiten_embeddings(spark, scratch).toPandas()

    x = np.floor(64 * v).astype(np.int64) + 1_000_000
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(0)
    values, turned = np.linalg.eigh(np.cov((fit - 1_000_000).T, bias=True))
    expected = (x - sums / n) @ turned[:, :-17:-1] / np.sqrt(values[:-17:-1])
    long = out[out.vec_id < 900]
    got = long.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    assert np.allclose(np.abs(got), np.abs(expected), atol=1e-8) and (long.n == n).all()
    assert np.allclose(long.sort_values("component").explained.to_numpy()[::len(v)], values[:-17:-1] / values.sum())
    exact = ((n * x - sums) ** 2).sum(1)
    assert (long[long.component == 1].sort_values("vec_id").deviation == exact).all() and out.identity_error.max() < 1e-9
    short = out[out.vec_id >= 900].sort_values("vec_id")
    assert list(short.vec_id) == [910, 911] and np.allclose(short.whitened.abs(), 1) and (short.deviation == 128 ** 2).all()


def test_no_vectors_give_no_rows(spark):
    grid = spark.createDataFrame([], "vec_id long, embedding array<float>").withColumn("x", whitening.on_grid(F.col("embedding")))
    assert whitening.whiten(grid, whitening.fit_whitening(grid)).count() == 0
