"""Whitening through rank-one updates against a plain eigendecomposition, on made-up vectors."""

import numpy as np

from starmold.llm.queries import whitened_embeddings
from starmold.llm.whitening import Spectrum, secular_roots, whiten


def _vectors(n=700, dims=12):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(n, dims)) @ rng.normal(size=(dims, dims)) + 3
    x[100:300] = x[100]  # a large group of copies
    x[:, 4] = 0.25  # no variance
    x[:, 7] = x[:, 2]  # says nothing new
    return x


def test_secular_roots_lie_between_the_poles():
    rng = np.random.default_rng(2)
    poles = np.sort(np.append(rng.uniform(0, 10, 20), [5, 5 + 1e-9]))
    weights = np.append(rng.uniform(0, 1, 20), [1e-12, 1e3])
    away = secular_roots(poles, weights)
    roots = poles - np.diagonal(away)
    expected = np.linalg.eigvalsh(np.diag(poles) + np.outer(np.sqrt(weights), np.sqrt(weights)))
    assert np.allclose(roots, expected, rtol=1e-12, atol=1e-10)
    assert (np.diagonal(away) < 0).all() and (away[np.arange(21), np.arange(1, 22)] > 0).all()


def test_spectra_join_to_that_of_all_vectors():
    x = np.floor(64 * _vectors()) + 1_000_000
    parts = []
    for rows in (x[:1], x[1:250], x[250:]):
        parts.append(Spectrum.empty(x.shape[1]))
        for row in rows:
            parts[-1].add(row.astype(np.int64))
    for other in parts[1:]:
        parts[0].join(other)
    off = x - x.mean(axis=0)
    assert np.allclose(parts[0].values, np.linalg.eigvalsh(off.T @ off), rtol=1e-9, atol=1e-3)
    assert np.allclose((parts[0].vectors * parts[0].values) @ parts[0].vectors.T, off.T @ off, rtol=1e-9, atol=1e-3)
    assert parts[0].sums.tolist() == x.sum(axis=0).tolist()


def test_whitened_table_matches_a_plain_decomposition(spark, tmp_path):
    x = _vectors().astype(np.float32)
    odd = [(1000, None), (1001, []), (1002, [1.0] * 11), (1003, [None, *[1.0] * 11]), (1004, [float("nan")] * 12), (1005, [float("-inf"), *[1.0] * 11])]
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    spark.createDataFrame(rows + odd + [(5, rows[5][1]), (None, rows[6][1])], "vec_id long, embedding array<float>").repartition(40).write.parquet(f"{tmp_path}/embeddings.parquet")
    found = whitened_embeddings(spark, str(tmp_path)).toPandas()
    assert list(found.columns) == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    whole = np.floor(64 * np.concatenate([x, x[5:7]]).astype(float)).astype(int) + 1_000_000
    n, sums = len(whole), whole.sum(axis=0)
    values, vectors = np.linalg.eigh(np.cov(whole.T, bias=True))
    values, vectors = values[::-1][:10], vectors[:, ::-1][:, :10]
    assert len(found) == n * 10 and set(found.n) == {n} and found.identity_error.nunique() == 1 and found.identity_error[0] < 1e-9
    white = (whole - sums / n) @ vectors / np.sqrt(values)
    table = found[found.vec_id.notna() & (found.vec_id != 5)].pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    expected = np.delete(white[:700], 5, axis=0)
    signs = np.sign((table * expected).sum(axis=0))
    assert np.allclose(table, expected * signs, atol=1e-8)
    assert np.allclose(found.groupby("component").explained.first(), values / np.trace(np.cov(whole.T, bias=True)), rtol=1e-9)
    exact = {i: int(((n * whole[i] - sums) ** 2).sum()) for i in range(700)}
    assert all(exact[int(i)] == d for i, d in found[found.vec_id.notna()][["vec_id", "deviation"]].drop_duplicates().itertuples(index=False))


def test_tables_without_components(spark):
    schema = "vec_id long, embedding array<double>"
    none, model = whiten(spark.createDataFrame([(1, None)], schema))
    assert none.count() == 0 and model is None
    rows, model = whiten(spark.createDataFrame([(i, [1.0, 2.0]) for i in range(4)], schema))
    assert [(int(r.deviation), r.whitened) for r in rows.collect()] == [(0, [])] * 4 and model.count == 4


def test_deviation_beyond_64_bits(spark):
    rows, _ = whiten(spark.createDataFrame([(0, [1e9]), (1, [-1e9]), (2, [0.0])], "vec_id long, embedding array<double>"))
    assert sorted(int(r.deviation) for r in rows.collect()) == [0, (3 * 64 * 10 ** 9) ** 2, (3 * 64 * 10 ** 9) ** 2]
