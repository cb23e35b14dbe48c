import numpy as np
import pytest

from voltlens.llm import whitening
from voltlens.llm.spectra import Spectrum

SCHEMA = "vec_id bigint, embedding array<float>, x int, deviation string"


@pytest.mark.parametrize("shape", ["normal", "signs", "flat", "few"])
def test_spectrum_matches_the_scatter_matrix(shape):
    """One vector at a time, in two halves that are joined; equal and vanishing eigenvalues included."""
    rng = np.random.default_rng(2)
    x = rng.normal(size=(3 if shape == "few" else 400, 12)) * 100
    if shape == "signs":
        x = np.sign(x)
    if shape == "flat":
        x[:, 4:] = x[:, :1]
    halves = [Spectrum.empty(12), Spectrum.empty(12)]
    for i, row in enumerate(x):
        halves[i % 2].add(row)
    found = halves[0]
    found.join(halves[1])
    apart = x - x.mean(axis=0)
    scatter = apart.T @ apart
    assert found.n == len(x) and np.allclose(found.mean, x.mean(axis=0))
    assert np.allclose(found.vectors * found.values @ found.vectors.T, scatter, atol=1e-11 * np.trace(scatter))
    assert np.allclose(found.vectors.T @ found.vectors, np.eye(len(found.values)), atol=1e-12)


def embeddings(spark, vectors):
    rows = [(i, None if v is None else list(map(float, v)), 1, "d") for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_whitening_matches_numpy(spark, monkeypatch):
    monkeypatch.setattr(whitening, "VECTORS_PER_TASK", 20)  # many spectra, joined in two rounds
    rng = np.random.default_rng(4)
    vectors = (rng.normal(size=(500, 6)) * [3, 2, 1.5, 1, 0.5, 0.1]).astype(np.float32)
    vectors[100:300] = vectors[0]
    odd = [None, [1, float("nan"), 0, 0, 0, 0], [float("inf")] * 6, vectors[5][:3]]
    whitened, model = whitening.whiten_embeddings(embeddings(spark, [*vectors, *odd]))
    found = {r.row.vec_id: r for r in whitened.collect()}
    assert sorted(found) == [*range(500), 503]

    steps = np.floor(256 * np.vstack([vectors, [*vectors[5][:3], 0, 0, 0]]).astype(float)).astype(int)
    fit = np.unique(steps, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    values, axes = values[::-1][:4], axes[:, ::-1][:, :4]
    want = (steps - sums / n) @ axes / np.sqrt(values)
    got = np.array([found[i].whitened for i in sorted(found)])
    assert np.allclose(got * np.sign((got * want).sum(axis=0)), want, atol=1e-9)
    assert [found[i].deviation for i in sorted(found)] == ((n * steps - sums) ** 2).sum(axis=1).tolist()
    assert model.n == n and np.allclose(model.explained, values / np.trace(np.cov(fit.T, bias=True)))
    assert whitening.identity_error(model) < 1e-9


def test_tables_without_variance(spark):
    for vectors in ([], [None], [[1, 2]], [[1, 2]] * 5, [[]]):
        whitened, model = whitening.whiten_embeddings(embeddings(spark, vectors))
        assert [r.whitened for r in whitened.collect()] == [[]] * sum(v is not None for v in vectors)
        assert whitening.identity_error(model) == 0
    whitened, _ = whitening.whiten_embeddings(embeddings(spark, [[0, 0, 0], [1, 1, 0], [1, 1, 0]]))
    assert sorted(round(r.whitened[0], 9) ** 2 for r in whitened.collect()) == [1, 1, 1]


def test_distances_beyond_64_bits(spark):
    whitened, _ = whitening.whiten_embeddings(embeddings(spark, [[0, 1], [2.0**40, 1], [1, 1]]))
    assert {r.row.vec_id: r.deviation for r in whitened.collect()} == {0: None, 1: None, 2: None}
