"""Whitened embeddings: uncorrelated components of equal variance.

Entries are first put on a grid of ``1 / GRID``, which makes counts, sums and distances exact.
Each distinct grid vector counts once, so copies don't bend the components.

Every task keeps the spectrum of its own vectors current by one rank-one update for each
vector (see ``spectra``). Spectra are joined a few at a time, by more such updates, until one
is left. Its directions are nearly those sought; a last pass over the vectors measures their
covariance in these directions and corrects them (Rayleigh-Ritz). What tasks hold and hand on
depends on the vectors' length only, never on their number.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltlens.llm.spectra import Spectrum
from voltlens.llm.storage import read_corpus_table, written

GRID = 256
COMPONENTS = 4
#: An update takes about a millisecond, so these make a task of some seconds.
VECTORS_PER_TASK = 8192
#: Spectra joined by one task.
JOINED_TOGETHER = 8
#: Directions with less than this share of the variance are rounding errors.
LEAST_SHARE = 1e-12

SPECTRUM = "id bigint, n bigint, mean array<double>, values array<double>, vectors array<double>"


def usable(vector: str | Column) -> Column:
    """True for vectors that exist and hold finite numbers only."""
    return F.coalesce(
        F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))), F.lit(False)
    )


def on_grid(vector: str | Column, size: int) -> Column:
    """The vector's entries as whole numbers of grid steps; missing entries at its end are 0."""
    steps = F.transform(vector, lambda c: F.floor(c.cast("double") * GRID).cast("long"))
    return F.concat(steps, F.array_repeat(F.lit(0).cast("long"), F.lit(size) - F.size(steps)))


def _matrices(batches: Iterator[pa.RecordBatch], column: int, size: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Batches with their column of vectors as a matrix of 64-bit integers."""
    for batch in batches:
        if len(batch):
            yield batch, batch.column(column).flatten().to_numpy(zero_copy_only=False).reshape(len(batch), size)


def _row(at: int, spectrum: Spectrum) -> pa.RecordBatch:
    columns = [at, spectrum.n, spectrum.mean, spectrum.values, spectrum.vectors.ravel()]
    names = ["id", "n", "mean", "values", "vectors"]
    kinds = [pa.int64(), pa.int64(), *[pa.list_(pa.float64())] * 3]
    return pa.RecordBatch.from_arrays([pa.array([c], k) for c, k in zip(columns, kinds)], names)


def _spectrum(row) -> Spectrum:
    """A spectrum from a row of a table of them."""
    mean, values = np.array(row["mean"], float), np.array(row["values"], float)
    return Spectrum(row["n"], mean, values, np.array(row["vectors"], float).reshape(len(mean), len(values)))


def spectrum_of(fit: DataFrame, size: int) -> Spectrum:
    """Spectrum of all vectors in the only column of ``fit``, each of ``size`` whole numbers."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Spectrum.empty(size)
        for _, vectors in _matrices(batches, 0, size):
            for x in vectors.astype(float):
                found.add(x)
        if found.n:
            yield _row(TaskContext.get().partitionId(), found)

    def join(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, at = Spectrum.empty(size), 0
        for row in (r for batch in rows for r in batch.to_pylist()):
            found.join(_spectrum(row))
            at = row["id"] // JOINED_TOGETHER
        yield _row(at, found)

    spread = fit.repartition(fit.count() // VECTORS_PER_TASK + 1)
    spectra = written(spread.mapInArrow(measure, SPECTRUM), "spectra")
    while spectra.count() > 1:
        together = F.expr(f"id div {JOINED_TOGETHER}")
        spectra = written(spectra.groupBy(together).applyInArrow(join, SPECTRUM), "spectra")
    row = spectra.first()
    return _spectrum(row) if row else Spectrum.empty(size)


def _centred(x: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """``n * x - sums``, exact: as 64-bit integers, or as Python's where those could overflow."""
    largest = n * float(np.abs(x).max(initial=0)) + max(map(abs, sums.tolist()), default=0)
    if largest**2 * len(sums) < 2**62:
        return n * x - sums.astype(np.int64)
    return n * x.astype(object) - sums


def _covariance_along(fit: DataFrame, n: int, sums: np.ndarray, directions: np.ndarray) -> np.ndarray:
    """Covariance of the vectors' coordinates along ``directions`` (columns)."""
    size, k = directions.shape

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((k, k))
        for _, x in _matrices(batches, 0, size):
            along = _centred(x, n, sums).astype(float) / n @ directions
            total += along.T @ along
        yield pa.RecordBatch.from_pydict({"at": np.arange(k * k), "value": total.ravel()})

    entries = fit.mapInArrow(products, "at bigint, value double").groupBy("at").agg(F.sum("value").alias("value"))
    found = np.zeros(k * k)
    for row in entries.collect():  # as many as the matrix has entries
        found[row["at"]] = row["value"]
    return found.reshape(k, k) / n


@dataclass
class Whitening:
    """What :func:`fit_whitening` learned from the ``n`` distinct vectors in ``fitted(x)``.

    ``axes`` has a column for each component, already divided by its standard deviation;
    ``explained`` is each component's share of the variance.
    """

    fitted: DataFrame
    n: int
    sums: np.ndarray
    axes: np.ndarray
    explained: np.ndarray


def fit_whitening(vectors: DataFrame, size: int, components: int = COMPONENTS) -> Whitening:
    """Learn the whitening of the distinct vectors in ``vectors(x array<bigint>)``.

    There are fewer components than asked for if the vectors vary in fewer directions, and
    none for an empty table or a single vector.
    """
    totals = (
        vectors.select(F.posexplode("x").alias("at", "x")).groupBy("at")
        .agg(F.sum(F.col("x").cast("decimal(38,0)")).alias("total"))
    )
    sums = np.zeros(size, object)
    for row in totals.collect():  # one row per entry of a vector
        sums[row["at"]] = int(row["total"])
    near = spectrum_of(vectors, size)
    if not len(near.values):
        return Whitening(vectors, near.n, sums, np.zeros((size, 0)), np.zeros(0))
    directions = np.linalg.qr(near.vectors)[0]
    values, turned = np.linalg.eigh(_covariance_along(vectors, near.n, sums, directions))
    kept = [i for i in np.argsort(-values)[:components] if values[i] > LEAST_SHARE * values.sum()]
    axes = directions @ turned[:, kept] / np.sqrt(values[kept])
    return Whitening(vectors, near.n, sums, axes, values[kept] / values.sum())


def _whiten(model: Whitening) -> Callable:
    """For mapInArrow: the first column of vectors replaced by ``deviation`` and ``whitened``."""
    n, sums, axes = model.n, model.sums, model.axes

    def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, x in _matrices(batches, 0, len(sums)):
            apart = _centred(x, n, sums)
            deviation = [d if d < 2**63 else None for d in (apart * apart).sum(axis=1).tolist()]
            whitened = apart.astype(float) / n @ axes
            columns = [pa.array(deviation, pa.int64()), pa.array(list(whitened), pa.list_(pa.float64()))]
            yield pa.RecordBatch.from_arrays(
                [*columns, *batch.columns[1:]], ["deviation", "whitened", *batch.schema.names[1:]]
            )

    return whiten


def whiten_embeddings(
    rows: DataFrame, vector: str = "embedding", components: int = COMPONENTS
) -> tuple[DataFrame, Whitening]:
    """``(row, deviation, whitened)`` for every usable row, and the fitted whitening.

    ``row`` has all columns of the input row but the vector. ``whitened`` has an entry for each
    component. ``deviation`` is the squared distance from the mean of the distinct vectors,
    times their squared number, in grid steps; NULL beyond 64 bits.

    Rows without a vector, or with a NULL or non-finite entry, are left out. Shorter vectors
    count as ending in zeros. An empty table gives an empty result.
    """
    good = rows.filter(usable(vector))
    size = good.agg(F.max(F.size(vector))).first()[0] or 0
    good = good.select(on_grid(vector, size).alias("x"), F.struct(*[c for c in rows.columns if c != vector]).alias("row"))
    distinct = written(good.select("x").distinct(), "distinct_vectors")
    model = fit_whitening(distinct, size, components)
    schema = good.select(F.lit(None).cast("long").alias("deviation"), F.array(F.lit(0.0)).alias("whitened"), "row").schema
    return good.mapInArrow(_whiten(model), schema).select("row", "deviation", "whitened"), model


def identity_error(model: Whitening) -> float:
    """Largest difference between the covariance of whitened distinct vectors and the identity.

    Computed from the whitened values themselves, apart from the fit.
    """
    k = model.axes.shape[1]
    whitened = model.fitted.mapInArrow(_whiten(model), "deviation bigint, whitened array<double>")
    entries = [
        F.abs(F.covar_pop(F.col("whitened")[i], F.col("whitened")[j]) - float(i == j)) for i in range(k) for j in range(i, k)
    ]
    return whitened.agg(F.greatest(*entries, F.lit(0.0), F.lit(0.0))).first()[0]


def whitened_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first components of every embedding, one row each, with measures of the fit."""
    rows = read_corpus_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    whitened, model = whiten_embeddings(rows)
    error = identity_error(model)
    parts = whitened.select("row.vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    explained = F.array(*[F.lit(float(e)) for e in model.explained] or [F.lit(0.0)])
    return parts.select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(explained, F.col("at")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )
