"""Whitening of embeddings by an eigendecomposition that grows row by row.

Each partition starts with an empty spectrum and applies rank-one updates: the
new eigenvalues solve the secular equation, and directions that a row does not
touch, or that share an eigenvalue, are deflated first. A batch of rows is centred
and reduced by QR to no more rows than dimensions, which have the same scatter. The
partitions' spectra are then combined by further rank-one updates. Lastly, a
distributed Rayleigh-Ritz step measures the scatter along the directions found and
turns them to the eigenvectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelane.llm.staging import staged

EPS = np.finfo(np.float64).eps
# Halvings of the range that holds an eigenvalue.
HALVINGS = 64
# Partial results combined by one task at most, before the last task combines those that remain.
GROUPS = 64
# Entries at or above this size count as not finite.
LARGEST = 2.0**40


def deflate(values: np.ndarray, vectors: np.ndarray, weights: np.ndarray, tiny: float) -> np.ndarray:
    """Turn directions with equal eigenvalues so that one of them takes all weight; where weight is left."""
    for i in np.flatnonzero(np.diff(values) <= tiny):
        size = np.hypot(weights[i], weights[i + 1])
        if size > 0:
            c, s = weights[i + 1] / size, weights[i] / size
            vectors[:, [i, i + 1]] = vectors[:, [i, i + 1]] @ np.array([[c, s], [-s, c]])
            weights[i], weights[i + 1] = 0.0, size
    return np.flatnonzero(weights**2 > tiny * EPS)


def add_row(values: np.ndarray, vectors: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Spectrum of a scatter matrix after ``row`` is added to it.

    ``values`` ascend; column ``i`` of ``vectors`` belongs to ``values[i]``.
    """
    vectors, weights = vectors.copy(), row @ vectors
    live = deflate(values, vectors, weights, 8 * EPS * (values[-1] + weights @ weights))
    if not len(live):
        return values, vectors
    pole, square = values[live], weights[live] ** 2
    # Each new eigenvalue lies between a pole and the next; it is measured from the nearer one.
    gap = np.append(np.diff(pole), square.sum())
    slope = lambda away, shift: 1 + (square[:, None] / (away - shift)).sum(axis=0)
    away = pole[:, None] - pole[None, :]
    near = slope(away, gap / 2) > 0
    near[-1] = True
    base = np.where(near, pole, pole + gap)
    away = pole[:, None] - np.where(near, pole, np.append(pole[1:], 0.0))[None, :]
    low, high = np.where(near, 0.0, -gap / 2), np.where(near, gap / 2, 0.0)
    high[-1] = gap[-1]
    for _ in range(HALVINGS):
        middle = (low + high) / 2
        above = slope(away, middle) > 0
        low, high = np.where(above, low, middle), np.where(above, middle, high)
    shift = (low + high) / 2
    away -= shift  # old minus new eigenvalues
    # Weights for which the new eigenvalues are exact keep the eigenvectors orthogonal.
    count = len(live)
    k, i = np.meshgrid(np.arange(count), np.arange(count))
    other = np.where(k < i, k, np.minimum(k + 1, count - 1))
    apart = np.where((k == count - 1) & (k >= i), 1.0, pole[other] - pole[i])
    exact = np.sqrt(np.abs(np.prod(-away / apart, axis=1))) * np.sign(weights[live])
    turn = exact[:, None] / away
    vectors[:, live] = vectors[:, live] @ (turn / np.linalg.norm(turn, axis=0))
    values = values.copy()
    values[live] = base + shift
    order = np.argsort(values, kind="stable")
    return values[order], vectors[:, order]


class Spectrum:
    """Number of vectors, their exact sums, and the spectrum of their centred scatter."""

    def __init__(self, width: int):
        self.n, self.sums, self.values, self.vectors = 0, np.zeros(width, np.int64), np.zeros(width), np.eye(width)

    def absorb(self, n: int, sums: np.ndarray, rows: np.ndarray) -> None:
        """Add ``n`` vectors with these sums; ``rows`` have the scatter around their mean."""
        if self.n and n:
            moved = sums / n - self.sums / self.n
            rows = np.vstack([rows, moved * np.sqrt(self.n / (self.n + n) * n)])
        for row in rows:
            self.values, self.vectors = add_row(self.values, self.vectors, row)
        self.n, self.sums = self.n + n, self.sums + sums

    def absorb_vectors(self, x: np.ndarray) -> None:
        sums = x.sum(axis=0)
        self.absorb(len(x), sums, np.linalg.qr((len(x) * x - sums) / len(x), "r"))

    def rows(self) -> np.ndarray:
        """Rows with this spectrum's scatter."""
        return np.sqrt(np.maximum(self.values, 0))[:, None] * self.vectors.T


def matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, width)


def combine(parts: DataFrame, merge: Callable[[pd.DataFrame], pd.DataFrame]) -> pd.Series:
    """Merge partial results in two steps; each has the size of one, whatever the number of rows behind it."""
    for groups in (GROUPS, 1):
        parts = parts.groupBy(F.pmod("part", F.lit(groups)).alias("part")).applyInPandas(merge, parts.schema)
    return parts.toPandas().iloc[0]


def fit_spectrum(fit: DataFrame, width: int) -> Spectrum:
    """Spectrum of all vectors ``x`` of ``fit``."""
    schema = "part long, n long, sums array<long>, values array<double>, vectors array<double>"

    def as_row(part: int, s: Spectrum) -> pd.DataFrame:
        return pd.DataFrame({"part": [part], "n": [s.n], "sums": [s.sums], "values": [s.values], "vectors": [s.vectors.ravel()]})

    def read(row) -> Spectrum:
        s = Spectrum(width)
        s.n, s.sums, s.values, s.vectors = int(row.n), np.array(row.sums), np.array(row["values"]), np.array(row.vectors).reshape(width, width)
        return s

    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spectrum, part = Spectrum(width), 0
        for batch in batches:
            part = batch.column("part")[0].as_py()
            spectrum.absorb_vectors(matrix(batch.column("x"), width))
        if spectrum.n:
            yield pa.RecordBatch.from_pandas(as_row(part, spectrum), preserve_index=False)

    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        total = Spectrum(width)
        for _, row in rows.iterrows():
            one = read(row)
            total.absorb(one.n, one.sums, one.rows())
        return as_row(int(rows["part"].iloc[0]), total)

    return read(combine(fit.select(F.spark_partition_id().cast("long").alias("part"), "x").mapInArrow(grow, schema), merge))


def measured_scatter(fit: DataFrame, n: int, sums: np.ndarray, directions: np.ndarray) -> np.ndarray:
    """Covariance of all vectors ``x`` of ``fit`` along ``directions`` (columns)."""
    width, count = directions.shape

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, part = np.zeros((count, count)), None
        for batch in batches:
            part = batch.column("part")[0].as_py()
            along = (n * matrix(batch.column("x"), width) - sums) / n @ directions
            total += along.T @ along
        if part is not None:
            yield pa.RecordBatch.from_arrays([pa.array([part]), pa.array([total.ravel().tolist()])], ["part", "scatter"])

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"part": rows["part"].iloc[:1], "scatter": [np.sum(rows["scatter"].tolist(), axis=0)]})

    parts = fit.select(F.spark_partition_id().cast("long").alias("part"), "x").mapInArrow(project, "part long, scatter array<double>")
    return np.array(combine(parts, add).scatter).reshape(count, count) / n


def on_grid(vectors: DataFrame, vector_column: str, scale: int, offset: int) -> DataFrame:
    """Rows with a usable vector, and ``x``: its entries times ``scale``, rounded down, plus ``offset``."""
    entries = F.col(vector_column).cast("array<double>")
    usable = vectors.where((F.size(entries) > 0) & F.forall(entries, lambda c: F.coalesce(F.abs(c) < LARGEST, F.lit(False))))
    return usable.withColumn("x", F.transform(entries, lambda c: F.floor(c * scale).cast("long") + offset))


def whiten(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", components: int = 16, scale: int = 64, offset: int = 1_000_000) -> DataFrame:
    """One row per vector and component, of the ``components`` that explain most.

    Vectors are put on a grid (``on_grid``), so that sums are exact and repeated
    vectors are recognised; the fit counts each distinct one once. ``whitened`` is
    the centred vector along the component over the component's standard deviation.
    ``n`` is the number of distinct vectors, ``deviation`` the sum of squares of ``n`` times the vector minus
    the sums (NULL beyond a long), ``explained`` the component's share of all variance, and ``identity_error``
    the largest difference between the whitened vectors' measured covariance and the identity.

    Left out: vectors that are NULL, empty, of another length than most, or hold an entry that is NULL, not
    finite or 2^40 and more; components without variance, hence all of them if no two vectors differ. Rows that share an id are results each.
    """
    rows = on_grid(vectors.select(F.col(id_column).alias("id"), F.col(vector_column).alias("vector")), "vector", scale, offset).select("id", "x")
    out = T.StructType([T.StructField(id_column, rows.schema["id"].dataType), *T._parse_datatype_string(
        "component int, n long, deviation long, whitened double, explained double, identity_error double").fields])
    distinct = staged(rows.select("x").distinct(), "distinct-vectors")
    widths = distinct.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    if widths is None:
        return vectors.sparkSession.createDataFrame([], out)
    width = widths["width"]
    fit, rows = distinct.where(F.size("x") == width), rows.where(F.size("x") == width)

    spectrum = fit_spectrum(fit, width)
    n, sums = spectrum.n, spectrum.sums
    values, turn = np.linalg.eigh(measured_scatter(fit, n, sums, spectrum.vectors))
    filled = [i for i in np.argsort(-values)[:components] if values[i] > width * EPS * values[-1] and values[i] > 0]
    if not filled:
        return vectors.sparkSession.createDataFrame([], out)
    axes = (spectrum.vectors @ turn)[:, filled] / np.sqrt(values[filled])
    explained = values[filled] / values.sum()
    error = float(np.abs(measured_scatter(fit, n, sums, axes) - np.eye(len(filled))).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            apart = n * matrix(batch.column("x"), width) - sums
            squares = np.square(apart, dtype=np.float64).sum(axis=1)
            deviation = pa.array(np.square(apart).sum(axis=1), mask=squares >= 2.0**63)
            each = np.repeat(np.arange(batch.num_rows), len(filled))
            repeated = [np.tile(v, batch.num_rows) for v in (np.arange(1, len(filled) + 1, dtype=np.int32), explained)]
            yield pa.RecordBatch.from_arrays([
                batch.column("id").take(pa.array(each)), pa.array(repeated[0]), pa.array(np.full(len(each), n)), deviation.take(pa.array(each)),
                pa.array((apart / n @ axes).ravel()), pa.array(repeated[1]), pa.array(np.full(len(each), error))], out.names)

    return rows.mapInArrow(project, out)
