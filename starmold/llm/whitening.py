"""Whitening of embeddings: uncorrelated components of unit variance, largest variance first.

The covariance matrix is never built to be decomposed. Each partition keeps the eigenvectors and
eigenvalues of the vectors read so far and updates them for every vector: centred on the running
mean, a vector changes the scatter by a rank of one, and the new eigenvalues are the roots of a
secular equation. The partitions' spectra are then joined in groups, and groups of groups, by one
such update for each eigenvector. A last distributed pass projects all vectors, centred on the exact
mean, onto the joint eigenvectors and solves the small eigenproblem that is left there (Rayleigh-Ritz),
which takes out the rounding errors of the updates.

Entries are first turned into whole numbers, floor(scale * entry) + shift, so that sums are exact.
Vectors take no part if they are null or empty, hold null or non-finite entries or such beyond 2^40
after scaling, or if their length isn't the commonest (the greatest of several). Every other row gives
one row, also without an id or when it repeats another. Components without variance can't be scaled
and are left out, so equal vectors alone have none. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmold.session import scratch_path

#: Spectra that one task joins at a time.
FAN_IN = 16

#: Eigenvalues below this share of the largest count as no variance.
NO_VARIANCE = 1e-12


def secular_roots(poles: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Every pole (column) less every root (row) of 1 + sum(weights / (poles - root)) = 0.

    The poles rise and the weights are above 0, so one root lies above each pole and below the
    next. A root is sought as its distance from the nearer of the two, which keeps the differences
    exact. Each step solves a model of the sum by these two poles and a constant, or else halves
    the range.
    """
    n = len(poles)
    own = np.arange(n)
    top = poles[-1] + weights.sum()
    upper = np.append(poles[1:], top)
    middle = (poles + upper) / 2
    below_middle = (1 + (weights / (poles - middle[:, None])).sum(axis=1) >= 0) | (own == n - 1)
    near = np.where(below_middle, own, np.minimum(own + 1, n - 1))
    gap = poles - poles[near][:, None]
    low = np.where(below_middle, 0.0, middle - upper)
    high = np.where(below_middle, np.where(own == n - 1, upper, middle) - poles, 0.0)
    to_upper = upper - poles[near]
    found, left = np.zeros(n), own  # roots still sought, by number
    x = (low + high) / 2
    for step in range(200):
        away = gap[left] - x[:, None]
        terms = weights / away
        value = 1 + terms.sum(axis=1)
        done = (np.abs(value) <= 1e-15 * n * (1 + np.abs(terms).sum(axis=1))) | (high - low <= 4e-16 * np.abs(x))
        found[left] = x
        if done.all():
            break
        keep = np.flatnonzero(~done)
        left, x, value, away, terms = left[keep], x[keep], value[keep], away[keep], terms[keep]
        low, high = np.where(value < 0, x, low[keep]), np.where(value < 0, high[keep], x)
        # constant + p / (below - d) + q / (above - d) = 0 has the step d that leads to the model's root.
        slopes = terms / away
        lower = (slopes * (own <= left[:, None])).sum(axis=1)
        higher = slopes.sum(axis=1) - lower
        below, above = away[np.arange(len(left)), left], to_upper[left] - x
        constant = value - below * lower - above * higher
        p, q = below ** 2 * lower, above ** 2 * higher
        half = (constant * (below + above) + p + q) / 2
        rest = constant * below * above + p * above + q * below
        with np.errstate(all="ignore"):
            root = np.sqrt(np.maximum(half ** 2 - constant * rest, 0))
            new = x + np.where(half > 0, rest / (half + root), (half - root) / constant)
        x = np.where((new > low) & (new < high) & (step % 8 < 7), new, (low + high) / 2)
    return gap - found[:, None]


@dataclass
class Spectrum:
    """Eigenvalues (rising) and eigenvectors (columns) of the scatter of ``count`` vectors around their mean."""

    count: int
    sums: np.ndarray
    mean: np.ndarray
    values: np.ndarray
    vectors: np.ndarray

    @classmethod
    def empty(cls, dims: int) -> Spectrum:
        return cls(0, np.zeros(dims, np.int64), np.zeros(dims), np.zeros(dims), np.eye(dims))

    def update(self, vector: np.ndarray, weight: float) -> None:
        """Add ``weight`` times the outer product of ``vector`` with itself to the scatter."""
        z = self.vectors.T @ vector
        scale = max(self.values[-1], weight * (z @ z))
        if scale <= 0 or weight <= 0:
            return
        # Deflation: the eigenvectors of equal eigenvalues are turned so that only one has a part in the vector.
        breaks = np.flatnonzero(np.diff(self.values) > 1e-14 * scale) + 1
        for i, j in zip([0, *breaks], [*breaks, len(z)], strict=True):
            if j - i > 1 and (length := np.linalg.norm(z[i:j])) > 0:
                mirror, turned = z[i:j].copy(), np.zeros(j - i)
                turned[-1] = -np.copysign(length, mirror[-1])
                mirror -= turned
                self.vectors[:, i:j] -= np.outer(self.vectors[:, i:j] @ mirror, mirror * (2 / (mirror @ mirror)))
                z[i:j] = turned
        # Parts too small to change anything leave their eigenvalues as they are.
        moved = np.flatnonzero(weight * z ** 2 > 1e-30 * scale)
        poles = self.values[moved]
        away = secular_roots(poles, weight * z[moved] ** 2)
        # The parts for which these roots are exact; with them the eigenvectors come out at right angles.
        apart = poles[:, None] - poles
        np.fill_diagonal(apart, 1)
        parts = np.copysign(np.sqrt(np.abs(np.prod(away / apart, axis=0))), z[moved])
        turns = parts / away
        turns /= np.linalg.norm(turns, axis=1, keepdims=True)
        self.vectors[:, moved] = self.vectors[:, moved] @ turns.T
        self.values[moved] = poles - np.diagonal(away)
        order = np.argsort(self.values, kind="stable")
        self.values, self.vectors = self.values[order], self.vectors[:, order]

    def add(self, vector: np.ndarray) -> None:
        """Take in one more vector of whole numbers."""
        off = vector - self.mean
        self.sums = self.sums + vector
        self.count += 1
        self.mean = self.mean + off / self.count
        self.update(off, (self.count - 1) / self.count)

    def join(self, other: Spectrum) -> None:
        """Take in all vectors of ``other``: one update for each eigenvector, and one for the way between the means."""
        for value, vector in zip(other.values, other.vectors.T, strict=True):
            self.update(vector, value)
        total = self.count + other.count
        off = other.mean - self.mean
        self.update(off, self.count * other.count / total)
        self.mean, self.sums, self.count = self.mean + off * (other.count / total), self.sums + other.sums, total

    def to_row(self) -> list:
        return [self.count, self.sums.tolist(), self.mean.tolist(), self.values.tolist(), self.vectors.ravel().tolist()]

    @classmethod
    def from_row(cls, count: int, sums: list, mean: list, values: list, vectors: list) -> Spectrum:
        return cls(int(count), np.array(sums, np.int64), np.array(mean), np.array(values), np.array(vectors).reshape(len(mean), -1))


_SPECTRUM = "count long, sums array<long>, mean array<double>, values array<double>, vectors array<double>"


def _whole_numbers(vectors: DataFrame, scale: float, shift: int, id_col: str, vector_col: str) -> DataFrame:
    """(id, x) of the rows that take part."""
    c = F.col(vector_col)
    usable = F.forall(c, lambda e: e.isNotNull() & (F.abs(e.cast("double") * scale) < 2.0 ** 40))
    rows = vectors.where(c.isNotNull() & (F.size(c) > 0) & usable).select(
        F.col(id_col).alias("id"), F.transform(c, lambda e: F.floor(e.cast("double") * scale) + F.lit(shift).cast("long")).alias("x"))
    lengths = rows.groupBy(F.size("x").alias("dims")).count().orderBy(F.desc("count"), F.desc("dims")).head(1)
    return rows.where(F.size("x") == (lengths[0].dims if lengths else 0))


def _matrix(column: pa.Array) -> np.ndarray:
    """The rows of a list column whose lists are equally long."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _joint_spectrum(rows: DataFrame) -> Spectrum | None:
    """The spectrum of all rows, or None if there are none."""
    spark = rows.sparkSession
    path = scratch_path(spark, "spectra")

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = None
        for batch in batches:
            if batch.num_rows:
                x = _matrix(batch.column(0))
                own = own or Spectrum.empty(x.shape[1])
                for vector in x:
                    own.add(vector)
        if own:
            yield pa.RecordBatch.from_pylist([dict(zip(("count", "sums", "mean", "values", "vectors"), own.to_row(), strict=True))])

    def join(group: pd.DataFrame) -> pd.DataFrame:
        first, *others = (Spectrum.from_row(*row) for row in group[["count", "sums", "mean", "values", "vectors"]].itertuples(index=False))
        for other in others:
            first.join(other)
        return pd.DataFrame([first.to_row()], columns=["count", "sums", "mean", "values", "vectors"])

    rows.select("x").mapInArrow(learn, _SPECTRUM).withColumn("part", F.spark_partition_id()).write.parquet(f"{path}/0")
    parts = (spark.read.schema(_SPECTRUM + ", part int").parquet(f"{path}/0").agg(F.max("part")).first()[0] or 0) + 1
    level = 0
    while parts > 1:
        parts, level = -(-parts // FAN_IN), level + 1
        group = F.floor(F.col("part") / FAN_IN).cast("int")
        with_part = lambda key, group: join(group).assign(part=key[0])
        (spark.read.schema(_SPECTRUM + ", part int").parquet(f"{path}/{level - 1}").withColumn("group", group).groupBy("group")
         .applyInPandas(with_part, _SPECTRUM + ", part int").write.parquet(f"{path}/{level}"))
    found = spark.read.schema(_SPECTRUM + ", part int").parquet(f"{path}/{level}").drop("part").head(1)
    return Spectrum.from_row(*found[0]) if found else None


@dataclass
class Whitening:
    """What turns a vector into whitened components."""

    count: int
    whole: np.ndarray  # the mean's whole part by dimension ...
    rest: np.ndarray  # ... and what is left of the sum, below count
    components: np.ndarray  # a unit vector in each column
    variances: np.ndarray
    explained: np.ndarray  # shares of the total variance
    identity_error: float  # greatest difference of the whitened vectors' covariance from the identity

    def centred(self, x: np.ndarray) -> np.ndarray:
        return (x - self.whole) - self.rest / self.count

    def deviation(self, x: np.ndarray) -> pa.Array:
        """The squared distance of each row from the mean, times count squared, exactly."""
        off = x - self.whole
        if float(np.abs(off).max(initial=0) + 1) ** 2 * self.count ** 2 * x.shape[1] >= 2.0 ** 62:
            off = off.astype(object)
        total = ((off * self.count - self.rest) ** 2).sum(axis=1)
        return pa.array(map(int, total), pa.decimal128(38, 0))


def _covariance(rows: DataFrame, centre: Whitening, basis: np.ndarray) -> np.ndarray:
    """The covariance of all rows' projections onto the columns of ``basis``."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((basis.shape[1],) * 2)
        for batch in batches:
            if batch.num_rows:
                y = centre.centred(_matrix(batch.column(0))) @ basis
                total += y.T @ y
        yield pa.RecordBatch.from_pylist([{"products": total.ravel().tolist()}])

    sums = rows.select("x").mapInArrow(read, "products array<double>").select(F.posexplode("products").alias("place", "value")).groupBy("place").agg(F.sum("value").alias("value"))
    out = np.zeros(basis.shape[1] ** 2)
    for r in sums.collect():  # dims squared numbers, however many rows there are
        out[r.place] = r.value
    return out.reshape((basis.shape[1],) * 2) / centre.count


def whiten(vectors: DataFrame, most: int = 32, scale: float = 64.0, shift: int = 1_000_000,
           id_col: str = "vec_id", vector_col: str = "embedding") -> tuple[DataFrame, Whitening | None]:
    """(vec_id, deviation, whitened) for every vector that takes part, and what was learnt from them.

    ``whitened`` holds up to ``most`` components, by falling variance. The second result is None if no
    vector takes part.
    """
    schema = "vec_id long, deviation decimal(38,0), whitened array<double>"
    rows = _whole_numbers(vectors, scale, shift, id_col, vector_col)
    spectrum = _joint_spectrum(rows)
    if spectrum is None:
        return vectors.sparkSession.createDataFrame([], schema), None
    whole, rest = np.divmod(spectrum.sums, spectrum.count)
    basis = np.linalg.qr(spectrum.vectors)[0]
    model = Whitening(spectrum.count, whole, rest, basis, spectrum.values, spectrum.values, 0.0)
    covariance = _covariance(rows, model, basis)
    values, turns = np.linalg.eigh((covariance + covariance.T) / 2)
    chosen = [i for i in np.argsort(-values, kind="stable")[:most] if values[i] > NO_VARIANCE * values.max()]
    model.components, model.variances = basis @ turns[:, chosen], values[chosen]
    model.explained = values[chosen] / max(np.trace(covariance), np.finfo(float).tiny)
    if chosen:
        white = _covariance(rows, model, model.components / np.sqrt(model.variances))
        model.identity_error = float(np.abs(white - np.eye(len(chosen))).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = _matrix(batch.column(1))
                y = model.centred(x) @ (model.components / np.sqrt(model.variances))
                at = np.arange(len(x) + 1, dtype=np.int32) * y.shape[1]
                yield pa.record_batch([batch.column(0), model.deviation(x), pa.ListArray.from_arrays(at, y.ravel())], ["vec_id", "deviation", "whitened"])

    return rows.select(F.col("id").cast("long"), "x").mapInArrow(project, schema), model
