"""Whitening of embeddings: uncorrelated components of unit variance, from exact sums.

Components of the vectors are taken as whole numbers. Each task slices its rows into bits:
a dimension's values, shifted to start from 0, become bit planes, and the planes of all rows
are packed into 64-bit words. The number of ones in the AND of two planes, weighted by the
planes' places, adds up to the cross-product of two dimensions. So the scatter matrix is
exact, whatever the number and order of rows; it is centred as whole numbers and only then
turned into the floating-point covariance that is split into eigenvectors.

What leaves a task, and what reaches the driver, is one number for each pair of dimensions.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import stage
from .vector_search import usable

#: Rows sliced at once, a multiple of 64.
BLOCK = 65_536

#: Whole numbers are kept within this size, so that sums over many rows stay exact.
LARGEST = 1 << 46


def cross_products(rows: np.ndarray) -> np.ndarray:
    """The exact sums over ``rows`` (long) of each product of two columns, as Python integers."""
    n, width = rows.shape
    least = rows.min(axis=0)
    shifted = np.zeros((width, -(-n // 64) * 64), np.int64)
    shifted[:, :n] = (rows - least).T
    bits = max(1, int(shifted.max()).bit_length())
    planes = np.stack([np.packbits((shifted >> b) & 1, axis=1).view(np.uint64) for b in range(bits)], axis=1)
    planes = planes.reshape(width * bits, -1)
    ones = np.zeros((width * bits, width * bits), np.int64)
    for p, plane in enumerate(planes):
        ones[p, p:] = np.bitwise_count(planes[p:] & plane).sum(axis=1, dtype=np.int64)
    ones = ones + np.triu(ones, 1).T
    small = 2 * bits + n.bit_length() < 62
    weights = np.array([1 << b for b in range(bits)], np.int64 if small else object)
    kind = ones.reshape(width, bits, width, bits).astype(weights.dtype)
    products = ((kind * weights).sum(axis=3) * weights[:, None]).sum(axis=1).astype(object)
    sums, least = shifted.astype(np.int64 if small else object).sum(axis=1).astype(object), least.astype(object)
    across = np.outer(least, sums)
    return products + across + across.T + n * np.outer(least, least)


def _matrices(batch: pa.RecordBatch, column: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length of list in ``column``: the places of its rows, and these as a matrix."""
    widths = batch.column(column).value_lengths().to_numpy(zero_copy_only=False)
    for width in np.unique(widths).tolist():
        at = np.flatnonzero(widths == width)
        yield at, batch.column(column).take(pa.array(at)).flatten().to_numpy(zero_copy_only=False).reshape(len(at), width)


def _scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Totals of a partition: ``width``, two dimensions and their cross-product. Dimension -1
    is 1 in every row, so it gives the sums and the number of rows."""
    totals: dict[int, np.ndarray] = {}
    waiting: dict[int, list[np.ndarray]] = {}

    def add(width: int) -> None:
        rows = np.concatenate(waiting.pop(width))
        for k in range(0, len(rows), BLOCK):
            part = rows[k : k + BLOCK]
            total = cross_products(np.column_stack([np.ones(len(part), np.int64), part]))
            totals[width] = totals[width] + total if width in totals else total

    for batch in batches:
        for _, rows in _matrices(batch, 0):
            width = rows.shape[1]
            waiting.setdefault(width, []).append(rows)
            if sum(map(len, waiting[width])) >= BLOCK:
                add(width)
    for width in list(waiting):
        add(width)
    for width, total in totals.items():
        a, b = np.triu_indices(width + 1)
        values = pa.array([Decimal(int(v)) for v in total[a, b]], pa.decimal128(38, 0))
        columns = [pa.array(np.full(len(a), width, np.int32)), pa.array((a - 1).astype(np.int32)), pa.array((b - 1).astype(np.int32)), values]
        yield pa.RecordBatch.from_arrays(columns, names=["width", "i", "j", "total"])


@dataclass(frozen=True)
class Whitening:
    """How vectors of one length are whitened: number and exact sums of the rows it was fitted
    on, the principal axes as columns, their variances, and the variance of all dimensions."""

    n: int
    sums: list[int]
    axes: np.ndarray
    variances: np.ndarray
    whole: float

    def scales(self) -> np.ndarray:
        """What projections are divided by; not a number for axes without any variance."""
        real = self.variances > 1e-13 * max(self.whole, 0)
        return np.sqrt(np.where(real, self.variances, np.nan))


def fit_whitening(vectors: DataFrame, components: int) -> dict[int, Whitening]:
    """A whitening for each length of ``vectors``' column ``x`` (array<long>)."""
    parts = vectors.select("x").mapInArrow(_scatter, "width int, i int, j int, total decimal(38,0)")
    found: dict[int, dict[tuple[int, int], int]] = {}
    for r in parts.groupBy("width", "i", "j").agg(F.sum("total").alias("total")).collect():
        found.setdefault(r["width"], {})[r["i"], r["j"]] = int(r["total"])
    fitted = {}
    for width, total in found.items():
        n, sums = total[-1, -1], [total[-1, k] for k in range(width)]
        covariance = np.zeros((width, width))
        for i in range(width):
            for j in range(i, width):
                covariance[i, j] = covariance[j, i] = (n * total[i, j] - sums[i] * sums[j]) / n**2
        variances, axes = np.linalg.eigh(covariance) if width else (np.zeros(0), np.zeros((0, 0)))
        order = np.argsort(-variances, kind="stable")[:components]
        fitted[width] = Whitening(n, sums, axes[:, order], variances[order], float(np.trace(covariance)))
    return fitted


def _deviations(spread: np.ndarray) -> list[Decimal | None]:
    """The sum of squares of each row, null where it has more than 38 digits."""
    largest = int(max(spread.max(initial=0), -spread.min(initial=0)))
    exact = spread if largest**2 * max(1, spread.shape[1]) < 1 << 63 else spread.astype(object)
    sums = (exact * exact).sum(axis=1) if spread.shape[1] else [0] * len(spread)
    return [Decimal(int(v)) if v < 10**38 else None for v in sums]


def whiten(vectors: DataFrame, components: int = 32, steps: int = 64, shift: int = 1_000_000, vec_id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """Each vector's leading components after whitening, fitted on all of the vectors.

    A vector component c counts as x = floor(``steps`` * c) + ``shift``. Returns for each vector
    and component, numbered from 1 by falling variance: ``vec_id``, ``component``, ``n`` (vectors
    fitted on), ``deviation`` (the exact sum of (n * x - sum of x)^2 over the dimensions, a
    decimal; null beyond 38 digits), ``whitened``, ``explained`` (the component's share of all
    variance) and ``identity_error`` (how far the covariance of all that ``whitened`` holds is
    from the identity at most).

    Vectors that are null or hold null or non-finite components are left out. Empty vectors have
    no components, and shorter ones have fewer. Repeated rows count each, and rows with a null id
    are whitened too. Where the vectors do not vary along a component, ``whitened`` is null.
    Vectors of different length are fitted apart. Components over about 10^12 in size count
    as that. Other columns are not returned."""
    whole = lambda c: F.greatest(F.least(F.floor(c * steps), F.lit(LARGEST)), F.lit(-LARGEST)) + F.lit(shift)
    kept = vectors.where(usable(F.col(embedding)))
    x = F.transform(F.col(embedding).cast("array<double>"), whole)
    taken = kept.select(F.col(vec_id).alias("vec_id"), x.alias("x"))
    models = fit_whitening(taken, components)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, rows in _matrices(batch, 1):
                model = models[rows.shape[1]]
                largest = int(max(rows.max(initial=0), -rows.min(initial=0)))
                own = rows if 2 * model.n * largest + max(map(abs, model.sums), default=0) < 1 << 62 else rows.astype(object)
                spread = model.n * own - np.array(model.sums, own.dtype)
                values = (spread / model.n).astype(float) @ model.axes / model.scales()
                places = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
                flat = pa.array(values.ravel(), pa.float64(), from_pandas=True)
                columns = [batch.column(0).take(pa.array(at)), pa.array(np.full(len(at), rows.shape[1], np.int32)),
                           pa.array(_deviations(spread), pa.decimal128(38, 0)), pa.ListArray.from_arrays(pa.array(places), flat)]
                yield pa.RecordBatch.from_arrays(columns, names=["vec_id", "width", "deviation", "whitened"])

    kind = taken.schema["vec_id"].dataType.simpleString()
    done = stage(taken.mapInArrow(run, f"vec_id {kind}, width int, deviation decimal(38,0), whitened array<double>"), "whitened")
    errors = identity_errors(done)
    sizes = [(w, m.n, errors.get(w, 0.0), (m.variances / m.whole if m.whole else m.variances * 0).tolist()) for w, m in models.items()]
    fitted = done.sparkSession.createDataFrame(sizes, "width int, n long, identity_error double, shares array<double>")
    rows = done.join(F.broadcast(fitted), "width").select("*", F.posexplode("whitened").alias("place", "value"))
    return rows.select("vec_id", (F.col("place") + 1).alias("component"), "n", "deviation", F.col("value").alias("whitened"),
                       F.get("shares", F.col("place")).alias("explained"), "identity_error")


def identity_errors(done: DataFrame) -> dict[int, float]:
    """By ``width``: the largest entry of the covariance of ``whitened`` less the identity, in size."""

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            widths = batch.column(0).to_numpy()
            for width in np.unique(widths).tolist():
                for _, rows in _matrices(batch.filter(pa.array(widths == width)), 1):
                    rows = np.column_stack([np.ones(len(rows)), rows])
                    totals[width] = totals.get(width, 0) + rows.T @ rows
        for width, total in totals.items():
            i, j = np.indices(total.shape, np.int32)
            columns = [pa.array(np.full(total.size, width, np.int32)), pa.array(i.ravel()), pa.array(j.ravel()), pa.array(total.ravel())]
            yield pa.RecordBatch.from_arrays(columns, names=["width", "i", "j", "total"])

    parts = done.select("width", "whitened").mapInArrow(products, "width int, i int, j int, total double")
    found: dict[int, dict[tuple[int, int], float]] = {}
    for r in parts.groupBy("width", "i", "j").agg(F.sum("total").alias("total")).collect():
        found.setdefault(r["width"], {})[r["i"], r["j"]] = r["total"]
    errors = {}
    for width, total in found.items():
        size = max(i for i, _ in total)
        means = [total[0, k] / total[0, 0] for k in range(size + 1)]
        off = [abs(total[i, j] / total[0, 0] - means[i] * means[j] - (i == j)) for i in range(1, size + 1) for j in range(1, size + 1)]
        errors[width] = max((v for v in off if v == v), default=0.0)
    return errors
