"""Whitening of embeddings with components found by spectral divide and conquer.

Spark reduces the distinct vectors to one covariance matrix, whose size depends on the
vectors' length alone.  That matrix is split in two again and again: the polar factor of the
matrix less a shift has the eigenvalues 1 and -1, so it gives projectors onto the components
above and below the shift, and each side is a smaller problem of the same kind.  The polar
factor comes from QDWH iterations, which use QR decompositions only and need about six steps
however close an eigenvalue lies to the shift.  The components found are sent to all tasks,
which whiten the vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import fresh_dir, read_table

#: Vector entries are counted in whole steps of 1 / STEPS.
STEPS = 256
EPS = np.finfo(float).eps
WHITENED = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a square matrix, by dynamically weighted Halley iterations."""
    size = len(a)
    x = a / np.linalg.norm(a)
    low = EPS  # a lower bound of the smallest singular value of x
    for _ in range(20):
        d = np.cbrt(4 * (1 - low**2) / low**4)
        wa = np.sqrt(1 + d) + np.sqrt(8 - 4 * d + 8 * (2 - low**2) / (low**2 * np.sqrt(1 + d))) / 2
        wb = (wa - 1) ** 2 / 4
        wc = wa + wb - 1
        q, _ = np.linalg.qr(np.vstack([np.sqrt(wc) * x, np.eye(size)]))
        after = wb / wc * x + (wa - wb / wc) / np.sqrt(wc) * q[:size] @ q[size:].T
        change = np.linalg.norm(after - x)
        x, low = after, min(1.0, low * (wa + wb * low**2) / (1 + wc * low**2))
        if low > 1 - 1e-8 and change < 1e-10 * np.sqrt(size):
            break
    return x


def split(a: np.ndarray, scale: float) -> tuple[np.ndarray, int] | None:
    """An orthogonal basis whose first k vectors span the components of ``a`` above a shift.

    None if all eigenvalues of ``a`` are equal, to double precision of ``scale``.
    """
    size, mean = len(a), np.trace(a) / len(a)
    spread = np.linalg.norm(a - mean * np.eye(size))
    if spread <= size * EPS * scale:
        return None
    # The mean always lies between eigenvalues; it is moved a little if it meets one of them.
    for shift in (np.median(np.diag(a)), mean, *(mean + spread / size * s for s in (0.013, -0.017, 0.11, -0.13, 0.31, -0.37))):
        projector = (polar_factor(a - shift * np.eye(size)) + np.eye(size)) / 2
        above = round(float(np.trace(projector)))
        if not 0 < above < size or np.linalg.norm(projector @ projector - projector) > 1e-8:
            continue
        basis = np.random.default_rng(size).normal(size=(size, above))
        for _ in range(3):
            basis, _ = np.linalg.qr(projector @ basis[:, :above], mode="complete")
        return basis, above
    return None


def components(a: np.ndarray, scale: float | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix, largest first, and its unit eigenvectors as columns."""
    scale = np.linalg.norm(a) if scale is None else scale
    parts = split(a, scale) if len(a) > 1 else None
    if parts is None:
        order = np.argsort(-np.diag(a), kind="stable")
        return np.diag(a)[order], np.eye(len(a))[:, order]
    basis, above = parts
    values, vectors = [], []
    for side in (basis[:, :above], basis[:, above:]):
        inner = side.T @ a @ side
        found, within = components((inner + inner.T) / 2, scale)
        values.append(found)
        vectors.append(side @ within)
    return np.concatenate(values), np.hstack(vectors)


def entries(column: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    """Equally long vectors of whole numbers as one matrix."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), width)


def summed(parts: DataFrame, kind: str) -> np.ndarray:
    """Rows ``(i, part)`` added up for each i across tasks, as one matrix."""

    def total(table: pa.Table) -> pa.Table:
        width = len(table["part"][0])
        return pa.table({"i": table["i"].slice(0, 1), "part": pa.array([entries(table["part"], width).sum(0)])})

    rows = parts.groupBy("i").applyInArrow(total, f"i int, part array<{kind}>").collect()
    return np.array([r.part for r in sorted(rows)])


def fit_sums(fit: DataFrame, width: int) -> tuple[int, np.ndarray]:
    """How many vectors there are, and the exact sum of each dimension."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(width + 1, np.int64)
        for batch in batches:
            total += [batch.num_rows, *entries(batch.column(0), width).sum(0)]
        yield pa.RecordBatch.from_pydict({"i": pa.array([0], pa.int32()), "part": pa.array([total])})

    total = summed(fit.select("x").mapInArrow(sums, "i int, part array<long>"), "long")[0]
    return int(total[0]), total[1:]


def covariance(fit: DataFrame, n: int, sums: np.ndarray, onto: np.ndarray) -> np.ndarray:
    """The covariance of the centred vectors projected onto the columns of ``onto``; the divisor is n."""
    mean, width = sums / n, onto.shape[1]

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            centred = (entries(batch.column(0), len(mean)) - mean) @ onto
            total += centred.T @ centred
        yield pa.RecordBatch.from_pydict({"i": pa.array(range(width), pa.int32()), "part": pa.array(list(total))})

    return summed(fit.select("x").mapInArrow(products, "i int, part array<double>"), "double") / n


def deviations(x: np.ndarray, n: int, sums: np.ndarray) -> list[int | None]:
    """The exact sum of (n * x - sums)**2 of each vector; null where it exceeds a long."""
    kind = np.int64 if np.abs(x).max(initial=0) < 1 << 24 and n < 1 << 31 else object
    x, sums = x.astype(kind), sums.astype(kind)
    squares, products, fixed = (x * x).sum(1), x @ sums, sum(int(s) ** 2 for s in sums)
    exact = (n * n * int(q) - 2 * n * int(p) + fixed for q, p in zip(squares, products, strict=True))
    return [d if d < 1 << 63 else None for d in exact]


def whiten(vectors: DataFrame, keep: int = 4) -> DataFrame:
    """Rows (vec_id, component, n, deviation, whitened, explained, identity_error), one for each vector and component.

    Entries are rounded down to steps of 1/256.  The components are those of all distinct
    vectors, numbered from 1 by falling variance; ``explained`` is a component's share of all
    variance.  ``deviation`` is the exact squared distance from the mean times n squared, for
    n distinct vectors, or null beyond the range of a long.  ``identity_error`` tells how far
    the whitened distinct vectors are from unit covariance.

    Vectors that are null or hold null or non-finite numbers are left out, and so are those
    shorter or longer than most.  Repeated rows each keep their own.  Components without
    variance cannot be whitened and are left out, so one distinct vector gives no rows.
    """
    spark = vectors.sparkSession
    finite = F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    usable = vectors.where("size(embedding) > 0").where(finite)
    x = F.transform("embedding", lambda v: F.floor(v.cast("double") * STEPS).cast("long"))
    path = fresh_dir(spark, "whitening")
    usable.select("vec_id", x.alias("x")).write.parquet(f"{path}/vectors")
    rows = spark.read.parquet(f"{path}/vectors")
    rows.select("x").distinct().write.parquet(f"{path}/fit")
    fit = spark.read.parquet(f"{path}/fit")
    widths = fit.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    if widths is None:
        return spark.createDataFrame([], WHITENED)
    width = widths["width"]
    rows, fit = rows.where(F.size("x") == width), fit.where(F.size("x") == width)
    n, sums = fit_sums(fit, width)
    spread = covariance(fit, n, sums, np.eye(width))
    values, axes = components((spread + spread.T) / 2)
    keep = min(keep, int((values > width * EPS * values[0]).sum())) if values[0] > 0 else 0
    if not keep:
        return spark.createDataFrame([], WHITENED)
    explained = values[:keep] / np.trace(spread)
    onto = axes[:, :keep] / np.sqrt(values[:keep])
    error = float(np.abs(covariance(fit, n, sums, onto) - np.eye(keep)).max())

    def whitened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = entries(batch.column(1), width)
            each = np.repeat(np.arange(len(x)), keep)
            yield pa.RecordBatch.from_pydict({
                "vec_id": batch.column(0).take(pa.array(each)),
                "component": pa.array(np.tile(np.arange(1, keep + 1, dtype=np.int32), len(x))),
                "n": pa.array(np.full(len(each), n)),
                "deviation": pa.array(deviations(x, n, sums), pa.int64()).take(pa.array(each)),
                "whitened": pa.array(((x - sums / n) @ onto).ravel()),
                "explained": pa.array(np.tile(explained, len(x))),
                "identity_error": pa.array(np.full(len(each), error)),
            })

    schema = WHITENED.replace("vec_id long", f"vec_id {rows.schema['vec_id'].dataType.simpleString()}")
    return rows.select("vec_id", "x").mapInArrow(whitened, schema)


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The first components of all embeddings, whitened."""
    return whiten(read_table(spark, sf_dir, "embeddings"))
