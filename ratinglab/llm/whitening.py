"""Whitening of embeddings: uncorrelated components of unit variance.

Vectors are first rounded to whole numbers, and equal ones are grouped: each
distinct vector is fitted with the number of its rows as weight (or with one)
and whitened once, and the result is joined back to the rows. Sums of whole
numbers are exact. The covariance is a sum of products of centred vectors, one
matrix product per batch, so no large squares cancel; its entries are added up
by Spark, and the driver gets one matrix of the vectors' length.

Vectors that are null, or hold null or non-finite components, take no part, nor
do those of another length than most, or with components of 2**40 or more, whose
rounding isn't exact. Each repeated row gets its result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratinglab.llm.hot_keys import join_per_key
from ratinglab.llm.storage import stored

#: Rounding: a component c becomes floor(SCALE * c) + OFFSET.
SCALE = 1024
OFFSET = 100_000
LARGEST_COMPONENT = 2.0**40
COMPONENTS = 8
#: Variances below this share of the largest are rounding errors, not spread.
LEAST_VARIANCE = 1e-13

BATCH_NUMBERS = 1 << 22


@dataclass(frozen=True)
class Whitening:
    """Fitted statistics: vectors n, their exact sums, and components (rows) with their variances."""

    n: int
    sums: list[int]
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    def centred(self, x: np.ndarray) -> np.ndarray:
        return _centred(x, self.n, self.sums)


def _centred(x: np.ndarray, n: int, sums: list[int]) -> np.ndarray:
    """x minus the mean: whole parts first, so that large means cost no digits."""
    whole = np.array([s // n for s in sums], np.int64)
    return (x - whole) - np.array([s % n / n for s in sums])


def rounded_vectors(vectors: DataFrame) -> DataFrame:
    """vec_id and x, the rounded vector (bigints), of the rows that take part."""
    fits = lambda c: c.isNotNull() & (F.abs(c) < LARGEST_COMPONENT)
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    rows = rows.where(F.col("embedding").isNotNull() & F.coalesce(F.forall("embedding", fits), F.lit(False)))
    lengths = rows.groupBy(F.size("embedding").alias("length")).count()
    usual = lengths.where("length > 0").orderBy(F.desc("count"), F.desc("length")).first()
    x = F.transform("embedding", lambda c: F.floor(c * SCALE).cast("bigint") + OFFSET)
    return rows.where(F.size("embedding") == F.lit(usual.length if usual else -1)).select("vec_id", x.alias("x"))


def _matrices(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Batches of bounded size with their vectors as rows of a matrix."""
    for batch in batches:
        if batch.num_rows:
            rows = max(1, BATCH_NUMBERS // max(1, len(batch.column("x")[0])))
            for start in range(0, batch.num_rows, rows):
                part = batch.slice(start, rows)
                yield part, part.column("x").flatten().to_numpy().reshape(part.num_rows, -1)


def _whole(x: np.ndarray, largest: float) -> np.ndarray:
    """Numbers for exact sums and products up to ``largest``: of 64 bits if that is enough."""
    return x.astype(np.int64 if largest < 2**62 else object)


def _added_up(distinct: DataFrame, term: Callable[[np.ndarray, np.ndarray], np.ndarray], number: str) -> list:
    """The sum over all batches of ``term(matrix, weights)``, flattened; ``number`` is its Spark type."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch, x in _matrices(batches):
            part = term(x, batch.column("weight").to_numpy()).ravel()
            total = part if total is None else total + part
        if total is not None:
            kind = pa.float64() if number == "double" else pa.decimal128(38, 0)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total.tolist(), kind)], names=["at", "part"])

    parts = distinct.mapInArrow(run, f"at bigint, part {number}")
    return [row.total for row in parts.groupBy("at").agg(F.sum("part").alias("total")).orderBy("at").collect()]


def fit(distinct: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Fit on distinct vectors x (bigints), each counted ``weight`` times; None without vectors."""
    n = distinct.agg(F.sum("weight")).first()[0]
    if not n:
        return None

    def weighted(x: np.ndarray, weight: np.ndarray) -> np.ndarray:
        largest = float(np.abs(x).max()) * float(weight.sum())
        return (_whole(weight, largest) @ _whole(x, largest)).astype(object)

    sums = [int(s) for s in _added_up(distinct, weighted, "decimal(38,0)")]

    def products(x: np.ndarray, weight: np.ndarray) -> np.ndarray:
        centred = _centred(x, n, sums)
        return (centred * weight[:, None]).T @ centred

    covariance = np.array(_added_up(distinct, products, "double")).reshape(len(sums), -1) / n
    variances, vectors = np.linalg.eigh((covariance + covariance.T) / 2)
    order = np.argsort(-variances, kind="stable")[:components]
    return Whitening(n, sums, vectors[:, order].T.copy(), variances[order], float(np.trace(covariance)))


def _squared_deviation(x: np.ndarray, fitted: Whitening) -> list[int | None]:
    """Sum over the dimensions of (n * x - sums)**2, exact; None where it exceeds 64 bits."""
    off = float(np.abs(fitted.centred(x)).max()) * fitted.n + 1
    largest = max(off**2 * x.shape[1], float(np.abs(x).max()) * fitted.n)
    deviations = fitted.n * _whole(x, largest) - _whole(np.array(fitted.sums, object), largest)
    return [int(d) if d < 2**63 else None for d in (deviations**2).sum(axis=1)]


def whitened(distinct: DataFrame, fitted: Whitening) -> DataFrame:
    """``distinct`` with ``deviation`` and ``whitened``, one double per component (null if it has no variance)."""
    spread = fitted.variances > LEAST_VARIANCE * max(float(fitted.variances[0]), 0.0)
    scale = np.where(spread, 1 / np.sqrt(np.where(spread, fitted.variances, 1.0)), np.nan)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, x in _matrices(batches):
            values = (fitted.centred(x) @ fitted.components.T) * scale
            flat = pa.array(values.ravel(), from_pandas=True)
            offsets = pa.array(np.arange(0, values.size + 1, values.shape[1], dtype=np.int32))
            columns = [*batch.columns, pa.array(_squared_deviation(x, fitted), pa.int64()), pa.ListArray.from_arrays(offsets, flat)]
            yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names, "deviation", "whitened"])

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in distinct.schema)
    return distinct.mapInArrow(run, f"{fields}, deviation bigint, whitened array<double>")


def identity_error(fit_list: DataFrame, components: int) -> float | None:
    """How far the covariance of ``whitened`` is from the identity, at most, over the components with variance."""
    pairs = [(i, j) for i in range(components) for j in range(i, components)]
    covariances = fit_list.agg(*(F.covar_pop(F.col("whitened")[i], F.col("whitened")[j]) for i, j in pairs)).first()
    errors = [abs(c - (i == j)) for c, (i, j) in zip(covariances, pairs, strict=True) if c is not None]
    return max(errors, default=None)


def whiten(vectors: DataFrame, components: int = COMPONENTS, weigh_copies: bool = True) -> DataFrame:
    """Whiten all rows of ``vectors`` (vec_id, embedding), fitted on all rows or, without ``weigh_copies``, on distinct ones.

    Returns for each row that takes part: vec_id, n (size of the fit list),
    deviation, whitened and explained (one entry per component, at most as many
    as dimensions), and identity_error, one value for all. Components without
    variance, such as those of equal vectors, have null in whitened. Other
    columns are ignored; without usable vectors the result is empty.
    """
    rows = rounded_vectors(vectors)
    weight = F.col("rows") if weigh_copies else F.lit(1).cast("bigint")
    distinct = stored(rows.groupBy("x").agg(F.count("*").alias("rows")).withColumn("weight", weight), "distinct-vectors")
    fitted = fit(distinct, components)
    columns = ["vec_id", "n", "deviation", "whitened", "explained", "identity_error"]
    if fitted is None:
        types = "bigint", "bigint", "array<double>", "array<double>", "double"
        return rows.select("vec_id", *(F.lit(None).cast(t).alias(c) for c, t in zip(columns[1:], types, strict=True)))
    per_vector = stored(whitened(distinct, fitted), "whitened")
    joined = stored(join_per_key(rows, per_vector, "x", "rows").select("vec_id", "deviation", "whitened"), "whitened-rows")
    error = identity_error(joined if weigh_copies else per_vector, len(fitted.variances))
    share = fitted.variances / fitted.total_variance if fitted.total_variance else np.zeros(len(fitted.variances))
    return joined.withColumns({
        "n": F.lit(fitted.n).cast("bigint"),
        "explained": F.array(*(F.lit(float(s)) for s in share)),
        "identity_error": F.lit(error).cast("double"),
    }).select(columns)
