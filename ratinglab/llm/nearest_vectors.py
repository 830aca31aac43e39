"""Approximate nearest neighbours with learned partitions.

A bounded sample of the vectors is linked to a neighbour graph, which is cut
into balanced partitions with few links between them. A small classifier learns
to tell a vector's partition from the vector. It then places every vector of the
table, and routes each query to its most probable partitions; how many are
needed is measured on sample vectors whose true neighbours are known. All
vectors in those partitions are compared exactly, in double precision.

Partitions are stored in blocks of bounded size, so a partition may have any
number of vectors, equal ones included.

Vectors that are null, zero, or hold null or non-finite components take no part,
nor do those that are longer or shorter than most. The neighbours of repeated
rows may repeat too; rows with the query's own id are never its neighbours.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Vectors that the partitions are learned from, at most.
SAMPLE_VECTORS = 8000
PARTITION_VECTORS = 1500
MOST_PARTITIONS = 256
BLOCK_VECTORS = 2048

GRAPH_NEIGHBOURS = 10
HIDDEN_UNITS = 96
TRAINING_STEPS = 1500
#: Share of the sample's true neighbours that routing must reach.
SAMPLE_RECALL = 0.98


@dataclass(frozen=True)
class Router:
    """A classifier with one hidden layer, and how many partitions a query visits."""

    hidden: np.ndarray
    output: np.ndarray
    visits: int

    def ranked(self, vectors: np.ndarray) -> np.ndarray:
        """All partitions of each vector, most probable first."""
        return np.argsort(-self._scores(vectors), axis=1, kind="stable")

    def _scores(self, vectors: np.ndarray) -> np.ndarray:
        return _with_one(np.maximum(_with_one(vectors) @ self.hidden, 0)) @ self.output


def _with_one(x: np.ndarray) -> np.ndarray:
    return np.hstack([x, np.ones((len(x), 1), x.dtype)])


def _unit(vectors: np.ndarray) -> np.ndarray:
    largest = np.abs(vectors).max(axis=1, keepdims=True)
    vectors = vectors / largest
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def neighbour_graph(units: np.ndarray) -> np.ndarray:
    """The nearest other vectors of each vector."""
    count = min(GRAPH_NEIGHBOURS, len(units) - 1)
    rows = []
    for start in range(0, len(units), 1000):
        near = units[start : start + 1000] @ units.T
        near[np.arange(len(near)), np.arange(start, start + len(near))] = -2
        # A view would keep every row's full order in memory.
        rows.append(np.argpartition(-near, count - 1, axis=1)[:, :count].copy())
    return np.vstack(rows)


def balanced_partitions(graph: np.ndarray, units: np.ndarray, parts: int, rng: np.random.Generator) -> np.ndarray:
    """Cut a neighbour graph: vertices move to where most of their neighbours are, while there is room."""
    n = len(graph)
    room = 1.1 * n / parts
    part = np.argmax(units @ units[rng.choice(n, parts, replace=False)].T, axis=1)
    source = np.repeat(np.arange(n), graph.shape[1])
    ends = np.concatenate([source, graph.ravel()]), np.concatenate([graph.ravel(), source])
    for sweep in range(30):
        links = np.zeros((n, parts), np.float32)
        np.add.at(links, (ends[0], part[ends[1]]), 1)
        for chunk in np.array_split(rng.permutation(n), 40):
            sizes = np.bincount(part, minlength=parts)
            # Full partitions lose their pull step by step, more so in later sweeps.
            pressure = np.maximum(sizes / room - 1, 0) * 4 * (1 + sweep) + 0.5 * sizes / room
            part[chunk] = np.argmax(links[chunk] - pressure, axis=1)
    return part


def _train(units: np.ndarray, part: np.ndarray, parts: int, rng: np.random.Generator) -> list[np.ndarray]:
    """Fit the classifier with Adam on the cross entropy."""
    weights = [
        rng.normal(0, np.sqrt(2 / units.shape[1]), (units.shape[1] + 1, HIDDEN_UNITS)),
        rng.normal(0, np.sqrt(1 / HIDDEN_UNITS), (HIDDEN_UNITS + 1, parts)),
    ]
    means = [np.zeros_like(w) for w in weights]
    squares = [np.zeros_like(w) for w in weights]
    for step in range(1, TRAINING_STEPS + 1):
        rows = rng.integers(0, len(units), 256)
        x = _with_one(units[rows])
        before = x @ weights[0]
        h = _with_one(np.maximum(before, 0))
        scores = h @ weights[1]
        chance = np.exp(scores - scores.max(axis=1, keepdims=True))
        chance /= chance.sum(axis=1, keepdims=True)
        chance[np.arange(len(rows)), part[rows]] -= 1
        back = (chance @ weights[1][:-1].T) * (before > 0)
        for k, gradient in enumerate((x.T @ back / len(rows), h.T @ chance / len(rows))):
            means[k] = 0.9 * means[k] + 0.1 * gradient
            squares[k] = 0.99 * squares[k] + 0.01 * gradient**2
            scale = np.sqrt(squares[k] / (1 - 0.99**step)) + 1e-8
            weights[k] -= 0.01 * (1 - step / (TRAINING_STEPS + 1)) * means[k] / (1 - 0.9**step) / scale
    return weights


def learn_router(sample: np.ndarray, parts: int) -> Router:
    """Partition a sample of vectors and learn to find a vector's partitions."""
    rng = np.random.default_rng(17)
    units = _unit(sample)
    if parts < 2:
        return Router(np.zeros((sample.shape[1] + 1, 1)), np.zeros((2, 1)), 1)
    graph = neighbour_graph(units)
    part = balanced_partitions(graph, units, parts, rng)
    router = Router(*_train(units, part, parts, rng), parts)
    ranked = router.ranked(units)
    # A neighbour is reached once its own first partition is among those visited.
    place = np.argsort(ranked, axis=1)
    needed = np.take_along_axis(place, ranked[:, 0][graph][:, :5], axis=1)
    visits = int(np.quantile(needed, SAMPLE_RECALL, method="higher")) + 1
    return Router(router.hidden, router.output, visits)


def _fit_router(sample: DataFrame, total: int) -> Router:
    """The router of a bounded sample (vec_id, embedding). One task learns it, so only its weights reach the driver."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = [batch for batch in batches if batch.num_rows]
        if not batches:
            return
        vectors = np.vstack([_matrix(batch.column("embedding")) for batch in batches])
        ids = np.concatenate([batch.column("vec_id").to_numpy(zero_copy_only=False) for batch in batches])
        parts = max(1, min(MOST_PARTITIONS, round(total / PARTITION_VECTORS), len(vectors) // 50))
        # What is learned depends on the order of the sample, which a shuffle may change.
        router = learn_router(vectors[np.argsort(ids, kind="stable")], parts)
        weights = [pa.array([x.ravel()], pa.list_(pa.float64())) for x in (router.hidden, router.output)]
        yield pa.RecordBatch.from_arrays([*weights, pa.array([parts]), pa.array([router.visits])], names=["hidden", "output", "parts", "visits"])

    schema = "hidden array<double>, output array<double>, parts bigint, visits bigint"
    learned = sample.repartition(1).mapInArrow(run, schema).first()
    if learned is None:
        return learn_router(np.ones((1, 1)), 1)
    output = np.array(learned.output).reshape(-1, learned.parts)
    return Router(np.array(learned.hidden).reshape(-1, len(output) - 1), output, learned.visits)


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """vec_id and embedding (doubles) of the rows that take part."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).where(
        F.col("embedding").isNotNull()
        & F.coalesce(F.forall("embedding", finite), F.lit(False))
        & F.exists("embedding", lambda x: x != 0)
    )
    length = rows.agg(F.mode(F.size("embedding"))).first()[0]
    return rows.where(F.size("embedding") == F.lit(length or 0))


def nearest(vectors: DataFrame, is_query, count: int = 5) -> DataFrame:
    """The ``count`` nearest rows of ``vectors`` (vec_id, embedding) found for each row where ``is_query``.

    Returns query_id, rank (from 1), vec_id and score, the cosine.
    """
    rows = usable_vectors(vectors)
    total = rows.count()
    share = min(1.0, SAMPLE_VECTORS / max(total, 1))
    sampled = rows.where(F.pmod(F.xxhash64("vec_id"), F.lit(1_000_000)) < 1_000_000 * share).limit(2 * SAMPLE_VECTORS)
    learned = _fit_router(sampled, total)
    parts = learned.output.shape[1]
    router = vectors.sparkSession.sparkContext.broadcast(learned)

    def route(visits: int | None):
        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if not batch.num_rows:
                    continue
                units = _unit(_matrix(batch.column("embedding")))
                ranked = router.value.ranked(units)[:, : visits or router.value.visits]
                lists = pa.array(list(ranked.astype(np.int32)), pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays([*batch.columns, lists], names=["vec_id", "embedding", "parts"])

        return run

    schema = "vec_id bigint, embedding array<double>, parts array<int>"
    in_blocks = lambda placed, name: (
        placed.select("vec_id", "embedding", F.explode("parts").alias("part"), "blocks")
        .groupBy("part", F.pmod(F.xxhash64("vec_id", F.spark_partition_id()), F.col("blocks")).alias("block"))
        .agg(F.collect_list(F.struct("vec_id", "embedding")).alias(name))
        .drop("block")
    )
    blocks = F.lit(max(1, round(total / parts / BLOCK_VECTORS)))
    placed = rows.mapInArrow(route(1), schema)
    sizes = placed.groupBy(F.col("parts")[0].alias("at")).agg(F.ceil(F.count("*") / BLOCK_VECTORS).alias("blocks"))
    index = in_blocks(placed.join(sizes, F.col("parts")[0] == F.col("at")), "candidates")
    asked = rows.where(is_query).dropDuplicates(["vec_id"]).mapInArrow(route(None), schema)
    queries = in_blocks(asked.withColumn("blocks", blocks), "queries")
    found = queries.join(index, "part").mapInArrow(_compare(count), "query_id bigint, vec_id bigint, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
    return ranked.select("query_id", "rank", "vec_id", "score")


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _compare(count: int):
    """The nearest candidates of each query within a block."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for asked, stored in zip(batch.column("queries"), batch.column("candidates"), strict=True):
                query_ids, vec_ids = (x.values.field("vec_id").to_numpy() for x in (asked, stored))
                queries, units = (_unit(_matrix(x.values.field("embedding"))) for x in (asked, stored))
                # Rounding lets equal vectors tie, whatever the order of the sums.
                near = np.round(queries @ units.T, 13)
                near[query_ids[:, None] == vec_ids] = -np.inf
                by_id = np.argsort(vec_ids, kind="stable")
                best = by_id[np.argsort(-near[:, by_id], axis=1, kind="stable")[:, :count]]
                row = np.repeat(np.arange(len(query_ids)), best.shape[1])
                best = best.ravel()
                other = near[row, best] > -np.inf
                row, best = row[other], best[other]
                scores = (queries[row] * units[best]).sum(axis=1)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(query_ids[row]), pa.array(vec_ids[best]), pa.array(scores)],
                    names=["query_id", "vec_id", "score"],
                )

    return run
