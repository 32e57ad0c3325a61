"""Approximate nearest neighbours by inner product, with learned partitions.

A bounded sample is linked to its nearest neighbours and that graph is cut into partitions of equal size
with few links between them. A small classifier learns which partitions hold a vector's neighbours.
It files every vector under its most probable partition, and sends each query to several; there, inner
products are computed on the original vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.session import cut_lineage

CELL_ROWS = 20_000


@dataclass(frozen=True)
class Router:
    """A classifier with one hidden layer; its classes are the partitions."""

    layers: tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]

    @property
    def width(self) -> int:
        return len(self.layers[0])

    def scores(self, x: np.ndarray) -> np.ndarray:
        a, b, c, d = self.layers
        return np.maximum(unit(x) @ a + b, 0) @ c + d


def unit(x: np.ndarray) -> np.ndarray:
    return (x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-12)).astype(np.float32)


def neighbour_graph(x: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` rows with the largest inner product with each row, itself excluded."""
    out = np.empty((len(x), k), np.int64)
    for i in range(0, len(x), 1024):
        s = x[i:i + 1024] @ x.T
        s[np.arange(len(s)), i + np.arange(len(s))] = -np.inf
        out[i:i + 1024] = np.argpartition(-s, k - 1, axis=1)[:, :k]
    return out


def balanced_partition(graph: np.ndarray, x: np.ndarray, parts: int, rng: np.random.Generator) -> np.ndarray:
    """Partitions of nearly equal size that keep neighbours together.

    Rows start at the nearest of ``parts`` random rows that has room, and then move to where most of their
    neighbours are, those that gain most first, as far as there is room.
    """
    n, room = len(x), int(np.ceil(1.05 * len(x) / parts))
    wish = unit(x) @ unit(x[rng.choice(n, parts, replace=False)]).T
    part = np.full(n, -1)
    for step in range(16):
        if step:
            wish = np.zeros((n, parts), np.float32)
            np.add.at(wish, (np.repeat(np.arange(n), graph.shape[1]), part[graph].ravel()), 1)
            wish[np.arange(n), part] += 0.5
        size, moved = np.zeros(parts, np.int64), np.full(n, -1)
        top = np.sort(wish, axis=1)
        first = np.argsort(-(top[:, -1] - top[:, -2]), kind="stable")
        for i in first.tolist():
            choice = np.where(size < room, wish[i], -np.inf)
            moved[i] = int(np.argmax(choice))
            size[moved[i]] += 1
        if (moved == part).all():
            break
        part = moved
    return part


def fit_router(x: np.ndarray, parts: int, links: int = 30, hidden: int = 128, steps: int = 250) -> Router:
    """Learn partitions for a sample of vectors. The classifier's targets are the shares of a row's
    neighbours, and of itself, in each partition."""
    rng = np.random.default_rng(7)
    width = x.shape[1]
    parts = max(1, min(parts, len(x) // 64))
    if parts == 1:
        return Router((np.zeros((width, 1), np.float32), np.zeros(1), np.zeros((1, 1), np.float32), np.zeros(1)))
    graph = neighbour_graph(x, links)
    part = balanced_partition(graph, x, parts, rng)
    target = np.zeros((len(x), parts), np.float32)
    np.add.at(target, (np.repeat(np.arange(len(x)), links), part[graph].ravel()), 1)
    target[np.arange(len(x)), part] += links
    target /= target.sum(axis=1, keepdims=True)
    x = unit(x)
    w = [rng.normal(0, (2 / width) ** 0.5, (width, hidden)), np.zeros(hidden),
         rng.normal(0, (1 / hidden) ** 0.5, (hidden, parts)), np.zeros(parts)]
    w = [v.astype(np.float32) for v in w]
    mean, square = [np.zeros_like(v) for v in w], [np.zeros_like(v) for v in w]
    for t in range(1, steps + 1):
        h = np.maximum(x @ w[0] + w[1], 0)
        s = h @ w[2] + w[3]
        p = np.exp(s - s.max(axis=1, keepdims=True))
        gap = (p / p.sum(axis=1, keepdims=True) - target) / len(x)
        back = (gap @ w[2].T) * (h > 0)
        for k, g in enumerate((x.T @ back, back.sum(axis=0), h.T @ gap, gap.sum(axis=0))):
            mean[k] = 0.9 * mean[k] + 0.1 * g
            square[k] = 0.99 * square[k] + 0.01 * g * g
            w[k] = w[k] - 0.01 * (mean[k] / (1 - 0.9 ** t)) / (np.sqrt(square[k] / (1 - 0.99 ** t)) + 1e-8)
    return Router(tuple(w))


def probes_needed(router: Router, x: np.ndarray, held: np.ndarray, k: int, recall: float) -> int:
    """How many partitions the rows ``held`` must search for ``recall`` of their ``k`` nearest among ``x``."""
    near = np.argsort(-(held @ x.T), axis=1)[:, :k]
    home = router.scores(x).argmax(axis=1)[near]
    place = np.argsort(np.argsort(-router.scores(held), axis=1), axis=1)
    found = np.sort(np.take_along_axis(place, home, axis=1).ravel())
    return int(found[min(len(found) - 1, int(np.ceil(recall * len(found))))]) + 1


def usable(vectors: DataFrame) -> DataFrame:
    """vec_id and embedding of the vectors that can be compared: finite, complete and not all zero."""
    fine = F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))
    return (vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
            .where(fine & F.exists("embedding", lambda v: v != 0)))


def rows_of(b: pa.RecordBatch | pa.Table, name: str) -> np.ndarray:
    column = b.column(b.schema.get_field_index(name))
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def best_in_cell(candidates: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    """The ``k`` best candidates of each query. Equal vectors are scored once, and of each the smallest
    ids compete, so thousands of copies cost no more than one vector. An id counts once, with its best score."""
    ids, x = candidates["vec_id"].to_numpy(), np.ascontiguousarray(rows_of(candidates, "embedding"))
    _, first, group = np.unique(x.view([("", x.dtype)] * x.shape[1]).ravel(), return_index=True, return_inverse=True)
    pairs = np.unique(np.stack([group.ravel(), ids], 1), axis=0)
    members = [m[:k + 1] for m in np.split(pairs[:, 1], np.cumsum(np.bincount(pairs[:, 0]))[:-1])]
    x = x[first]
    # The query itself may be among the best, and so may other vectors of an id that is stored with several.
    take = min(len(x), k + 1 + len(pairs) - len(np.unique(ids)))
    longest = np.linalg.norm(x, axis=1).max()
    own, q = queries["vec_id"].to_numpy(), rows_of(queries, "embedding")
    out = []
    for i in range(0, len(q), 256):
        rough = q[i:i + 256] @ x.T
        # Scores that differ by rounding only are all computed again, so that ties go to the smaller id.
        least = np.partition(rough, len(x) - take, axis=1)[:, len(x) - take] - 1e-12 * longest * np.linalg.norm(q[i:i + 256], axis=1)
        for query, vector, scores, bound in zip(own[i:i + 256].tolist(), q[i:i + 256], rough, least):
            at = np.flatnonzero(scores >= bound)
            exact = (x[at] * vector).sum(axis=1)
            best: dict[int, float] = {}
            for s, m in sorted((-s, m) for s, g in zip(exact.tolist(), at.tolist()) for m in members[g].tolist() if m != query):
                if len(best) == k:
                    break
                best.setdefault(m, -s)
            out += [(query, m, s) for m, s in best.items()]
    columns = list(zip(*out)) or [(), (), ()]
    return pa.table([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.float64())],
                    ["query_id", "vec_id", "score"])


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, parts: int = 16, recall: float = 0.95,
            sample: int = 8000) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product with each row of ``queries``.

    Both have vec_id and embedding; a query never finds its own id. Vectors that are null, zero, or hold a
    null or non-finite component take no part, nor do those of another length than the sample's. A row that is
    stored twice counts once; of several vectors with one id the best score counts. Returns
    query_id, rank (from 1), vec_id and score, ties by the smaller vec_id. The classifier is fitted on about
    ``sample`` vectors drawn by a hash of the id; all vectors are indexed. A tenth of the sample, kept from the
    fit, tells how many of the ``parts`` partitions a query must search to reach ``recall``; it goes on while
    those hold no more than ``k`` vectors.
    """
    spark = vectors.sparkSession
    shape = "query_id long, vec_id long, score double"
    base = usable(vectors)
    total = base.count()
    drawn = F.pmod(F.xxhash64("vec_id"), F.lit(1 << 20)) < max(1, min(1 << 20, (sample << 20) // max(total, 1)))
    by_hash = base.where(drawn).orderBy(F.xxhash64("vec_id"))  # so that the part kept from the fit is a random one
    rows = by_hash.select("embedding").limit(2 * sample).collect() or base.select("embedding").limit(1).collect()
    if not rows:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    width = int(np.bincount([len(r[0]) for r in rows]).argmax())
    drawn = np.array([r[0] for r in rows if len(r[0]) == width], np.float32)
    held, drawn = drawn[:len(drawn) // 10], drawn[len(drawn) // 10:]
    model = fit_router(drawn, parts)
    probes = probes_needed(model, drawn, held, k, recall) if len(held) else 1
    router = spark.sparkContext.broadcast(model)

    def route(count: int, sizes: dict[int, int] | None = None):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for b in batches:
                order = np.argsort(-router.value.scores(rows_of(b, "embedding")), axis=1, kind="stable")
                chosen = []
                for row in order.tolist():
                    n = min(count, len(row))
                    while sizes and n < len(row) and sum(sizes.get(p, 0) for p in row[:n]) <= k:
                        n += 1
                    chosen.append(row[:n])
                yield pa.RecordBatch.from_arrays([b[0], b[1], pa.array(chosen, pa.list_(pa.int32()))],
                                                 ["vec_id", "embedding", "parts"])
        return run

    fields = "vec_id long, embedding array<double>, parts array<int>"
    fit = F.size("embedding") == width
    filed = cut_lineage(base.where(fit).mapInArrow(route(1), fields)
                        .select("vec_id", "embedding", F.col("parts")[0].alias("part")))
    sizes = {r.part: r["count"] for r in filed.groupBy("part").count().collect()}
    asked = cut_lineage(usable(queries).where(fit).mapInArrow(route(probes, sizes), fields)
                        .select("vec_id", "embedding", F.explode("parts").alias("part")))
    visits = {r.part: r["count"] for r in asked.groupBy("part").count().collect()}

    # Each partition is a grid of cells, so that neither side of a cell outgrows a task.
    def cells(df: DataFrame, own: dict[int, int], other: dict[int, int], across: bool) -> DataFrame:
        def blocks(n: dict[int, int]):
            return F.element_at(F.create_map(*(F.lit(v) for p in range(parts) for v in
                                               (p, -(-n.get(p, 1) // CELL_ROWS)))), F.col("part"))
        mine = F.pmod(F.xxhash64("vec_id"), blocks(own)).cast("int")
        return (df.withColumn("own", mine).withColumn("other", F.explode(F.sequence(F.lit(0), blocks(other) - 1)))
                .select("part", F.col("other" if across else "own").alias("row"),
                        F.col("own" if across else "other").alias("col"), "vec_id", "embedding"))

    key = ["part", "row", "col"]
    left = cells(filed, sizes, visits, False).groupBy(*key)
    right = cells(asked, visits, sizes, True).groupBy(*key)

    def search(candidates: pa.Table, asked: pa.Table) -> pa.Table:
        return best_in_cell(candidates, asked, k) if len(candidates) and len(asked) else pa.table(
            [pa.array([], t) for t in (pa.int64(), pa.int64(), pa.float64())], ["query_id", "vec_id", "score"])

    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    found = left.cogroup(right).applyInArrow(search, shape).groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    return (found.withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))
