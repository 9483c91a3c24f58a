"""Exact nearest vectors by inner product, with bounds that go from coarse to fine.

Cut into segments, a vector is summed up by each segment's mean and deviation.
The product of two segments is at most the product of their means times their
length plus the product of their deviations, so a few numbers per vector bound
a score from above (and a distance from below).  Candidates that cannot reach
a query's current k-th score at one resolution are not looked at in the next;
scores are computed for those that are left.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

SEGMENTS = (2, 8)
TILE_ROWS = 4096
QUERY_ROWS = 1024
TILES_PER_TASK = 64
NONE = np.iinfo(np.int64).min
TILE = "ids binary, width int, vectors binary"


def scaled(vector: Column, factor: float) -> Column:
    """Each component as floor(factor * x); null if the vector or a component is null or not finite."""
    x = F.transform(vector, lambda v: v.cast("double"))
    broken = F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    return F.when(vector.isNotNull() & ~broken, F.transform(x, lambda v: F.floor(v * factor)))


def tiles(rows: DataFrame, most: int) -> DataFrame:
    """Rows (id, vector) packed into blocks of up to ``most`` vectors; shorter vectors end in zeros."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, most):
                ids, vectors = batch.slice(at, most).columns
                lengths = np.diff(vectors.offsets.to_numpy())
                width = max(1, int(lengths.max()))
                block = np.zeros((len(ids), width), np.int64)
                block[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy()
                yield pa.RecordBatch.from_pydict(
                    {"ids": [ids.to_numpy().tobytes()], "width": pa.array([width], pa.int32()),
                     "vectors": [block.tobytes()]})

    return rows.mapInArrow(pack, TILE)


def summary(block: np.ndarray, segments: int) -> np.ndarray:
    """Per segment, the mean times the root of its length, and the length of what deviates from it."""
    parts = np.array_split(block, min(segments, block.shape[1]), axis=1)
    means = [p.mean(axis=1) * p.shape[1] ** 0.5 for p in parts]
    rest = [np.sqrt(np.maximum(0.0, (p ** 2).sum(axis=1) - m ** 2)) for p, m in zip(parts, means)]
    return np.stack(means + rest, axis=1)


class Nearest:
    """The k best candidates so far for each query of a block."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, k: int):
        self.ids, self.queries, self.k = ids, queries, k
        self.scores = np.full((len(ids), k), NONE)
        self.found = np.full((len(ids), k), np.iinfo(np.int64).max)

    def offer(self, ids: np.ndarray, block: np.ndarray) -> None:
        width = max(self.queries.shape[1], block.shape[1])
        exact = [np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (self.queries, block)]
        queries, block = (x.astype(np.float64) for x in exact)
        least, left = self.scores[:, -1:], np.arange(len(ids))
        for segments in SEGMENTS:
            bound = summary(queries, segments) @ summary(block[left], segments).T
            left = left[(bound + np.abs(bound) * 1e-9 + 1e-6 >= least).any(axis=0)]
            if not len(left):
                return
        ids = ids[left]
        largest = np.abs(queries).max(initial=0) * np.abs(block).max(initial=0) * width
        if largest < 2.0 ** 53:
            scores = (queries @ block[left].T).astype(np.int64)
        elif largest < 2.0 ** 62:
            scores = exact[0] @ exact[1][left].T
        else:
            raise ValueError("inner products of 2^62 or more do not fit")
        scores[self.ids[:, None] == ids[None, :]] = NONE
        edge = np.full((len(self.ids), 1), NONE)
        if len(ids) > self.k:
            edge = np.partition(scores, len(ids) - self.k, axis=1)[:, len(ids) - self.k][:, None]
        worth = (scores >= np.maximum(edge, least)) & (scores > NONE)
        for q in np.flatnonzero(worth.any(axis=1)):
            better = np.flatnonzero(worth[q])
            all_scores = np.concatenate((self.scores[q], scores[q, better]))
            all_ids = np.concatenate((self.found[q], ids[better]))
            best = np.lexsort((all_ids, ~all_scores))[:self.k]
            self.scores[q], self.found[q] = all_scores[best], all_ids[best]


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, key: str = "vec_id", vector: str = "embedding",
            factor: float = 64.0) -> DataFrame:
    """The ``k`` candidates with the highest scores for each query: query_id, rank (from 1), vec_id, score.

    Components become floor(factor * x), and the score is the inner product.
    Ties go to the smaller id.  Rows with the query's own id are no candidates
    for it, and an id that occurs more than once among the queries is answered
    once, for its smallest vector.  Rows without an id and vectors that are
    null or hold a null or non-finite component take no part.  Vectors of
    different lengths are compared as if the shorter one ended in zeros.

    Blocks of queries meet blocks of candidates: every block of candidates
    goes to each block of queries once.  The candidates are dealt into parts, so
    that a block of queries is worked on by several tasks, which keep only the
    best k each.
    """
    ready = lambda rows: (rows.select(F.col(key).cast("long").alias("id"), scaled(F.col(vector), factor).alias("v"))
                          .where(F.col("id").isNotNull() & F.col("v").isNotNull()))
    asked = ready(queries).groupBy("id").agg(F.min("v").alias("v"))
    groups = max(1, -(-queries.count() // QUERY_ROWS))
    spread = asked.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(groups)))

    def pack_queries(table: pa.Table) -> pa.Table:
        rows = table["v"].to_pylist()
        width = max(1, max(map(len, rows)))
        block = np.array([r + [0] * (width - len(r)) for r in rows], np.int64)
        return pa.table({"block": table["block"][:1], "query_ids": [table["id"].to_numpy().tobytes()],
                         "query_width": pa.array([width], pa.int32()), "queries": [block.tobytes()]})

    parts = max(-(-vectors.count() // (TILE_ROWS * TILES_PER_TASK)), vectors.sparkSession.sparkContext.defaultParallelism // groups, 1)
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    query_tiles = spread.groupBy("block").applyInArrow(
        pack_queries, "block long, query_ids binary, query_width int, queries binary").withColumn("part", every(parts))
    candidate_tiles = (tiles(ready(vectors), TILE_ROWS).withColumn("part", F.pmod(F.xxhash64("ids"), F.lit(parts)))
                       .withColumn("block", every(groups)))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, Nearest] = {}
        read = lambda data, width: np.frombuffer(data, np.int64).reshape(-1, width)
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i].as_py() for name in batch.schema.names}
                if row["block"] not in held:
                    held[row["block"]] = Nearest(np.frombuffer(row["query_ids"], np.int64),
                                                 read(row["queries"], row["query_width"]), k)
                held[row["block"]].offer(np.frombuffer(row["ids"], np.int64), read(row["vectors"], row["width"]))
        for best in held.values():
            real = best.scores > NONE
            yield pa.RecordBatch.from_pydict({
                "query_id": np.repeat(best.ids, k)[real.ravel()], "vec_id": best.found[real],
                "score": best.scores[real]})

    found = candidate_tiles.join(query_tiles, ["block", "part"]).mapInArrow(search, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
