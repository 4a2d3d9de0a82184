"""Exact top-k search by inner product with MaxScore pruning.

Each component of a query is a term, and within a shard of candidates its bound is the
most that it can add to a score. Terms are taken by falling bound. The first of them, the
essential ones, are summed for the whole shard; once the bounds of the rest cannot lift a
candidate to the query's k-th best score so far, the candidate is given up, and only those
still in the race are probed on. Shards give their best k, which are merged per query.

Candidates are packed into shards, and queries into blocks, of fixed size where they are
read. Every block then visits every shard, a pair at a time, so no task holds more than
one of each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import stage

SHARD = 8192
BLOCK = 1024

#: Terms summed between two checks of who is still competitive.
STEP = 8


def packed(vectors: DataFrame, size: int) -> DataFrame:
    """Rows (``id`` long, ``vector`` array<double>) packed up to ``size`` a row, as the bytes
    of an id array and of a matrix. Vectors of different length come in different packs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}

        def pack(parts: list[tuple[np.ndarray, np.ndarray]], width: int) -> pa.RecordBatch:
            ids, rows = (np.concatenate(x) for x in zip(*parts, strict=True))
            return pa.RecordBatch.from_pydict(
                {"ids": pa.array([ids.tobytes()], pa.binary()), "rows": pa.array([rows.tobytes()], pa.binary()), "width": pa.array([width], pa.int32())}
            )

        for batch in batches:
            widths = batch.column(1).value_lengths().to_numpy()
            for width in np.unique(widths).tolist():
                chosen = batch.filter(pa.array(widths == width))
                ids, rows = chosen.column(0).to_numpy(), chosen.column(1).flatten().to_numpy().reshape(-1, width)
                for k in range(0, len(ids), size):
                    parts = waiting.setdefault(width, [])
                    parts.append((ids[k : k + size], rows[k : k + size]))
                    if sum(len(p[0]) for p in parts) >= size:
                        yield pack(waiting.pop(width), width)
        for width, parts in waiting.items():
            yield pack(parts, width)

    return vectors.select("id", "vector").mapInArrow(run, "ids binary, rows binary, width int")


def max_score(shard: np.ndarray, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and scores of all candidates that can be among the query's best ``k``."""
    most, least = shard.max(axis=0), shard.min(axis=0)
    bounds = np.maximum(query * most, query * least)
    order = np.argsort(-bounds, kind="stable")
    rest = np.append(np.cumsum(bounds[order][::-1])[::-1], 0.0)  # what the terms from here on can still add
    floors = np.append(np.cumsum(np.minimum(query * most, query * least)[order][::-1])[::-1], 0.0)
    alive, scores = np.arange(len(shard)), np.zeros(len(shard))
    for start in range(0, len(order), STEP):
        terms = order[start : start + STEP]
        scores += (shard[:, terms] if len(alive) == len(shard) else shard[np.ix_(alive, terms)]) @ query[terms]
        done = min(start + STEP, len(order))
        if len(alive) > k:
            sure = np.partition(scores, len(alive) - k)[len(alive) - k] + floors[done]  # k candidates reach this at least
            racing = scores + rest[done] >= sure
            alive, scores = alive[racing], scores[racing]
    return alive, scores


def search(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """The ``k`` best other rows of ``candidates`` for each query, by exact inner product.

    Both tables have ``id`` (long) and ``vector`` (array<double> of whole numbers whose
    products sum to less than 2^53 in size, so that sums are exact). Queries are rows of
    the candidates too: one row of the same id and score as the query with itself is left
    out. Returns ``query_id``, ``rank`` (from 1), ``id`` and ``score`` (long); equal
    scores go to the smaller id. Fewer candidates give fewer rows, and vectors of another
    length never meet. A query row that is there twice is answered once."""
    shards = stage(packed(candidates, SHARD).withColumn("shard", F.monotonically_increasing_id()), "search-shards")
    blocks = packed(queries.distinct(), BLOCK).select(F.col("ids").alias("query_ids"), F.col("rows").alias("queries"), "width")
    places = shards.groupBy("width").agg(F.collect_list("shard").alias("shards"))
    visits = blocks.join(places, "width").select("query_ids", "queries", F.explode("shards").alias("shard"))
    pairs = visits.join(shards, "shard").select("query_ids", "queries", "ids", "rows", "width")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                query_ids, own, ids, rows, width = (c[row].as_py() for c in batch.columns)
                query_ids, ids = np.frombuffer(query_ids, np.int64), np.frombuffer(ids, np.int64)
                own, shard = (np.frombuffer(x).reshape(-1, width) for x in (own, rows))
                found = []
                for q, query in zip(query_ids, own, strict=True):
                    at, scores = max_score(shard, query, k + 1)
                    best = np.lexsort((ids[at], -scores))[: k + 1]
                    found.append((np.full(len(best), q), np.full(len(best), query @ query), ids[at[best]], scores[best]))
                columns = [np.concatenate(c).astype(np.int64) for c in zip(*found, strict=True)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["query_id", "own", "id", "score"])

    best = pairs.mapInArrow(run, "query_id long, own long, id long, score long")
    order = [F.desc("score"), F.asc("id")]
    by_query = Window.partitionBy("query_id", "own")
    is_self = (F.col("id") == F.col("query_id")) & (F.col("score") == F.col("own"))
    ranked = best.withColumn("place", F.row_number().over(by_query.orderBy(*order)))
    ranked = ranked.withColumn("self", F.min(F.when(is_self, F.col("place"))).over(by_query))
    rank = F.col("place") - F.when(F.col("place") > F.col("self"), 1).otherwise(0)
    return (
        ranked.where(F.col("self").isNull() | (F.col("place") != F.col("self")))
        .select("query_id", rank.cast("int").alias("rank"), "id", "score")
        .where(F.col("rank") <= k)
    )


def usable(vector: Column) -> Column:
    """True for vectors without null or non-finite components."""
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return vector.isNotNull() & ~F.exists(vector, bad)


def nearest_vectors(vectors: DataFrame, every: int = 50, k: int = 5) -> DataFrame:
    """The ``k`` best matches of each row whose ``vec_id`` is divisible by ``every``, among
    all other rows, with components in steps of 1/256. Unusable vectors take no part."""
    steps = F.transform(F.col("embedding").cast("array<double>"), lambda x: F.floor(x * 256).cast("double"))
    whole = vectors.where(usable(F.col("embedding")) & F.col("vec_id").isNotNull()).select(F.col("vec_id").alias("id"), steps.alias("vector"))
    found = search(whole.where(F.col("id") % every == 0), whole, k)
    return found.withColumnRenamed("id", "vec_id")
