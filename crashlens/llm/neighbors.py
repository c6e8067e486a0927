"""Approximate nearest neighbours by multiprobe p-stable hashing.

Each table projects vectors on a few random directions and cuts every
projection into cells; the cells of one table together are a bucket. A query
looks into its own bucket and into those next to it, in the order of how close it
lies to the cell borders in between. All candidates are then compared by their
exact inner product.

The largest inner product becomes the smallest distance by one more coordinate,
which lifts every vector to the length of the longest.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.words import mix
from crashlens.operators.joins import join_lookup
from crashlens.sources.tables import stage, table_path

TABLES, DIRECTIONS, CELL, PROBES = 4, 4, 1.5, 32
#: Most vectors of one side that meet in one task; larger buckets are split.
BLOCK = 10_000

_PROBE = "id long, vector array<double>, table int, bucket long"


def cell_positions(vectors: np.ndarray, table: int) -> np.ndarray:
    """Where vectors lie along the directions of a table, in units of its cells."""
    draw = np.random.default_rng((11, table))
    directions = draw.standard_normal((vectors.shape[1], DIRECTIONS))
    return (vectors @ directions) / CELL + draw.uniform(0, 1, DIRECTIONS)


def likely_steps(within: np.ndarray, probes: int) -> np.ndarray:
    """The ``probes`` steps to cells around each row that it most likely shares with its neighbours.

    ``within`` holds places inside the own cell (0 to 1). A step to a next cell
    costs the squared distance to the border; the cheapest sums come first.
    """
    steps = np.zeros((len(within), 1, 0), np.int64)
    cost = np.zeros((len(within), 1))
    for place in within.T:
        each = np.stack([np.zeros_like(place), place**2, (1 - place) ** 2], axis=1)
        total = (cost[:, :, None] + each[:, None, :]).reshape(len(within), -1)
        order = np.argsort(total, axis=1, kind="stable")[:, :probes]
        step = np.array([0, -1, 1])[order % 3]
        steps = np.concatenate([np.take_along_axis(steps, (order // 3)[:, :, None], axis=1), step[:, :, None]], axis=2)
        cost = np.take_along_axis(total, order, axis=1)
    return steps


def _bucket_ids(cells: np.ndarray) -> np.ndarray:
    key = np.zeros(cells.shape[:-1], np.uint64)
    for column in np.moveaxis(cells, -1, 0):
        key = mix(key * np.uint64(3) + column.astype(np.int64).view(np.uint64))
    return key.view(np.int64)


def _hasher(longest: float, query: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a in range(0, len(batch), 1000):
                rows = batch.slice(a, 1000)
                vectors = rows.column(1).flatten().to_numpy().reshape(len(rows), -1)
                lengths = np.linalg.norm(vectors, axis=1)
                if query:
                    lifted = np.column_stack([vectors / lengths[:, None], np.zeros(len(rows))])
                else:
                    lifted = np.column_stack([vectors / longest, np.sqrt(np.maximum(0, 1 - (lengths / longest) ** 2))])
                for table in range(TABLES):
                    position = cell_positions(lifted, table)
                    cells = np.floor(position).astype(np.int64)[:, None, :]
                    if query:
                        cells = cells + likely_steps(position - cells[:, 0], PROBES)
                    keys = _bucket_ids(cells)
                    repeated = pa.array(np.repeat(np.arange(len(rows)), keys.shape[1]))
                    yield pa.RecordBatch.from_arrays(
                        [rows.column(0).take(repeated), rows.column(1).take(repeated), pa.array(np.full(keys.size, table, np.int32)), pa.array(keys.ravel())],
                        names=["id", "vector", "table", "bucket"])
    return hashed


def _nearest_in_block(k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """For each query of a block, its ``k`` nearest of the block's vectors as a list of (-score, id)."""
    def nearest(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        ids, found = [], []
        if len(queries) and len(vectors):
            matrix = lambda t: t["vector"].combine_chunks().flatten().to_numpy().reshape(len(t), -1)
            own, other, query_ids, vector_ids = matrix(queries), matrix(vectors), queries["id"].to_numpy(), vectors["id"].to_numpy()
            for a in range(0, len(own), 200):
                about = own[a: a + 200] @ other.T
                about[query_ids[a: a + 200, None] == vector_ids[None, :]] = -np.inf
                for query, row in enumerate(about, a):
                    least = np.partition(row, -k)[-k] if len(row) > k else -np.inf
                    # Products are summed anew in one fixed order, so that equal vectors tie exactly.
                    close = np.flatnonzero((row >= least - 1e-9 * abs(least)) & (row > -np.inf)) if np.isfinite(least) else np.flatnonzero(row > -np.inf)
                    score = (other[close] * own[query]).sum(axis=1)
                    best = np.lexsort((vector_ids[close], -score))[:k]
                    ids.append(query_ids[query])
                    found.append([{"minus": -score[b], "id": vector_ids[close[b]]} for b in best])
        return pa.table({"query_id": pa.array(ids, pa.int64()), "found": pa.array(found, pa.list_(pa.struct([("minus", pa.float64()), ("id", pa.int64())])))})
    return nearest


def _search(probes: DataFrame, index: DataFrame, k: int) -> DataFrame:
    """Nearest vectors of every probe within its bucket, large buckets in blocks."""
    key = ["table", "bucket"]
    parts = lambda rows, name: rows.groupBy(*key).agg(F.ceil(F.count("*") / BLOCK).cast("int").alias(name))
    sizes = stage(parts(index, "index_parts").join(parts(probes, "probe_parts"), key), "bucket_sizes")

    def dealt(rows: DataFrame, own: str, other: str) -> DataFrame:
        rows = join_lookup(rows, sizes, on=key, how="inner").withColumn(own, F.pmod(F.xxhash64("id"), F.col(own)).cast("int"))
        return rows.withColumn(other, F.explode(F.sequence(F.lit(0), F.col(other) - 1)))

    block = [*key, "index_parts", "probe_parts"]
    left, right = dealt(probes, "probe_parts", "index_parts"), dealt(index, "index_parts", "probe_parts")
    found = left.groupBy(*block).cogroup(right.groupBy(*block)).applyInArrow(
        _nearest_in_block(k), "query_id long, found array<struct<minus:double,id:long>>")
    return found.groupBy("query_id").agg(F.slice(F.sort_array(F.array_distinct(F.flatten(F.collect_list("found")))), 1, k).alias("found"))


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """id and vector (as doubles) of the rows that can be compared: not null, not zero, all
    components finite, and of the length that most rows have."""
    rows = vectors.select(F.col("id").cast("long").alias("id"), F.col("vector").cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    rows = rows.where(finite & F.exists("vector", lambda x: x != 0))
    usual = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("vector") == (usual.n if usual else 0))


def nearest_neighbors(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query: query_id, rank, vec_id, score.

    ``vectors`` has id and vector; ``is_query`` picks the queries among them.
    A query is not its own neighbour, ties go to the smaller id, and repeated
    rows count once. Vectors that are null, zero, of an unusual length or
    hold null or non-finite components take no part. Queries whose buckets
    hold fewer than ``k`` others are compared with the whole table, so they
    get ``k`` neighbours if the table has them.
    """
    rows = stage(usable_vectors(vectors), "vectors")
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    longest = float(np.sqrt(rows.agg(F.max(square)).first()[0] or 1.0))
    queries = rows.where(is_query)
    index = stage(rows.mapInArrow(_hasher(longest, query=False), _PROBE), "vector_index")
    found = stage(_search(queries.mapInArrow(_hasher(longest, query=True), _PROBE), index, k), "neighbors")
    short = stage(queries.join(found.where(F.size("found") == k).select(F.col("query_id").alias("id")), "id", "left_anti"), "short_queries")
    if short.take(1):
        one_bucket = [F.lit(0).alias("table"), F.lit(0).cast("long").alias("bucket")]
        more = _search(short.select("id", "vector", *one_bucket), rows.select("id", "vector", *one_bucket), k)
        found = found.where(F.size("found") == k).unionByName(more)
    ranked = found.select("query_id", F.posexplode("found").alias("rank", "near"))
    return ranked.select("query_id", (F.col("rank") + 1).alias("rank"), F.col("near.id").alias("vec_id"), (-F.col("near.minus")).alias("score"))


def embedding_neighbors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth vector (ids divisible by 20) of ``embeddings``."""
    vectors = spark.read.parquet(table_path(folder, "embeddings")).select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return nearest_neighbors(vectors, F.col("id") % 20 == 0)
