"""K-means clustering of vectors whose dimensions are spread over tasks.

Vectors are cut into blocks: some thousand vectors by some of their dimensions. In each
round of Lloyd's algorithm a task compares a block with the same slice of the centroids.
The partial distances of a vector add up over its blocks, and the smallest sum names its
cluster. Each shard of dimensions then averages its own slice of the new centroids. No
task holds whole vectors, so the number of dimensions is not bounded by its memory.

Components are whole numbers, so sums are exact and every run gives the same clusters.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import RDD, StorageLevel, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pretrial_analytics.llm.shared_storage import stored

#: Vectors in a block.
BLOCK_ROWS = 4096
#: Components beyond this are read as this, so that squared distances fit in 64 bits.
LARGEST = 1 << 26
#: Up to this size, sums of products are exact as doubles, which are faster.
_EXACT_IN_DOUBLES = 1 << 20


class Clusters(NamedTuple):
    """``members``: vec_id, cluster, distance. ``centroids`` and ``inertia`` have a row per cluster."""

    members: DataFrame
    centroids: np.ndarray
    inertia: np.ndarray


def whole_vectors(column: pa.Array, dimensions: int, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``column`` that are complete finite vectors, and their components times ``scale``, rounded down."""
    fits = pc.fill_null(pc.equal(pc.list_value_length(column), dimensions), False)
    rows = np.flatnonzero(fits.to_numpy(zero_copy_only=False))
    flat = column.take(pa.array(rows)).flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    components = flat.reshape(-1, dimensions)
    finite = np.isfinite(components).all(axis=1)
    with np.errstate(over="ignore"):
        whole = np.clip(np.floor(components[finite] * scale), -LARGEST, LARGEST)
    return rows[finite], whole.astype(np.int32)


def partial_distances(block: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distances between the rows of both, over the given dimensions, exactly."""
    largest = max(np.abs(block).max(initial=0), np.abs(centroids).max(initial=0))
    kind = np.float64 if largest <= _EXACT_IN_DOUBLES and block.shape[1] <= 1 << 10 else np.int64
    rows, centres = block.astype(kind), centroids.astype(kind)
    found = (rows**2).sum(axis=1)[:, None] - 2 * (rows @ centres.T) + (centres**2).sum(axis=1)
    return found.astype(np.int32 if found.max(initial=0) < 1 << 31 else np.int64)


def _added(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    total = a.astype(np.int64) + b
    return total.astype(np.int32) if total.max(initial=0) < 1 << 31 else total


def _slice_sums(block: np.ndarray, cluster: np.ndarray, k: int) -> np.ndarray:
    """Per cluster, the sums of its vectors' components and, last, their number."""
    order = np.argsort(cluster, kind="stable")
    own, first = np.unique(cluster[order], return_index=True)
    sums = np.zeros((k, block.shape[1] + 1), np.int64)
    if len(own):
        sums[own, :-1] = np.add.reduceat(block[order].astype(np.int64), first, axis=0)
        sums[own, -1] = np.diff(first, append=len(order))
    return sums


def _moved(sums: np.ndarray, before: np.ndarray) -> np.ndarray:
    """Centroid slice after a round; a cluster without vectors keeps its own."""
    count = sums[:, -1:]
    return np.where(count > 0, sums[:, :-1] // np.maximum(count, 1), before)


def _dealt(vectors: DataFrame, dimensions: int, width: int, scale: int) -> DataFrame:
    """Blocks of vectors: ``chunk`` names the rows, ``shard`` the dimensions; shard 0 also has the ids."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk = TaskContext.get().partitionId() << 32
        for batch in batches:
            rows, whole = whole_vectors(batch["embedding"], dimensions, scale)
            ids = batch["vec_id"].take(pa.array(rows))
            known = np.flatnonzero(ids.is_valid().to_numpy(zero_copy_only=False))
            ids, whole = ids.take(pa.array(known)).to_numpy(zero_copy_only=False).astype(np.int64), whole[known]
            for start in range(0, len(ids), BLOCK_ROWS):
                part = whole[start : start + BLOCK_ROWS]
                shards = range(0, dimensions, width)
                blocks = [np.ascontiguousarray(part[:, at : at + width]).tobytes() for at in shards]
                names = [ids[start : start + BLOCK_ROWS].tobytes()] + [b""] * (len(blocks) - 1)
                columns = [pa.array([chunk] * len(blocks)), pa.array(range(len(blocks))), pa.array(names, pa.binary()), pa.array(blocks, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["chunk", "shard", "ids", "block"])
                chunk += 1

    return vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")).mapInArrow(
        cut, "chunk long, shard long, ids binary, block binary"
    )


def _first_centroids(vectors: DataFrame, k: int, dimensions: int, scale: int, seed: str) -> np.ndarray:
    """The ``k`` usable vectors whose ids have the smallest hashes, in the order of these."""
    usable = F.size("embedding") == dimensions
    for bad in (lambda x: x.isNull(), F.isnan, lambda x: F.abs(x) == float("inf")):
        usable = usable & ~F.exists("embedding", bad)
    vectors = vectors.select("vec_id", F.col("embedding").cast("array<double>")).where(F.col("vec_id").isNotNull() & usable)
    chosen = vectors.orderBy(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256), "embedding").limit(k).collect()
    return whole_vectors(pa.array([r.embedding for r in chosen], pa.list_(pa.float64())), dimensions, scale)[1].astype(np.int64)


def cluster_vectors(
    vectors: DataFrame, k: int = 40, rounds: int = 5, dimensions: int = 64, shard_width: int = 32, scale: int = 256, seed: str = "2"
) -> Clusters:
    """Cluster the rows of ``vectors`` (vec_id, embedding) around ``k`` centroids.

    Vectors that are null, have another number of ``dimensions`` or hold null or non-finite
    components are left out, as are those without an id. Components are multiplied by
    ``scale`` and rounded down; beyond 2**26 they count as 2**26. The vectors with the
    smallest hashes of ``seed:vec_id`` are the first centroids, fewer than ``k`` if there
    are no more. Each of ``rounds`` rounds assigns every vector to the nearest centroid (of
    equally near ones, the first) and moves the centroids to the rounded-down means of
    theirs; one without vectors stays. Repeated rows count as often as they occur.

    The driver holds the centroids alone.
    """
    spark = vectors.sparkSession
    centroids = _first_centroids(vectors, k, dimensions, scale, seed)
    k = len(centroids)
    schema = "vec_id long, cluster int, distance long"
    if not k:
        return Clusters(spark.createDataFrame([], schema), centroids, np.zeros(0, np.int64))
    slices = [slice(at, min(at + shard_width, dimensions)) for at in range(0, dimensions, shard_width)]
    dealt = _dealt(vectors, dimensions, shard_width, scale).rdd
    tasks = max(dealt.getNumPartitions(), int(spark.conf.get("spark.sql.shuffle.partitions")))
    blocks = dealt.map(lambda r: ((r.shard, r.chunk), (r.ids, r.block))).partitionBy(tasks).persist(StorageLevel.DISK_ONLY)

    def matrix(shard: int, block: bytes) -> np.ndarray:
        return np.frombuffer(block, np.int32).reshape(-1, slices[shard].stop - slices[shard].start)

    def nearest(centroids: np.ndarray) -> RDD:
        """Per chunk, each vector's cluster and distance."""

        def compared(item: tuple) -> tuple:
            (shard, chunk), (_, block) = item
            return chunk, partial_distances(matrix(shard, block), centroids[:, slices[shard]])

        def closest(total: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            cluster = total.argmin(axis=1)
            return cluster.astype(np.int32), total[np.arange(len(total)), cluster].astype(np.int64)

        return blocks.map(compared).reduceByKey(_added, tasks).mapValues(closest)

    for _ in range(rounds):
        names = nearest(centroids).flatMap(lambda item: [((shard, item[0]), item[1][0]) for shard in range(len(slices))])
        # The blocks stay where they are; only the vectors' cluster numbers travel to them.
        sums = blocks.join(names, tasks).map(lambda item: (item[0][0], _slice_sums(matrix(item[0][0], item[1][0][1]), item[1][1], k)))
        before = centroids
        moved = sums.reduceByKey(np.add, len(slices)).map(lambda item: (item[0], _moved(item[1], before[:, slices[item[0]]]))).collectAsMap()
        centroids = np.concatenate([moved[shard] for shard in range(len(slices))], axis=1)

    ids = blocks.filter(lambda item: item[0][0] == 0).map(lambda item: (item[0][1], item[1][0]))
    packed = ids.join(nearest(centroids), tasks).map(lambda item: (bytearray(item[1][0]), bytearray(item[1][1][0].tobytes()), bytearray(item[1][1][1].tobytes())))

    def unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in zip(*[column.to_pylist() for column in batch.columns], strict=True):
                columns = [pa.array(np.frombuffer(data, kind)) for data, kind in zip(row, (np.int64, np.int32, np.int64), strict=True)]
                yield pa.RecordBatch.from_arrays(columns, ["vec_id", "cluster", "distance"])

    members = stored(spark.createDataFrame(packed, "ids binary, clusters binary, distances binary").mapInArrow(unpacked, schema))
    blocks.unpersist()
    inertia = np.zeros(k, np.int64)
    for cluster, total in members.groupBy("cluster").agg(F.sum("distance")).collect():
        inertia[cluster] = total
    return Clusters(members, centroids, inertia)
