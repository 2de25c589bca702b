"""Near-duplicate embeddings by an exact range join over cells around pivots.

Vectors of one label link when their cosine reaches a threshold, that is, when
their unit vectors are within a distance r. Pivots cut the space: a vector is at
home in the cell of its nearest pivot p. By the triangle inequality, a vector
within r of another cell's member is at most 2r further from that cell's pivot q
than from p, so it visits the cells where that holds, and each cell finds all
neighbours of its own members alone. Large cells are compared in chunks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pretrial_analytics.llm.components import connected_components
from pretrial_analytics.llm.groups import Forest, split_groups, whole_groups
from pretrial_analytics.llm.shared_storage import stored

MIN_COSINE = 0.98
#: A pivot for so many distinct vectors of the largest label, up to a fixed number.
CELL_ROWS = 4096
MAX_PIVOTS = 64

BLOCK = 1024
#: Cosines this close to the threshold are computed anew, as a plain quotient.
ROUNDING = 1e-9


def _unit_rows(column: pa.Array) -> np.ndarray:
    """Unit vectors of equally long, usable vectors."""
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def home_and_visits(rows: np.ndarray, pivots: np.ndarray, radius: float) -> tuple[np.ndarray, np.ndarray]:
    """The nearest pivot of each unit vector, and a table of the cells that it goes to."""
    dots = rows @ pivots.T
    distance = np.sqrt(np.maximum(0, 2 - 2 * dots))
    home = dots.argmax(axis=1)
    own = np.arange(len(rows))
    reach = distance - distance[own, home][:, None] <= 2 * radius + ROUNDING
    # The plane midway between two pivots parts their cells; who is further off than r stays home.
    apart = np.sqrt(np.maximum(0, 2 - 2 * (pivots @ pivots.T)))[home]
    reach &= dots[own, home][:, None] - dots <= radius * apart + ROUNDING
    reach[own, home] = True
    return home, reach


def near_pairs(a: np.ndarray, b: np.ndarray, min_cosine: float) -> np.ndarray:
    """Which rows of ``a`` and ``b`` have a cosine of at least ``min_cosine``."""
    cosine = a @ b.T
    near = cosine >= min_cosine
    for i, j in np.argwhere(np.abs(cosine - min_cosine) < ROUNDING):
        near[i, j] = a[i] @ b[j] / math.sqrt((a[i] @ a[i]) * (b[j] @ b[j])) >= min_cosine
    return near


def near_duplicate_vectors(vectors: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """Links and near-duplicate group of each row of ``vectors`` (vec_id, embedding, label).

    Other columns are ignored. Returns vec_id, ``n_links`` (other rows linked
    directly), ``component_id`` (the smallest vec_id that links reach) and ``kept``
    (whether that is the row's own id). Rows link only within a label and a vector
    length. A null label or id, and a vector that is null, empty, zero or has a null
    or non-finite part, links with nothing. Repeated rows link with each other.
    """
    if not 0 < min_cosine <= 1:
        raise ValueError("min_cosine must be over 0 and at most 1")
    radius = math.sqrt(2 - 2 * min_cosine)
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("vector"), "label")
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = finite & F.exists("vector", lambda x: x != 0) & F.col("label").isNotNull() & F.col("vec_id").isNotNull()
    rows = rows.withColumn("vector", F.when(usable, F.col("vector")))

    copies = rows.where("vector is not null").groupBy("label", "vector")
    distinct = stored(copies.agg(F.min("vec_id").alias("key"), F.count("*").alias("copies")).withColumn("size", F.size("vector")))
    largest = distinct.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    few = min(MAX_PIVOTS, -(-largest // CELL_ROWS))
    picked = distinct.orderBy(F.xxhash64("key"), "key").limit(few).select("vector").toArrow()["vector"]
    pivots: dict[int, list] = {}
    for vector in picked.to_pylist():
        pivots.setdefault(len(vector), []).append(vector)
    pivots = {size: _unit_rows(pa.array(own)) for size, own in pivots.items()}

    def celled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch["size"].to_numpy()
            for size in np.unique(sizes).tolist():
                part = batch.filter(pa.array(sizes == size))
                unit = _unit_rows(part["vector"])
                home, reach = home_and_visits(unit, pivots.get(size, unit[:1] * 0 + 1 / math.sqrt(size)), radius)
                row, cell = np.nonzero(reach)
                taken = part.drop_columns(["vector"]).take(pa.array(row))
                unit = pa.FixedSizeListArray.from_arrays(pa.array(unit[row].ravel()), size).cast(pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays([*taken.columns, unit, pa.array(cell), pa.array(home[row] == cell)], [*taken.schema.names, "unit", "cell", "home"])

    kind = distinct.schema["label"].dataType.simpleString()
    cells = distinct.mapInArrow(celled, f"label {kind}, key long, copies long, size int, unit array<double>, cell long, home boolean")

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches, ["label", "size", "cell", "chunk_a", "chunk_b"]):
            keys, copies = table["key"].to_numpy(), table["copies"].to_numpy()
            home, chunk = table["home"].to_numpy(), table["chunk"].to_numpy()
            split = table["chunk_a"].to_numpy() != table["chunk_b"].to_numpy()
            links, found = np.zeros(len(table), np.int64), [np.zeros((0, 2), np.int64)]
            for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
                unit = _unit_rows(table["unit"].slice(start, end - start).combine_chunks())
                forest = Forest(end - start)
                for a in range(0, end - start, BLOCK):
                    for b in range(0, end - start, BLOCK):
                        near = near_pairs(unit[a : a + BLOCK], unit[b : b + BLOCK], min_cosine)
                        if a == b:
                            np.fill_diagonal(near, False)
                        one, two = start + a, start + b
                        if split[start]:
                            near &= chunk[one : min(one + BLOCK, end), None] != chunk[two : min(two + BLOCK, end)]
                        links[one : min(one + BLOCK, end)] += near @ copies[two : min(two + BLOCK, end)]
                        x, y = np.nonzero(near)
                        forest.join(x + a, y + b)
                found.append(start + forest.links())
            pairs = np.concatenate(found)
            counted = np.flatnonzero(home & (links > 0))
            a = pa.array(np.concatenate([keys[pairs[:, 0]], keys[counted]]))
            b = pa.concat_arrays([pa.array(keys[pairs[:, 1]]), pa.nulls(len(counted), pa.int64())])
            yield pa.RecordBatch.from_arrays([a, b, pa.array(np.concatenate([np.zeros(len(pairs), np.int64), links[counted]]))], ["a", "b", "n"])

    found = stored(split_groups(cells, ["label", "size", "cell"], "key").mapInArrow(compared, "a long, b long, n long"))
    counts = found.where("b is null").groupBy(F.col("a").alias("counted")).agg(F.sum("n").alias("n"))
    groups = connected_components(found.where("b is not null").select("a", "b"))
    facts = distinct.join(counts, distinct.key == counts.counted, "left").join(groups, distinct.key == groups.node, "left")
    facts = facts.select(
        F.col("label").alias("own_label"), F.col("vector").alias("own_vector"),
        (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("component", "key").alias("component"),
    )
    joined = rows.join(facts, (rows.label == facts.own_label) & (rows.vector == facts.own_vector), "left")
    component = F.coalesce("component", "vec_id")
    return joined.select("vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (component == F.col("vec_id")).alias("kept"))
