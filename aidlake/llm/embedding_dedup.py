"""Near-duplicate embeddings: spherical k-means cells, compared in blocks.

Only vectors with the same label and dimension are compared, by cosine in double
precision. Each vector belongs to the cell of its nearest centroid and also visits
every cell whose centroid is nearly as near (within ``MARGIN`` of cosine), so
linked vectors on two sides of a border still meet. A cell of any size is dealt
into blocks of bounded size, and every pair of blocks is one matrix product. The
search is complete inside a cell and its visitors; the margin decides the rest.

Equal vectors are one point that counts as often as it occurs.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.graph import component_roots
from ..session import stage

LEAST = 0.93
MARGIN = 0.2
BLOCK = 1024
#: Vectors that the centroids are fitted on, at most, and cells.
SAMPLE = 20_000
CELLS = 512


def _unit(rows: np.ndarray) -> np.ndarray:
    scale = np.abs(rows).max(1, keepdims=True)
    rows = rows / np.where(scale > 0, scale, 1)
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-300)


def spherical_kmeans(vectors: np.ndarray, cells: int, rounds: int = 12) -> np.ndarray:
    """Unit centroids; each round gives vectors to the nearest one and takes the direction of their sum."""
    centers = vectors[np.linspace(0, len(vectors) - 1, cells).astype(int)].copy()
    for _ in range(rounds):
        home = (vectors @ centers.T).argmax(1)
        sums = np.zeros_like(centers)
        np.add.at(sums, home, vectors)
        full = np.linalg.norm(sums, axis=1) > 1e-9
        centers[full] = _unit(sums[full])
    return centers


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = pa.concat_arrays([c.flatten() for c in column.chunks]) if column.num_chunks else pa.array([], pa.float64())
    return flat.to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def fit_cells(points: DataFrame, count: int, sample: int = SAMPLE) -> dict[int, np.ndarray]:
    """Centroids for each of the dimensions in the sample: about sqrt(count) cells, ``CELLS`` at most."""
    some = points.orderBy(F.xxhash64("point"), "point").limit(sample).select("vector").toArrow()
    size = np.array([len(v) for v in some["vector"]], np.int64)
    out = {}
    for d in np.unique(size).tolist():
        mine = _unit(_matrix(some.filter(pa.array(size == d))["vector"]))
        cells = max(1, min(CELLS, math.isqrt(count) * len(mine) // len(size), len(mine) // 8))
        out[d] = spherical_kmeans(mine, cells)
    return out


PLACED = "label string, point long, copies long, vector array<double>, home long, cell long"


def _place(centers: dict[int, np.ndarray], margin: float):
    """One row for each cell that a vector belongs to or visits."""

    def run(stream):
        for batch in stream:
            table = pa.Table.from_batches([batch])
            size = np.array([len(v) for v in table["vector"]], np.int64)
            for d in np.unique(size).tolist():
                part = table.filter(pa.array(size == d)).combine_chunks()
                if d not in centers:  # a dimension too rare for the sample has one cell
                    home, row, cell = np.zeros(len(part), np.int64), np.arange(len(part)), np.zeros(len(part), np.int64)
                else:
                    near = _unit(_matrix(part["vector"])) @ centers[d].T
                    home = near.argmax(1)
                    row, cell = np.nonzero(near >= near.max(1, keepdims=True) - margin)
                part = part.take(pa.array(row))
                part = part.append_column("home", pa.array(home[row])).append_column("cell", pa.array(cell.astype(np.int64)))
                yield from part.select([x.split()[0] for x in PLACED.split(", ")]).to_batches()

    return run


def _compare(least: float, centers: dict[int, np.ndarray], margin: float):
    """Of one pair of blocks: each vector's new links, and one link that joins it to its group here.

    The left block holds vectors at home in the cell, the right block any. A pair
    that also meets in the other's home cell counts in the lower of the two.
    """

    def run(rows: pa.Table) -> pa.Table:
        side = rows["side"].to_numpy()
        left, right = (rows.filter(pa.array(side == s)).combine_chunks() for s in (0, 1))
        out = pa.table({"point": pa.array([], pa.int64()), "links": pa.array([], pa.int64()), "root": pa.array([], pa.int64())})
        if not len(left) or not len(right):
            return out
        a, b = _unit(_matrix(left["vector"])), _unit(_matrix(right["vector"]))
        ids = left["point"].to_numpy(), right["point"].to_numpy()
        copies = left["copies"].to_numpy(), right["copies"].to_numpy()
        cell, home = int(left["cell"][0].as_py()), right["home"].to_numpy()
        linked = a @ b.T >= least
        inside = home == cell
        linked[:, inside] &= ids[0][:, None] < ids[1][None, inside]
        if a.shape[1] in centers:  # does the left vector visit the right one's home?
            near = a @ centers[a.shape[1]].T
            visits = near >= near.max(1, keepdims=True) - margin
            linked &= ~(visits[:, home] & (home < cell)[None, :])
        x, y = np.nonzero(linked)
        if not len(x):
            return out
        points, place = np.unique(np.concatenate([ids[0][x], ids[1][y]]), return_inverse=True)
        x_at, y_at = place[:len(x)], place[len(x):]
        links = np.bincount(x_at, copies[1][y], len(points)) + np.bincount(y_at, copies[0][x], len(points))
        root = np.arange(len(points))
        while True:
            new = root.copy()
            np.minimum.at(new, x_at, root[y_at])
            np.minimum.at(new, y_at, root[x_at])
            new = new[new]
            if (new == root).all():
                break
            root = new
        return pa.table({"point": pa.array(points), "links": pa.array(links.astype(np.int64)), "root": pa.array(points[root])})

    return run


def near_duplicate_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                           label_col: str = "label", least: float = LEAST, margin: float = MARGIN) -> DataFrame:
    """One row per vector: id, n_links (other vectors linked directly), component_id (least id reachable) and kept
    (true for the vector whose id is the component's).

    Vectors that are null or zero, hold null or non-finite numbers, or have no
    label link with nothing, equal ones included. Repeated ids are rows of their
    own. Other columns are not read.
    """
    numbers = F.col(vector_col).cast("array<double>")
    usable = F.col(label_col).isNotNull() & F.coalesce(
        ~F.exists(numbers, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
        & F.exists(numbers, lambda x: x != 0), F.lit(False))
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("string").alias("label"),
                          F.when(usable, numbers).alias("vector"))
    grouped = rows.filter(F.col("vector").isNotNull()).groupBy("label", "vector").agg(
        F.min("id").alias("least"), F.count(F.lit(1)).alias("copies"))
    points = stage(grouped.withColumn("point", F.xxhash64("label", "vector")), "points")
    count = points.count()
    centers = fit_cells(points, count) if count else {}
    placed = stage(points.select("label", "point", "copies", "vector").mapInArrow(_place(centers, margin), PLACED), "placed")
    key = ["label", "size", "cell"]
    placed = placed.withColumn("size", F.size("vector"))
    homes = (F.col("home") == F.col("cell")).cast("long")
    blocks = placed.groupBy(*key).agg((F.sum(homes) / BLOCK + 1).cast("long").alias("lefts"),
                                      (F.count(F.lit(1)) / BLOCK + 1).cast("long").alias("rights"))
    dealt = placed.join(blocks, key)
    left = dealt.filter("home = cell").withColumn("side", F.lit(0)) \
        .withColumn("a", F.pmod("point", "lefts")).withColumn("b", F.explode(F.sequence(F.lit(0), F.col("rights") - 1)))
    right = dealt.withColumn("side", F.lit(1)).withColumn("b", F.pmod(F.xxhash64("point"), "rights")) \
        .withColumn("a", F.explode(F.sequence(F.lit(0), F.col("lefts") - 1)))
    columns = ["side", "point", "copies", "vector", "home", *key]
    both = left.select(*columns, F.col("a").cast("long"), F.col("b").cast("long")).unionByName(
        right.select(*columns, F.col("a").cast("long"), F.col("b").cast("long")))
    found = stage(both.groupBy(*key, "a", "b").applyInArrow(_compare(least, centers, margin),
                                                            "point long, links long, root long"), "found")
    roots = component_roots(found.select(F.col("point").alias("src"), F.col("root").alias("dst"))) \
        .withColumnRenamed("node", "point").withColumnRenamed("root", "component")
    links = found.groupBy("point").agg(F.sum("links").alias("links"))
    known = points.select("point", "label", "vector", "least", "copies").join(links, "point", "left") \
        .join(roots, "point", "left").withColumn("component", F.coalesce("component", "point"))
    known = stage(known, "known")
    heads = known.groupBy("component").agg(F.min("least").alias("component_id"))
    known = known.join(heads, "component").select("label", "vector", "component_id",
                                                  (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    out = rows.join(known, ["label", "vector"], "left")
    component = F.when(F.col("vector").isNull(), F.col("id")).otherwise(F.col("component_id"))
    return out.select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                      component.alias("component_id"), F.col("id").eqNullSafe(component).alias("kept"))


def similar_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """Every embedding with its near duplicates of the same label counted and grouped."""
    return near_duplicate_vectors(spark.read.parquet(f"{base}/embeddings.parquet"))
