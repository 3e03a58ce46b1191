"""Near-duplicate embeddings: int8 products of tiles, with an error bound for every vector.

Vectors are compared within their label.  A tile pair is multiplied in int8 first.  The
quantisation error of each vector bounds how far such a product can be off, so only pairs
that could fall on either side of the threshold are computed again in double precision.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.components import Forest, component_ids
from tidemark.session import fresh_dir, read_table

TILE = 4096
ROWS = 512
LINKS = "a long, b long, links long"


def quantised(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Int8 codes of unit vectors, their scales, and the length of what the codes miss."""
    scale = np.abs(unit).max(1) / 127
    codes = np.rint(unit / scale[:, None]).astype(np.int8)
    missed = np.linalg.norm(unit - codes * scale[:, None], axis=1)
    return codes, scale, missed


def link_tiles(left: np.ndarray, right: np.ndarray | None, threshold: float):
    """Blocks (row, links): which vectors of ``right`` each row of ``left`` reaches.

    Without ``right``, the vectors of ``left`` are compared with each other.
    """
    a = left / np.linalg.norm(left, axis=1, keepdims=True)
    b = a if right is None else right / np.linalg.norm(right, axis=1, keepdims=True)
    (qa, sa, ea), (qb, sb, eb) = quantised(a), quantised(b)
    # Products of codes are whole numbers, exact in float32 up to 2**24.
    exact = np.float32 if a.shape[1] * 127 * 127 < 1 << 24 else np.float64
    qb = qb.astype(exact).T
    for at in range(0, len(a), ROWS):
        rows = slice(at, at + ROWS)
        about = (qa[rows].astype(exact) @ qb).astype(np.float64) * sa[rows, None] * sb
        slack = ea[rows, None] + eb * (1 + ea[rows, None]) + 1e-9
        near = about >= threshold + slack
        i, j = np.nonzero(~near & (about >= threshold - slack))
        for k in range(0, len(i), 1 << 18):
            part = slice(k, k + (1 << 18))
            near[i[part], j[part]] = np.einsum("ij,ij->i", a[at + i[part]], b[j[part]]) >= threshold
        if right is None:
            near[np.arange(near.shape[0]), np.arange(at, at + near.shape[0])] = False
        yield at, near


def link_group(table: pa.Table, threshold: float) -> pa.Table:
    """The links of one tile pair: (vector, null, vectors reached), and a forest of (a, b)."""
    tile, first = table["tile"].to_numpy(), table["first"][0].as_py()
    order = np.argsort(tile != first, kind="stable")
    split = int((tile == first).sum())
    node, copies = table["node"].to_numpy()[order], table["copies"].to_numpy()[order]
    values = table["embedding"].combine_chunks().flatten().to_numpy().astype(np.float64).reshape(len(tile), -1)[order]
    alone = table["second"][0].as_py() == first
    degree, forest = np.zeros(len(tile), np.int64), Forest(len(tile))
    if alone or 0 < split < len(tile):
        offset = 0 if alone else split
        for at, near in link_tiles(values[:split], None if alone else values[split:], threshold):
            degree[at : at + len(near)] += near @ copies[offset : offset + near.shape[1]]
            if not alone:
                degree[split:] += near.T @ copies[at : at + len(near)]
            i, j = np.nonzero(near)
            forest.add(at + i, offset + j)
    left, right = forest.links()
    linked = np.flatnonzero(degree)
    none = pa.nulls
    return pa.table({
        "a": pa.concat_arrays([pa.array(node[linked]), pa.array(node[left])]),
        "b": pa.concat_arrays([none(len(linked), pa.int64()), pa.array(node[right])]),
        "links": pa.concat_arrays([pa.array(degree[linked]), none(len(left), pa.int64())]),
    })


def near_vectors(vectors: DataFrame, threshold: float = 0.93, tile: int = TILE) -> DataFrame:
    """One row per vector: (vec_id, n_links, component_id, kept).

    Vectors link if their labels are equal and their cosine reaches the threshold.  Those
    without an id or a label, and those that are null, zero or hold null or non-finite
    numbers, link with nothing and are their own component.  Equal vectors are compared
    with others once and count as linked to each other.  Vectors of different length never
    link, and other columns are not read.
    """
    spark = vectors.sparkSession
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)
    node = F.when(F.coalesce(usable, F.lit(False)), F.xxhash64("label", "embedding"))
    rows = vectors.select("vec_id", "label", "embedding", node.alias("node"))
    distinct = (
        rows.where("node is not null")
        .groupBy("node")
        .agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.any_value("label").alias("label"), F.any_value("embedding").alias("embedding"))
        .withColumn("width", F.size("embedding"))
    )
    path = fresh_dir(spark, "vectors")
    distinct.write.parquet(path)
    distinct = spark.read.parquet(path)
    tiles = distinct.groupBy("label", "width").agg(F.ceil(F.count("*") / tile).alias("tiles"))
    tiled = distinct.join(tiles, ["label", "width"]).withColumn("tile", F.pmod("node", "tiles"))
    paired = tiled.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))).select(
        "label", "width", "node", "copies", "embedding", "tile",
        F.least("tile", "other").alias("first"), F.greatest("tile", "other").alias("second"),
    )
    found = fresh_dir(spark, "vector-links")
    paired.groupBy("label", "width", "first", "second").applyInArrow(lambda t: link_group(t, threshold), LINKS).write.parquet(found)
    links = spark.read.parquet(found)
    degrees = links.where("b is null").groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    placed = component_ids(distinct.select("node", "id"), links.where("b is not null").select("a", "b"))
    whole = distinct.select("node", "copies").join(degrees, "node", "left").join(placed, "node")
    component = F.coalesce("component_id", "vec_id")
    return rows.select("vec_id", "node").join(whole, "node", "left").select(
        "vec_id",
        (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias("n_links"),
        component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"),
    )


def embedding_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The links and group of every embedding."""
    return near_vectors(read_table(spark, sf_dir, "embeddings"))
