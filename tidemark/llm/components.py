"""Connected components: spanning forests inside a task, and stars across the cluster."""

from __future__ import annotations

from itertools import count

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import fresh_dir


class Forest:
    """Links between ``size`` numbered items, kept only where they join two trees."""

    def __init__(self, size: int) -> None:
        self.root = np.arange(size)
        self.kept: list[tuple[np.ndarray, np.ndarray]] = []

    def add(self, left: np.ndarray, right: np.ndarray) -> None:
        while True:
            apart = self.root[left] != self.root[right]
            left, right = left[apart], right[apart]
            if not len(left):
                return
            ends = np.sort([self.root[left], self.root[right]], axis=0)
            # Each root hangs below one smaller root, so no cycle can form.
            high, first = np.unique(ends[1], return_index=True)
            self.root[high] = ends[0][first]
            self.kept.append((left[first], right[first]))
            while (self.root[self.root] != self.root).any():
                self.root = self.root[self.root]

    def links(self) -> tuple[np.ndarray, np.ndarray]:
        none = np.zeros(0, np.int64)
        return tuple(np.concatenate([none, *(pair[side] for pair in self.kept)]) for side in (0, 1))


def components(links: DataFrame) -> DataFrame:
    """(node, root) of each node in ``links (a, b)``; the root is its component's smallest node.

    Neighbours are tied to the smallest node each can see, first upwards and then downwards,
    until nothing changes.  Every step is an aggregation and a join and is written to the
    shared folder.
    """
    spark = links.sparkSession
    path = fresh_dir(spark, "components")
    pairs = links.where("a != b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
    pairs.distinct().write.parquet(f"{path}/0")
    before = None
    for step in count(1):
        pairs = spark.read.parquet(f"{path}/{step - 1}")
        state = pairs.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == before:
            return pairs.select(F.col("high").alias("node"), F.col("low").alias("root")).union(
                pairs.select("low", "low").distinct()
            )
        before = state
        seen = pairs.union(pairs.select("low", "high")).toDF("node", "other")
        least = seen.groupBy("node").agg(F.min("other").alias("least")).select("node", F.least("least", "node").alias("least"))
        up = seen.where("other > node").join(least, "node").select(F.col("other").alias("high"), F.col("least").alias("low"))
        up = up.distinct()
        floor = up.groupBy("high").agg(F.min("low").alias("floor"))
        down = up.join(floor, "high").select(
            F.when(F.col("low") == F.col("floor"), F.col("high")).otherwise(F.col("low")).alias("high"),
            F.col("floor").alias("low"),
        )
        down.distinct().write.parquet(f"{path}/{step}")


def component_ids(members: DataFrame, links: DataFrame) -> DataFrame:
    """(node, component_id) for ``members (node, id)``: the smallest id that links reach."""
    placed = members.join(components(links), "node", "left").withColumn("root", F.coalesce("root", "node"))
    smallest = placed.groupBy("root").agg(F.min("id").alias("component_id"))
    return placed.join(smallest, "root").select("node", "component_id")
