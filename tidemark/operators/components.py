"""Connected components of a link table, for nodes of any type that can be ordered."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import fresh_dir


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) of each node in ``links (a, b)``; a component is named by its smallest node.

    Every node points to the smallest node it knows of.  In each round, links are replaced by
    links between the nodes pointed to, and pointers are followed until they end, so a chain
    of any length shrinks to its ends at once.  Each round is written to the shared folder.
    """
    spark = links.sparkSession
    path = fresh_dir(spark, "components")
    both = links.select("a", "b").where("a != b").union(links.select("b", "a").where("a != b")).distinct()
    both.write.parquet(f"{path}/links-0")
    nodes = spark.read.parquet(f"{path}/links-0").select(F.col("a").alias("node")).distinct()
    nodes.withColumn("component", F.col("node")).write.parquet(f"{path}/nodes-0")
    for step in count(1):
        both = spark.read.parquet(f"{path}/links-{step - 1}")
        nodes = spark.read.parquet(f"{path}/nodes-{step - 1}")
        if both.isEmpty():
            return nodes
        up = followed(both.groupBy("a").agg(F.min("b").alias("b")).select("a", F.least("a", "b").alias("up")), f"{path}/up-{step}")
        moved = nodes.join(up.withColumnRenamed("a", "component"), "component", "left")
        moved.select("node", F.coalesce("up", "component").alias("component")).write.parquet(f"{path}/nodes-{step}")
        ends = both.join(up, "a").select("b", F.col("up").alias("a")).join(up.withColumnRenamed("a", "b"), "b")
        ends.select("a", F.col("up").alias("b")).where("a != b").distinct().write.parquet(f"{path}/links-{step}")


def followed(pointers: DataFrame, path: str) -> DataFrame:
    """Pointers (a, up) replaced by where they lead in the end; each step doubles how far they reach."""
    spark = pointers.sparkSession
    pointers.write.parquet(f"{path}-0")
    for step in count(1):
        now = spark.read.parquet(f"{path}-{step - 1}")
        next_up = now.select(F.col("a").alias("up"), F.col("up").alias("further"))
        now.join(next_up, "up", "left").select(
            "a", F.coalesce("further", "up").alias("up"), (F.coalesce("further", "up") != F.col("up")).alias("moved")
        ).write.parquet(f"{path}-{step}")
        if spark.read.parquet(f"{path}-{step}").where("moved").isEmpty():
            return spark.read.parquet(f"{path}-{step}").select("a", "up")
