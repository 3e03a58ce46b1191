"""Merkle manifest of a dataset: one digest for all of it, and a proof for every row.

Each row is a leaf of its group's tree, in the order of a key, and the roots of the groups
are the leaves of one more tree.  Rows are dealt to blocks of ``FANOUT ** DEPTH`` leaves,
which tasks hash on their own.  Above the blocks there is no pass up and down a tree.
Instead, ``FANOUT`` blocks with aligned numbers swap the digests they hold, and each hashes
the parent for itself.  After each round the groups lie ``FANOUT`` times further apart, so
when a tree has one node left, every block holds its root and all siblings on the way there.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.session import fresh_dir, read_table

FANOUT = 8
#: Levels of a tree that are hashed inside one block of leaves.
DEPTH = 4
#: The siblings on one level of a proof, joined: those left of the node, and those right of it.
LEVEL = "struct<before string, after string>"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def row_digest(*fields: Column) -> Column:
    """SHA-256 over the fields, each as byte count, ``:`` and value; ``-`` where it is null."""
    texts = [field.cast("string") for field in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf leads to with the siblings of its proof."""
    return F.aggregate(proof, leaf, lambda node, level: F.sha2(F.concat(level["before"], node, level["after"]), 256))


def parents(nodes: list[str]) -> list[str]:
    return [hashlib.sha256("".join(nodes[i : i + FANOUT]).encode()).hexdigest() for i in range(0, len(nodes), FANOUT)]


def block_levels(digests: list[str], alone: bool, depth: int) -> list[list[str]]:
    """The nodes of a block, level by level; one of several blocks is hashed up to its full depth."""
    levels = [digests]
    while len(levels[-1]) > 1 or (not alone and len(levels) <= depth):
        levels.append(parents(levels[-1]))
    return levels


def block_root(table: pa.Table, depth: int) -> pa.Table:
    """The top node of one block of leaves."""
    table = table.sort_by("position")
    root = block_levels(table["digest"].to_pylist(), table["blocks"][0].as_py() == 1, depth)[-1][0]
    first = table.slice(0, 1).select(["tree", "block", "blocks"])
    return first.append_column("digest", pa.array([root]))


def leaf_proofs(leaves: pa.Table, block: pa.Table, depth: int) -> pa.Table:
    """The rows of one block with their group's root, the root of all and the whole proof."""
    leaves = leaves.sort_by("position")
    levels = block_levels(leaves["digest"].to_pylist(), leaves["blocks"][0].as_py() == 1, depth)
    above = block["path"][0].as_py()
    proofs = []
    for i in range(leaves.num_rows):
        proof = []
        for nodes in levels[:-1]:
            first = i - i % FANOUT
            proof.append({"before": "".join(nodes[first:i]), "after": "".join(nodes[i + 1 : first + FANOUT])})
            i //= FANOUT
        proofs.append(proof + above)
    path = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))
    same = [pa.array([block[c][0].as_py()] * leaves.num_rows, pa.string()) for c in ("subroot", "root")]
    return pa.table([leaves["row"], *same, pa.array(proofs, path)], names=["row", "subroot", "root", "proof"])


def placed_leaves(leaves: DataFrame, depth: int) -> DataFrame:
    """Add (position, block, blocks) to leaves (tree, key, digest, row); positions count from 0 in each tree.

    Leaves are sorted across tasks.  The counts that turn places in a task into positions
    have one row per task and tree, so no tree is gathered, however large.
    """
    spark = leaves.sparkSession
    path = fresh_dir(spark, "manifest")
    # Written first: sorting reads its input twice, and the digests should be made once.
    leaves.write.parquet(f"{path}/leaves")
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = [F.asc_nulls_first(c) for c in ("tree", "key", "digest")]
    (
        spark.read.parquet(f"{path}/leaves")
        .repartitionByRange(tasks, *order)
        .sortWithinPartitions(*order)
        .withColumn("at", F.monotonically_increasing_id())
        .write.parquet(f"{path}/sorted")
    )
    ordered = spark.read.parquet(f"{path}/sorted").withColumn("task", F.shiftright("at", 33))
    runs = ordered.groupBy("tree", "task").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    runs = runs.select(
        "tree", "task", "first",
        (F.sum("n").over(tree.orderBy("task")) - F.col("n")).alias("start"),
        F.ceil(F.sum("n").over(tree) / FANOUT**depth).alias("blocks"),
    )
    position = F.col("start") + F.col("at") - F.col("first")
    return ordered.join(runs, ["tree", "task"]).select(
        "tree", "digest", "row", "blocks", position.alias("position"), F.floor(position / FANOUT**depth).alias("block")
    )


def swapped(nodes: DataFrame, distance: int) -> DataFrame:
    """One round: every block gets the nodes beside its own, from blocks ``distance`` apart, and hashes the parent."""
    node = F.floor(F.col("block") / distance)
    last = F.ceil(F.col("blocks") / distance) - 1
    first = node - node % FANOUT
    asked = nodes.withColumn("node", node).withColumn(
        "sibling", F.explode(F.sequence(first, F.least(first + FANOUT - 1, last)))
    )
    # The last node may stand for fewer blocks; they answer in turn.
    holders = F.least(F.lit(distance), F.col("blocks") - F.col("sibling") * distance)
    asked = asked.select(
        "tree", "block", "node", "sibling",
        (F.col("sibling") * distance + F.col("block") % distance % holders).alias("holder"),
    )
    held = nodes.select("tree", F.col("block").alias("holder"), "digest")
    group = asked.join(held, ["tree", "holder"]).groupBy("tree", "block", "node").agg(
        F.sort_array(F.collect_list(F.struct("sibling", "digest"))).alias("group")
    )

    def joined(side: Column) -> Column:
        return F.array_join(F.transform(side, lambda s: s["digest"]), "")

    level = F.struct(
        joined(F.filter("group", lambda s: s["sibling"] < F.col("node"))).alias("before"),
        joined(F.filter("group", lambda s: s["sibling"] > F.col("node"))).alias("after"),
    )
    found = group.select("tree", "block", level.alias("level"), F.sha2(joined(F.col("group")), 256).alias("parent"))
    return nodes.join(found, ["tree", "block"]).select(
        "tree", "block", "blocks", F.col("parent").alias("digest"), F.concat("path", F.array("level")).alias("path")
    )


def block_paths(leaves: DataFrame, depth: int) -> DataFrame:
    """(tree, block, blocks, digest, path): the root of each block's tree and the siblings on the way up."""
    spark = leaves.sparkSession
    path = fresh_dir(spark, "manifest-blocks")
    schema = "tree string, block long, blocks long, digest string"
    leaves = leaves.select("tree", "block", "blocks", "position", "digest").groupBy("tree", "block")
    roots = leaves.applyInArrow(lambda table: block_root(table, depth), schema)
    roots.withColumn("path", F.array().cast(f"array<{LEVEL}>")).write.parquet(f"{path}/1")
    nodes, distance = spark.read.parquet(f"{path}/1"), 1
    most = nodes.agg(F.coalesce(F.max("blocks"), F.lit(0))).first()[0]
    while distance < most:
        growing = F.col("blocks") > distance
        swapped(nodes.where(growing), distance).union(nodes.where(~growing)).write.parquet(f"{path}/{distance * FANOUT}")
        distance *= FANOUT
        nodes = spark.read.parquet(f"{path}/{distance}")
    return nodes


def proven(leaves: DataFrame, blocks: DataFrame, depth: int) -> DataFrame:
    """(row, subroot, root, proof) of placed leaves, given (tree, block, subroot, root, path)."""
    row = leaves.schema["row"].dataType
    schema = T.StructType([T.StructField("row", row), *(T.StructField(c, T.StringType()) for c in ("subroot", "root"))])
    schema = schema.add("proof", T.ArrayType(T.StructType().add("before", "string").add("after", "string")))
    left, right = leaves.groupBy("tree", "block"), blocks.groupBy("tree", "block")
    return left.cogroup(right).applyInArrow(lambda rows, block: leaf_proofs(rows, block, depth), schema)


def merkle_proofs(rows: DataFrame, digest: str, group: str, key: str, depth: int = DEPTH) -> DataFrame:
    """The tree's digests and a proof for every row: (row, subroot, root, proof).

    ``row`` is the input row as a struct, so no column name can clash.  ``digest`` names its
    leaf digest, ``group`` the column that has a tree for each value (null is one, and comes
    first) and ``key`` the order in it.  Rows with equal keys are ordered by digest, repeated
    rows are leaves of their own, and an empty table gives no rows.  ``proof`` lists the
    siblings level by level, up to the root of all groups.  Tasks hash ``FANOUT ** depth``
    leaves on their own.
    """
    tree = F.coalesce(F.concat(F.lit("1"), F.col(group).cast("string")), F.lit("0"))
    leaves = placed_leaves(
        rows.select(tree.alias("tree"), F.col(key).alias("key"), F.col(digest).alias("digest"), F.struct("*").alias("row")),
        depth,
    )
    blocks = block_paths(leaves, depth)
    groups = placed_leaves(
        blocks.where("block = 0").select(F.lit("").alias("tree"), F.col("tree").alias("key"), "digest", F.struct("tree").alias("row")),
        depth,
    )
    top = block_paths(groups, depth).withColumnsRenamed({"digest": "root"}).withColumn("subroot", F.col("root"))
    above = proven(groups, top, depth).select("row.tree", "root", F.col("proof").alias("above"))
    whole = blocks.join(above, "tree").select(
        "tree", "block", F.col("digest").alias("subroot"), "root", F.concat("path", "above").alias("path")
    )
    return proven(leaves, whole, depth)


def manifest_of_documents(docs: DataFrame, depth: int = DEPTH) -> DataFrame:
    """The manifest of documents, and whether it reveals a change of some of their texts.

    One row per document: (doc_id, leaf, subroot, root, proof_sha256, folded_root, verified).
    Documents are grouped by lang and ordered by doc_id.  The check lower-cases A-Z in the
    texts of about a third, chosen by a checksum of the id, and folds each leaf with its
    original proof: ``verified`` is false where a text has changed.  Null fields have a
    digest of their own; other columns are not read.
    """
    fields = ["doc_id", "source", "lang", "n_chars"]
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    lowered = F.translate("text", UPPER, UPPER.lower())
    leaf = row_digest(*[F.col(c) for c in fields], F.col("text"))
    leaves = docs.select(
        "doc_id", "lang", leaf.alias("leaf"), F.when(changed, row_digest(*[F.col(c) for c in fields], lowered)).alias("changed")
    )
    siblings = F.array_join(F.transform("proof", lambda level: F.concat(level["before"], level["after"])), "")
    return (
        merkle_proofs(leaves, "leaf", "lang", "doc_id", depth)
        .select(
            "row.doc_id", "row.leaf", "subroot", "root",
            F.sha2(siblings, 256).alias("proof_sha256"),
            folded(F.coalesce("row.changed", "row.leaf"), F.col("proof")).alias("folded_root"),
        )
        .withColumn("verified", F.col("folded_root") == F.col("root"))
    )


def document_manifest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The Merkle manifest of the documents table."""
    return manifest_of_documents(read_table(spark, sf_dir, "documents"))
