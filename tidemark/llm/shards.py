"""Shards of limited size by extendible hashing.

Documents are placed by the leading bits of a hash.  A shard is the shortest prefix whose
documents fit the byte limit, so only what is too large is split, on one more bit each time.
A new document finds its shard by its id alone, and a shard that grows too large is split
without touching any other.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import fresh_dir, read_table

LIMIT = 64 << 20
#: Leading bits of the hash that come from the id; the others tell apart rows that share one.
ID_BITS = 40
BITS = 63
#: Bits that each further look at an oversized prefix adds.
MORE_BITS = 8


def row_hash() -> Column:
    low = (1 << (64 - ID_BITS)) - 1
    place = F.xxhash64(F.monotonically_increasing_id()).bitwiseAND(F.lit(low))
    return F.xxhash64("doc_id").bitwiseAND(F.lit(~low)).bitwiseOR(place)


def leading(bits: int) -> Column:
    return F.shiftrightunsigned("hash", 64 - bits)


def split_cells(cells: DataFrame, known: int, bits: int, limit: int) -> DataFrame:
    """(cell, shard, shard_bytes) for cells of ``bits`` leading bits; shard is null where a cell is too large.

    Prefixes of ``known`` bits or fewer are already found too large, unless there are none.
    """
    first = known + 1 if known else 0
    levels = cells.withColumn("depth", F.explode(F.sequence(F.lit(first), F.lit(bits)))).withColumn(
        "prefix", F.expr(f"shiftrightunsigned(cell, {bits} - depth)")
    )
    fits = (
        levels.groupBy("depth", "prefix")
        .agg(F.sum("bytes").alias("shard_bytes"), F.sum("rows").alias("shard_rows"))
        .where((F.col("shard_bytes") <= limit) | (F.col("shard_rows") == 1))
    )
    name = F.expr("concat('bits', lpad(bin(prefix), depth, '0'))")
    shortest = (
        levels.join(fits, ["depth", "prefix"])
        .groupBy("cell")
        .agg(F.min(F.struct("depth", name.alias("shard"), "shard_bytes")).alias("found"))
    )
    return cells.select("cell").join(shortest, "cell", "left").select("cell", "found.shard", "found.shard_bytes")


def assign_shards(docs: DataFrame, limit: int = LIMIT) -> DataFrame:
    """The documents with ``shard``, named for its leading hash bits, and ``shard_bytes``.

    The texts of a shard have at most ``limit`` bytes together; a longer text has a shard of
    its own.  Null and empty texts count as no bytes.  Rows that repeat an id share a shard
    as far as the limit allows.  ``docs`` is read again for each step, so it must be a stored
    table.  Columns named shard or shard_bytes are replaced.
    """
    spark = docs.sparkSession
    given = [c for c in docs.columns if c not in ("shard", "shard_bytes")]
    docs = docs.select(F.struct(*given).alias("row"), "doc_id", "text").withColumn("hash", row_hash())
    path = fresh_dir(spark, "shard-directory")
    rows = docs.select("hash", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("bytes"))
    docs = docs.select("row", "hash")
    rows.write.parquet(f"{path}/rows")
    rows = spark.read.parquet(f"{path}/rows")
    total = rows.agg(F.sum("bytes")).first()[0] or 0
    known, bits = 0, min(ID_BITS, 4 + math.ceil(math.log2(total / limit + 1)))
    shard, size = F.lit(None).cast("string"), F.lit(None).cast("long")
    while True:
        cells = rows.groupBy(leading(bits).alias("cell")).agg(F.sum("bytes").alias("bytes"), F.count("*").alias("rows"))
        cells.write.parquet(f"{path}/cells-{bits}")
        split_cells(spark.read.parquet(f"{path}/cells-{bits}"), known, bits, limit).write.parquet(f"{path}/{bits}")
        table = spark.read.parquet(f"{path}/{bits}")
        found = table.select(F.col("cell").alias(f"cell_{bits}"), F.col("shard").alias(f"shard_{bits}"), F.col("shard_bytes").alias(f"bytes_{bits}"))
        docs = docs.join(found, leading(bits) == F.col(f"cell_{bits}"), "left")
        shard, size = F.coalesce(shard, f"shard_{bits}"), F.coalesce(size, f"bytes_{bits}")
        large = table.where("shard is null").select("cell")
        if bits == BITS or large.isEmpty():
            return docs.select("row.*", shard.alias("shard"), size.alias("shard_bytes"))
        rows = rows.join(large, leading(bits) == F.col("cell"), "left_semi")
        known, bits = bits, min(BITS, bits + MORE_BITS)


def write_shards(docs: DataFrame, path: str, limit: int = LIMIT) -> None:
    """Write the documents to ``path``, each shard as a folder with one file."""
    assign_shards(docs, limit).repartition("shard").write.partitionBy("shard").parquet(path)


def sharded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The shard of every document, read back from the files that hold them."""
    path = fresh_dir(spark, "shards")
    write_shards(read_table(spark, sf_dir, "documents"), path)
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return spark.read.parquet(path).select("doc_id", "shard", size.alias("n_bytes"), "shard_bytes")
