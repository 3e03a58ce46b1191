"""Dense positions over a global order without funnelling the rows through one task.

A plain ``row_number().over(Window.orderBy(...))`` moves every row into a single
partition.  Here the rows are range-partitioned and sorted on the order
columns, each row learns its index inside its partition, and a table with one
row per partition (so its size is bounded by the partition count, not by the
data) turns that into a global offset.

The indexed rows are written once and read back for both steps: range bounds
are sampled, so a second run of the same plan may draw them elsewhere.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import fresh_dir

_LOCAL_BITS = 33


def dense_position(df: DataFrame, order_cols, name: str, start: int = 1, partitions: int | None = None) -> DataFrame:
    """Add ``name``: the 1-based (or ``start``-based) position of each row in ``order_cols`` order.

    The order columns must identify a row, so the positions are deterministic and
    a retried task reproduces them.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = df.repartitionByRange(n, *order_cols).sortWithinPartitions(*order_cols)
    folder = fresh_dir(spark, "positions")
    ordered.withColumn("_mid", F.monotonically_increasing_id()).write.parquet(folder)
    tagged = spark.read.parquet(folder)
    tagged = tagged.withColumn("_pid", F.shiftright("_mid", _LOCAL_BITS)).withColumn(
        "_local", F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    )
    # One row per partition: the offset of its first row in the global order.
    sizes = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).select("_pid", "_offset")
    positioned = tagged.join(F.broadcast(offsets), "_pid")
    return positioned.withColumn(name, (F.col("_offset") + F.col("_local") + F.lit(start)).cast("bigint")).drop(
        "_mid", "_pid", "_local", "_offset"
    )
