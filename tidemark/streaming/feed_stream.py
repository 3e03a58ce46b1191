"""Continuous loading: apply files as their listings arrive, with Structured Streaming.

Listings (rows shaped like ``feed_files``) arrive as Parquet files in an inbox
folder.  A streaming query reads the inbox and, for every micro-batch, applies
the newly listed files in (listed_at, file_id) order as one published run of
the store: each file is still its own load with its own run id and ledger row,
and the run publishes only whole loads.

Exactly once across restarts comes from two places: the streaming checkpoint
records which inbox files a committed micro-batch consumed, and a replayed
micro-batch finds the content it already applied in the ledger and skips it,
so re-running a batch after a crash changes nothing that was published.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.plans import load
from tidemark.plans.feedset import FeedSet
from tidemark.plans.store import Store

#: A micro-batch of at most this many files puts their ids into the scans of the landing tables.
FEW_FILES = 100

LISTING_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType(), False),
    T.StructField("path", T.StringType(), False),
    T.StructField("feed", T.StringType(), False),
    T.StructField("landed_at", T.TimestampType(), False),
    T.StructField("byte_size", T.LongType(), False),
    T.StructField("listed_at", T.TimestampType(), False),
])


def apply_listings(store: Store, feedset: FeedSet, listings: DataFrame) -> int:
    """Apply the files of a batch of listings in (listed_at, file_id) order, as one run.

    A file listed twice, in this batch or an earlier one, is applied at most
    once: its content is in the ledger after the first load.
    """
    first = listings.groupBy("file_id").agg(F.min("listed_at").alias("listed_at"))
    # one row per listed file of this micro-batch
    ordered = first.select("file_id", F.row_number().over(Window.orderBy("listed_at", "file_id"))
                           .cast("bigint").alias("entry_no"))
    return load.apply_run(store, load.feed_batch(feedset, ordered))


def stream_load(spark: SparkSession, store: Store, feedset: FeedSet, inbox: str, checkpoint: str,
                files_per_trigger: int = 4, after_batch: Callable[[Store], None] | None = None) -> None:
    """Run the streaming load over everything currently in ``inbox`` and stop.

    ``availableNow`` processes the backlog in micro-batches of at most
    ``files_per_trigger`` inbox files and then ends; started again with the
    same ``checkpoint`` it continues with inbox files it has not seen.
    ``after_batch`` is called with the store after every micro-batch, to keep
    reports current; it is called again for a batch that is replayed.
    """
    listings = (spark.readStream.schema(LISTING_SCHEMA).option("maxFilesPerTrigger", files_per_trigger)
                .parquet(inbox))

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        files = batch.select("file_id").distinct()
        few = [r["file_id"] for r in files.limit(FEW_FILES + 1).collect()]
        fs = feedset.only(few) if len(few) <= FEW_FILES else feedset.only(files=files)
        try:
            apply_listings(store, fs, batch)
            if after_batch is not None:
                after_batch(store)
        finally:
            fs.release()
            batch.unpersist()

    query = (listings.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def late_price_rows(store: Store, lateness_days: int = 7) -> DataFrame:
    """Per applied file in stream (run) order: the watermark before it and its rows behind it.

    The watermark before a load is the greatest asof applied by earlier loads,
    minus ``lateness_days``.  Late rows are still applied; this only counts them.
    """
    d = store.deliveries().select("run_id", "file_id", "asof")
    per_run = d.groupBy("run_id").agg(F.max("asof").alias("_max"))
    ledger = store.load_runs().select("run_id", "file_id")
    # one row per applied file: the window holds file metadata, not price rows
    w = Window.orderBy("run_id").rowsBetween(Window.unboundedPreceding, -1)
    marks = ledger.join(per_run, "run_id", "left").select(
        "run_id", "file_id", F.date_sub(F.max("_max").over(w), lateness_days).alias("watermark"))
    late = d.join(marks.select("run_id", "watermark"), "run_id").filter(F.col("asof") < F.col("watermark")) \
        .groupBy("run_id").agg(F.count(F.lit(1)).alias("late_rows"), F.min("asof").alias("earliest_late_asof"))
    return marks.join(late, "run_id", "left").select(
        "file_id", "watermark", F.coalesce("late_rows", F.lit(0)).cast("bigint").alias("late_rows"),
        "earliest_late_asof")
