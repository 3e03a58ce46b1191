"""Operational views over the landing tables and a loaded store.

Daily ingest counts, per-file quality alerts, listing lag and the raw landing
capture.  Everything is keyed per file (a few thousand rows at most per day
of landings) or is a narrow projection of the landing text, so the only
shuffles are aggregations with map-side combining.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.dates import utc_day
from tidemark.plans import audit
from tidemark.plans.feedset import FeedSet
from tidemark.plans.store import Store
from tidemark.session import fresh_dir
from tidemark.sources.inventory import distinct_files


def ingest_daily_summary(store: Store, fs: FeedSet) -> DataFrame:
    """Per UTC landing day: files landed, applied, skipped as repeated content, rejected, rows loaded."""
    files = fs.files.select("file_id", utc_day(F.col("landed_at")).alias("day"))
    applied = store.load_runs().select("file_id", F.col("rows_upserted"), F.lit(True).alias("_applied"))
    rejected = fs.rejected.select("file_id", F.lit(True).alias("_rejected"))
    f = files.join(applied, "file_id", "left").join(rejected, "file_id", "left")
    return f.groupBy("day").agg(
        F.count(F.lit(1)).alias("files"),
        F.count_if(F.col("_applied").isNotNull()).alias("applied"),
        F.count_if(F.col("_applied").isNull() & F.col("_rejected").isNull()).alias("skipped"),
        F.count_if(F.col("_rejected").isNotNull()).alias("rejected"),
        F.coalesce(F.sum("rows_upserted"), F.lit(0)).cast("bigint").alias("rows_upserted"),
    )


def quality_alerts(store: Store, fs: FeedSet, late_days: int = 10, raise_alerts: bool = True) -> DataFrame:
    """Per applied file: repeats dropped, padded names, zero or missing measures, late days.

    With ``raise_alerts`` the files with late rows and the rejected files are
    logged as warnings once the counts are computed.
    """
    ledger = store.load_runs().select("run_id", "file_id")
    landed = fs.files.select("file_id", utc_day(F.col("landed_at")).alias("_landed_day"))
    raw = fs.checked.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("_lines"), F.count_if("padded_name").alias("padded_names"))
    clean = store.deliveries().join(landed, "file_id").groupBy("file_id").agg(
        F.count(F.lit(1)).alias("_clean"),
        F.count_if(F.col("volume") == 0).alias("zero_volume_rows"),
        F.count_if(F.col("volume").isNull()).alias("null_volume_rows"),
        F.count_if(F.col("close_usd").isNull()).alias("null_close_rows"),
        F.count_if(F.col("asof") < F.date_sub("_landed_day", late_days)).alias("late_rows"),
    )
    zero = F.lit(0).cast("bigint")
    out = ledger.join(raw, "file_id", "left").join(clean, "file_id", "left").select(
        "run_id", "file_id",
        (F.coalesce("_lines", zero) - F.coalesce("_clean", zero)).cast("bigint").alias("repeated_rows"),
        *[F.coalesce(c, zero).cast("bigint").alias(c) for c in (
            "padded_names", "zero_volume_rows", "null_volume_rows", "null_close_rows", "late_rows")],
    )
    if raise_alerts:
        out = out.persist()
        audit.alert("late rows", out.filter(F.col("late_rows") > 0).select("run_id", "file_id", "late_rows"),
                    lambda r: f"run {r['run_id']} file {r['file_id']}: {r['late_rows']} rows over {late_days} days late")
        audit.alert("rejected file", fs.rejected, lambda r: f"file {r['file_id']} {r['path']}: {r['reason']} {r['detail']}")
    return out


def listing_lag(feed_files: DataFrame, late_seconds: int = 3600) -> DataFrame:
    """Per distinct file: lag from landing to listing, whether it is late, and how many files overtook it.

    A file j overtakes file i when it landed later but was listed earlier, so
    it landed inside i's lag window (landed_i, listed_i).  The windows are cut
    into hours and matched to the landing hour of the other files: a range join
    whose matches are the files landing during a lag, not all pairs.
    """
    f = distinct_files(feed_files).select("file_id", "landed_at", "listed_at")
    lag = (F.unix_micros("listed_at") - F.unix_micros("landed_at"))
    hour = F.expr("INTERVAL 1 HOUR")
    windows = f.select(
        F.col("file_id").alias("_i"), F.col("landed_at").alias("_t"), F.col("listed_at").alias("_l"),
        F.explode(F.sequence(F.date_trunc("hour", "landed_at"), F.date_trunc("hour", "listed_at"), hour)).alias("_h"),
    )
    others = f.select(F.col("file_id").alias("_j"), F.col("landed_at").alias("_tj"),
                      F.col("listed_at").alias("_lj"), F.date_trunc("hour", "landed_at").alias("_h"))
    hits = windows.join(others, "_h").filter(
        (F.col("_tj") > F.col("_t")) & (F.col("_lj") < F.col("_l")) & (F.col("_j") != F.col("_i"))
    ).groupBy(F.col("_i").alias("file_id")).agg(F.count_distinct("_j").alias("overtaken"))
    return f.join(hits, "file_id", "left").select(
        "file_id", "landed_at", "listed_at",
        F.floor(lag / 1_000_000).cast("bigint").alias("lag_seconds"),
        (F.floor(lag / 1_000_000) > late_seconds).alias("late"),
        F.coalesce("overtaken", F.lit(0)).cast("bigint").alias("overtaken"),
    )


def landing_capture(fs: FeedSet, spark=None) -> DataFrame:
    """Every field of every readable file as it arrived, with path and landing time, written as a table.

    The table is written below the shared folder and read back, so the capture
    is a stored record rather than a view of the landing text.
    """
    files = fs.files.select("file_id", "path", "landed_at")
    csv = fs.csv_rows().select("file_id", "line_no", "col_no", "column_name", "value",
                               F.lit(None).cast("string").alias("kind"))
    book = fs.workbook_rows().select("file_id", "line_no", "col_no", "column_name", "value", "kind")
    out = csv.unionByName(book).join(files, "file_id").select(
        "file_id", "path", "landed_at", "line_no", "col_no", "column_name", "value", "kind")
    session = spark or out.sparkSession
    folder = fresh_dir(session, "landing")
    out.write.parquet(folder)
    return session.read.parquet(folder)


# Listing lag and overtaking per distinct file, stated in plain SQL over the raw inventory.
LISTING_LAG_SQL = """
WITH f AS (
    SELECT file_id, min(landed_at) AS landed_at, min(listed_at) AS listed_at
    FROM feed_files GROUP BY file_id
)
SELECT a.file_id, a.landed_at, a.listed_at,
       CAST((epoch_us(a.listed_at) - epoch_us(a.landed_at)) // 1000000 AS BIGINT) AS lag_seconds,
       (epoch_us(a.listed_at) - epoch_us(a.landed_at)) // 1000000 > 3600 AS late,
       CAST((SELECT count(*) FROM f b
             WHERE b.landed_at > a.landed_at AND b.listed_at < a.listed_at AND b.file_id <> a.file_id) AS BIGINT)
           AS overtaken
FROM f a
"""
