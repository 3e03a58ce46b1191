"""Delivery channels compared with each other."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.plans.store import Store


def channel_closes(store: Store, files: DataFrame) -> DataFrame:
    """(name, asof, feed, close_usd): each company-day's close in the last file of each channel that holds it.

    ``files`` gives (file_id, feed).
    """
    rows = store.deliveries().select("file_id", "run_id", "name", "asof", "close_usd")
    return rows.join(files.select("file_id", "feed"), "file_id").groupBy("name", "asof", "feed").agg(
        F.max_by("close_usd", "run_id").alias("close_usd"))


def cross_feed_breaks(store: Store, files: DataFrame) -> DataFrame:
    """Company-days on which channels disagree: (name, asof, feeds, low_close, high_close, low_feed, high_feed).

    A channel whose last file has no close there takes no part.  Of channels with equal
    closes, the one that sorts first is named.
    """
    known = channel_closes(store, files).where("close_usd is not null")
    low, high = F.struct("close_usd", "feed"), F.struct((-F.col("close_usd")).alias("less"), "feed")
    days = known.groupBy("name", "asof").agg(F.count(F.lit(1)).alias("feeds"), F.min(low).alias("_l"), F.min(high).alias("_h"))
    return days.where(F.col("_l.close_usd") < -F.col("_h.less")).select(
        "name", "asof", "feeds", F.col("_l.close_usd").alias("low_close"), (-F.col("_h.less")).alias("high_close"),
        F.col("_l.feed").alias("low_feed"), F.col("_h.feed").alias("high_feed"))
