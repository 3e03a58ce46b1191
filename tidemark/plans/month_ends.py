"""The return report as it stood at the end of every month, from one pass over the deliveries.

The store is not loaded once per month.  Each delivered close is dated by the month in which
its file landed, so a company-day has one version for every month that changed it, and a
report reads the newest version up to its month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.dates import utc_day
from tidemark.plans.reports import simple_return
from tidemark.plans.store import Store


def month_end_reports(store: Store, landings: DataFrame) -> DataFrame:
    """(month, name, first_close, last_close, cumulative_return, changed) for every month and company.

    ``landings`` gives (file_id, landed_at).  The months run from the landing of the first
    applied file to that of the last.  ``changed`` tells whether a close differs from the
    month before; it is NULL in a company's first month.
    """
    m = store.manifest()
    runs = store.load_runs(m).join(landings.select("file_id", "landed_at"), "file_id").select(
        "run_id", F.last_day(utc_day(F.col("landed_at"))).alias("month"))
    versions = (store.deliveries(m).join(runs, "run_id").groupBy("name", "asof", "month")
                .agg(F.max_by("close_usd", "run_id").alias("close_usd")))

    # The first and last stored day of each company at each month's end.
    reached = versions.groupBy("name", "month").agg(F.min("asof").alias("first_asof"), F.max("asof").alias("last_asof"))
    last = runs.agg(F.max("month").alias("_end"))
    months = F.transform(F.sequence(F.trunc("_start", "month"), F.col("_end"), F.expr("INTERVAL 1 MONTH")), F.last_day)
    spans = reached.groupBy("name").agg(F.min("month").alias("_start")).join(F.broadcast(last))
    spine = spans.select("name", F.explode(months).alias("month"))
    so_far = Window.partitionBy("name").orderBy("month")
    ends = spine.join(reached, ["name", "month"], "left").select(
        "name", "month", F.min("first_asof").over(so_far).alias("first_asof"), F.max("last_asof").over(so_far).alias("last_asof"))

    # Their closes: the newest version up to each month that asks for one.
    asked = ends.select("name", "month", F.explode(F.array("first_asof", "last_asof")).alias("asof")).distinct()
    wanted = versions.join(asked.select("name", "asof").distinct(), ["name", "asof"], "left_semi")
    known = wanted.withColumn("_v", F.struct("close_usd")).join(asked, ["name", "asof", "month"], "full")
    known = known.select("name", "asof", "month", F.last("_v", ignorenulls=True).over(
        Window.partitionBy("name", "asof").orderBy("month")).alias("_v"))

    def close_on(day: str, alias: str) -> DataFrame:
        return known.select("name", "month", F.col("asof").alias(day), F.col("_v.close_usd").alias(alias))

    closes = (ends.join(close_on("first_asof", "first_close"), ["name", "month", "first_asof"])
              .join(close_on("last_asof", "last_close"), ["name", "month", "last_asof"]))
    pair = F.struct("first_close", "last_close")
    return closes.select(
        "month", "name", "first_close", "last_close",
        simple_return(F.col("last_close"), F.col("first_close")).alias("cumulative_return"),
        F.when(F.lag("month").over(so_far).isNotNull(), ~pair.eqNullSafe(F.lag(pair).over(so_far))).alias("changed"))
