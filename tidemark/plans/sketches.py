"""Approximate summaries over the applied rows: distinct counts, quantiles and heavy hitters.

Each is one aggregation whose partial state is a fixed-size sketch
(HyperLogLog++ for distinct counts, a Greenwald-Khanna summary for
quantiles), so the shuffle carries sketches, not rows, whatever the skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.plans import reports
from tidemark.plans.reports import is_finite
from tidemark.plans.store import Store


def approx_distinct_companies_by_day(store: Store, rsd: float = 0.01) -> DataFrame:
    """Per asof: approximate distinct names delivered (relative error ``rsd``) and the exact row count."""
    d = store.deliveries()
    return d.groupBy("asof").agg(
        F.approx_count_distinct("name", rsd).cast("bigint").alias("companies"),
        F.count(F.lit(1)).alias("rows"))


def approx_return_quantiles(store: Store, accuracy: int = 10_000) -> DataFrame:
    """Per current top-level sector: the 5th, 50th and 95th percentile of finite daily returns.

    The rank error of ``percentile_approx`` is at most n / ``accuracy``.
    """
    m = store.manifest()
    r = reports.daily_returns(store).filter(is_finite(F.col("daily_return")))
    labels = reports.company_labels(store, m).select("name", "sector_level1")
    q = F.percentile_approx("daily_return", [0.05, 0.5, 0.95], accuracy)
    return r.join(labels, "name").groupBy("sector_level1").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "sector_level1", "n", F.col("_q")[0].alias("p05"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p95"))


def approx_top_delivered_names(store: Store, k: int = 10) -> DataFrame:
    """The ``k`` names with the most applied rows, with their counts and the total.

    Counts per name are exact: a grouped count combines on the map side, so a
    name holding a third of all rows costs one counter per task.  Only the
    one-row-per-name table is ordered, and only its top ``k`` are kept.
    """
    d = store.deliveries()
    counts = d.groupBy("name").agg(F.count(F.lit(1)).alias("rows"))
    total = d.agg(F.count(F.lit(1)).alias("total")).first()["total"]
    top = counts.orderBy(F.desc("rows"), F.asc("name")).limit(k)
    w = Window.orderBy(F.desc("rows"), F.asc("name"))
    return top.select(F.row_number().over(w).cast("bigint").alias("rank"), "name", "rows",
                      F.lit(total).cast("bigint").alias("total"))
