"""Prices as they were traded, recovered from deliveries that mix restated and unrestated values.

After a split some files restate a company's history and others do not.  Which of the two a
load did follows from the values it replaced, and those may be restated themselves, so the
loads have to be judged in order.  Spark first reduces all company-days to a few sums for
every pair of loads that follow each other somewhere.  The loads of a company are then judged
from these sums alone, however long its history is.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.plans.actions import stored_splits
from tidemark.plans.analytics import is_positive
from tidemark.plans.store import Store
from tidemark.session import fresh_dir


def later_splits(splits: str, asof: str) -> Column:
    """The product of the ratios of all splits after a day; 1 without any."""
    after = F.filter(splits, lambda s: s["ex_date"] > F.col(asof))
    return F.coalesce(F.aggregate(after, F.lit(1.0), lambda product, s: product * s["ratio"]), F.lit(1.0))


def judge_loads(pairs: pd.DataFrame) -> pd.DataFrame:
    """Which loads of one company restate, given (run_id, before, same, up, down) for pairs of loads.

    The sums tell how far a load's closes are from those it replaced: as they are, with its
    own multiplied by the split factor, and with the old ones multiplied.
    """
    restated: dict[int, bool] = {}
    for run, rows in pairs.sort_values("run_id").groupby("run_id"):
        as_restated = as_traded = 0.0
        for r in rows.itertuples():
            old = restated.get(r.before, False)
            as_restated += r.same if old else r.up
            as_traded += r.down if old else r.same
        restated[run] = as_restated < as_traded
    return pd.DataFrame({"name": pairs["name"].iloc[0], "run_id": list(restated), "restated": list(restated.values())})


def as_traded_prices(store: Store, actions: DataFrame) -> DataFrame:
    """Per stored company-day: (name, asof, raw_close, raw_volume, adj_factor, adj_close).

    ``adj_factor`` is the product of the ratios of the company's later splits.  Values of loads
    that restate are turned back with it; a load is taken to restate if its closes then lie
    nearer to those kept before.  The split factors and the prices are written as tables.
    """
    m = store.manifest()
    folder = fresh_dir(store.spark, "as-traded")
    splits = stored_splits(store, actions, m).where(is_positive(F.col("ratio")))
    # One row per company; its splits are few.
    splits.groupBy("name").agg(F.sort_array(F.collect_list(F.struct("ex_date", "ratio"))).alias("splits")).write.parquet(f"{folder}/splits")
    splits = store.spark.read.parquet(f"{folder}/splits")

    rows = store.deliveries(m).select("name", "asof", "run_id", "close_usd").join(splits, "name")
    order = Window.partitionBy("name", "asof").orderBy("run_id")
    rows = rows.select("name", "run_id", "close_usd", later_splits("splits", "asof").alias("f"),
                       F.lag("run_id").over(order).alias("before"), F.lag("close_usd").over(order).alias("old"))
    step, factor = F.ln(F.col("close_usd") / F.col("old")), F.ln("f")
    pairs = rows.where((F.col("f") != 1) & is_positive(F.col("close_usd")) & is_positive(F.col("old"))).groupBy("name", "run_id", "before").agg(
        F.sum(F.abs(step)).alias("same"), F.sum(F.abs(step + factor)).alias("up"), F.sum(F.abs(step - factor)).alias("down"))
    judged = pairs.groupBy("name").applyInPandas(judge_loads, "name string, run_id long, restated boolean")

    prices = store.prices(m).join(store.companies(m).select("company_id", "name"), "company_id").join(splits, "name", "left").join(
        judged.where("restated").withColumnRenamed("run_id", "last_run_id"), ["name", "last_run_id"], "left")
    prices = prices.withColumn("adj_factor", later_splits("splits", "asof"))
    undone = F.when(F.col("restated"), F.col("adj_factor")).otherwise(1.0)
    prices.select(
        "name", "asof", (F.col("close_usd") * undone).alias("raw_close"), (F.col("volume") / undone).alias("raw_volume"), "adj_factor",
        (F.col("close_usd") * undone / F.col("adj_factor")).alias("adj_close")).write.parquet(f"{folder}/prices")
    return store.spark.read.parquet(f"{folder}/prices")


def momentum_backtest(prices: DataFrame, groups: int = 10) -> DataFrame:
    """Companies ranked each month by their past return, held in groups for a month: (month, group_no, companies, mean_return, growth).

    ``prices`` gives (name, asof, adj_close).  The score of a month is the return from 13 to 2
    months before it, and companies without a price in one of these months, or in the last, are
    not ranked.  A company without a price in the month itself returns 0, so the ranking never
    looks ahead.
    """
    number = F.year("asof") * 12 + F.month("asof") - 1
    monthly = prices.where(is_positive(F.col("adj_close"))).groupBy("name", number.alias("t")).agg(
        F.max_by("adj_close", "asof").alias("price"))

    def ahead(months: int, alias: str) -> DataFrame:
        return monthly.select("name", (F.col("t") + months).alias("t"), F.col("price").alias(alias))

    ranked = ahead(13, "p13").join(ahead(2, "p2"), ["name", "t"]).join(ahead(1, "p1"), ["name", "t"]).join(monthly, ["name", "t"], "left")
    last = F.broadcast(monthly.agg(F.max("t").alias("end")))  # one row
    ranked = ranked.join(last, F.col("t") <= F.col("end")).select(
        "t", "name", (F.col("p2") / F.col("p13") - 1).alias("score"), F.coalesce(F.col("price") / F.col("p1") - 1, F.lit(0.0)).alias("change"))
    # One row per company in a month.
    month = Window.partitionBy("t")
    rank = F.row_number().over(month.orderBy("score", "name"))
    placed = ranked.withColumn("group_no", (F.floor(groups * (rank - 1) / F.count(F.lit(1)).over(month)) + 1).cast("long"))
    held = placed.groupBy("t", "group_no").agg(F.count(F.lit(1)).alias("companies"), F.avg("change").alias("mean_return"))
    so_far = Window.partitionBy("group_no").orderBy("t").rowsBetween(Window.unboundedPreceding, 0)
    day = F.last_day(F.make_date(F.floor(F.col("t") / 12).cast("int"), (F.col("t") % 12 + 1).cast("int"), F.lit(1)))
    return held.select(day.alias("month"), "group_no", "companies", "mean_return", F.product(1 + F.col("mean_return")).over(so_far).alias("growth"))


def event_study(prices: DataFrame, sectors: DataFrame, events: DataFrame, days: int = 10, wait: int = 7) -> DataFrame:
    """How prices move around corporate actions, net of their sector: (action, day_no, events, mean_abnormal, t_stat).

    ``prices`` gives (name, asof, adj_close), ``sectors`` (name, sector_level1) and ``events``
    (company, action, ex_date).  A return is abnormal by what it exceeds the mean of the other
    companies in the sector on that day.  Day 0 is the first return on or after the ex date; an
    event without one within ``wait`` days is left out.  Overlapping events all count.
    """
    own = Window.partitionBy("name").orderBy("asof")
    returns = prices.where(is_positive(F.col("adj_close"))).select(
        "name", "asof", (F.col("adj_close") / F.lag("adj_close").over(own) - 1).alias("change")).where("change is not null")
    returns = returns.join(sectors.select("name", "sector_level1"), "name")
    totals = returns.groupBy("sector_level1", "asof").agg(F.sum("change").alias("total"), F.count(F.lit(1)).alias("n"))
    others = (F.col("total") - F.col("change")) / (F.col("n") - 1)
    numbered = returns.join(totals, ["sector_level1", "asof"]).select(
        "name", "asof", F.when(F.col("n") > 1, F.col("change") - others).alias("abnormal"), F.row_number().over(own).alias("at"))
    named = events.select(F.col("company").alias("name"), "action", "ex_date")
    start = named.join(numbered, "name").where(F.col("asof").between(F.col("ex_date"), F.date_add("ex_date", wait)))
    start = start.groupBy("name", "action", "ex_date").agg(F.min("at").alias("first"))
    around = start.withColumn("day_no", F.explode(F.sequence(F.lit(-days), F.lit(days)))).withColumn("at", F.col("first") + F.col("day_no"))
    found = around.join(numbered, ["name", "at"]).where("abnormal is not null").groupBy("action", F.col("day_no").cast("long").alias("day_no")).agg(
        F.count(F.lit(1)).alias("events"), F.avg("abnormal").alias("mean_abnormal"), F.stddev_samp("abnormal").alias("_spread"))
    return found.select("action", "day_no", "events", "mean_abnormal", F.when(
        F.col("_spread") > 0, F.col("mean_abnormal") * F.sqrt("events") / F.col("_spread")).alias("t_stat"))
