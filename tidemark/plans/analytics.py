"""Risk, index and correlation reports over stored prices.

A company's series is split by month.  Each month is reduced to a small summary, the
summaries are combined in order, and every row then needs only its own month, so no
task holds a company's whole history.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tidemark.plans.reports import company_labels, daily_returns, is_finite, previous_in_series, prices_full, simple_return
from tidemark.plans.store import Store

#: Companies whose returns one task compares with as many others.
TILE = 512


def is_positive(c: Column) -> Column:
    return is_finite(c) & (c > 0)


def with_running(p: DataFrame, name: str, inner: Column, month: Column, merge, outer=F.max) -> DataFrame:
    """Add ``name``: a running value over each company's series (company_id, asof), split by month.

    ``inner`` is the value from the row's own month so far, a window expression.  ``month`` is
    the summary of a whole month, an aggregate.  ``outer`` combines the summaries of earlier
    months over a window, and ``merge(inner, earlier)`` gives the result.
    """
    rows = p.withColumn("_month", F.trunc("asof", "month")).withColumn("_inner", inner)
    before = Window.partitionBy("company_id").orderBy("_month").rowsBetween(Window.unboundedPreceding, -1)
    months = rows.groupBy("company_id", "_month").agg(month.alias("_whole"))
    months = months.select("company_id", "_month", outer("_whole").over(before).alias("_earlier"))
    return rows.join(months, ["company_id", "_month"]).select(
        *p.columns, merge(F.col("_inner"), F.col("_earlier")).alias(name))


def in_month() -> WindowSpec:
    """The days of a company's month up to a row."""
    return Window.partitionBy("company_id", "_month").orderBy("asof")


def company_risk(store: Store) -> DataFrame:
    """Per company: the volatility of its daily returns and its deepest fall from a peak.

    (name, volatility, max_drawdown, peak_asof, trough_asof, recovered_asof).  Only days with
    a positive, finite close count for the fall.  Its dates are NULL where no close is below
    an earlier one, and ``recovered_asof`` is NULL until the peak is reached again.
    """
    m = store.manifest()
    p = store.prices(m).where(is_positive(F.col("close_usd"))).select("company_id", "asof", "close_usd")
    # Of equal peaks the earliest is the greatest.
    key = F.struct("close_usd", (-F.unix_date("asof")).alias("day"))
    peaks = with_running(p, "peak", F.max(key).over(in_month()), F.max(key), F.greatest)
    fall = F.col("close_usd") / F.col("peak.close_usd") - 1
    deepest = peaks.select("company_id", "asof", "peak", fall.alias("fall")).groupBy("company_id").agg(
        F.min(F.struct("fall", "asof", "peak")).alias("_d"))
    deepest = deepest.select(
        "company_id", F.col("_d.fall").alias("max_drawdown"),
        *[F.when(F.col("_d.fall") < 0, value).alias(name) for name, value in (
            ("peak_asof", F.date_from_unix_date(-F.col("_d.peak.day"))), ("trough_asof", F.col("_d.asof")),
            ("_close", F.col("_d.peak.close_usd")))])
    later = p.join(deepest, "company_id").where((F.col("asof") > F.col("trough_asof")) & (F.col("close_usd") >= F.col("_close")))
    recovered = later.groupBy("company_id").agg(F.min("asof").alias("recovered_asof"))
    returns = daily_returns(store).where(is_finite(F.col("daily_return")))
    volatility = returns.groupBy("name").agg(F.stddev_samp("daily_return").alias("volatility"))
    return (deepest.join(recovered, "company_id", "left").join(store.companies(m).select("company_id", "name"), "company_id")
            .join(volatility, "name", "left")
            .select("name", "volatility", "max_drawdown", "peak_asof", "trough_asof", "recovered_asof"))


def sector_index(store: Store) -> DataFrame:
    """Per top-level sector and day: the market-cap weighted return of its companies, and the index level.

    (sector_level1, asof, members, index_return, index_level).  A company's weight is its last
    positive market cap from an earlier day, so a missing one is carried forward.
    """
    m = store.manifest()
    p = previous_in_series(prices_full(store, m).select("company_id", "asof", "close_usd", "mktcap_usd"), "close_usd")
    cap = F.when(is_positive(F.col("mktcap_usd")), F.col("mktcap_usd"))
    p = with_running(
        p, "weight", F.last(cap, ignorenulls=True).over(in_month().rowsBetween(Window.unboundedPreceding, -1)),
        F.max_by("mktcap_usd", F.when(cap.isNotNull(), F.col("asof"))), F.coalesce,
        lambda whole: F.last(whole, ignorenulls=True))
    # A company's first day has no day to return from, even where its close is known.
    change = F.when(F.col("prev_asof").isNotNull(), simple_return(F.col("close_usd"), F.col("prev_close_usd")))
    counted = p.withColumn("change", change).where(is_finite(F.col("change")) & F.col("weight").isNotNull())
    daily = counted.join(company_labels(store, m).select("company_id", "sector_level1"), "company_id").groupBy(
        "sector_level1", "asof").agg(
        F.count(F.lit(1)).alias("members"),
        (F.sum(F.col("change") * F.col("weight")) / F.sum("weight")).alias("index_return"))
    # One row per sector and trading day.
    so_far = Window.partitionBy("sector_level1").orderBy("asof").rowsBetween(Window.unboundedPreceding, 0)
    return daily.withColumn("index_level", F.product(1 + F.col("index_return")).over(so_far))


PAIR_SUMS = ("a string, b string, days long, sum_a double, sum_b double, squares_a double, squares_b double, "
             "products double, low_a double, high_a double, low_b double, high_b double")


def tile_sums(table: pa.Table) -> pa.Table:
    """Sums over the common days of every pair of companies in one pair of tiles, added up year by year."""
    label, place, company = np.unique(np.array(table["name"].to_pylist(), object), return_index=True, return_inverse=True)
    tile, mean = table["tile"].to_numpy()[place], table["mean"].to_numpy()[place][:, None]
    first, year = table["first"][0].as_py(), table["year"].to_numpy()
    left = np.flatnonzero(tile == first)
    right = left if table["second"][0].as_py() == first else np.flatnonzero(tile != first)
    shape = len(left), len(right)
    days, sums = np.zeros(shape), [np.zeros(shape) for _ in range(5)]
    ends = [np.full(shape, s * np.inf) for s in (1, -1, 1, -1)]
    for one in np.unique(year):
        rows = table.filter(pa.array(year == one))
        dated = rows["days"].combine_chunks()
        sizes, day = np.diff(dated.offsets.to_numpy()), dated.flatten().to_numpy()
        found, at = np.unique(day, return_inverse=True)
        values = np.full((len(label), len(found)), np.nan)
        values[np.repeat(company[year == one], sizes), at] = rows["returns"].combine_chunks().flatten().to_numpy()
        known = ~np.isnan(values)
        # Sums of differences from a company's mean lose fewer digits, and correlate alike.
        centred = np.where(known, values - mean, 0.0)
        x, y, has_x, has_y = centred[left], centred[right], known[left].astype(float), known[right].astype(float)
        days += has_x @ has_y.T
        for total, part in zip(sums, (x @ has_y.T, has_x @ y.T, x**2 @ has_y.T, has_x @ (y**2).T, x @ y.T)):
            total += part
        for k in range(len(found)):
            i, j = np.flatnonzero(known[left, k]), np.flatnonzero(known[right, k])
            if len(i) and len(j):
                both, a, b = np.ix_(i, j), values[left[i], k][:, None], values[right[j], k][None, :]
                for end, pick, value in zip(ends, (np.minimum, np.maximum) * 2, (a, a, b, b)):
                    end[both] = pick(end[both], value)
    i, j = np.nonzero(days)
    keep = left[i] < right[j] if right is left else slice(None)
    i, j = i[keep], j[keep]
    # The names of a pair are in order, and so are its sums.
    a, b = label[left[i]], label[right[j]]
    turned = np.array([n > o for n, o in zip(a, b)], bool)
    columns = [np.where(turned, b, a), np.where(turned, a, b), days[i, j].astype(np.int64)]
    arrays = [s[i, j] for s in (*sums, *ends)]
    for one, other in ((0, 1), (2, 3), (5, 7), (6, 8)):
        arrays[one], arrays[other] = np.where(turned, arrays[other], arrays[one]), np.where(turned, arrays[one], arrays[other])
    types = [pa.string(), pa.string(), pa.int64()] + [pa.float64()] * 9
    return pa.table([pa.array(c, t) for c, t in zip([*columns, *arrays], types)], names=[f.split()[0] for f in PAIR_SUMS.split(", ")])


def peer_correlations(store: Store, least_days: int = 60, tile: int = TILE) -> DataFrame:
    """The correlation of daily returns of every two companies in one sector: (name_a, name_b, common_days, correlation).

    Only pairs with returns on at least ``least_days`` common days are given.  ``correlation``
    is NULL where a company's returns on those days are all equal.  Companies are compared in
    tiles: one task compares all days of two tiles, so the sums of a pair are never moved.
    """
    labels = company_labels(store).select("name", F.struct("sector_level1", "sector_level2").alias("sector"))
    returns = daily_returns(store).where(is_finite(F.col("daily_return")))
    # A company with fewer returns than that has no pair to give.
    means = returns.groupBy("name").agg(F.avg("daily_return").alias("mean"), F.count(F.lit(1)).alias("_n")).where(
        F.col("_n") >= least_days).drop("_n")
    labels = labels.join(means, "name")
    # One row per company and year, with at most 366 days.
    series = returns.groupBy("name", F.year("asof").alias("year")).agg(
        F.sort_array(F.collect_list(F.struct(F.unix_date("asof").alias("day"), "daily_return"))).alias("_s"))
    tiles = labels.groupBy("sector").agg(F.ceil(F.count(F.lit(1)) / tile).alias("tiles"))
    placed = labels.join(tiles, "sector").withColumn("tile", F.pmod(F.xxhash64("name"), "tiles"))
    rows = series.join(placed, "name").withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))).select(
        "name", "mean", "sector", "year", "tile",
        F.least("tile", "other").alias("first"), F.greatest("tile", "other").alias("second"),
        F.col("_s.day").alias("days"), F.col("_s.daily_return").alias("returns"))
    total = rows.groupBy("sector", "first", "second").applyInArrow(tile_sums, PAIR_SUMS)
    n = F.col("days")
    spread = [n * F.col(f"squares_{c}") - F.col(f"sum_{c}") ** 2 for c in "ab"]
    value = (n * F.col("products") - F.col("sum_a") * F.col("sum_b")) / F.sqrt(spread[0]) / F.sqrt(spread[1])
    varies = (F.col("low_a") < F.col("high_a")) & (F.col("low_b") < F.col("high_b"))
    return total.where(n >= least_days).select(
        F.col("a").alias("name_a"), F.col("b").alias("name_b"), n.alias("common_days"),
        F.when(varies, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), value))).alias("correlation"))
