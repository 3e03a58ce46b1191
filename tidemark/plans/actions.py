"""Corporate actions: the current announcement per event, split adjustment and a total-return index.

Announcements are reduced with an aggregation keyed on (company, action,
ex_date).  Adjustments are applied on read: the splits or dividends of a company
become one short list in date order, which meets the company's prices in a hash
join.  Each price then finds its own entries in that list, so prices are never
multiplied, grouped or sorted for it and a task only holds companies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.text import strip_text
from tidemark.plans.reports import company_labels, is_finite, previous_in_series
from tidemark.plans.store import Store

#: Stored days that one task sorts at most, about, to follow companies over time.
DAYS_PER_TASK = 1_000_000


def corporate_actions_current(actions: DataFrame) -> DataFrame:
    """One row per (company, action, ex_date): the latest announcement and how many ids the key has."""
    a = actions.distinct().withColumn("company", strip_text(F.col("company")))
    latest = F.struct("announced_at", "action_id")
    return a.groupBy("company", "action", "ex_date").agg(
        F.max_by(F.struct("action_id", "ratio", "cash_usd", "announced_at", "status"), latest).alias("_a"),
        F.count_distinct("action_id").alias("announcements"),
    ).select("company", "action", "ex_date", "_a.action_id", "_a.ratio", "_a.cash_usd", "_a.announced_at",
             "_a.status", F.col("announcements").cast("bigint").alias("announcements"))


def _stored_names(store: Store, m) -> DataFrame:
    return store.companies(m).select("company_id", F.col("name").alias("company"))


def stored_splits(store: Store, actions: DataFrame, m=None) -> DataFrame:
    """(company_id, name, ex_date, ratio): each distinct confirmed split of a stored company."""
    names = _stored_names(store, m or store.manifest())
    confirmed = actions.filter(F.col("action").isin("split", "reverse_split") & (F.col("status") == "confirmed"))
    return confirmed.select(strip_text(F.col("company")).alias("company"), "ex_date", "ratio").distinct().join(
        names, "company").select("company_id", F.col("company").alias("name"), "ex_date", "ratio")


def split_adjusted_prices(store: Store, actions: DataFrame) -> DataFrame:
    """Per stored company-day: the product of later split ratios, and close and volume adjusted by it."""
    m = store.manifest()
    splits = stored_splits(store, actions, m)
    # factor that applies to days before each split date: product of that split and all later ones
    w = Window.partitionBy("company_id").orderBy(F.desc("ex_date")).rowsBetween(Window.unboundedPreceding, 0)
    per_date = splits.groupBy("company_id", "ex_date").agg(F.product("ratio").alias("_r"))
    steps = per_date.select("company_id", "ex_date", F.product("_r").over(w).alias("_factor"))
    steps = steps.groupBy("company_id").agg(F.sort_array(F.collect_list(F.struct("ex_date", "_factor"))).alias("_steps"))
    companies = store.companies(m).select("company_id", "name").join(steps, "company_id", "left")
    p = store.prices(m).select("company_id", "asof", "close_usd", "volume")
    # the first split date after asof carries the factor of every split after asof
    later = F.filter("_steps", lambda s: s.ex_date > F.col("asof"))
    joined = p.join(companies.hint("shuffle_hash"), "company_id").select(
        "name", "asof", "close_usd", "volume", F.coalesce(F.get(later, F.lit(0))._factor, F.lit(1.0)).alias("adj_factor"))
    return joined.select(
        "name", "asof", "adj_factor", (F.col("close_usd") / F.col("adj_factor")).alias("adj_close"),
        (F.col("volume").cast("double") * F.col("adj_factor")).alias("adj_volume"))


def split_basis_check(store: Store, actions: DataFrame) -> DataFrame:
    """Per split: whether the stored history before it is already restated.

    (name, ex_date, ratio, close_before, close_from, status, mixed_days).  The closes are those
    of the nearest days with a positive close on both sides of the ex date.  ``status`` is
    'restated' if they lie closer together as stored than after dividing by the ratio, else
    'unadjusted', and 'open' without one of them.  ``mixed_days`` counts earlier days on which
    the close jumps by more than half the split, up or down.
    """
    m = store.manifest()
    ratio = F.col("ratio")
    splits = stored_splits(store, actions, m).where(is_finite(ratio) & (ratio > 0) & (ratio != 1))
    p = store.prices(m).where(is_finite(F.col("close_usd")) & (F.col("close_usd") > 0))
    p = previous_in_series(p.select("company_id", "asof", "close_usd"), "close_usd")
    before = F.col("asof") < F.col("ex_date")
    jump = F.abs(F.ln(F.col("close_usd") / F.col("prev_close_usd"))) > F.abs(F.ln(ratio)) / 2
    found = splits.join(p, "company_id", "left").groupBy("company_id", "name", "ex_date", "ratio").agg(
        F.max_by("close_usd", F.when(before, F.col("asof"))).alias("close_before"),
        F.min_by("close_usd", F.when(~before, F.col("asof"))).alias("close_from"),
        F.count_if(before & jump).alias("mixed_days"))
    step = F.col("close_before") / F.col("close_from")
    status = F.when(step.isNull(), "open").when(F.abs(F.ln(step)) <= F.abs(F.ln(step / ratio)), "restated").otherwise("unadjusted")
    return found.select("name", "ex_date", "ratio", "close_before", "close_from", status.alias("status"), "mixed_days")


def total_return_index(store: Store, actions: DataFrame) -> DataFrame:
    """Per company and stored day with a close: an index that reinvests cash dividends.

    tri is a running product of (close + dividends since the previous day) /
    previous close over a window per company, whose rows are the company's
    stored days; a zero previous close makes the index NULL from then on.
    """
    m = store.manifest()
    divs = (actions.filter((F.col("action") == "cash_dividend") & (F.col("status") == "confirmed"))
            .withColumn("company", strip_text(F.col("company")))
            .groupBy("company", "ex_date").agg(F.max_by("cash_usd", F.struct("announced_at", "action_id")).alias("cash"))
            .groupBy("company").agg(F.collect_list(F.struct("ex_date", "cash")).alias("_divs")))
    companies = _stored_names(store, m).join(divs, "company", "left")
    prices = store.prices(m)
    # The days are sorted once; more of them make more tasks, not larger ones.
    n = max(int(store.spark.conf.get("spark.sql.shuffle.partitions")), -(-prices.count() // DAYS_PER_TASK))
    p = prices.filter(F.col("close_usd").isNotNull()).select("company_id", "asof", "close_usd").repartition(n, "company_id")
    w = Window.partitionBy("company_id").orderBy("asof")
    p = p.select("*", F.lag("asof").over(w).alias("_prev_asof"), F.lag("close_usd").over(w).alias("_prev_close"))
    # dividends with ex_date in (previous day, this day]
    due = F.filter("_divs", lambda d: (d.ex_date <= F.col("asof")) & (d.ex_date > F.col("_prev_asof")))
    paid = F.aggregate(due, F.lit(0.0), lambda total, d: total + F.coalesce(d.cash, F.lit(0.0)))
    per_day = p.join(companies.hint("shuffle_hash"), "company_id").select(
        "company_id", F.col("company").alias("name"), "asof", "close_usd", "_prev_asof", "_prev_close",
        F.coalesce(paid, F.lit(0.0)).alias("dividend_usd"))
    step = F.try_divide(F.col("close_usd") + F.col("dividend_usd"), F.col("_prev_close"))
    per_day = per_day.select(
        "company_id", "name", "asof", "close_usd", "dividend_usd",
        F.when(F.col("_prev_asof").isNull(), F.lit(1.0)).otherwise(step).alias("_step"),
        F.coalesce(F.col("_prev_close") == 0, F.lit(False)).alias("_broken"),
    )
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    # a running product multiplies the steps in date order, as the recurrence does
    tri = F.when(F.max(F.col("_broken").cast("int")).over(upto) == 1, F.lit(None).cast("double")).otherwise(
        F.product("_step").over(upto))
    return per_day.select("name", "asof", "close_usd", "dividend_usd", tri.alias("tri"))


def sector_of(store: Store, m=None) -> DataFrame:
    """(company_id, sector_level1) for current sectors."""
    return company_labels(store, m).select("company_id", "sector_level1")


# The current announcement per (company, action, ex_date), stated in plain SQL over the raw table.
CORPORATE_ACTIONS_CURRENT_SQL = """
WITH a AS (
    SELECT DISTINCT action_id, regexp_replace(company, '^\\s+|\\s+$', '', 'g') AS company, action, ex_date,
           ratio, cash_usd, announced_at, status
    FROM corporate_actions
), ranked AS (
    SELECT *,
           row_number() OVER (PARTITION BY company, action, ex_date ORDER BY announced_at DESC, action_id DESC) AS rn,
           count(DISTINCT action_id) OVER (PARTITION BY company, action, ex_date) AS announcements
    FROM a
)
SELECT company, action, ex_date, action_id, ratio, cash_usd, announced_at, status,
       CAST(announcements AS BIGINT) AS announcements
FROM ranked WHERE rn = 1
"""
