"""Reports computed on read over a published store.

Per-company figures are aggregations keyed on ``company_id`` with ordered
aggregates (``min_by``/``max_by``), which Spark combines partially on the map
side, so a company holding a large share of all rows does not gather in one
task.  Names and sector labels are attached after aggregation, to one row per
company.  Series steps (previous stored date) are split by company and month;
the link across month boundaries comes from a small per-month summary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.plans.store import Store, parts_between

MEASURES = ("volume", "close_usd", "mktcap_usd")


def simple_return(last: F.Column, first: F.Column) -> F.Column:
    """last / first - 1; NULL if either is NULL; ±Infinity or NaN when first is 0."""
    return (
        F.when(last.isNull() | first.isNull(), F.lit(None).cast("double"))
        .when(first == 0, F.when(last > 0, F.lit(float("inf")))
              .when(last < 0, F.lit(float("-inf"))).otherwise(F.lit(float("nan"))))
        .otherwise(last / first - 1)
    )


def is_finite(c: F.Column) -> F.Column:
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf"))


def prices_full(store: Store, m=None, parts=None) -> DataFrame:
    """Stored prices with every contract measure; an optional one is NULL before it was delivered."""
    m = m or store.manifest()
    p = store.prices(m, parts)
    for c in store.contract.measure_names:
        if c not in p.columns:
            p = p.withColumn(c, F.lit(None).cast(store.contract.measure_type(c)))
    return p


def company_labels(store: Store, m=None) -> DataFrame:
    """(company_id, name, sector_id, sector_level1, sector_level2, first_run_id): current sectors."""
    m = m or store.manifest()
    return store.companies(m).join(store.sectors(m).drop("first_run_id"), "sector_id")


def stored_prices(store: Store) -> DataFrame:
    """One row per stored company-day with the company's current sector labels."""
    m = store.manifest()
    p = prices_full(store, m)
    return p.join(company_labels(store, m), "company_id").select(
        "name", "asof", *store.contract.measure_names, "sector_level1", "sector_level2"
    )


def companies_after_load(store: Store) -> DataFrame:
    return company_labels(store).select("company_id", "name", "sector_level1", "sector_level2", "first_run_id")


def sectors_after_load(store: Store) -> DataFrame:
    m = store.manifest()
    used = store.companies(m).select("sector_id").distinct().withColumn("in_use", F.lit(True))
    return store.sectors(m).join(used, "sector_id", "left").select(
        "sector_id", "sector_level1", "sector_level2", "first_run_id",
        F.coalesce("in_use", F.lit(False)).alias("in_use"),
    )


def ledger(store: Store) -> DataFrame:
    return store.load_runs().select("run_id", "file_id", "loaded_at", "source_path", "source_sha256",
                                    "source_columns", "rows_read", "rows_upserted")


def _per_company_return(p: DataFrame) -> DataFrame:
    agg = p.groupBy("company_id").agg(
        F.min_by("close_usd", "asof").alias("first_close"),
        F.max_by("close_usd", "asof").alias("last_close"),
    )
    return agg.withColumn("cumulative_return", simple_return(F.col("last_close"), F.col("first_close")))


def cumulative_return(store: Store) -> DataFrame:
    m = store.manifest()
    r = _per_company_return(store.prices(m)).join(store.companies(m).select("company_id", "name"), "company_id")
    return r.select("name", "first_close", "last_close", "cumulative_return").orderBy(
        F.desc_nulls_last("cumulative_return"), F.asc("name"))


def cumulative_return_with_sector(store: Store) -> DataFrame:
    m = store.manifest()
    r = _per_company_return(store.prices(m)).join(company_labels(store, m), "company_id")
    return r.select("name", "sector_level1", "sector_level2", "first_close", "last_close",
                    "cumulative_return").orderBy(F.desc_nulls_last("cumulative_return"), F.asc("name"))


LATEST_MKTCAP_SCHEMA = "name string, latest_mktcap_usd double, latest_asof date"


def latest_market_cap(store: Store) -> DataFrame:
    """Market cap on each company's latest date; empty, with the same columns, before it exists."""
    m = store.manifest()
    if not store.has_measure("mktcap_usd", m):
        return store.spark.createDataFrame([], LATEST_MKTCAP_SCHEMA)
    agg = store.prices(m).groupBy("company_id").agg(
        F.max_by("mktcap_usd", "asof").alias("latest_mktcap_usd"), F.max("asof").alias("latest_asof"))
    return agg.join(store.companies(m).select("company_id", "name"), "company_id").select(
        "name", "latest_mktcap_usd", "latest_asof").orderBy(F.desc_nulls_last("latest_mktcap_usd"), "name")


def sector_return_rollup(store: Store) -> DataFrame:
    r = cumulative_return_with_sector(store)
    fin = is_finite(F.col("cumulative_return"))
    return r.groupBy("sector_level1", "sector_level2").agg(
        F.count(F.lit(1)).alias("companies"),
        F.count_if(fin).alias("finite_returns"),
        F.avg(F.when(fin, F.col("cumulative_return"))).alias("mean_return"),
        # highest finite return, ties by the smaller name; non-finite rows have no ordering value
        F.min_by("name", F.when(fin, F.struct(-F.col("cumulative_return"), F.col("name")))).alias("_best"),
    ).select("sector_level1", "sector_level2", "companies", "finite_returns", "mean_return",
             F.col("_best").alias("best_company"))


def top_returns_per_sector(store: Store, k: int = 3) -> DataFrame:
    r = cumulative_return_with_sector(store).filter(is_finite(F.col("cumulative_return")))
    w = Window.partitionBy("sector_level1").orderBy(F.desc("cumulative_return"), F.asc("name"))
    return r.withColumn("rank", F.row_number().over(w).cast("bigint")).filter(F.col("rank") <= k).select(
        "sector_level1", "rank", "name", "cumulative_return")


def period_return(store: Store, start: str = "2023-01-02", end: str = "2024-12-31") -> DataFrame:
    m = store.manifest()
    p = store.prices(m, parts_between(m, start, end)).filter(
        F.col("asof").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
    agg = p.groupBy("company_id").agg(
        F.min("asof").alias("first_asof"), F.max("asof").alias("last_asof"),
        F.min_by("close_usd", "asof").alias("first_close"), F.max_by("close_usd", "asof").alias("last_close"),
    ).withColumn("period_return", simple_return(F.col("last_close"), F.col("first_close")))
    return agg.join(store.companies(m).select("company_id", "name"), "company_id").select(
        "name", "first_asof", "last_asof", "first_close", "last_close", "period_return")


def previous_in_series(p: DataFrame, value: str) -> DataFrame:
    """Add prev_asof and prev_<value>: the company's previous stored row, or NULL for its first.

    Rows are windowed per (company, month); each month's first row takes the
    last row of the company's nearest earlier month from a one-row-per-month
    summary, so no company's history is held by one task.
    """
    p = p.withColumn("_month", F.trunc("asof", "month"))
    w = Window.partitionBy("company_id", "_month").orderBy("asof")
    inner = p.withColumn("prev_asof", F.lag("asof").over(w)).withColumn(f"prev_{value}", F.lag(value).over(w))
    months = p.groupBy("company_id", "_month").agg(F.max_by(F.struct("asof", value), "asof").alias("_last"))
    mw = Window.partitionBy("company_id").orderBy("_month")
    links = months.select("company_id", "_month", F.lag("_last").over(mw).alias("_before"))
    joined = inner.join(links, ["company_id", "_month"])
    first_in_month = F.col("prev_asof").isNull()
    return joined.select(
        *[c for c in p.columns if c != "_month"],
        F.when(first_in_month, F.col("_before.asof")).otherwise(F.col("prev_asof")).alias("prev_asof"),
        F.when(first_in_month, F.col(f"_before.{value}")).otherwise(F.col(f"prev_{value}")).alias(f"prev_{value}"),
    )


def daily_returns(store: Store) -> DataFrame:
    m = store.manifest()
    p = previous_in_series(store.prices(m).select("company_id", "asof", "close_usd"), "close_usd")
    p = p.filter(F.col("prev_asof").isNotNull())
    return p.join(store.companies(m).select("company_id", "name"), "company_id").select(
        "name", "asof", "prev_asof", F.col("prev_close_usd").alias("prev_close"), "close_usd",
        simple_return(F.col("close_usd"), F.col("prev_close_usd")).alias("daily_return"))


def monthly_vwap(store: Store) -> DataFrame:
    m = store.manifest()
    p = store.prices(m).withColumn("month", F.trunc("asof", "month"))
    ok = F.col("close_usd").isNotNull() & F.col("volume").isNotNull() & (F.col("volume") > 0)
    agg = p.groupBy("company_id", "month").agg(
        F.count(F.lit(1)).alias("days"),
        F.coalesce(F.sum("volume"), F.lit(0)).cast("bigint").alias("total_volume"),
        F.sum(F.when(ok, F.col("close_usd") * F.col("volume"))).alias("_cv"),
        F.sum(F.when(ok, F.col("volume"))).alias("_v"),
    )
    return agg.join(store.companies(m).select("company_id", "name"), "company_id").select(
        "name", "month", "days", "total_volume", (F.col("_cv") / F.col("_v")).alias("vwap"))


def sector_market_cap_daily(store: Store) -> DataFrame:
    m = store.manifest()
    if not store.has_measure("mktcap_usd", m):
        return store.spark.createDataFrame([], "asof date, sector_level1 string, companies bigint, total_mktcap_usd double")
    p = store.prices(m).filter(F.col("mktcap_usd").isNotNull())
    return p.join(company_labels(store, m).select("company_id", "sector_level1"), "company_id").groupBy(
        "asof", "sector_level1").agg(F.count(F.lit(1)).alias("companies"),
                                     F.sum("mktcap_usd").alias("total_mktcap_usd"))


def null_measure_counts(store: Store) -> DataFrame:
    p = prices_full(store)
    row = p.agg(F.count(F.lit(1)).alias("rows"), *[
        F.struct(F.count_if(F.col(c).isNull()).alias("n"), F.count_if(F.col(c) == 0).alias("z")).alias(c)
        for c in MEASURES])
    stacked = F.array(*[F.struct(F.lit(c).alias("measure"), F.col(f"{c}.n").alias("null_rows"),
                                 F.col(f"{c}.z").alias("zero_rows")) for c in MEASURES])
    return row.select("rows", F.explode(stacked).alias("_m")).select(
        "_m.measure", "rows", "_m.null_rows", "_m.zero_rows")


def store_counts(store: Store) -> DataFrame:
    m = store.manifest()
    parts = [store.table(t, m).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(t).alias("table_name"), "rows")
             for t in ("sectors", "companies", "prices", "load_runs")]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def price_on_date(store: Store, name: str = "Orion Lattice Holdings Class A", asof: str = "2023-11-03") -> DataFrame:
    m = store.manifest()
    wanted = name.strip()
    company = store.companies(m).filter(F.col("name") == F.lit(wanted)).select("company_id", "name")
    p = prices_full(store, m, parts_between(m, asof, asof)).filter(F.col("asof") == F.lit(asof).cast("date"))
    return p.join(company, "company_id").select("name", "asof", "close_usd", "volume", "mktcap_usd")


def table_previews(store: Store, n: int = 10) -> DataFrame:
    """First ``n`` rows of each table by its first three columns, as (table_name, row_no, row JSON)."""
    m = store.manifest()
    out = None
    for t in ("sectors", "companies", "prices", "load_runs"):
        df = store.table(t, m)
        first3 = df.columns[:3]
        top = df.orderBy(*[F.asc_nulls_last(c) for c in first3]).limit(n)
        w = Window.orderBy(*[F.asc_nulls_last(c) for c in first3])
        part = top.select(F.lit(t).alias("table_name"), F.row_number().over(w).cast("bigint").alias("row_no"),
                          F.to_json(F.struct(*df.columns)).alias("row"))
        out = part if out is None else out.unionByName(part)
    return out


def load_history(store: Store) -> DataFrame:
    return store.load_runs().select("run_id", "source_sha256", "source_columns").orderBy("run_id")


def _weekdays_before(d: F.Column) -> F.Column:
    """Monday-to-Friday dates from 1970-01-05 (a Monday) up to the day before ``d``."""
    n = F.datediff(d, F.lit("1970-01-05").cast("date"))
    return F.floor(n / 7) * 5 + F.least(F.pmod(n, F.lit(7)), F.lit(5))


def company_coverage(store: Store) -> DataFrame:
    m = store.manifest()
    p = store.prices(m)
    weekday = F.dayofweek("asof").between(2, 6)
    agg = p.groupBy("company_id").agg(
        F.min("asof").alias("first_asof"), F.max("asof").alias("last_asof"),
        F.count(F.lit(1)).alias("price_days"), F.count_if(weekday).alias("_wd"),
        F.count_if(F.col("volume") == 0).alias("zero_volume_days"),
        F.count_if(F.col("volume").isNull()).alias("null_volume_days"),
        F.count_if(F.col("close_usd").isNull()).alias("null_close_days"),
    )
    span = _weekdays_before(F.date_add("last_asof", 1)) - _weekdays_before(F.col("first_asof"))
    return agg.join(store.companies(m).select("company_id", "name"), "company_id").select(
        "name", "first_asof", "last_asof", "price_days",
        (span - F.col("_wd")).cast("bigint").alias("missing_weekdays"),
        "zero_volume_days", "null_volume_days", "null_close_days")
