"""Audit reports over a published store: lineage, restatements, reconciliation, history, checks.

The store keeps the clean rows every run applied (``deliveries``), so the
state each load left behind can be replayed on read.  Per company-day the
deliveries are ordered by run id in a window keyed on (company, day): its rows
are the loads that delivered that day, bounded by the number of files, never
by the size of a company.  Per company the sector each load leaves is first
reduced to one row per (name, run) by an aggregation, then windowed by name.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.plans.store import Store

log = logging.getLogger(__name__)

MEASURES = ("volume", "close_usd", "mktcap_usd")


def differs(a: F.Column, b: F.Column) -> F.Column:
    """NULL-safe inequality: NULL differs from any value and equals NULL."""
    return ~a.eqNullSafe(b)


def price_states(store: Store, m=None) -> DataFrame:
    """Per (run_id, name, asof) delivered: the stored values before and after that load.

    Volume and close come from the delivering load; market cap only from a load
    whose file carries it, otherwise it keeps the value before.  ``first`` marks
    the load that inserted the row.
    """
    m = m or store.manifest()
    d = store.deliveries(m).select("run_id", "file_id", "name", "asof", *MEASURES, "has_mktcap")
    w = Window.partitionBy("name", "asof").orderBy("run_id")
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    mk = F.when(F.col("has_mktcap"), F.struct(F.col("mktcap_usd").alias("v")))
    states = d.select(
        "run_id", "file_id", "name", "asof",
        F.col("volume").alias("new_volume"), F.col("close_usd").alias("new_close_usd"),
        F.last(mk, ignorenulls=True).over(upto).alias("_mk_now"),
        F.lag("volume").over(w).alias("old_volume"), F.lag("close_usd").over(w).alias("old_close_usd"),
        F.row_number().over(w).alias("_n"),
    )
    # the market cap before this load is the carried value after the previous one
    states = states.withColumn("_mk_before", F.lag("_mk_now").over(w))
    return states.select(
        "run_id", "file_id", "name", "asof", (F.col("_n") == 1).alias("first"),
        "old_volume", "new_volume", "old_close_usd", "new_close_usd",
        F.col("_mk_before.v").alias("old_mktcap_usd"), F.col("_mk_now.v").alias("new_mktcap_usd"),
    )


def price_restatements(store: Store) -> DataFrame:
    """Every (run_id, name, asof) where a load changed an already stored row's values."""
    s = price_states(store)
    changed = (differs(F.col("old_volume"), F.col("new_volume"))
               | differs(F.col("old_close_usd"), F.col("new_close_usd"))
               | differs(F.col("old_mktcap_usd"), F.col("new_mktcap_usd")))
    return s.filter(~F.col("first") & changed).select(
        "run_id", "name", "asof", "old_volume", "new_volume", "old_close_usd", "new_close_usd",
        "old_mktcap_usd", "new_mktcap_usd")


def price_lineage(store: Store) -> DataFrame:
    """Per stored (name, asof): the load that inserted it and the last load that delivered it."""
    m = store.manifest()
    ledger = store.load_runs(m).select(F.col("run_id").alias("last_run_id"), F.col("file_id").alias("last_file_id"),
                                       F.col("source_path").alias("last_source_path"))
    p = store.prices(m).select("company_id", "asof", "first_run_id", "last_run_id")
    return (p.join(store.companies(m).select("company_id", "name"), "company_id")
            .join(ledger, "last_run_id", "left")
            .select("name", "asof", F.col("first_run_id").alias("inserted_run_id"), "last_run_id",
                    "last_file_id", "last_source_path"))


def sector_states(store: Store, m=None) -> DataFrame:
    """Per (name, run_id) of a load that delivered the name: the sector before and after it."""
    m = m or store.manifest()
    d = store.deliveries(m)
    per_run = d.groupBy("name", "run_id").agg(
        F.max_by(F.struct("sector_level1", "sector_level2"), "seq").alias("_s"))
    w = Window.partitionBy("name").orderBy("run_id")
    return per_run.select(
        "name", "run_id", F.col("_s.sector_level1").alias("sector_level1"),
        F.col("_s.sector_level2").alias("sector_level2"),
        F.lag("_s").over(w).alias("_before"), F.lead("run_id").over(w).alias("_next_run"),
    )


def company_sector_history(store: Store) -> DataFrame:
    """Spans of consecutive loads during which a company's sector stayed the same.

    A span opens at a load that set a sector different from the one before (or
    the first load naming the company) and closes at the last load before the
    next change; the current span has valid_to_run NULL.
    """
    s = sector_states(store)
    changes = s.filter(F.col("_before").isNull()
                       | differs(F.col("_before"), F.struct("sector_level1", "sector_level2")))
    w = Window.partitionBy("name").orderBy("run_id")
    return changes.select(
        "name", "sector_level1", "sector_level2", F.col("run_id").alias("valid_from_run"),
        (F.lead("run_id").over(w) - 1).cast("bigint").alias("valid_to_run"),
    )


def load_reconciliation(store: Store) -> DataFrame:
    """Per ledger row: company-days inserted, changed and unchanged, and dimension rows added or moved."""
    m = store.manifest()
    s = price_states(store, m)
    changed = (differs(F.col("old_volume"), F.col("new_volume"))
               | differs(F.col("old_close_usd"), F.col("new_close_usd"))
               | differs(F.col("old_mktcap_usd"), F.col("new_mktcap_usd")))
    rows = s.groupBy("run_id").agg(
        F.count_if(F.col("first")).alias("inserted"),
        F.count_if(~F.col("first") & changed).alias("changed"),
        F.count_if(~F.col("first") & ~changed).alias("unchanged"),
    )
    new_companies = store.companies(m).groupBy(F.col("first_run_id").alias("run_id")).agg(
        F.count(F.lit(1)).alias("new_companies"))
    new_sectors = store.sectors(m).groupBy(F.col("first_run_id").alias("run_id")).agg(
        F.count(F.lit(1)).alias("new_sectors"))
    moved = sector_states(store, m).filter(
        F.col("_before").isNotNull() & differs(F.col("_before"), F.struct("sector_level1", "sector_level2"))
    ).groupBy("run_id").agg(F.count(F.lit(1)).alias("moved_companies"))
    ledger = store.load_runs(m).select("run_id", "file_id")
    out = ledger
    for part in (rows, new_companies, new_sectors, moved):
        out = out.join(part, "run_id", "left")
    zero = F.lit(0).cast("bigint")
    return out.select("run_id", "file_id", *[F.coalesce(F.col(c), zero).cast("bigint").alias(c) for c in (
        "inserted", "changed", "unchanged", "new_companies", "new_sectors", "moved_companies")])


def measure_arrival(store: Store) -> DataFrame:
    """Per contract measure: the first run whose header named it, and how many runs did."""
    named = store.load_runs().select("run_id", F.explode(F.split("source_columns", ",")).alias("measure"))
    counts = named.groupBy("measure").agg(F.min("run_id").alias("first_run_id"),
                                          F.count(F.lit(1)).alias("loads"))
    spark = store.spark
    measures = spark.createDataFrame([(i, c) for i, c in enumerate(MEASURES)], "_order int, measure string")
    return measures.join(counts, "measure", "left").orderBy("_order").select(
        "measure", "first_run_id", F.coalesce("loads", F.lit(0)).cast("bigint").alias("loads"))


class StoreIntegrityError(RuntimeError):
    """A store breaks its constraints; ``violations`` counts the offending rows of each failed check."""

    def __init__(self, message: str, violations: dict | None = None):
        super().__init__(message)
        self.violations = violations or {}


def store_integrity_report(store: Store, m=None) -> DataFrame:
    """One row per constraint check with the number of offending rows; all must be 0.

    ``m`` is a manifest to check instead of the published one.
    """
    m = m or store.manifest()
    prices, companies = store.prices(m), store.companies(m)
    sectors, ledger = store.sectors(m), store.load_runs(m)

    def beyond_first(df, keys):
        return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).agg(
            F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).alias("violations"))

    def anti(df, other, key):
        return df.join(other.select(key).distinct(), key, "left_anti").agg(F.count(F.lit(1)).alias("violations"))

    def nulls(df, cols):
        return df.agg(F.count_if(F.greatest(*[F.col(c).isNull() for c in cols])).alias("violations"))

    def ids_unique():
        parts = [beyond_first(companies, ["company_id"]), beyond_first(sectors, ["sector_id"]),
                 beyond_first(ledger, ["run_id"])]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out.agg(F.sum("violations").alias("violations"))

    def not_null():
        parts = [
            nulls(prices, ["company_id", "asof", "first_run_id", "last_run_id"]),
            nulls(companies, ["company_id", "name", "sector_id", "first_run_id"]),
            nulls(sectors, ["sector_id", "sector_level1", "sector_level2", "first_run_id"]),
            nulls(ledger, ["run_id", "loaded_at", "source_path", "source_sha256", "source_columns",
                           "rows_read", "rows_upserted"]),
        ]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out.agg(F.sum("violations").alias("violations"))

    checks = [
        ("prices_company_fk", anti(prices.select("company_id"), companies, "company_id")),
        ("companies_sector_fk", anti(companies.select("sector_id"), sectors, "sector_id")),
        ("prices_key_unique", beyond_first(prices, ["company_id", "asof"])),
        ("companies_name_unique", beyond_first(companies, ["name"])),
        ("sectors_pair_unique", beyond_first(sectors, ["sector_level1", "sector_level2"])),
        ("ids_unique", ids_unique()),
        ("ledger_sha_unique", beyond_first(ledger, ["source_sha256"])),
        ("not_null", not_null()),
    ]
    out = None
    for name, df in checks:
        part = df.select(F.lit(name).alias("check_name"), F.col("violations").cast("bigint").alias("violations"))
        out = part if out is None else out.unionByName(part)
    return out


def verify_store(store: Store, m=None) -> DataFrame:
    """The integrity report, raising :class:`StoreIntegrityError` if any check fails."""
    report = store_integrity_report(store, m)
    rows = report.collect()  # one row per check
    bad = {r["check_name"]: r["violations"] for r in rows if r["violations"]}
    if bad:
        raise StoreIntegrityError(f"store {store.root} breaks its constraints: {bad}", bad)
    return store.spark.createDataFrame(rows, report.schema)


def verify_spans(store: Store, m, first_run: int) -> None:
    """Check the version after each load from ``first_run`` on that the folders of ``m`` hold.

    After any load since its own first, a company and a company-day must have exactly one row, and
    what a row refers to must be there already.  Raises :class:`StoreIntegrityError` otherwise.
    """
    def broken(rows, keys, since):
        """Keys whose spans overlap, leave a gap or do not last: each must end where the next begins."""
        s, u = F.col(since), F.col("until_run_id")
        ends = rows.groupBy(*keys).agg(
            F.count_if(u.isNull()).alias("_open"), F.count_if(u <= s).alias("_empty"),
            (F.coalesce(F.sum(u), F.lit(0)) - F.sum(s) + F.min(s)).alias("_off"))
        return ends.agg(F.count_if((F.col("_open") != 1) | (F.col("_empty") > 0) | (F.col("_off") != 0)).alias("n"))

    def early(rows, since, others, begun, key):
        """Keys that are referred to before they are there."""
        used = rows.groupBy(key).agg(F.greatest(F.min(since), F.lit(first_run)).alias("_used"))
        there = others.groupBy(key).agg(F.min(begun).alias("_there"))
        return used.join(there, key, "left").agg(F.count_if(F.coalesce(F.col("_used") < F.col("_there"), F.lit(True))).alias("n"))

    prices, companies = store.price_spans(m), store.company_spans(m)
    checks = {
        "prices_key_unique": broken(prices, ["company_id", "asof"], "last_run_id"),
        "companies_name_unique": broken(companies, ["name"], "since_run_id"),
        "prices_company_fk": early(prices, "first_run_id", companies, "since_run_id", "company_id"),
        "companies_sector_fk": early(companies, "since_run_id", store.sectors(m), "first_run_id", "sector_id"),
    }
    bad = {name: n for name, df in checks.items() if (n := df.first()["n"])}
    if bad:
        raise StoreIntegrityError(f"versions of store {store.root} break its constraints: {bad}", bad)


def alert(kind: str, rows: DataFrame, describe) -> None:
    """Log one warning per offending row; ``rows`` is one row per file, so it stays small."""
    for r in rows.toLocalIterator():
        log.warning("%s: %s", kind, describe(r))


def tombstone_absent_rows(store: Store, full_files: DataFrame) -> DataFrame:
    """Stored price rows that a later full delivery for the same company no longer contains.

    ``full_files (file_id)`` are deliveries that hold a company's whole history between their
    first and last day for it; other files only add or correct days and remove nothing.  A
    stored row is marked when a full delivery after the last load that held it covers its day
    but leaves it out.  Days and deliveries are matched by month, so a company's days meet
    only the deliveries around them.
    Returns (name, asof, last_run_id, tombstoned_by_run, tombstoned_by_file).
    """
    m = store.manifest()
    names = store.companies(m).select("company_id", "name")
    full = store.deliveries(m).join(full_files.select("file_id"), "file_id", "left_semi")
    spans = full.groupBy("name", "run_id", "file_id").agg(F.min("asof").alias("_lo"), F.max("asof").alias("_hi"))
    months = F.sequence(F.trunc("_lo", "month"), F.trunc("_hi", "month"), F.expr("INTERVAL 1 MONTH"))
    spans = spans.join(names, "name").select("company_id", "run_id", "file_id", "_lo", "_hi", F.explode(months).alias("_month"))
    p = store.prices(m).select("company_id", "asof", "last_run_id", F.trunc("asof", "month").alias("_month"))
    hits = p.join(spans, ["company_id", "_month"]).where(
        (F.col("run_id") > F.col("last_run_id")) & F.col("asof").between(F.col("_lo"), F.col("_hi")))
    first = hits.groupBy("company_id", "asof", "last_run_id").agg(
        F.min("run_id").alias("tombstoned_by_run"), F.min_by("file_id", "run_id").alias("tombstoned_by_file"))
    return first.join(names, "company_id").select("name", "asof", "last_run_id", "tombstoned_by_run", "tombstoned_by_file")
