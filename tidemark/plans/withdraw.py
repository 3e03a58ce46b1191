"""Taking deliveries back: the store as if some content had never arrived.

Only what the withdrawn loads delivered is rebuilt, from the rows that the other loads
delivered: their company-days, names and sector pairs.  Everything else is kept as it is
stored, and the corrected tables are published together.  The content is listed in the
store's ``withdrawn`` table, which keeps later loads from applying it again.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.contract import COMPANIES_SCHEMA, SECTORS_SCHEMA
from tidemark.plans.load import latest_sectors, latest_values, publish_run, write_prices
from tidemark.plans.store import Manifest, Store, price_part


def withdraw(store: Store, content: DataFrame, withdrawn_at: dt.datetime | None = None) -> int:
    """Take back all content listed in ``content (sha256)``; return the store's version.

    Content that was never applied changes no table, but is blocked too.  Content that is
    already withdrawn is skipped.
    """
    m = store.manifest()
    out = store.new_data_folder(m.version + 1)
    now = withdrawn_at or dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
    ledger = store.load_runs(m)
    applied = ledger.select(F.col("source_sha256").alias("sha256"), "run_id", "file_id")
    new = content.select("sha256").distinct().join(store.withdrawn(m), "sha256", "left_anti")
    new.join(applied, "sha256", "left").withColumn("withdrawn_at", F.lit(now)).write.parquet(f"{out}/withdrawn")
    new = store.spark.read.parquet(f"{out}/withdrawn")
    if new.isEmpty():
        return m.version
    staged = replace(m, version=m.version + 1, withdrawn=[*m.withdrawn, f"{out}/withdrawn"])
    runs = new.where("run_id is not null").select("run_id")
    if not runs.isEmpty():
        ledger.join(runs, "run_id", "left_anti").write.parquet(f"{out}/load_runs")
        staged = rebuilt(store, m, replace(staged, load_runs=[f"{out}/load_runs"]), runs, out)
    return publish_run(store, staged)


def rebuilt(store: Store, m: Manifest, staged: Manifest, runs: DataFrame, out: str) -> Manifest:
    """``staged`` with sectors, companies and prices corrected for the withdrawn ``runs``."""
    spark = store.spark
    taken = store.deliveries(m).join(runs, "run_id", "left_semi")
    left = store.deliveries(staged)

    labels = ["sector_level1", "sector_level2"]
    pairs = taken.select(*labels).distinct()
    found = left.join(pairs, labels, "left_semi").groupBy(*labels).agg(F.min("run_id").alias("first_run_id"))
    old = store.sectors(m)
    corrected = old.drop("first_run_id").join(found, labels).select(*SECTORS_SCHEMA.fieldNames())
    old.join(pairs, labels, "left_anti").select(*SECTORS_SCHEMA.fieldNames()).union(corrected).write.parquet(f"{out}/sectors")
    sectors = spark.read.schema(SECTORS_SCHEMA).parquet(f"{out}/sectors")

    names = taken.select("name").distinct()
    found = latest_sectors(left.join(names, "name", "left_semi")).join(sectors.drop("first_run_id"), labels)
    old = store.companies(m)
    corrected = old.select("company_id", "name").join(found, "name").select(*COMPANIES_SCHEMA.fieldNames())
    old.join(names, "name", "left_anti").select(*COMPANIES_SCHEMA.fieldNames()).union(corrected).write.parquet(f"{out}/companies")

    # A measure that no remaining load delivered is no longer a column of the store.
    named = store.load_runs(staged).select(F.explode(F.split("source_columns", ",")).alias("measure")).distinct()
    named = {r["measure"] for r in named.where(F.col("measure").isin(m.measures)).collect()}
    optional = store.contract.optional_measures
    measures = [c for c in m.measures if c not in optional or c in named]

    ids = old.select("company_id", "name")
    days = taken.select("name", "asof").distinct().join(ids, "name")
    days.withColumn("_part", price_part(F.col("company_id"), F.col("asof"), m.buckets)).write.parquet(f"{out}/_days")
    days = spark.read.parquet(f"{out}/_days")
    parts = [r["_part"] for r in days.select("_part").distinct().collect()]  # at most months x buckets
    values = latest_values(left.join(days, ["name", "asof"], "left_semi"), measures, optional).join(ids, "name")
    columns = ["company_id", "asof", *measures]
    values = values.select(*columns, F.col("_first").alias("first_run_id"), F.col("_last").alias("last_run_id"))
    untouched = store.prices(m, parts).join(days, ["company_id", "asof"], "left_anti").select(*values.columns)
    written = write_prices(store, m, untouched.union(values), f"{out}/prices")
    prices = {p: folder for p, folder in m.prices.items() if p not in parts} | written
    return replace(staged, sectors=[f"{out}/sectors"], companies=[f"{out}/companies"], prices=prices, measures=measures)
