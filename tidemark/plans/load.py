"""Loading landed files into the store.

A *load* applies one file: its clean rows are upserted into sectors, companies
and prices and one ledger row records it.  A *run* applies an ordered batch of
files and publishes once.  Instead of replaying the files one after another,
a run computes the state the sequence of loads leads to in one set-based pass:

* a file is applied when it is valid, its digest is not in the ledger, and no
  earlier entry of the batch has the same digest; applied files get run ids in
  entry order;
* per (company, day) the newest applied row gives volume and close, and the
  newest applied row from a file that carries an optional measure gives that;
  a measure a file does not carry keeps its stored value;
* per company the newest applied row (run id, then line) gives the sector;
* new sector pairs and names get the next ids, in order of first run and key.

A run can also leave a version of the store after every load.  Then it writes each state that a
company or company-day had, with the load that replaced it, instead of the last state only.

Every step is an aggregation with partial aggregation on the map side or a
join on the stored keys, so no group is gathered whole.  The run's inputs are
written once to a staging folder in the store and read back, which cuts the
lineage and lets a lost executor recompute only a stage of this run.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.contract import COMPANIES_SCHEMA, DEFAULT_CONTRACT, SECTORS_SCHEMA, FeedContract, carried_flag
from tidemark.operators import cleaning
from tidemark.operators.ranking import dense_position
from tidemark.plans.audit import StoreIntegrityError, verify_spans, verify_store
from tidemark.plans.feedset import FeedSet
from tidemark.plans.store import Manifest, Store, price_part
from tidemark.session import fresh_dir


class StopRequested(RuntimeError):
    """Raised by a stop hook to interrupt a run at a chosen step."""


# The steps of a run, in order; a run can be stopped after any of them.
STEPS = ("staged", "sectors", "companies", "prices", "ledger")


def _stage(df: DataFrame, folder: str) -> DataFrame:
    df.write.mode("errorifexists").parquet(folder)
    return df.sparkSession.read.parquet(folder)


@dataclass
class Batch:
    """What one run applies, in order.

    ``entries``: (entry_no, file_id, path, valid, sha256, source_columns, measures), one row
    per entry; ``clean``: the clean rows of those files, one per (file_id, name, asof).
    ``clean_of`` gives those of some files only, without cleaning the others.
    """

    entries: DataFrame
    clean: DataFrame
    clean_of: Callable[[DataFrame], DataFrame] | None = None


def feed_batch(feedset: FeedSet, order: DataFrame | None = None) -> Batch:
    """The files of ``feedset`` in apply_rank order, or in the (entry_no, file_id) ``order`` given."""
    facts = feedset.load_facts
    if order is None:
        entries = facts.withColumn("entry_no", F.col("apply_rank"))
    else:
        entries = order.join(facts, "file_id")
    return Batch(entries.select("entry_no", "file_id", "path", "valid", "sha256", "source_columns", "measures"),
                 feedset.clean, feedset.clean_of)


def rows_digest(rows: DataFrame, columns) -> DataFrame:
    """One row (sha256) that changes with any value, row or repeat of ``rows``.

    Each row is hashed twice with its columns, and the hashes are added up, so every task
    sums its own rows and their order doesn't matter: it is one of the columns.
    """
    sums = [F.coalesce(F.sum(F.xxhash64(F.lit(salt), *columns).cast("decimal(38,0)")), F.lit(0)) for salt in (1, 2)]
    return rows.agg(F.sha2(F.concat_ws(" ", F.count(F.lit(1)), *sums), 256).alias("sha256"))


def rows_batch(rows: DataFrame, file_id: int, path: str, entry_no: int = 1,
               contract: FeedContract = DEFAULT_CONTRACT) -> Batch:
    """A batch of one delivery given as typed rows rather than file text.

    ``rows`` has ``seq`` (file order), name, asof (DATE), the measures it
    carries, and both sector labels.  Labels and names are trimmed and one row
    per (name, asof) is kept, as for files; a NULL key or label rejects the
    delivery.  Its digest covers all rows and their order, so the same rows
    delivered again are skipped.
    """
    carried = [m for m in contract.measure_names if m in rows.columns]
    wide = rows.select(
        F.col("seq").cast("bigint").alias("seq"), "name", F.col("asof").cast("string").alias("asof"),
        *[(F.col(m) if m in carried else F.lit(None)).cast("string").alias(m) for m in contract.measure_names],
        "sector_level1", "sector_level2",
    )
    keys = [F.col(c).isNull() for c in ("name", "asof", "sector_level1", "sector_level2")]
    typed = _stage(wide.select(
        F.lit(file_id).cast("bigint").alias("file_id"), "seq", *cleaning.typed_fields(contract),
        F.greatest(*keys).alias("_broken"),
    ), fresh_dir(rows.sparkSession, "delivery"))
    broken = typed.agg(F.coalesce(F.max("_broken"), F.lit(False)).alias("broken"))
    columns = ",".join(["name", "asof", *carried, "sector_level1", "sector_level2"])
    typed = typed.drop("_broken")
    entries = rows_digest(typed, typed.columns[1:]).join(broken).select(
        F.lit(entry_no).cast("bigint").alias("entry_no"), F.lit(file_id).cast("bigint").alias("file_id"),
        F.lit(path).alias("path"), (~F.col("broken")).alias("valid"), "sha256",
        F.lit(columns).alias("source_columns"), F.lit(",".join(carried)).alias("measures"),
    )
    return Batch(entries, cleaning.clean_feed_rows(typed, contract))


def latest_values(rows: DataFrame, measures, optional) -> DataFrame:
    """Per (name, asof) of delivered rows, each measure as the newest run that carries it left it.

    ``_first`` and ``_last`` are the first and last delivering runs, and ``_run_<measure>`` is
    the run an optional measure comes from, NULL if none carries it.  Other measures come from ``_last``.
    """
    found = [F.min("run_id").alias("_first"), F.max("run_id").alias("_last")]
    for c in measures:
        if c in optional:
            run = F.when(F.col(carried_flag(c)), F.col("run_id"))
            found += [F.max_by(c, run).alias(c), F.max(run).alias(f"_run_{c}")]
        else:
            found.append(F.max_by(c, "run_id").alias(c))
    return rows.groupBy("name", "asof").agg(*found)


def latest_sectors(rows: DataFrame) -> DataFrame:
    """Per name of delivered rows, the labels of its newest row and the first run that holds it."""
    # Run and line as one number, so each task reduces its rows to one per name and labels.
    place = F.col("run_id").cast("decimal(18,0)") * F.lit("1e19").cast("decimal(20,0)") + F.col("seq")
    labelled = rows.groupBy("name", "sector_level1", "sector_level2").agg(
        F.max(place).alias("_place"), F.min("run_id").alias("first_run_id"))
    return labelled.groupBy("name").agg(
        F.max_by(F.struct("sector_level1", "sector_level2"), "_place").alias("_s"),
        F.min("first_run_id").alias("first_run_id"),
    ).select("name", "_s.sector_level1", "_s.sector_level2", "first_run_id")


def company_spans(companies: DataFrame, old: DataFrame, rows: DataFrame, sectors: DataFrame) -> DataFrame:
    """``companies`` with a row for every sector they had after some load, not only for the last one.

    ``old`` are the companies stored before the delivered ``rows``.
    """
    labels = ["sector_level1", "sector_level2"]
    per_run = rows.groupBy("name", F.col("run_id").alias("since_run_id")).agg(F.max_by(F.struct(*labels), "seq").alias("_s"))
    states = per_run.select("name", "since_run_id", "_s.*").join(sectors.drop("first_run_id"), labels).drop(*labels)
    states = states.unionByName(old.select("name", F.col("first_run_id").alias("since_run_id"), "sector_id"))
    w = Window.partitionBy("name").orderBy("since_run_id")  # at most one row per load
    changes = states.withColumn("_before", F.lag("sector_id").over(w)).where("_before is null or _before <> sector_id")
    spans = changes.drop("_before").withColumn("until_run_id", F.lead("since_run_id").over(w))
    return companies.drop("sector_id").join(spans, "name")


def price_spans(old: DataFrame, delivered: DataFrame, measures, optional) -> DataFrame:
    """Every state of the company-days ``delivered``, each until the next load that held the day.

    ``old`` are the prices stored before.
    """
    def states(rows, run, first, carried):
        # NULL where a file does not carry the measure, so the value before it stays.
        values = [F.when(carried(c), F.struct(F.col(c).alias("v"))).alias(c) for c in measures]
        return rows.select("company_id", "asof", *values, F.col(first).alias("first_run_id"), F.col(run).alias("last_run_id"))

    new = states(delivered, "run_id", "run_id", lambda c: F.col(carried_flag(c)) if c in optional else F.lit(True))
    both = states(old, "last_run_id", "first_run_id", lambda c: F.lit(True)).unionByName(new)
    w = Window.partitionBy("company_id", "asof").orderBy("last_run_id")  # at most one row per load
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return both.select(
        "company_id", "asof", *[F.last(c, ignorenulls=True).over(upto)["v"].alias(c) for c in measures],
        F.first("first_run_id").over(upto).alias("first_run_id"), "last_run_id",
        F.lead("last_run_id").over(w).alias("until_run_id"))


def write_prices(store: Store, m: Manifest, prices: DataFrame, folder: str) -> dict:
    """Write price rows laid out by part below ``folder``; returns the folder of each part written."""
    n = int(store.spark.conf.get("spark.sql.shuffle.partitions"))
    laid_out = prices.withColumn("_part", price_part(F.col("company_id"), F.col("asof"), m.buckets))
    # Range partitioning splits a company with many rows over several tasks.
    (laid_out.withColumn("_month", F.substring_index("_part", "/", 1)).withColumn("_bucket", F.substring_index("_part", "/", -1))
     .drop("_part").repartitionByRange(n, "_month", "_bucket", "company_id", "asof")
     .sortWithinPartitions("_month", "_bucket", "company_id", "asof")
     .write.partitionBy("_month", "_bucket").parquet(folder))
    written = {}
    for month in store._fs.list_names(folder):
        if month.startswith("_month="):
            for bucket in store._fs.list_names(f"{folder}/{month}"):
                written[f"{month[7:]}/{bucket[8:]}"] = f"{folder}/{month}/{bucket}"
    return written


def next_id(table: DataFrame, column: str) -> int:
    return table.agg(F.coalesce(F.max(column), F.lit(0))).first()[0] + 1


def stage_run(store: Store, batch: Batch, loaded_at=None, stop_at=None, every_load=False) -> Manifest | None:
    """Write the tables a batch of entries leads to and return their manifest, without publishing it.

    None if no entry is applied.  ``stop_at`` names a step of ``STEPS`` after
    which the run raises :class:`StopRequested`.  With ``every_load``, the tables
    hold the state after each applied entry.
    """
    spark = store.spark
    m = store.manifest()
    out = store.new_data_folder(m.version + 1)
    loaded_at = loaded_at or _dt.datetime.now(_dt.timezone.utc).replace(microsecond=0)
    optional = store.contract.optional_measures

    # --- which entries are applied, and their run ids -------------------
    known = store.load_runs(m).select(F.col("source_sha256").alias("sha256"), "run_id").union(
        store.withdrawn(m).select("sha256", "run_id"))
    candidates = batch.entries.filter(F.col("valid")).join(known, "sha256", "left_anti")
    firsts = candidates.groupBy("sha256").agg(F.min("entry_no").alias("entry_no"))
    applied = candidates.join(firsts, ["sha256", "entry_no"], "left_semi")
    applied = dense_position(applied, ["entry_no"], "run_id", start=next_id(known, "run_id"))
    flags = {c: F.array_contains(F.split("measures", ","), c).alias(carried_flag(c)) for c in optional}
    applied = _stage(applied.select("run_id", "file_id", "path", "sha256", "source_columns", *flags.values()),
                     f"{out}/_staged_files")
    summary = applied.agg(F.count(F.lit(1)).alias("_n"), F.max("run_id").alias("_last"), *[F.max(carried_flag(c)).alias(c) for c in optional]).first()
    if summary["_n"] == 0:
        return None
    # An optional measure's column is added when a file first delivers it.
    measures = [c for c in store.contract.measure_names if c not in optional or c in m.measures or summary[c]]

    rows_dir = f"{out}/deliveries"
    clean = batch.clean_of(applied.select("file_id")) if batch.clean_of else batch.clean
    rows = _stage(clean.join(applied.drop("path", "sha256", "source_columns"), "file_id"), rows_dir)
    if stop_at == "staged":
        raise StopRequested(stop_at)

    # --- sectors: insert unseen pairs ------------------------------------
    old_sectors = store.sectors(m)
    pairs = rows.groupBy("sector_level1", "sector_level2").agg(F.min("run_id").alias("first_run_id"))
    new_pairs = pairs.join(old_sectors, ["sector_level1", "sector_level2"], "left_anti")
    new_pairs = dense_position(new_pairs, ["first_run_id", "sector_level1", "sector_level2"], "sector_id",
                               start=next_id(old_sectors, "sector_id"))
    sectors_dir = f"{out}/sectors"
    old_sectors.unionByName(new_pairs.select(*SECTORS_SCHEMA.fieldNames())).write.parquet(sectors_dir)
    sectors = spark.read.schema(SECTORS_SCHEMA).parquet(sectors_dir)
    if stop_at == "sectors":
        raise StopRequested(stop_at)

    # --- companies: insert new names, move sectors of known ones ---------
    old_companies = store.companies(m)
    latest = latest_sectors(rows).join(sectors.select("sector_id", "sector_level1", "sector_level2"),
                                       ["sector_level1", "sector_level2"], "left")
    new_names = latest.join(old_companies, "name", "left_anti")
    new_names = dense_position(new_names, ["first_run_id", "name"], "company_id",
                               start=next_id(old_companies, "company_id"))
    moved = old_companies.join(latest.select("name", F.col("sector_id").alias("_new_sector")), "name", "left")
    kept = moved.select("company_id", "name", F.coalesce("_new_sector", "sector_id").alias("sector_id"),
                        "first_run_id")
    companies_dir = f"{out}/companies"
    known_names = kept.unionByName(new_names.select(*COMPANIES_SCHEMA.fieldNames()))
    if every_load:
        known_names = company_spans(known_names, old_companies, rows, sectors)
    known_names.write.parquet(companies_dir)
    as_of = m.as_of | ({out: summary["_last"]} if every_load else {})
    companies = store.companies(replace(m, companies=[companies_dir], as_of=as_of))
    if stop_at == "companies":
        raise StopRequested(stop_at)

    # --- prices: merge the batch into the parts it touches ---------------
    if every_load:
        delivered = rows.drop("file_id", "seq", "sector_level1", "sector_level2")
    else:
        delivered = latest_values(rows, measures, optional)
    delivered = delivered.join(companies.select("company_id", "name"), "name", "left")
    delivered = delivered.withColumn("_part", price_part(F.col("company_id"), F.col("asof"), m.buckets))
    delivered = _stage(delivered.drop("name"), f"{out}/_staged_prices")
    parts = [r["_part"] for r in delivered.select("_part").distinct().collect()]  # at most months x buckets
    if delivered.filter(F.col("company_id").isNull() | F.col("asof").isNull()).limit(1).count():
        raise StoreIntegrityError("the run has prices without a company or a day")
    old = store.prices(m, parts)
    for c in measures:
        if c not in old.columns:
            old = old.withColumn(c, F.lit(None).cast(store.contract.measure_type(c)))
    if every_load:
        merged = price_spans(old, delivered, measures, optional)
    elif m.prices.keys().isdisjoint(parts):  # nothing is stored yet where the rows go
        merged = delivered.select("company_id", "asof", *measures, F.col("_first").alias("first_run_id"),
                                  F.col("_last").alias("last_run_id"))
    else:
        merged = old.alias("o").join(delivered.alias("b"), ["company_id", "asof"], "full").select(
            "company_id", "asof",
            *[F.when(F.col(f"b._run_{c}" if c in optional else "b._last").isNotNull(), F.col(f"b.{c}"))
              .otherwise(F.col(f"o.{c}")).cast(store.contract.measure_type(c)).alias(c) for c in measures],
            F.coalesce("o.first_run_id", "b._first").alias("first_run_id"),
            F.coalesce("b._last", "o.last_run_id").alias("last_run_id"),
        )
    new_parts = m.prices | write_prices(store, m, merged, f"{out}/prices")
    if stop_at == "prices":
        raise StopRequested(stop_at)

    # --- ledger: one row per applied file --------------------------------
    counts = rows.groupBy("file_id").agg(F.count(F.lit(1)).alias("n"))
    ledger = applied.join(counts, "file_id", "left").select(
        "run_id", "file_id",
        F.lit(loaded_at).cast("timestamp").alias("loaded_at"),
        F.col("path").alias("source_path"),
        F.col("sha256").alias("source_sha256"),
        "source_columns",
        F.coalesce("n", F.lit(0)).cast("bigint").alias("rows_read"),
        F.coalesce("n", F.lit(0)).cast("bigint").alias("rows_upserted"),
    )
    ledger_dir = f"{out}/load_runs"
    ledger.write.parquet(ledger_dir)
    if stop_at == "ledger":
        raise StopRequested(stop_at)
    loads = summary["_n"] if every_load else 1
    return replace(
        m, version=m.version + loads, loads=loads, as_of=as_of, measures=measures, sectors=[sectors_dir],
        companies=[companies_dir], load_runs=list(m.load_runs) + [ledger_dir],
        deliveries=list(m.deliveries) + [rows_dir], prices=new_parts,
    )


def publish_run(store: Store, staged: Manifest) -> int:
    """Check the constraints of staged tables and make them the current version, all at once.

    Raises :class:`StoreIntegrityError` and publishes nothing if a constraint is
    broken.  Price parts that the run left alone were checked when they were
    written, so they are only read again if a company of theirs is gone.
    Tables that hold the state after every load are published as one version per load, in order.
    """
    m = store.manifest(staged.version - staged.loads)
    gone = store.companies(m).join(store.companies(staged), "company_id", "left_anti")
    changed = {p: folder for p, folder in staged.prices.items() if m.prices.get(p) != folder}
    if gone.isEmpty():
        verify_store(store, replace(staged, prices=changed))
    else:
        verify_store(store, staged)
    if staged.loads > 1:
        folder, last = next((f, run) for f, run in staged.as_of.items() if f not in m.as_of)
        verify_spans(store, replace(staged, prices=changed), last - staged.loads + 1)
        named = store.load_runs(staged).select("run_id", F.explode(F.split("source_columns", ",")).alias("measure"))
        named = named.where(F.col("measure").isin(staged.measures)).groupBy("measure").agg(F.min("run_id")).collect()
        added = {c: run for c, run in named if c not in m.measures}
        for before in range(staged.loads - 1, 0, -1):
            run = last - before
            store.publish(replace(staged, version=staged.version - before, loads=1, as_of=staged.as_of | {folder: run},
                                  measures=[c for c in staged.measures if added.get(c, 0) <= run]))
    store.publish(replace(staged, loads=1))
    return staged.version


def apply_run(store: Store, batch: Batch, loaded_at=None, stop_at=None, every_load=False) -> int:
    """Apply a batch of entries, in entry_no order, as one run; return the new version.

    With ``every_load`` the run publishes a version for each applied entry, else one for all.

    Returns the current version unchanged when no entry is applied.  With
    ``stop_at``, the run is interrupted after that step of ``STEPS``, which
    leaves the published store as it was.
    """
    staged = stage_run(store, batch, loaded_at, stop_at, every_load)
    return store.manifest().version if staged is None else publish_run(store, staged)


def load_files(store: Store, feedset: FeedSet, files_per_run: int | None = None, loaded_at=None,
               runs: int | None = None, after_run=None, every_load: bool = False) -> int:
    """Apply every listed file in apply_rank order; ``files_per_run`` files (or ``runs`` runs) per publication.

    With neither set the whole set is one run.  The result does not depend on
    the run size: each run only continues the sequence of loads.  ``after_run``
    is called with the store after every run that published a new version.
    ``every_load`` publishes a version for each applied file, however many one run applies.
    """
    batch = feed_batch(feedset)
    if not files_per_run and not runs:
        version = apply_run(store, batch, loaded_at, every_load=every_load)
        if after_run is not None:
            after_run(store)
        return version
    staged = stage_feedset(store, feedset)
    total = staged.entries.agg(F.coalesce(F.max("apply_rank"), F.lit(0)).alias("n")).first()["n"]
    size = files_per_run or max(1, -(-total // runs))
    version = store.manifest().version
    for start in range(1, total + 1, size):
        chunk = staged.entries.filter(F.col("apply_rank").between(start, start + size - 1)).withColumn(
            "entry_no", F.col("apply_rank"))
        ids = chunk.select("file_id")
        new = apply_run(store, Batch(chunk, staged.clean.join(ids, "file_id", "left_semi")), loaded_at,
                        every_load=every_load)
        if new != version and after_run is not None:
            after_run(store)
        version = new
    return version


def stage_feedset(store: Store, feedset: FeedSet) -> Batch:
    """The per-file facts and clean rows of ``feedset``, written once below the store.

    Runs that each apply a few files then read their rows from this table by
    file_id (a pushed-down Parquet filter) instead of re-reading the landing
    text once per run.
    """
    folder = f"{store.root}/staging/{uuid.uuid4().hex}"
    facts = _stage(feedset.load_facts, f"{folder}/facts")
    clean = _stage(feedset.clean, f"{folder}/clean")
    return Batch(facts, clean)


def load_file_list(store: Store, feedset: FeedSet, file_ids, loaded_at=None) -> int:
    """Apply an explicit list of files, in list order, with a published version after each applied entry."""
    order = store.spark.createDataFrame([(n, int(i)) for n, i in enumerate(file_ids, 1)], "entry_no bigint, file_id bigint")
    return apply_run(store, feed_batch(feedset, order), loaded_at, every_load=True)
