"""Ready-to-run jobs over a folder of landing tables.

Each function takes a SparkSession and the folder holding the landing tables
(``feed_files``, ``feed_lines``, ``sheet_cells`` and the reference tables as
``<name>.parquet``) and returns a DataFrame.  Jobs that report on the store
first load every landed file into a store in the session's shared folder
(``spark.checkpoint.dir``); within one Python process that store is kept per
folder, and files that landed since are loaded before the next report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.plans import actions, analytics, audit, channels, entities, load, materialized, month_ends, monitoring
from tidemark.plans import names, reports, sketches, traded, withdraw
from tidemark.contract import DEFAULT_CONTRACT, EXACT_MONEY_CONTRACT
from tidemark.plans.feedset import FeedSet
from tidemark.plans.store import Store
from tidemark.session import fresh_dir, read_table

_LOADED: dict = {}
_FEEDSETS: dict = {}
_TRADED: dict = {}


def feedset(spark: SparkSession, root: str) -> FeedSet:
    """The landing tables of ``root``; one FeedSet per state of the inventory, so its per-file
    tables are computed once."""
    key = (spark.sparkContext.applicationId, root.rstrip("/"))
    listings = read_table(spark, root, "feed_files")
    state = listings.agg(F.count("*"), F.sum(F.xxhash64(*listings.columns).cast("decimal(38,0)"))).first()
    if key not in _FEEDSETS or _FEEDSETS[key][0] != state:
        _FEEDSETS[key] = state, FeedSet.read(spark, root)
    return _FEEDSETS[key][1]


def new_store(spark: SparkSession, name: str = "store") -> Store:
    """An empty store in a new folder below the shared folder."""
    return Store(spark, fresh_dir(spark, name))


def loaded_store(spark: SparkSession, root: str) -> Store:
    """The store after loading every landed file of ``root`` in apply order."""
    key = (spark.sparkContext.applicationId, root.rstrip("/"))
    landed = feedset(spark, root)
    store, applied = _LOADED.get(key) or (new_store(spark), None)
    if applied is not landed:
        load.load_files(store, landed)
        _LOADED[key] = store, landed
    return store


# -- the landing inventory and readers -------------------------------------
def classify_files(spark, root) -> DataFrame:
    return feedset(spark, root).files.select("file_id", "path", "reader", "status", "apply_rank")


def parse_csv_rows(spark, root) -> DataFrame:
    return feedset(spark, root).csv_rows()


def parse_workbook_rows(spark, root) -> DataFrame:
    return feedset(spark, root).workbook_rows()


def file_fingerprints(spark, root) -> DataFrame:
    return feedset(spark, root).fingerprints


def header_signatures(spark, root) -> DataFrame:
    return feedset(spark, root).signatures


def header_contract_violations(spark, root) -> DataFrame:
    return feedset(spark, root).header_violations


def row_value_violations(spark, root) -> DataFrame:
    return feedset(spark, root).value_violations


def rejected_files(spark, root) -> DataFrame:
    return feedset(spark, root).rejected


def clean_feed_rows(spark, root) -> DataFrame:
    return feedset(spark, root).clean


def duplicate_company_days(spark, root) -> DataFrame:
    return feedset(spark, root).duplicate_company_days()


def duplicate_file_content(spark, root) -> DataFrame:
    return feedset(spark, root).duplicate_file_content()


# -- the load ----------------------------------------------------------------
def load_feed_files(spark, root) -> DataFrame:
    return reports.stored_prices(loaded_store(spark, root))


def companies_after_load(spark, root) -> DataFrame:
    return reports.companies_after_load(loaded_store(spark, root))


def sectors_after_load(spark, root) -> DataFrame:
    return reports.sectors_after_load(loaded_store(spark, root))


def ledger_after_load(spark, root) -> DataFrame:
    return reports.ledger(loaded_store(spark, root))


def reload_all_files(spark, root) -> DataFrame:
    """Load everything, then load everything again into the same store; the ledger after both."""
    store = new_store(spark)
    fs = feedset(spark, root)
    load.load_files(store, fs)
    before = store.manifest().version
    after = load.load_files(store, fs)
    if after != before:
        raise AssertionError("a second load of the same files published a new version")
    return reports.ledger(store)


def load_file_list(spark, root, file_ids=None) -> DataFrame:
    """Load an explicit list of files, with a version after each entry; by default every file, highest id first."""
    fs = feedset(spark, root)
    if file_ids is None:
        file_ids = [r["file_id"] for r in fs.feed_files.select("file_id").distinct()
                    .orderBy(F.desc("file_id")).collect()]
    store = new_store(spark)
    load.load_file_list(store, fs, file_ids)
    return reports.stored_prices(store)


def incremental_load(spark, root, split_at: str = "2024-01-01T00:00:00Z") -> DataFrame:
    """Files landed before ``split_at`` in one run, the rest in a second run on the published store."""
    fs = feedset(spark, root)
    store = new_store(spark)
    t = F.lit(split_at).cast("timestamp")
    load.load_files(store, fs.only(condition=F.col("landed_at") < t))
    load.load_files(store, fs.only(condition=F.col("landed_at") >= t))
    return reports.stored_prices(store)


# -- reports -----------------------------------------------------------------
def cumulative_return(spark, root) -> DataFrame:
    return reports.cumulative_return(loaded_store(spark, root))


def cumulative_return_with_sector(spark, root) -> DataFrame:
    return reports.cumulative_return_with_sector(loaded_store(spark, root))


def latest_market_cap(spark, root) -> DataFrame:
    return reports.latest_market_cap(loaded_store(spark, root))


def sector_return_rollup(spark, root) -> DataFrame:
    return reports.sector_return_rollup(loaded_store(spark, root))


def top_returns_per_sector(spark, root) -> DataFrame:
    return reports.top_returns_per_sector(loaded_store(spark, root))


def period_return(spark, root) -> DataFrame:
    return reports.period_return(loaded_store(spark, root))


def daily_returns(spark, root) -> DataFrame:
    return reports.daily_returns(loaded_store(spark, root))


def monthly_vwap(spark, root) -> DataFrame:
    return reports.monthly_vwap(loaded_store(spark, root))


def sector_market_cap_daily(spark, root) -> DataFrame:
    return reports.sector_market_cap_daily(loaded_store(spark, root))


def null_measure_counts(spark, root) -> DataFrame:
    return reports.null_measure_counts(loaded_store(spark, root))


def store_counts(spark, root) -> DataFrame:
    return reports.store_counts(loaded_store(spark, root))


def price_on_date(spark, root) -> DataFrame:
    return reports.price_on_date(loaded_store(spark, root))


def table_previews(spark, root) -> DataFrame:
    return reports.table_previews(loaded_store(spark, root))


def load_history(spark, root) -> DataFrame:
    return reports.load_history(loaded_store(spark, root))


def company_coverage(spark, root) -> DataFrame:
    return reports.company_coverage(loaded_store(spark, root))


# -- audit of the loads ------------------------------------------------------
def price_restatements(spark, root) -> DataFrame:
    return audit.price_restatements(loaded_store(spark, root))


def price_lineage(spark, root) -> DataFrame:
    return audit.price_lineage(loaded_store(spark, root))


def load_reconciliation(spark, root) -> DataFrame:
    return audit.load_reconciliation(loaded_store(spark, root))


def company_sector_history(spark, root) -> DataFrame:
    """Sector spans per company, written as a table below the shared folder and read back."""
    history = audit.company_sector_history(loaded_store(spark, root))
    folder = fresh_dir(spark, "company-history")
    history.write.parquet(folder)
    return spark.read.parquet(folder)


def measure_arrival(spark, root) -> DataFrame:
    return audit.measure_arrival(loaded_store(spark, root))


def store_integrity_report(spark, root) -> DataFrame:
    """The constraint checks of the loaded store; raises if any check finds a violation."""
    return audit.verify_store(loaded_store(spark, root))


def tombstone_absent_rows(spark, root, full_feeds=("history_desk",)) -> DataFrame:
    """Stored days that a later full history, delivered by one of ``full_feeds``, leaves out."""
    files = feedset(spark, root).files.where(F.col("feed").isin(*full_feeds))
    return audit.tombstone_absent_rows(loaded_store(spark, root), files)


def month_end_reports(spark, root) -> DataFrame:
    """The return report as it stood at the end of every month."""
    return month_ends.month_end_reports(loaded_store(spark, root), feedset(spark, root).files)


def cross_feed_breaks(spark, root) -> DataFrame:
    return channels.cross_feed_breaks(loaded_store(spark, root), feedset(spark, root).files)


# -- operations --------------------------------------------------------------
def ingest_daily_summary(spark, root) -> DataFrame:
    return monitoring.ingest_daily_summary(loaded_store(spark, root), feedset(spark, root))


def quality_alerts(spark, root) -> DataFrame:
    return monitoring.quality_alerts(loaded_store(spark, root), feedset(spark, root))


def listing_lag(spark, root) -> DataFrame:
    return monitoring.listing_lag(read_table(spark, root, "feed_files"))


def landing_capture(spark, root) -> DataFrame:
    return monitoring.landing_capture(feedset(spark, root))


# -- risk, indexes and peers ------------------------------------------------
def company_risk(spark, root) -> DataFrame:
    return analytics.company_risk(loaded_store(spark, root))


def sector_index(spark, root) -> DataFrame:
    return analytics.sector_index(loaded_store(spark, root))


def peer_correlations(spark, root) -> DataFrame:
    return analytics.peer_correlations(loaded_store(spark, root))


# -- approximate summaries ---------------------------------------------------
def approx_distinct_companies_by_day(spark, root) -> DataFrame:
    return sketches.approx_distinct_companies_by_day(loaded_store(spark, root))


def approx_return_quantiles(spark, root) -> DataFrame:
    return sketches.approx_return_quantiles(loaded_store(spark, root))


def approx_top_delivered_names(spark, root) -> DataFrame:
    return sketches.approx_top_delivered_names(loaded_store(spark, root))


# -- corporate actions -------------------------------------------------------
def corporate_actions_current(spark, root) -> DataFrame:
    return actions.corporate_actions_current(read_table(spark, root, "corporate_actions"))


def split_adjusted_prices(spark, root) -> DataFrame:
    return actions.split_adjusted_prices(loaded_store(spark, root), read_table(spark, root, "corporate_actions"))


def total_return_index(spark, root) -> DataFrame:
    return actions.total_return_index(loaded_store(spark, root), read_table(spark, root, "corporate_actions"))


def split_basis_check(spark, root) -> DataFrame:
    return actions.split_basis_check(loaded_store(spark, root), read_table(spark, root, "corporate_actions"))


def as_traded_prices(spark, root) -> DataFrame:
    """Unadjusted price histories with split factors; a repeated call in a session reads the same tables."""
    store, actions_table = loaded_store(spark, root), read_table(spark, root, "corporate_actions")
    key = (store.root, store.manifest().version)
    if key not in _TRADED:
        _TRADED[key] = traded.as_traded_prices(store, actions_table)
    return _TRADED[key]


def momentum_backtest(spark, root) -> DataFrame:
    return traded.momentum_backtest(as_traded_prices(spark, root))


def event_study(spark, root) -> DataFrame:
    events = corporate_actions_current(spark, root).where("status = 'confirmed'")
    return traded.event_study(as_traded_prices(spark, root), companies_after_load(spark, root), events)


# -- company names -----------------------------------------------------------
def _store_names(spark, root) -> DataFrame:
    return loaded_store(spark, root).companies().select("name")


def name_match_candidates(spark, root) -> DataFrame:
    return names.name_match_candidates(_store_names(spark, root))


def name_clusters(spark, root) -> DataFrame:
    return names.name_clusters(_store_names(spark, root))


def latest_review_decisions(spark, root) -> DataFrame:
    return names.latest_review_decisions(read_table(spark, root, "name_reviews")).drop("first_review_id")


def review_queue(spark, root) -> DataFrame:
    return names.review_queue(name_match_candidates(spark, root), latest_review_decisions(spark, root), spark)


def name_match_model(spark, root) -> DataFrame:
    """Scores every decided pair; the fitted model is kept below the shared folder."""
    decisions = names.latest_review_decisions(read_table(spark, root, "name_reviews"))
    return names.name_match_model(decisions, fresh_dir(spark, "name-model"))


def conformed_prices(spark, root) -> DataFrame:
    """One clean price history per entity, whatever its spellings."""
    return entities.conformed_prices(loaded_store(spark, root), latest_review_decisions(spark, root))


# -- other ways to run the load ----------------------------------------------
def resume_after_stop(spark, root) -> DataFrame:
    """Stop a load at every step of a run, check nothing became visible, then finish it.

    The files are applied in two runs split at the middle of the apply order.
    The second run is interrupted once after each of its steps; each time the
    published store must still be the one after the first run.  The last
    attempt runs to the end, and the ledger must equal one uninterrupted load.
    """
    fs = feedset(spark, root)
    store = new_store(spark)
    staged = load.stage_feedset(store, fs)
    total = staged.entries.agg(F.coalesce(F.max("apply_rank"), F.lit(0)).alias("n")).first()["n"]
    half = total // 2
    entries = staged.entries.withColumn("entry_no", F.col("apply_rank"))
    first = load.Batch(entries.filter(F.col("entry_no") <= half), staged.clean)
    rest = load.Batch(entries.filter(F.col("entry_no") > half), staged.clean)
    load.apply_run(store, first)
    published = store.manifest().version
    for step in load.STEPS:
        try:
            load.apply_run(store, rest, stop_at=step)
        except load.StopRequested:
            pass
        if store.manifest().version != published:
            raise AssertionError(f"a run stopped after {step!r} changed the published store")
    load.apply_run(store, load.Batch(entries, staged.clean))
    return reports.ledger(store)


def exact_money_load(spark, root) -> DataFrame:
    """load_feed_files with close and market cap stored as DECIMAL(38,6), read exactly from the field text."""
    fs = FeedSet.read(spark, root, EXACT_MONEY_CONTRACT)
    store = Store(spark, fresh_dir(spark, "exact-store"), contract=EXACT_MONEY_CONTRACT)
    load.load_files(store, fs)
    return reports.stored_prices(store)


def materialized_report_refresh(spark, root) -> DataFrame:
    """Load the files with a version after each, and keep the return report as it stood after each load."""
    fs = feedset(spark, root)
    store = new_store(spark)
    report = materialized.ReturnReport(store, fresh_dir(spark, "return-report"))
    load.load_files(store, fs, every_load=True, after_run=report.refresh)
    return report.read()


def withdraw_files(spark, root, feed: str = "manual_upload") -> DataFrame:
    """Load all files, then take back the content of every file of one feed; the prices that are left."""
    fs = feedset(spark, root)
    store = loaded_store(spark, root).branch(fresh_dir(spark, "withdrawn-store"))
    files = fs.files.where(F.col("feed") == feed)
    withdraw.withdraw(store, fs.fingerprints.join(files, "file_id", "left_semi"))
    return reports.stored_prices(store)


def promote_new_measure(spark, root, measure: str = "dividend") -> DataFrame:
    """Load all files, then allow one more measure and load the files that were rejected only for carrying it."""
    contract = DEFAULT_CONTRACT.with_measure(measure)
    store = loaded_store(spark, root).branch(fresh_dir(spark, "promoted-store"), contract=contract)
    load.load_files(store, feedset(spark, root).under(contract))
    return reports.stored_prices(store)
