"""What is read, rejected and counted per landed file equals a plain reading of the same tables."""

import datetime as dt
from collections import Counter

import pandas as pd
import pytest

from tests.conftest import data_dir
from tests.sequential_reference import check_and_clean, read_files, replay, strip
from tests.test_load_matches_replay import same
from tests.test_store_history import assert_prices
from tidemark import jobs
from tidemark.plans import load, reports
from tidemark.plans.audit import verify_store
from tidemark.session import fresh_dir


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def landed(request):
    root = data_dir(request.param)
    return root, read_files(root)


def test_files_headers_and_digests(spark, landed):
    root, files = landed
    rows = {r["file_id"]: tuple(r)[1:] for r in jobs.classify_files(spark, root).collect()}
    assert rows == {f[0]: (f[1], f[3], f[2], k + 1) for k, f in enumerate(files)}
    readable = [f for f in files if f[2] == "readable"]
    assert {r["file_id"]: r["sha256"] for r in jobs.file_fingerprints(spark, root).collect()} == {f[0]: f[6] for f in readable}
    lines = pd.read_parquet(f"{root}/feed_lines.parquet")
    sizes = (lines["text"].str.encode("utf-8").str.len() + 1).groupby(lines["file_id"]).sum().to_dict()
    got = {r["file_id"]: r["n_bytes"] for r in jobs.file_fingerprints(spark, root).collect()}
    assert all(got[f[0]] == sizes[f[0]] for f in readable if f[3] == "csv")

    clean = {f[0]: [strip(n or "") for n in f[4]] for f in readable}
    measures = ("volume", "close_usd", "mktcap_usd")
    assert {r["file_id"]: tuple(r)[1:] for r in jobs.header_signatures(spark, root).collect()} == {
        i: (",".join(n for n in names if n != "#"), ",".join(m for m in measures if m in names), "#" in names) for i, names in clean.items()}
    reasons = {f[0]: check_and_clean(f[4], f[5])[:2] for f in readable}
    got = {r["file_id"]: r for r in jobs.header_contract_violations(spark, root).collect()}
    assert {i: (r["reason"], r["missing"] if r["reason"] == "required" else r["unknown"]) for i, r in got.items()} == {
        i: why for i, why in reasons.items() if why[0] in ("required", "unrecognized")}
    broken = {}
    for r in jobs.row_value_violations(spark, root).collect():
        broken.setdefault(r["file_id"], []).append((r["line_no"], r["column_name"]))
    assert {i: min(v)[1] for i, v in broken.items()} == {i: why[1] for i, why in reasons.items() if why[0] == "bad_value"}

    first, copies = {}, {}
    for f in readable:
        seen = first.setdefault(f[6], [])
        if seen:
            copies[f[0]] = (seen[0], len(seen))
        seen.append(f[0])
    assert {r["file_id"]: tuple(r)[1:] for r in jobs.duplicate_file_content(spark, root).collect()} == copies


def test_fields_and_rows(spark, landed):
    root, files = landed
    for reader, job in (("csv", jobs.parse_csv_rows), ("xlsx", jobs.parse_workbook_rows)):
        want = {}
        for file_id, _, status, kind, header, rows, _ in files:
            if status == "readable" and kind == reader:
                for line, fields in rows:
                    for k, value in enumerate(fields):
                        if reader == "csv" or value is not None:
                            want[file_id, line, k + 1] = (header[k] if k < len(header) else None, value)
        got = {(r["file_id"], r["line_no"], r["col_no"]): (r["column_name"], r["value"]) for r in job(spark, root).collect()}
        assert got == want
    captured = jobs.landing_capture(spark, root)
    assert captured.count() == jobs.parse_csv_rows(spark, root).count() + jobs.parse_workbook_rows(spark, root).count()
    assert {(r["file_id"], r["path"]) for r in captured.select("file_id", "path").distinct().collect()} == {
        (f[0], f[1]) for f in files if f[2] == "readable" and f[5]}

    want, repeats = {}, {}
    for file_id, _, status, _, header, rows, _ in files:
        if status == "readable" and check_and_clean(header, rows)[0] is None:
            for (name, asof), values in check_and_clean(header, rows)[2].items():
                want[file_id, name, asof] = values
            every = [(key, line) for line, fields in rows for key in check_and_clean(header, [(line, fields)])[2]]
            for key, n in Counter(key for key, _ in every).items():
                if n > 1:
                    repeats[file_id, *key] = (n, max(line for k, line in every if k == key))
    got = {(r["file_id"], r["name"], r["asof"]): (r["seq"], r["volume"], r["close_usd"], r["mktcap_usd"], r["sector_level1"], r["sector_level2"])
           for r in jobs.clean_feed_rows(spark, root).collect()}
    assert got.keys() == want.keys() and all(all(map(same, got[k], want[k])) for k in want)
    assert {tuple(r)[:3]: tuple(r)[3:5] for r in jobs.duplicate_company_days(spark, root).collect()} == repeats


def test_daily_summary_and_alerts(spark, landed):
    root, files = landed
    _, _, _, ledger, rejected = replay(root, files)
    day = pd.read_parquet(f"{root}/feed_files.parquet").groupby("file_id")["landed_at"].min().dt.date
    loaded = {r[1]: r[5] for r in ledger}
    want = {}
    for f in files:
        row = want.setdefault(day[f[0]], [0] * 5)
        kind = 1 if f[0] in loaded else 3 if f[0] in rejected else 2
        for k, n in ((0, 1), (kind, 1), (4, loaded.get(f[0], 0))):
            row[k] += n
    assert {r["day"]: list(r)[1:] for r in jobs.ingest_daily_summary(spark, root).collect()} == want

    by_id = {f[0]: f for f in files}
    got = {r["file_id"]: tuple(r)[2:] for r in jobs.quality_alerts(spark, root).collect()}
    assert set(got) == set(loaded)
    for file_id, counts in got.items():
        header, rows = by_id[file_id][4:6]
        clean = check_and_clean(header, rows)[2]
        at = [strip(n or "") for n in header].index("name")
        late = day[file_id] - dt.timedelta(10)
        assert counts == (
            len(rows) - len(clean), sum(r[at] != strip(r[at]) for _, r in rows), sum(v[1] == 0 for v in clean.values()),
            sum(v[1] is None for v in clean.values()), sum(v[2] is None for v in clean.values()), sum(asof < late for _, asof in clean))


def test_other_ways_to_load_give_the_same_store(spark):
    root = data_dir("odd")
    prices, companies, _, ledger, _ = replay(root)
    assert_prices(jobs.incremental_load(spark, root).collect(), prices, companies)
    rows = [(r["run_id"], r["file_id"], r["source_sha256"]) for r in jobs.resume_after_stop(spark, root).orderBy("run_id").collect()]
    assert rows == [(r[0], r[1], r[3]) for r in ledger]


def test_a_list_of_files_loads_in_its_own_order(spark):
    root = data_dir("sf0.001")
    files = read_files(root)
    chosen = [f for f in reversed(files) if f[2] == "readable"][:5]
    got = jobs.load_file_list(spark, root, [f[0] for f in chosen]).collect()
    assert_prices(got, *replay(root, chosen)[:2])


def jobs_run(spark, name, work):
    """How many Spark jobs ``work`` runs."""
    spark.sparkContext.setJobGroup(name, name)
    try:
        work()
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(name))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def test_each_listed_file_leaves_a_version_without_jobs_of_its_own(spark):
    root = data_dir("odd")
    fs = jobs.feedset(spark, root)
    files = [f for f in reversed(read_files(root)) if f[2] == "readable"]
    chosen = [*files, files[0]]
    store, short = jobs.new_store(spark), jobs.new_store(spark)
    ids = [f[0] for f in chosen]
    load.load_file_list(short, fs, ids[-1:])  # what the feed set keeps is now written
    few = jobs_run(spark, "few files", lambda: load.load_file_list(jobs.new_store(spark), fs, ids[:3]))
    assert jobs_run(spark, "all files", lambda: load.load_file_list(store, fs, ids)) < 1.5 * few
    ledger = replay(root, chosen)[3]
    assert store.manifest().version == len(ledger) > 10
    for version in (1, len(ledger) // 2, len(ledger)):
        last = ids.index(ledger[version - 1][1])
        prices, companies, sectors, loads, _ = replay(root, chosen[: last + 1])
        then = store.branch(fresh_dir(spark, "test-store"), version)
        assert_prices(reports.stored_prices(then).collect(), prices, companies)
        assert {r["name"]: r["first_run_id"] for r in then.companies().collect()} == {n: c[1] for n, c in companies.items()}
        assert {(r[1], r[2]): r[3] for r in then.sectors().collect()} == sectors
        assert [(r["run_id"], r["source_sha256"]) for r in then.load_runs().orderBy("run_id").collect()] == [(r[0], r[3]) for r in loads]
        assert then.has_measure("mktcap_usd") == any("mktcap_usd" in r[4].split(",") for r in loads)
    # Later loads continue from any version, in one run or with a version each.
    prices, companies, *_ = replay(root, chosen)
    for every_load in (False, True):
        half = store.branch(fresh_dir(spark, "test-store"), len(ledger) // 2)
        order = spark.createDataFrame(list(enumerate(ids, 1)), "entry_no long, file_id long")
        load.apply_run(half, load.feed_batch(fs, order), every_load=every_load)
        assert_prices(reports.stored_prices(half).collect(), prices, companies)
        verify_store(half)
