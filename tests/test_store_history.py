"""Withdrawn files, month-end reports and new measures equal a file-by-file replay."""

import calendar
import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import types as T

from tests.conftest import data_dir
from tests.sequential_reference import check_and_clean, read_files, replay
from tests.test_load_matches_replay import same
from tidemark import jobs
from tidemark.contract import DEFAULT_CONTRACT
from tidemark.plans import load, reports, withdraw
from tidemark.plans.audit import verify_store
from tidemark.session import fresh_dir

SCALES = ["sf0.001", "odd"]


def assert_prices(rows, prices, companies, measures=("volume", "close_usd", "mktcap_usd")):
    got = {(r["name"], r["asof"]): r for r in rows}
    assert set(got) == set(prices)
    for key, want in prices.items():
        for c in measures:
            assert same(got[key][c], want.get(c)), (key, c)
        assert (got[key]["sector_level1"], got[key]["sector_level2"]) == companies[key[0]][0]


@pytest.mark.parametrize("scale", SCALES)
def test_withdrawn_content_leaves_no_trace(spark, scale):
    root = data_dir(scale)
    files = read_files(root)
    listed = pd.read_parquet(f"{root}/feed_files.parquet")
    manual = set(listed[listed["feed"] == "manual_upload"]["file_id"])
    content = {f[6] for f in files if f[0] in manual and f[6]}
    kept = [f for f in files if f[6] not in content]
    assert_prices(jobs.withdraw_files(spark, root).collect(), *replay(root, kept)[:2])


def test_withdrawn_content_stays_blocked_and_is_published_once(spark):
    root = data_dir("sf0.001")
    files = [f for f in read_files(root) if f[6] and check_and_clean(f[4], f[5])[0] is None]
    # The newest delivery, and one of the largest, so that values, days and names fall back.
    content = {files[-1][6], max(files, key=lambda f: len(f[5]))[6]}
    before = jobs.loaded_store(spark, root)
    store = before.branch(fresh_dir(spark, "test-store"))
    version = withdraw.withdraw(store, spark.createDataFrame([(c,) for c in content] * 2, "sha256 string"))
    prices, companies, sectors, ledger, _ = replay(root, [f for f in files if f[6] not in content])
    for _ in range(2):
        assert_prices(reports.stored_prices(store).collect(), prices, companies)
        assert {r["name"] for r in reports.companies_after_load(store).collect()} == set(companies)
        assert {(r[1], r[2]) for r in reports.sectors_after_load(store).collect()} == set(sectors)
        assert {r["source_sha256"] for r in reports.ledger(store).collect()} == {row[3] for row in ledger}
        assert {r["sha256"] for r in store.withdrawn().collect()} == content
        # Loading everything again, or taking the same content back again, changes nothing.
        assert load.load_files(store, jobs.feedset(spark, root)) == version
        assert withdraw.withdraw(store, spark.createDataFrame([(c,) for c in content], "sha256 string")) == version
    verify_store(store)
    assert before.manifest().version == 1 and before.deliveries().count() > store.deliveries().count()


@pytest.mark.parametrize("scale", SCALES)
def test_month_end_reports_equal_one_load_per_month(spark, scale):
    root = data_dir(scale)
    listed = pd.read_parquet(f"{root}/feed_files.parquet").groupby("file_id")["landed_at"].min()
    files = [f for f in read_files(root) if f[2] == "readable" and check_and_clean(f[4], f[5])[0] is None]
    landed = {f[0]: (listed[f[0]].year, listed[f[0]].month) for f in files}
    applied = [landed[row[1]] for row in replay(root, files)[3]]
    month, before, want = min(applied), {}, {}
    while month <= max(applied):
        history = {}
        for (name, asof), values in replay(root, [f for f in files if landed[f[0]] <= month])[0].items():
            history.setdefault(name, []).append((asof, values["close_usd"]))
        ends = {name: (min(h, key=lambda d: d[0])[1], max(h, key=lambda d: d[0])[1]) for name, h in history.items()}
        last_day = dt.date(*month, calendar.monthrange(*month)[1])
        for name, pair in ends.items():
            want[last_day, name] = (*pair, None if name not in before else pair != before[name])
        before, month = ends, (month[0] + month[1] // 12, month[1] % 12 + 1)
    rows = jobs.month_end_reports(spark, root).collect()
    assert {(r["month"], r["name"]): (r["first_close"], r["last_close"], r["changed"]) for r in rows} == want
    assert len(rows) == len(want)
    last = {r["name"]: r["cumulative_return"] for r in rows if r["month"] == max(r["month"] for r in rows)}
    now = {r["name"]: r["cumulative_return"] for r in jobs.cumulative_return(spark, root).collect()}
    assert set(last) == set(now) and all(same(last[n], now[n]) for n in now)


@pytest.mark.parametrize("scale", SCALES)
def test_a_new_measure_admits_files_that_only_lacked_it(spark, scale):
    root = data_dir(scale)
    prices, companies, *_ = replay(root, extra=("dividend",))
    rows = jobs.promote_new_measure(spark, root)
    assert rows.columns == ["name", "asof", "volume", "close_usd", "mktcap_usd", "dividend", "sector_level1", "sector_level2"]
    assert_prices(rows.collect(), prices, companies, ("volume", "close_usd", "mktcap_usd", "dividend"))


def test_a_measure_keeps_its_value_where_a_later_delivery_lacks_it(spark):
    contract = DEFAULT_CONTRACT.with_measure("dividend", T.DoubleType())
    store = jobs.new_store(spark).branch(fresh_dir(spark, "test-store"), contract=contract)
    day, schema = dt.date(2024, 1, 2), "seq long, name string, asof date, volume long, close_usd double, {}sector_level1 string, sector_level2 string"
    plain, paid = schema.format(""), schema.format("dividend double, ")
    deliveries = [([(1, "Acorn", day, 5, 1.5, "Energy", "Oil")], plain), ([(1, "Acorn", day, 6, 2.5, 0.25, "Energy", "Oil")], paid),
                  ([(1, "Acorn", day, 7, 3.5, "Energy", "Gas")], plain), ([(1, "Acorn", day, 8, 4.5, None, "Energy", "Gas")], paid)]
    seen = []
    for number, (rows, columns) in enumerate(deliveries):
        batch = load.rows_batch(spark.createDataFrame(rows, columns), number, str(number), contract=contract)
        load.apply_run(store, batch)
        seen.append((store.manifest().measures[2:], reports.stored_prices(store).first()["dividend"]))
    assert seen == [([], None), (["dividend"], 0.25), (["dividend"], 0.25), (["dividend"], None)]
