"""The set-based load equals a file-by-file replay on the small and the odd test folders."""

import math

import pytest

from tests.conftest import data_dir
from tests.sequential_reference import replay
from tidemark import jobs
from tidemark.plans import load, reports
from tidemark.plans.feedset import FeedSet
from tidemark.plans.store import Store
from tidemark.session import fresh_dir


def same(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-12, abs_tol=0.0) or (math.isnan(a) and math.isnan(b))
    return a == b


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def loaded(request, spark):
    root = data_dir(request.param)
    store = Store(spark, fresh_dir(spark, "test-store"))
    fs = FeedSet.read(spark, root)
    load.load_files(store, fs)
    return root, store, fs, replay(root)


def test_prices_match(loaded):
    root, store, fs, (prices, companies, _, _, _) = loaded
    got = {(r["name"], r["asof"]): r for r in reports.stored_prices(store).collect()}
    assert set(got) == set(prices)
    for key, want in prices.items():
        row = got[key]
        for m in ("volume", "close_usd"):
            assert same(row[m], want[m]), (key, m, row[m], want[m])
        assert same(row["mktcap_usd"], want.get("mktcap_usd")), (key, row["mktcap_usd"], want.get("mktcap_usd"))
        assert (row["sector_level1"], row["sector_level2"]) == companies[key[0]][0]


def test_dimensions_and_ledger_match(loaded):
    root, store, fs, (prices, companies, sectors, ledger, rejected) = loaded
    comp = {r["name"]: r for r in reports.companies_after_load(store).collect()}
    assert {n: ((r["sector_level1"], r["sector_level2"]), r["first_run_id"]) for n, r in comp.items()} == companies
    ids = [r["company_id"] for r in comp.values()]
    assert len(set(ids)) == len(ids) and min(ids) >= 1
    sec = {(r["sector_level1"], r["sector_level2"]): r["first_run_id"] for r in reports.sectors_after_load(store).collect()}
    assert sec == sectors
    led = [(r["run_id"], r["file_id"], r["source_path"], r["source_sha256"], r["source_columns"], r["rows_read"])
           for r in reports.ledger(store).orderBy("run_id").collect()]
    assert led == ledger
    rej = {r["file_id"]: (r["reason"], r["detail"]) for r in fs.rejected.collect()}
    assert rej == rejected


def test_cumulative_return_rules(loaded):
    root, store, fs, (prices, companies, _, _, _) = loaded
    by_name = {}
    for (name, asof), v in prices.items():
        by_name.setdefault(name, []).append((asof, v["close_usd"]))
    got = reports.cumulative_return(store).collect()
    assert len(got) == len(by_name)
    for r in got:
        hist = sorted(by_name[r["name"]])
        first, last = hist[0][1], hist[-1][1]
        assert same(r["first_close"], first) and same(r["last_close"], last)
        if first is None or last is None:
            assert r["cumulative_return"] is None
        elif first == 0:
            want = math.inf if last > 0 else (-math.inf if last < 0 else math.nan)
            assert same(r["cumulative_return"], want)
        else:
            assert same(r["cumulative_return"], last / first - 1)


def test_reload_changes_nothing(loaded, spark):
    root, store, fs, _ = loaded
    before = store.manifest().version
    assert load.load_files(store, fs) == before
