"""Unadjusted prices, the momentum backtest and the event study equal slow versions that go row by row."""

import datetime as dt
import math
import statistics

import pytest

from tests.conftest import data_dir
from tests.test_analytics import close_to, good
from tidemark import jobs
from tidemark.plans import load, traded


def splits_of(actions):
    """{company: {(ex_date, ratio)}} of confirmed splits."""
    found = {}
    for r in actions:
        if r["action"] in ("split", "reverse_split") and r["status"] == "confirmed" and good(r["ratio"]):
            found.setdefault(r["company"].strip(), set()).add((r["ex_date"], r["ratio"]))
    return found


def replayed(deliveries, splits):
    """{(name, asof): (raw_close, raw_volume, factor)} after judging and keeping one load after the other."""
    loads, kept = {}, {}
    for r in deliveries:
        loads.setdefault((r["run_id"], r["name"]), []).append(r)
    for (_, name), rows in sorted(loads.items()):
        factor = {r["asof"]: math.prod(ratio for ex, ratio in splits.get(name, ()) if ex > r["asof"]) for r in rows}
        as_restated = as_traded = 0.0
        for r in rows:
            f, old = factor[r["asof"]], kept.get((name, r["asof"]), (None,))[0]
            if f != 1 and good(r["close_usd"]) and good(old):
                as_restated += abs(math.log(r["close_usd"] * f / old))
                as_traded += abs(math.log(r["close_usd"] / old))
        for r in rows:
            f = factor[r["asof"]]
            undone = f if as_restated < as_traded else 1.0
            kept[name, r["asof"]] = (None if r["close_usd"] is None else r["close_usd"] * undone,
                                     None if r["volume"] is None else r["volume"] / undone, f)
    return kept


def assert_traded(rows, want):
    got = {(r["name"], r["asof"]): r for r in rows}
    assert got.keys() == want.keys()
    for key, (close, volume, factor) in want.items():
        r = got[key]
        assert all(map(close_to, (r["raw_close"], r["raw_volume"], r["adj_factor"]), (close, volume, factor))), key
        assert close_to(r["adj_close"], None if close is None else close / factor)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def root(request):
    return data_dir(request.param)


def test_traded_prices_equal_a_replay(spark, root):
    splits = splits_of(spark.read.parquet(f"{root}/corporate_actions.parquet").collect())
    assert_traded(jobs.as_traded_prices(spark, root).collect(), replayed(jobs.loaded_store(spark, root).deliveries().collect(), splits))


def test_mixed_deliveries_of_one_company(spark):
    days = [dt.date(2024, 1, d) for d in range(1, 9)]
    schema = "seq long, name string, asof date, volume long, close_usd double, sector_level1 string, sector_level2 string"
    ex = dt.date(2024, 1, 6)
    store = jobs.new_store(spark)
    # As traded, then restated, then restated again with one day missing, then as traded, for a 4:1 split.
    for number, (scale, some) in enumerate([(1, days[:5]), (4, days), (4, days[1:7]), (1, days[2:6])]):
        rows = [(k, name, d, 8 * scale + number, (100.0 + k + number / 8) / (scale if d < ex else 1) / (4 if d >= ex else 1), "E", "O")
                for name in ("Acorn", "Birch") for k, d in enumerate(some)]
        load.apply_run(store, load.rows_batch(spark.createDataFrame(rows, schema), number, str(number)))
    actions = [(1, "Acorn ", "split", ex, 4.0, "confirmed"), (1, "Acorn ", "split", ex, 4.0, "confirmed"), (2, "Birch", "split", ex, 4.0, "cancelled")]
    table = spark.createDataFrame(actions, "action_id long, company string, action string, ex_date date, ratio double, status string")
    want = replayed(store.deliveries().collect(), splits_of(table.collect()))
    rows = traded.as_traded_prices(store, table).collect()
    assert_traded(rows, want)
    assert all(r["raw_close"] > 90 for r in rows if r["name"] == "Acorn" and r["asof"] < ex)


def months_between(first, last):
    return (last.year - first.year) * 12 + last.month - first.month


def test_backtest_ranks_without_looking_ahead(spark, root):
    price, start = {}, dt.date(2000, 1, 1)
    for r in sorted(jobs.as_traded_prices(spark, root).collect(), key=lambda r: r["asof"]):
        if good(r["adj_close"]):
            price[r["name"], months_between(start, r["asof"])] = r["adj_close"]
    want, growth = {}, {}
    for t in range(min(m for _, m in price), max(m for _, m in price) + 1):
        ranked = sorted((price[n, t - 2] / price[n, t - 13] - 1, n) for n in {n for n, _ in price}
                        if {(n, t - 13), (n, t - 2), (n, t - 1)} <= price.keys())
        groups = {}
        for k, (_, n) in enumerate(ranked):
            groups.setdefault(1 + 10 * k // len(ranked), []).append(price[n, t] / price[n, t - 1] - 1 if (n, t) in price else 0.0)
        for g, changes in groups.items():
            growth[g] = growth.get(g, 1.0) * (1 + statistics.fmean(changes))
            want[t, g] = (len(changes), statistics.fmean(changes), growth[g])
    got = {(months_between(start, r["month"]), r["group_no"]): tuple(r)[2:] for r in jobs.momentum_backtest(spark, root).collect()}
    assert got.keys() == want.keys() and all(all(map(close_to, got[k], want[k])) for k in want)


def test_event_study_counts_days_from_each_event(spark, root):
    series, sector = {}, {r["name"]: r["sector_level1"] for r in jobs.companies_after_load(spark, root).collect()}
    for r in sorted(jobs.as_traded_prices(spark, root).collect(), key=lambda r: r["asof"]):
        if good(r["adj_close"]):
            series.setdefault(r["name"], []).append((r["asof"], r["adj_close"]))
    changes = {n: [(d, b / a - 1) for (_, a), (d, b) in zip(s, s[1:])] for n, s in series.items()}
    by_day = {}
    for n, days in changes.items():
        for d, change in days:
            by_day.setdefault((sector[n], d), {})[n] = change
    found = {}
    for e in jobs.corporate_actions_current(spark, root).collect():
        days = changes.get(e["company"], [])
        first = next((k for k, (d, _) in enumerate(days) if d >= e["ex_date"]), None)
        if e["status"] != "confirmed" or first is None or (days[first][0] - e["ex_date"]).days > 7:
            continue
        for k in range(max(0, first - 10), min(len(days), first + 11)):
            peers = [c for n, c in by_day[sector[e["company"]], days[k][0]].items() if n != e["company"]]
            if peers:
                found.setdefault((e["action"], k - first), []).append(days[k][1] - statistics.fmean(peers))
    got = {(r["action"], r["day_no"]): tuple(r)[2:] for r in jobs.event_study(spark, root).collect()}
    assert got.keys() == found.keys()
    for key, values in found.items():
        spread = statistics.stdev(values) if len(values) > 1 else 0
        score = statistics.fmean(values) * math.sqrt(len(values)) / spread if spread else None
        assert all(map(close_to, got[key], (len(values), statistics.fmean(values), score))), key
