"""Store reports equal plain Python over a file-by-file replay, order included where it is fixed."""

import datetime as dt
import json
import math
from collections import Counter

import pytest

from tests.conftest import data_dir
from tests.sequential_reference import replay
from tests.test_analytics import close_to
from tidemark import jobs
from tidemark.plans import reports


def gain(first, last):
    if first is None or last is None:
        return None
    if first == 0:
        return math.inf if last > 0 else -math.inf if last < 0 else math.nan
    return last / first - 1


def best_first(rows, value, name):
    """Highest first, NaN before all numbers and NULL last, ties by name."""
    def place(r):
        v = r[value]
        return (v is None, v is not None and not math.isnan(v), -v if v is not None and not math.isnan(v) else 0, r[name])
    return sorted(rows, key=place)


def equal(a, b):
    return all(x == y or (isinstance(x, float) and isinstance(y, float) and (close_to(x, y, 1e-12) or math.isnan(x) and math.isnan(y)))
               for x, y in zip(a, b, strict=True))


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def world(request):
    """(root, {name: [(asof, values)] by day}, {name: sector pair}, replay)."""
    root = data_dir(request.param)
    found = replay(root)
    history = {}
    for (name, asof), values in sorted(found[0].items(), key=lambda kv: kv[0][1]):
        history.setdefault(name, []).append((asof, {"mktcap_usd": None} | values))
    return root, history, {n: pair for n, (pair, _) in found[1].items()}, found


def test_return_reports_and_their_order(spark, world):
    root, history, sectors, _ = world
    rows = [(n, *sectors[n], h[0][1]["close_usd"], h[-1][1]["close_usd"]) for n, h in history.items()]
    rows = best_first([(*r, gain(*r[3:])) for r in rows], 5, 0)
    got = [tuple(r) for r in jobs.cumulative_return_with_sector(spark, root).collect()]
    assert len(got) == len(rows) and all(equal(g, w) for g, w in zip(got, rows))
    plain = [tuple(r) for r in jobs.cumulative_return(spark, root).collect()]
    assert all(equal(p, (w[0], *w[3:])) for p, w in zip(plain, rows, strict=True))

    groups, tops = {}, {}
    for r in rows:
        groups.setdefault(r[1:3], []).append(r)
        if r[5] is not None and math.isfinite(r[5]):
            tops.setdefault(r[1], []).append(r)
    for r in jobs.sector_return_rollup(spark, root).collect():
        group = groups.pop((r["sector_level1"], r["sector_level2"]))
        finite = [g for g in group if g[5] is not None and math.isfinite(g[5])]
        assert (r["companies"], r["finite_returns"]) == (len(group), len(finite))
        assert r["best_company"] == (finite[0][0] if finite else None)
        assert close_to(r["mean_return"], sum(g[5] for g in finite) / len(finite) if finite else None)
    assert not groups
    got = {(r["sector_level1"], r["rank"]): r["name"] for r in jobs.top_returns_per_sector(spark, root).collect()}
    assert got == {(s, k + 1): r[0] for s, group in tops.items() for k, r in enumerate(group[:3])}


def test_latest_market_cap_and_a_store_without_any(spark, world):
    root, history, *_ = world
    want = best_first([(n, h[-1][1]["mktcap_usd"], h[-1][0]) for n, h in history.items()], 1, 0)
    assert [tuple(r) for r in jobs.latest_market_cap(spark, root).collect()] == want
    empty = jobs.new_store(spark)
    assert reports.latest_market_cap(empty).collect() == [] == reports.sector_market_cap_daily(empty).collect()
    assert reports.latest_market_cap(empty).columns == ["name", "latest_mktcap_usd", "latest_asof"]


def test_series_reports(spark, world):
    root, history, sectors, _ = world
    start, end = dt.date(2023, 1, 2), dt.date(2024, 12, 31)
    daily, periods, months, caps, coverage = {}, {}, {}, {}, {}
    for name, days in history.items():
        for (before, old), (asof, new) in zip(days, days[1:]):
            daily[name, asof] = (before, old["close_usd"], new["close_usd"], gain(old["close_usd"], new["close_usd"]))
        inside = [d for d in days if start <= d[0] <= end]
        if inside:
            first, last = inside[0][1]["close_usd"], inside[-1][1]["close_usd"]
            periods[name] = (inside[0][0], inside[-1][0], first, last, gain(first, last))
        for asof, v in days:
            months.setdefault((name, asof.replace(day=1)), []).append(v)
            if v["mktcap_usd"] is not None:
                caps.setdefault((asof, sectors[name][0]), []).append(v["mktcap_usd"])
        span = (days[-1][0] - days[0][0]).days
        weekdays = {days[0][0] + dt.timedelta(k) for k in range(span + 1) if (days[0][0] + dt.timedelta(k)).weekday() < 5}
        volumes = [v["volume"] for _, v in days]
        coverage[name] = (days[0][0], days[-1][0], len(days), len(weekdays - {d for d, _ in days}), volumes.count(0),
                          volumes.count(None), [v["close_usd"] for _, v in days].count(None))
    got = {(r["name"], r["asof"]): tuple(r)[2:] for r in jobs.daily_returns(spark, root).collect()}
    assert got.keys() == daily.keys() and all(equal(got[k], daily[k]) for k in daily)
    got = {r["name"]: tuple(r)[1:] for r in jobs.period_return(spark, root).collect()}
    assert got.keys() == periods.keys() and all(equal(got[k], periods[k]) for k in periods)
    assert {r["name"]: tuple(r)[1:] for r in jobs.company_coverage(spark, root).collect()} == coverage
    rows = jobs.monthly_vwap(spark, root).collect()
    assert len(rows) == len(months)
    for r in rows:
        days = months[r["name"], r["month"]]
        traded = [(v["close_usd"], v["volume"]) for v in days if v["close_usd"] is not None and (v["volume"] or 0) > 0]
        assert (r["days"], r["total_volume"]) == (len(days), sum(v["volume"] or 0 for v in days))
        assert close_to(r["vwap"], sum(c * v for c, v in traded) / sum(v for _, v in traded) if traded else None)
    rows = {(r["asof"], r["sector_level1"]): tuple(r)[2:] for r in jobs.sector_market_cap_daily(spark, root).collect()}
    assert rows.keys() == caps.keys() and all(equal(rows[k], (len(v), math.fsum(v))) for k, v in caps.items())


def test_counts_previews_and_lookups(spark, world):
    root, history, _, (prices, companies, sectors, ledger, _) = world
    counts = {r["table_name"]: r["rows"] for r in jobs.store_counts(spark, root).collect()}
    assert counts == {"prices": len(prices), "companies": len(companies), "sectors": len(sectors), "load_runs": len(ledger)}
    values = [v for days in history.values() for _, v in days]
    assert {r["measure"]: tuple(r)[1:] for r in jobs.null_measure_counts(spark, root).collect()} == {
        c: (len(values), [v[c] for v in values].count(None), [v[c] for v in values].count(0)) for c in ("volume", "close_usd", "mktcap_usd")}
    assert [tuple(r) for r in jobs.load_history(spark, root).collect()] == [(r[0], r[3], r[4]) for r in ledger]

    previews = jobs.table_previews(spark, root).collect()
    assert Counter(r["table_name"] for r in previews) == {t: min(10, n) for t, n in counts.items()}
    runs = [json.loads(r["row"])["run_id"] for r in previews if r["table_name"] == "load_runs"]
    assert runs == list(range(1, len(runs) + 1))
    days = [(json.loads(r["row"])["company_id"], json.loads(r["row"])["asof"]) for r in previews if r["table_name"] == "prices"]
    assert days == sorted(days)

    name, (asof, value) = max((n, d[len(d) // 2]) for n, d in history.items())
    store = jobs.loaded_store(spark, root)
    found = reports.price_on_date(store, f" {name} ", str(asof))
    assert [tuple(r) for r in found.collect()] == [(name, asof, value["close_usd"], value["volume"], value["mktcap_usd"])]
    # The parts of other months are not opened.
    assert len(found.inputFiles()) < len(store.prices().inputFiles()) / 5
    assert reports.price_on_date(store, "no such company", str(asof)).count() == 0


def test_lineage_and_measure_arrival(spark, world):
    root, _, _, (prices, _, _, ledger, _) = world
    runs = {r[0]: r for r in ledger}
    delivered = {}
    for r in jobs.loaded_store(spark, root).deliveries().collect():
        delivered.setdefault((r["name"], r["asof"]), []).append(r["run_id"])
    got = {(r["name"], r["asof"]): tuple(r)[2:] for r in jobs.price_lineage(spark, root).collect()}
    assert got == {k: (min(v), max(v), runs[max(v)][1], runs[max(v)][2]) for k, v in delivered.items()}
    assert set(got) == set(prices)
    named = {c: [r[0] for r in ledger if c in r[4].split(",")] for c in ("volume", "close_usd", "mktcap_usd")}
    assert [tuple(r) for r in jobs.measure_arrival(spark, root).collect()] == [(c, min(v, default=None), len(v)) for c, v in named.items()]
    assert {r["violations"] for r in jobs.store_integrity_report(spark, root).collect()} == {0}
