"""Risk, index, correlation, split, channel and entity reports equal plain Python over the same stored prices."""

import datetime as dt
import itertools
import math
import statistics

import pandas as pd
import pytest

from tests.conftest import data_dir
from tests.test_reports_brute_force import normal
from tidemark import jobs
from tidemark.plans import analytics, entities, load


def close_to(a, b, tolerance=1e-9):
    if a is None or b is None:
        return a is None and b is None
    return a == b or math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)


def good(v):
    return v is not None and math.isfinite(v) and v > 0


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def stored(request, spark):
    """(root, {name: [(asof, close, cap, volume)] by day}, {name: sector pair}, {(name, asof): finite return})."""
    root = data_dir(request.param)
    history, sectors, returns = {}, {}, {}
    for r in jobs.load_feed_files(spark, root).collect():
        history.setdefault(r["name"], []).append((r["asof"], r["close_usd"], r["mktcap_usd"], r["volume"]))
        sectors[r["name"]] = (r["sector_level1"], r["sector_level2"])
    for name, days in history.items():
        days.sort(key=lambda d: d[0])
        for (_, before, *_), (asof, close, *_) in zip(days, days[1:]):
            if before and close is not None:
                returns[name, asof] = close / before - 1
    return root, history, sectors, returns


def test_risk_equals_all_pairs_of_days(spark, stored):
    root, history, _, returns = stored
    got = {r["name"]: r for r in jobs.company_risk(spark, root).collect()}
    wanted = {n: [(d, c) for d, c, *_ in h if good(c)] for n, h in history.items()}
    assert set(got) == {n for n, h in wanted.items() if h}
    for name, r in got.items():
        days = wanted[name]
        worst, peak = (0.0, None, None), (None, -1.0)
        for asof, close in days:
            if close > peak[1]:
                peak = (asof, close)
            if close / peak[1] - 1 < worst[0]:
                worst = (close / peak[1] - 1, *peak, asof)
        if worst[1] is None:
            want = (0.0, None, None, None)
        else:
            back = [d for d, c in days if d > worst[3] and c >= worst[2]]
            want = (worst[0], worst[1], worst[3], min(back, default=None))
        assert (r["max_drawdown"], r["peak_asof"], r["trough_asof"], r["recovered_asof"]) == want
        own = [v for (n, _), v in returns.items() if n == name]
        assert close_to(r["volatility"], statistics.stdev(own) if len(own) > 1 else None)


def test_index_weighs_by_the_last_earlier_cap(spark, stored):
    root, history, sectors, returns = stored
    members = {}
    for name, days in history.items():
        cap = None
        for asof, _, value, _ in days:
            if cap is not None and (name, asof) in returns:
                members.setdefault((sectors[name][0], asof), []).append((returns[name, asof], cap))
            cap = value if good(value) else cap
    got = {(r["sector_level1"], r["asof"]): r for r in jobs.sector_index(spark, root).collect()}
    assert set(got) == set(members)
    level = {}
    for sector, asof in sorted(members):
        rows = members[sector, asof]
        change = sum(r * w for r, w in rows) / sum(w for _, w in rows)
        level[sector] = level.get(sector, 1.0) * (1 + change)
        r = got[sector, asof]
        assert r["members"] == len(rows) and close_to(r["index_return"], change) and close_to(r["index_level"], level[sector])


@pytest.mark.parametrize("tile", [256, 2])
def test_correlations_equal_every_pair_of_peers(spark, stored, tile):
    root, history, sectors, returns = stored
    series = {n: {} for n in history}
    for (name, asof), value in returns.items():
        series[name][asof] = value
    want = {}
    for a, b in itertools.combinations(sorted(history), 2):
        days = sorted(series[a].keys() & series[b].keys()) if sectors[a] == sectors[b] else []
        if len(days) >= 20:
            x, y = [series[a][d] for d in days], [series[b][d] for d in days]
            flat = len(set(x)) == 1 or len(set(y)) == 1
            want[a, b] = (len(days), None if flat else statistics.correlation(x, y))
    rows = analytics.peer_correlations(jobs.loaded_store(spark, root), 20, tile).collect()
    got = {(r["name_a"], r["name_b"]): (r["common_days"], r["correlation"]) for r in rows}
    assert len(got) == len(rows) and set(got) == set(want)
    for pair, (days, value) in want.items():
        assert got[pair][0] == days and close_to(got[pair][1], value, 1e-7), pair


def test_splits_are_judged_by_the_nearest_closes(spark, stored):
    root, history, *_ = stored
    table = pd.read_parquet(f"{root}/corporate_actions.parquet")
    splits = {(r.company.strip(), r.ex_date, r.ratio) for r in table.itertuples()
              if r.action in ("split", "reverse_split") and r.status == "confirmed" and good(r.ratio) and r.ratio != 1}
    want = {}
    for name, ex, ratio in splits:
        if name in history:
            days = [(d, c) for d, c, *_ in history[name] if good(c)]
            before, since = [c for d, c in days if d < ex], [c for d, c in days if d >= ex]
            pair, status = (before[-1] if before else None, since[0] if since else None), "open"
            if None not in pair:
                j = pair[0] / pair[1]
                status = "restated" if abs(math.log(j)) <= abs(math.log(j / ratio)) else "unadjusted"
            mixed = sum(abs(math.log(b / a)) > abs(math.log(ratio)) / 2 for a, b in zip(before, before[1:]))
            want[name, ex, ratio] = (*pair, status, mixed)
    assert {tuple(r)[:3]: tuple(r)[3:] for r in jobs.split_basis_check(spark, root).collect()} == want


def test_channels_disagree_where_their_last_files_do(spark, stored):
    root = stored[0]
    feeds = dict(pd.read_parquet(f"{root}/feed_files.parquet")[["file_id", "feed"]].itertuples(index=False))
    last = {}
    for r in sorted(jobs.loaded_store(spark, root).deliveries().collect(), key=lambda r: r["run_id"]):
        last.setdefault((r["name"], r["asof"]), {})[feeds[r["file_id"]]] = r["close_usd"]
    want = {}
    for key, closes in last.items():
        closes = sorted((c, f) for f, c in closes.items() if c is not None)
        if closes and closes[0][0] != closes[-1][0]:
            high = closes[-1][0]
            want[key] = (len(closes), closes[0][0], high, closes[0][1], min(f for c, f in closes if c == high))
    assert {tuple(r)[:2]: tuple(r)[2:] for r in jobs.cross_feed_breaks(spark, root).collect()} == want


def entity_of(names, decisions):
    """Entities by following every allowed pair, one by one."""
    entity = {n: n for n in names}
    linked = [(a, b) for a, b in itertools.combinations(sorted(names), 2)
              if decisions.get((a, b), normal(a) == normal(b))]
    for _ in names:
        for a, b in linked:
            entity[a] = entity[b] = min(entity[a], entity[b])
    return entity


def test_entities_follow_merges_and_decisions(spark):
    # Made-up spellings for the test.
    names = ["Acorn", "ACORN", "acorn.", "aCorn", "Birch", "birch", "BIRCH", "Cedar", "Dogwood", "Elm", "elm", "", " "]
    decisions = {("ACORN", "Acorn"): False, ("ACORN", "aCorn"): False, ("ACORN", "acorn."): False, ("Acorn", "aCorn"): False,
                 ("BIRCH", "Birch"): False, ("BIRCH", "birch"): False, ("Birch", "birch"): False, ("Cedar", "Dogwood"): True,
                 ("Cedar", "elm"): True, ("Elm", "elm"): False, ("Elm", "Unknown"): True}
    table = spark.createDataFrame([(n,) for n in names], "name string")
    for chosen in (decisions, {}, {("BIRCH", "Birch"): False}):
        verdicts = spark.createDataFrame([(*pair, same) for pair, same in chosen.items()], "name_a string, name_b string, same_entity boolean")
        got = {r["name"]: r["entity"] for r in entities.entity_names(table, verdicts).collect()}
        assert got == entity_of(names, chosen)


def test_conformed_prices_take_one_spelling_a_day(spark, stored):
    root, history, *_ = stored
    decisions = {(r["name_a"], r["name_b"]): r["same_entity"] for r in jobs.latest_review_decisions(spark, root).collect()}
    entity = entity_of(list(history), decisions)
    last = {}
    for r in jobs.loaded_store(spark, root).deliveries().collect():
        key = (r["name"], r["asof"])
        last[key] = max(last.get(key, (0, 0)), (r["run_id"], r["seq"]))
    want = {}
    for name, days in history.items():
        for asof, close, cap, volume in days:
            rows = want.setdefault((entity[name], asof), [])
            rows.append((last[name, asof], name, volume, close, cap))
    got = {(r["entity"], r["asof"]): tuple(r)[2:] for r in jobs.conformed_prices(spark, root).collect()}
    assert got == {key: (*max(rows)[1:], len(rows)) for key, rows in want.items()}


def test_conformed_history_of_one_company_with_many_spellings(spark):
    store = jobs.new_store(spark)
    days = [dt.date(2024, 1, d) for d in (2, 3)]
    rows = [(1, "Acorn", days[0], 1, 1.0, "E", "O"), (2, "ACORN", days[0], 2, None, "E", "O"), (3, "Acorn", days[1], 3, 3.0, "E", "O")]
    schema = "seq long, name string, asof date, volume long, close_usd double, sector_level1 string, sector_level2 string"
    load.apply_run(store, load.rows_batch(spark.createDataFrame(rows, schema), 1, "a"))
    none = spark.createDataFrame([], "name_a string, name_b string, same_entity boolean")
    got = sorted(tuple(r) for r in entities.conformed_prices(store, none).collect())
    assert got == [("ACORN", days[0], "ACORN", 2, None, None, 2), ("ACORN", days[1], "Acorn", 3, 3.0, None, 1)]
