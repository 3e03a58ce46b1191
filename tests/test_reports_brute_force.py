"""Reports replayed on read equal slow, obvious Python versions over the same small inputs."""

import itertools
import math
import unicodedata

import pytest

from tests.conftest import data_dir
from tidemark.plans import actions, audit, load, names
from tidemark.plans.feedset import FeedSet
from tidemark.plans.store import Store
from tidemark.session import fresh_dir


def levenshtein(a: str, b: str) -> int:
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def normal(text: str) -> str:
    folded = " ".join(unicodedata.normalize("NFKC", text).casefold().split())
    return "".join(c for c in folded if c == " " or unicodedata.category(c)[0] == "L" or unicodedata.category(c) == "Nd")


# Made-up spellings for the test: case, spacing, Unicode form, punctuation, dropped letters.
SPELLINGS = [
    "Orion Lattice Holdings Class A", "ORION LATTICE HOLDINGS CLASS A", "Orion  Lattice Holdings Class A",
    "Orion Latice Holdings Class A", "Orion-Lattice Holdings, Class A", "Orion Lattice Hldgs Class A",
    "Café Nova", "Café Nova", "Cafe Nova", "CAFÉ NOVA", "Ｆｕｌｌ Ｗｉｄｔｈ Ｃｏ", "Full Width Co",
    "A", "B", "AB", "", "   ", "Zeta", "Zeta Corp", "Zeta Co", "Zetta", "Z", "a.b.c", "abc",
]


def test_name_candidates_equal_all_pairs(spark):
    df = spark.createDataFrame([(s,) for s in SPELLINGS], "name string")
    got = {(r["name_a"], r["name_b"]): (r["distance"], r["decision"]) for r in names.name_match_candidates(df).collect()}
    want = {}
    for a, b in itertools.combinations(sorted(set(SPELLINGS)), 2):
        fa, fb = normal(a), normal(b)
        if fa == fb:
            want[(a, b)] = (0, "merge")
        else:
            d = levenshtein(fa, fb)
            if d <= 2:
                want[(a, b)] = (d, "review")
    assert got == want


def test_clusters_are_components_of_merge_links(spark):
    df = spark.createDataFrame([(s,) for s in SPELLINGS], "name string")
    got = {r["name"]: (r["cluster"], r["size"]) for r in names.name_clusters(df).collect()}
    groups = {}
    for s in set(SPELLINGS):
        groups.setdefault(normal(s), []).append(s)
    want = {s: (min(g), len(g)) for g in groups.values() if len(g) > 1 for s in g}
    assert got == want


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def store(request, spark):
    s = Store(spark, fresh_dir(spark, "test-store"))
    load.load_files(s, FeedSet.read(spark, data_dir(request.param)), runs=3)
    return request.param, s


def same(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
        return True
    return a == b or (isinstance(a, float) and math.isclose(a, b, rel_tol=1e-12))


def test_restatements_and_reconciliation_replay(store):
    _, s = store
    rows = sorted(s.deliveries().collect(), key=lambda r: (r["name"], r["asof"], r["run_id"]))
    state, restated, per_run = {}, {}, {}
    for r in rows:
        key = (r["name"], r["asof"])
        counts = per_run.setdefault(r["run_id"], [0, 0, 0])
        new = (r["volume"], r["close_usd"], r["mktcap_usd"] if r["has_mktcap"] else (state.get(key) or (None,) * 3)[2])
        if key not in state:
            counts[0] += 1
        elif new != state[key]:
            counts[1] += 1
            restated[(r["run_id"],) + key] = state[key] + new
        else:
            counts[2] += 1
        state[key] = new
    got = {(r["run_id"], r["name"], r["asof"]): (r["old_volume"], r["old_close_usd"], r["old_mktcap_usd"],
                                                r["new_volume"], r["new_close_usd"], r["new_mktcap_usd"])
           for r in audit.price_restatements(s).collect()}
    assert set(got) == set(restated)
    for k, v in restated.items():
        assert all(same(x, y) for x, y in zip(got[k], v)), (k, got[k], v)
    rec = {r["run_id"]: [r["inserted"], r["changed"], r["unchanged"]] for r in audit.load_reconciliation(s).collect()}
    for run, counts in per_run.items():
        assert rec[run] == counts


def test_sector_history_replay(store):
    _, s = store
    last = {}
    for r in s.deliveries().collect():
        k = (r["name"], r["run_id"])
        if k not in last or r["seq"] > last[k][0]:
            last[k] = (r["seq"], (r["sector_level1"], r["sector_level2"]))
    spans = []
    by_name = {}
    for (name, run), (_, sector) in sorted(last.items()):
        by_name.setdefault(name, []).append((run, sector))
    for name, seq in by_name.items():
        opened = []
        for run, sector in seq:
            if not opened or opened[-1][1] != sector:
                opened.append((run, sector))
        for i, (run, sector) in enumerate(opened):
            end = opened[i + 1][0] - 1 if i + 1 < len(opened) else None
            spans.append((name, sector[0], sector[1], run, end))
    got = sorted(tuple(r) for r in audit.company_sector_history(s).collect())
    assert got == sorted(spans)


def test_split_factor_and_total_return_replay(spark, store):
    scale, s = store
    ca = spark.read.parquet(f"{data_dir(scale)}/corporate_actions.parquet")
    stored = {r["name"] for r in s.companies().collect()}
    splits = {(r["company"].strip(), r["ex_date"], r["ratio"]) for r in ca.collect()
              if r["action"] in ("split", "reverse_split") and r["status"] == "confirmed"}
    divs = {}
    for r in ca.collect():
        if r["action"] == "cash_dividend" and r["status"] == "confirmed":
            k = (r["company"].strip(), r["ex_date"])
            if k not in divs or (r["announced_at"], r["action_id"]) > divs[k][0]:
                divs[k] = ((r["announced_at"], r["action_id"]), r["cash_usd"])
    prices = {}
    for r in s.prices().join(s.companies(), "company_id").collect():
        prices.setdefault(r["name"], []).append((r["asof"], r["close_usd"], r["volume"]))

    adj = {(r["name"], r["asof"]): r for r in actions.split_adjusted_prices(s, ca).collect()}
    for name, days in prices.items():
        for asof, close, volume in days:
            f = 1.0
            for c, ex, ratio in splits:
                if c == name and c in stored and ex > asof:
                    f *= ratio
            row = adj[(name, asof)]
            assert math.isclose(row["adj_factor"], f, rel_tol=1e-12)
            assert same(row["adj_close"], None if close is None else close / f)

    tri = {(r["name"], r["asof"]): r["tri"] for r in actions.total_return_index(s, ca).collect()}
    for name, days in prices.items():
        days = sorted(d for d in days if d[1] is not None)
        value, prev = None, None
        for asof, close, _ in days:
            if prev is None:
                value = 1.0
            elif value is not None:
                d = sum(cash for (c, ex), (_, cash) in divs.items()
                        if c == name and cash is not None and prev[0] < ex <= asof)
                value = None if prev[1] == 0 else value * (close + d) / prev[1]
            prev = (asof, close)
            assert same(tri[(name, asof)], value), (name, asof, tri[(name, asof)], value)
