import datetime as dt
import re

import pytest

from tidemark import jobs
from tidemark.plans import actions, analytics, load

DAYS = [dt.date(2024, 1, 1) + dt.timedelta(n) for n in range(40)]


@pytest.fixture(scope="module")
def store(spark):
    """Two companies whose close is 10 on each of 40 days."""
    rows = [(i, name, day, 6, 10.0, "Tech", "Chips")
            for i, (name, day) in enumerate((n, d) for n in ("Split Co", "Plain Co") for d in DAYS)]
    df = spark.createDataFrame(rows, "seq long, name string, asof date, volume long, close_usd double, "
                                     "sector_level1 string, sector_level2 string")
    found = jobs.new_store(spark)
    load.apply_run(found, load.rows_batch(df, 1, "two_companies.csv"))
    return found


@pytest.fixture(scope="module")
def announced(spark):
    at = dt.datetime(2023, 12, 1)
    return spark.createDataFrame(
        [(1, "Split Co", "split", DAYS[10], 2.0, None, at, "confirmed"),
         (2, "Split Co ", "split", DAYS[20], 3.0, None, at, "confirmed"),
         (3, "Split Co", "cash_dividend", DAYS[5], None, 1.0, at, "confirmed")],
        "action_id long, company string, action string, ex_date date, ratio double, cash_usd double, "
        "announced_at timestamp, status string")


def test_split_factors_are_found_without_grouping_or_sorting_prices(store, announced):
    adjusted = actions.split_adjusted_prices(store, announced)
    plan = adjusted._jdf.queryExecution().toString()
    assert not re.search(r"Aggregate \[company_id#\d+L?, asof#", plan) and "ShuffledHashJoin" in plan
    factors = {(r["name"], r["asof"]): r["adj_factor"] for r in adjusted.collect()}
    assert factors == {(n, d): (1.0 if n == "Plain Co" or i >= 20 else 3.0 if i >= 10 else 6.0)
                       for n in ("Split Co", "Plain Co") for i, d in enumerate(DAYS)}


def test_total_return_index_sorts_few_days_in_one_task(store, announced, monkeypatch):
    monkeypatch.setattr(actions, "DAYS_PER_TASK", 2)
    index = actions.total_return_index(store, announced)
    assert index.rdd.getNumPartitions() == 40
    last = {r["name"]: round(r["tri"], 9) for r in index.where(index.asof == DAYS[-1]).collect()}
    assert last == {"Split Co": 1.1, "Plain Co": 1.0}


def test_sums_of_company_pairs_are_not_moved_between_tasks(store):
    pairs = analytics.peer_correlations(store, least_days=30, tile=1)
    plan = pairs._jdf.queryExecution().optimizedPlan().toString()
    above, found, _ = plan.partition("FlatMapGroupsInArrow")
    assert found and "Aggregate" not in above
    assert [r[:] for r in pairs.collect()] == [("Plain Co", "Split Co", 39, None)]
