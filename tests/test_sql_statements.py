"""Queries with a plain-SQL statement of their result equal that SQL, run by DuckDB on the same tables."""

import math
import os

import duckdb
import pytest

from tests.conftest import data_dir
from tidemark import jobs
from tidemark.plans import actions, monitoring, names

CASES = {
    "corporate_actions_current": (jobs.corporate_actions_current, actions.CORPORATE_ACTIONS_CURRENT_SQL),
    "latest_review_decisions": (jobs.latest_review_decisions, names.LATEST_REVIEW_DECISIONS_SQL),
    "listing_lag": (jobs.listing_lag, monitoring.LISTING_LAG_SQL),
}


def _norm(v):
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    return v


def run_sql(root, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ("feed_files", "corporate_actions", "name_reviews"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(root, name)}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, sorted(tuple(_norm(v) for v in row) for row in cur.fetchall())


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_equals_sql(spark, scale, name):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    root = data_dir(scale)
    fn, sql = CASES[name]
    df = fn(spark, root)
    cols, want = run_sql(root, sql)
    assert df.columns == cols
    got = sorted(tuple(_norm(v) for v in r) for r in df.collect())
    assert got == want
