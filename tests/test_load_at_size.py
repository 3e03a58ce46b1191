"""A load moves its rows as few times as it can. All rows here are made up for the tests."""

import datetime as dt
import re

from tidemark.contract import DEFAULT_CONTRACT
from tidemark.operators.cleaning import clean_feed_rows
from tidemark.plans import load
from tidemark.plans.feedset import FeedSet

DAY = dt.date(2024, 1, 2)
TYPED = ("file_id long, seq long, name string, asof date, volume long, close_usd double, mktcap_usd double, "
         "sector_level1 string, sector_level2 string")
LISTED = "file_id long, path string, feed string, landed_at timestamp, byte_size long, listed_at timestamp"
CELLS = "file_id long, sheet_index long, sheet_name string, row_no long, col_no long, kind string, text string"


def moves(df) -> int:
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def landed(spark, contents) -> FeedSet:
    """Files 1, 2, ... with the given lines after the header."""
    at = dt.datetime(2024, 1, 3)
    files = [(i, f"{i}.csv", "desk", at + dt.timedelta(hours=i), 1, at + dt.timedelta(hours=i)) for i in range(1, len(contents) + 1)]
    lines = [(i, n, text) for i, texts in enumerate(contents, 1) for n, text in enumerate(texts, 1)]
    return FeedSet(spark.createDataFrame(files, LISTED), spark.createDataFrame(lines, "file_id long, line_no long, text string"),
                   spark.createDataFrame([], CELLS))


HEADER = "name,asof,volume,close_usd,sector_level1,sector_level2"


def test_repeats_are_dropped_in_one_move(spark):
    rows = [(1, 2, "A", DAY, 1, 1.0, None, "x", "y"), (1, 3, "A", DAY, 2, 2.0, None, "x", "y"),
            (2, 2, "A", DAY, 3, 3.0, None, "x", "y"), (1, 4, "A", None, 4, 4.0, None, "x", "y"),
            (1, 5, "A", None, 5, 5.0, None, "x", "y"), (3, None, "A", DAY, 6, 6.0, None, "x", "y")]
    clean = clean_feed_rows(spark.createDataFrame(rows, TYPED))
    assert moves(clean) == 1
    # Rows without a day or a line number do not repeat each other.
    assert sorted(r["volume"] for r in clean.collect()) == [2, 3, 4, 5, 6]


def test_each_task_reduces_a_name_to_one_row_per_label(spark):
    rows = [("A", run, line, "x", "y") for run in range(1, 40) for line in (2, 3)] + [("A", 39, 10**15, "x", "z"), ("A", 38, 10**18, "x", "w")]
    delivered = spark.createDataFrame(rows, "name string, run_id long, seq long, sector_level1 string, sector_level2 string")
    latest = load.latest_sectors(delivered)
    keys = re.findall(r"Exchange hashpartitioning\((.*?)\)", latest._jdf.queryExecution().executedPlan().toString())
    assert keys and not any("run_id" in k for k in keys)
    assert [tuple(r) for r in latest.collect()] == [("A", "x", "z", 1)]


def test_another_contract_reads_no_file_content_again_for_digests(spark):
    first = landed(spark, [[HEADER, "A,2024-01-02,1,2.0,x,y"], [HEADER + ",dividend", "A,2024-01-02,1,2.0,x,y,0.5"]])
    second = first.under(DEFAULT_CONTRACT.with_measure("dividend"))
    assert second.fingerprints is first.fingerprints and second.files is first.files
    assert [r["valid"] for r in first.load_facts.orderBy("file_id").collect()] == [True, False]
    assert [r["valid"] for r in second.load_facts.orderBy("file_id").collect()] == [True, True]


def test_a_table_of_ids_restricts_a_set_like_a_list(spark):
    files = landed(spark, [[HEADER, f"A,2024-01-0{i},1,2.0,x,y"] for i in (1, 2, 3)])
    chosen = files.only(files=spark.createDataFrame([(1,), (3,)], "file_id long"))
    assert sorted(chosen.clean.collect()) == sorted(files.only([1, 3]).clean.collect())
    assert chosen.clean.count() == 2
