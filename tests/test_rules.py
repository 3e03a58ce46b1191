"""Rules that hold at any size and for any input: ids, field text, constraints and new files."""

import datetime as dt
import os
import shutil

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tidemark import jobs
from tidemark.contract import MONEY
from tidemark.functions.text import WHITE_SPACE, date_part, drop_carriage_return, split_csv_fields, strip_text
from tidemark.functions.text import unquote_field
from tidemark.operators.ranking import dense_position
from tidemark.operators.validation import _field_ok, exact_decimal_ok
from tidemark.plans import load
from tidemark.plans.audit import StoreIntegrityError
from tidemark.plans.reports import stored_prices
from tidemark.sources import feeds


def test_positions_are_unique_on_many_rows(spark):
    keys = spark.range(200_000).select(F.sha2(F.col("id").cast("string"), 256).alias("key"))
    placed = dense_position(keys, ["key"], "place", partitions=8)
    assert placed.agg(F.count_distinct("place"), F.min("place"), F.max("place")).first()[:] == (200_000, 1, 200_000)
    first = placed.orderBy("place").limit(3).select("key").collect()
    assert first == keys.orderBy("key").limit(3).collect()


def test_white_space_is_trimmed_at_either_end_only(spark):
    inner = ["", "a", "a b", "\u00e9t\u00e9", "\u007f", "\x00", "~!"]
    texts = [before + text + after for text in inner for before in ["", *WHITE_SPACE] for after in ["", " ", "\u3000\t"]]
    rows = spark.createDataFrame([(t,) for t in [*texts, None]], "text string").select("text", strip_text(F.col("text")).alias("s"))
    assert all(r["s"] == (None if r["text"] is None else r["text"].strip(WHITE_SPACE)) for r in rows.collect())


def test_dates_are_read_from_valid_date_texts_only(spark):
    day = dt.date(2024, 2, 9)
    cases = {"2024-02-09": day, "2024-2-9": day, "2024-02-09 10:30": day, "2024-2-09T10:30:01.5": day, "2024-02-30": None,
             "2024-02-09 noon": None, "2024-02": None, "0000-01-01": None, "": None}
    rows = spark.createDataFrame([(t,) for t in cases], "text string")
    assert {r["text"]: r["d"] for r in rows.select("text", date_part(F.col("text")).alias("d")).collect()} == cases


def test_quotes_count_only_where_a_field_starts_with_one(spark):
    cases = {
        'a,12" pipe,b': ["a", '12" pipe', "b"],
        'x, "y",z': ["x", ' "y"', "z"],
        '"open,1,2': ["open,1,2"],
        '"a ""b"", c",,""': ['a "b", c', None, ""],
        ',"",': [None, "", None],
        "plain,,": ["plain", None, None],
    }
    rows = spark.createDataFrame([(t,) for t in cases], "text string")
    got = rows.select("text", F.transform(split_csv_fields(F.col("text")), unquote_field).alias("f")).collect()
    assert {r.text: r.f for r in got} == cases
    ends = spark.createDataFrame([("a\r\r",)], "t string").select(drop_carriage_return(F.col("t")).alias("t")).first().t
    assert ends == "a\r"


def test_numbers_that_do_not_fit_are_refused(spark):
    cases = [("1234567890123456789.1234567", False), ("1e-21", False), ("0.0000000", True), ("0e-30", True),
             ("12300e-8", True), ("1e99999999999", False), ("100", True)]
    rows = spark.createDataFrame(cases, "v string, want boolean")
    assert [r.ok for r in rows.select(exact_decimal_ok(F.col("v"), MONEY).alias("ok")).collect()] == [w for _, w in cases]
    whole = spark.createDataFrame([("9223372036854775807",), ("9223372036854775808",), ("123.0",)], "v string")
    assert [r.ok for r in whole.select(_field_ok("volume", F.col("v")).alias("ok")).collect()] == [True, False, True]


def test_a_workbook_without_a_header_row_has_no_names(spark):
    files = spark.createDataFrame([(1, "xlsx", "readable")], "file_id long, reader string, status string")
    lines = spark.createDataFrame([], "file_id long, line_no long, text string")
    cells = spark.createDataFrame(
        [(1, 0, "s", 2, 1, "s", "Orion")],
        "file_id long, sheet_index long, sheet_name string, row_no long, col_no long, kind string, text string")
    assert [tuple(r) for r in feeds.headers(lines, cells, files).collect()] == [(1, [], [])]


DELIVERY = "seq long, name string, asof date, volume long, close_usd double, sector_level1 string, sector_level2 string"


def test_a_run_that_breaks_a_constraint_is_not_published(spark):
    day = dt.date(2024, 1, 2)
    rows = [(1, "Acorn", day, 5, 1.5, "Energy", "Oil"), (2, "Birch", day, 6, 2.5, "Energy", "Gas")]
    store = jobs.new_store(spark)
    good = load.rows_batch(spark.createDataFrame(rows, DELIVERY), 1, "a")
    assert load.apply_run(store, good) == 1
    assert load.apply_run(store, load.rows_batch(spark.createDataFrame(rows, DELIVERY), 2, "b")) == 1
    assert abs(store.load_runs().first().loaded_at.timestamp() - dt.datetime.now().timestamp()) < 600
    more = load.rows_batch(spark.createDataFrame([(1, "Cedar", day, 7, 3.5, "Energy", "Oil")], DELIVERY), 3, "c")
    for column in ("sector_level2", "asof"):
        broken = load.Batch(more.entries, more.clean.withColumn(column, F.lit(None).cast(more.clean.schema[column].dataType)))
        with pytest.raises(StoreIntegrityError):
            load.apply_run(store, broken)
        assert store.manifest().version == 1 and stored_prices(store).count() == 2


def test_files_that_land_later_reach_the_next_report(spark, tmp_path):
    root = tmp_path / "landing"
    root.mkdir()
    source = data_dir("sf0.001")
    for name in ("feed_lines", "sheet_cells"):
        shutil.copy(os.path.join(source, f"{name}.parquet"), root)
    listings = spark.read.parquet(os.path.join(source, "feed_files.parquet"))
    cut = listings.agg(F.expr("percentile(unix_micros(landed_at), 0.5)")).first()[0]
    early = F.unix_micros("landed_at") <= cut
    listings.where(early).write.parquet(str(root / "feed_files.parquet"))
    before = jobs.ledger_after_load(spark, str(root)).count()
    listings.where(~early).write.mode("append").parquet(str(root / "feed_files.parquet"))
    assert before < jobs.ledger_after_load(spark, str(root)).count() == jobs.ledger_after_load(spark, source).count()
