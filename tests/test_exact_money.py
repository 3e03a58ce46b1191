"""Decimal money: exact reads, rejection of values that do not fit, and agreement with the float load."""

from decimal import Decimal

from pyspark.sql import functions as F

from tests.conftest import data_dir
from tidemark import jobs
from tidemark.contract import MONEY
from tidemark.operators.validation import exact_decimal_ok


def test_exact_decimal_rules(spark):
    cases = [("12.5", True), ("1.123456", True), ("1.1234567", False), ("1.1234560", True),
             ("1.5e9", True), ("1e-7", False), ("-0.000001", True), ("9" * 32, True), ("9" * 33, False)]
    df = spark.createDataFrame(cases, "v string, want boolean")
    got = df.select("v", "want", exact_decimal_ok(F.col("v"), MONEY).alias("ok")).collect()
    assert [(r["v"], r["ok"]) for r in got] == [(v, w) for v, w in cases]


def test_exact_load_agrees_with_float_load(spark):
    root = data_dir("odd")
    exact = {(r["name"], r["asof"]): r for r in jobs.exact_money_load(spark, root).collect()}
    floats = {(r["name"], r["asof"]): r for r in jobs.load_feed_files(spark, root).collect()}
    assert set(exact) == set(floats)
    for k, e in exact.items():
        f = floats[k]
        assert e["volume"] == f["volume"]
        for c in ("close_usd", "mktcap_usd"):
            assert (e[c] is None) == (f[c] is None)
            if e[c] is not None:
                assert isinstance(e[c], Decimal) and float(e[c]) == f[c]
