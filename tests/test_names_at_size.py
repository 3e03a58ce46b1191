import random

import pytest

from tidemark.plans import names


@pytest.fixture
def small_broadcasts(spark):
    """Fails any query that sends a table of over 4 MB to every task."""
    spark.conf.set("spark.sql.maxBroadcastTableSize", "4MB")
    yield
    spark.conf.unset("spark.sql.maxBroadcastTableSize")


def long_names(n):
    """Names made up for the test: n unrelated ones of 150 letters, and one misspelling of each."""
    rng = random.Random(5)
    plain = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=150)) for _ in range(n)]
    return plain, [name[:70] + name[71:] + "x" for name in plain]


def test_long_names_are_matched_without_broadcasting_their_variants(spark, small_broadcasts):
    plain, misspelt = long_names(8)
    df = spark.createDataFrame([(n,) for n in plain + misspelt], "name string")
    got = {(r["name_a"], r["name_b"], r["distance"], r["decision"]) for r in names.name_match_candidates(df).collect()}
    assert got == {(min(p), max(p), 2, "review") for p in zip(plain, misspelt)}


def test_review_queue_of_long_names_leaves_out_decided_pairs(spark, small_broadcasts):
    plain, misspelt = long_names(8)
    df = spark.createDataFrame([(n,) for n in plain + misspelt], "name string")
    pairs = [(min(p), max(p)) for p in zip(plain, misspelt)]
    decided = spark.createDataFrame(pairs[:3], "name_a string, name_b string")
    queue = names.review_queue(names.name_match_candidates(df), decided, spark)
    assert {(r["name_a"], r["name_b"]) for r in queue.collect()} == set(pairs[3:])


def test_review_queue_broadcasts_neither_names_nor_decisions(spark):
    """Thousands of short names fit a small file, yet no join may send them all to every task."""
    rng = random.Random(7)
    plain = sorted({"".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=9)) for _ in range(3000)})
    df = spark.createDataFrame([(n,) for n in [*plain, *(n + "1" for n in plain[:5])]], "name string")
    decided = spark.createDataFrame([(n, n + "1") for n in plain[2:]], "name_a string, name_b string")
    spark.conf.set("spark.sql.maxBroadcastTableSize", "64KB")
    try:
        queue = names.review_queue(names.name_match_candidates(df), decided, spark)
    finally:
        spark.conf.unset("spark.sql.maxBroadcastTableSize")
    found = {(r["name_a"], r["name_b"]) for r in queue.collect()}
    assert {(n, n + "1") for n in plain[:2]} == found
