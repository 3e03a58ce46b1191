"""Typed, trimmed feed rows, one per company and day of each file.

Deduplication keeps the row that is last in file order (highest line number),
not the one with the highest row ordinal, and keeps it whole.  Rows are moved
once for it, by company and day, so the rows that all files deliver for a
company-day end up in one place; later steps that group them move far less.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.contract import DEFAULT_CONTRACT, FeedContract
from tidemark.functions.text import date_part, decimal_number, strip_text, whole_number


def _blank_null(c: F.Column) -> F.Column:
    v = strip_text(c)
    return F.when(v != "", v)


def typed_fields(contract: FeedContract = DEFAULT_CONTRACT) -> list:
    """The contract's data columns, trimmed and typed from the raw text of the same names."""
    measures = []
    for m, dtype in contract.measures:
        if m == "volume":
            measures.append(whole_number(_blank_null(F.col(m))).alias(m))
        else:
            measures.append(decimal_number(_blank_null(F.col(m)), dtype.simpleString()).alias(m))
    return [
        strip_text(F.col("name")).alias("name"),
        date_part(strip_text(F.col("asof"))).alias("asof"),
        *measures,
        strip_text(F.col("sector_level1")).alias("sector_level1"),
        strip_text(F.col("sector_level2")).alias("sector_level2"),
    ]


def clean_feed_rows(typed: DataFrame, contract: FeedContract = DEFAULT_CONTRACT) -> DataFrame:
    """One row per (file_id, name, asof): the whole row last in file order; seq is its line number."""
    keys = ["name", "asof", "file_id"]
    last = F.max("seq").over(Window.partitionBy(*keys))
    rows = typed.repartition("name", "asof").withColumn("_kept", last)
    # Rows without a key, or without any line number to choose by, are no repeats of each other.
    apart = F.greatest(*[F.col(c).isNull() for c in (*keys, "_kept")])
    rows = rows.filter(apart | (F.col("seq") == F.col("_kept")))
    return rows.select("file_id", "seq", "name", "asof", *contract.measure_names, "sector_level1", "sector_level2")


def duplicate_company_days(typed: DataFrame) -> DataFrame:
    """(file_id, name, asof) keys delivered twice or more inside one file, and the line that wins."""
    grouped = typed.groupBy("file_id", "name", "asof").agg(
        F.count(F.lit(1)).alias("copies"),
        F.max("seq").alias("kept_line"),
        F.count_distinct("close_usd").alias("distinct_closes"),
    )
    return grouped.filter(F.col("copies") >= 2)
