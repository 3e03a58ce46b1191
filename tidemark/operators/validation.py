"""The column contract and the value rules a file must meet before any of it is written.

A file is rejected as a whole: by its status (missing content, unsupported
type), by its header (a required column absent, a column outside the
contract), or by any field value that cannot be typed.  Checks are plain column
expressions evaluated per row; only violations are exploded into rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.contract import DEFAULT_CONTRACT, FeedContract
from tidemark.functions.text import (
    is_calendar_date_text,
    is_decimal_text,
    is_whole_number_text,
    strip_text,
    whole_number,
)
from tidemark.operators import cleaning


def _sorted_csv(arr) -> F.Column:
    return F.array_join(F.array_sort(F.array_distinct(arr)), ",")


def header_contract_violations(hdr: DataFrame, contract: FeedContract = DEFAULT_CONTRACT) -> DataFrame:
    """(file_id, missing, unknown, reason) for files whose cleaned header breaks the contract.

    ``hdr`` is the output of :func:`tidemark.sources.feeds.headers`.
    """
    required = F.array(*[F.lit(c) for c in contract.required])
    allowed = F.array(*[F.lit(c) for c in contract.allowed])
    missing = F.array_except(required, F.col("clean_names"))
    unknown = F.array_except(F.col("clean_names"), allowed)
    checked = hdr.select(
        "file_id",
        _sorted_csv(missing).alias("missing"),
        _sorted_csv(unknown).alias("unknown"),
        (F.size(missing) > 0).alias("_m"),
        (F.size(unknown) > 0).alias("_u"),
    )
    return checked.filter(F.col("_m") | F.col("_u")).select(
        "file_id", "missing", "unknown", F.when(F.col("_m"), "required").otherwise("unrecognized").alias("reason")
    )


def exact_decimal_ok(v: F.Column, dtype: T.DecimalType) -> F.Column:
    """True when the decimal text ``v`` fits ``dtype`` exactly: no overflow and no digit lost to rounding.

    The decimal places a value needs follow from its text: the digits after the
    point, less the exponent and less the zeros that end the number.
    """
    parts = r"^[+-]?(\d*)\.?(\d*)(?:[eE]([+-]?\d+))?$"
    fraction, exponent = F.regexp_extract(v, parts, 2), F.regexp_extract(v, parts, 3)
    digits = F.concat(F.regexp_extract(v, parts, 1), fraction)
    needed = F.rtrim(digits, F.lit("0"))
    places = (F.length(fraction) - F.when(exponent == "", 0).otherwise(exponent.try_cast("int")).cast("bigint")
              - (F.length(digits) - F.length(needed)))
    fits = v.try_cast(f"decimal({dtype.precision},{dtype.scale})").isNotNull()
    return F.ltrim(needed, F.lit("0")).eqNullSafe("") | F.coalesce(fits & (places <= dtype.scale), F.lit(False))


def _field_ok(column: str, raw: F.Column, contract: FeedContract = DEFAULT_CONTRACT) -> F.Column:
    v = strip_text(raw)
    if column in ("name", "sector_level1", "sector_level2"):
        return raw.isNotNull()
    if column == "asof":
        return raw.isNotNull() & is_calendar_date_text(v)
    if column == "volume":
        return raw.isNull() | (v == "") | (is_whole_number_text(v) & whole_number(v).isNotNull())
    dtype = contract.measure_type(column)
    if isinstance(dtype, T.DecimalType):
        return raw.isNull() | (v == "") | (is_decimal_text(v) & exact_decimal_ok(v, dtype))
    return raw.isNull() | (v == "") | is_decimal_text(v)


def checked_rows(wide: DataFrame, contract: FeedContract = DEFAULT_CONTRACT) -> DataFrame:
    """Data rows typed for a load, with the fields that break a value rule.

    ``wide`` holds rows of files that keep the header contract.  ``violations`` is NULL for a
    sound row, else the (column_name, value) of each field that cannot be typed.  A measure
    that the file does not carry is NULL and never a violation.  ``padded_name`` tells whether
    the name came with white space around it.
    """
    checks = [F.when(~_field_ok(c, F.col(c), contract), F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")))
              for c in contract.data_columns]
    # Only a row with a violation pays for the list of them.
    sound = F.greatest(*[check.isNotNull() for check in checks]) == F.lit(False)
    return wide.select(
        "file_id", F.col("line_no").alias("seq"), *cleaning.typed_fields(contract),
        F.when(~sound, F.array_compact(F.array(*checks))).alias("violations"),
        (strip_text(F.col("name")) != F.col("name")).alias("padded_name"),
    )


def row_value_violations(checked: DataFrame) -> DataFrame:
    """(file_id, line_no, column_name, value) for every contract field that cannot be typed."""
    broken = checked.filter(F.col("violations").isNotNull())
    return broken.select("file_id", F.col("seq").alias("line_no"), F.explode("violations").alias("_v")).select(
        "file_id", "line_no", "_v.column_name", "_v.value")


def rejected_files(files: DataFrame, header_bad: DataFrame, value_bad: DataFrame) -> DataFrame:
    """(file_id, path, reason, detail): every file a load cannot apply, with its first reason."""
    first_bad = value_bad.groupBy("file_id").agg(
        F.min(F.struct("line_no", "column_name")).alias("_first")
    ).select("file_id", F.col("_first.column_name").alias("_bad_column"))
    f = files.select("file_id", "path", "status").join(header_bad, "file_id", "left").join(
        first_bad, "file_id", "left"
    )
    reason = (
        F.when(F.col("status") == "missing", "missing")
        .when(F.col("status") == "unsupported", "unsupported")
        .when(F.col("reason").isNotNull(), F.col("reason"))
        .when(F.col("_bad_column").isNotNull(), "bad_value")
    )
    detail = (
        F.when(F.col("status") != "readable", F.lit(None).cast("string"))
        .when(F.col("reason") == "required", F.col("missing"))
        .when(F.col("reason") == "unrecognized", F.col("unknown"))
        .otherwise(F.col("_bad_column"))
    )
    return f.select("file_id", "path", reason.alias("reason"), detail.alias("detail")).filter(
        F.col("reason").isNotNull()
    )
