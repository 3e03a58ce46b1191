"""The landing inventory: which reader applies to each listed file, and the apply order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.ranking import dense_position

READERS = {"csv": "csv", "xlsx": "xlsx"}


def distinct_files(feed_files: DataFrame) -> DataFrame:
    """One listing per file_id; a file listed twice counts once (its earliest listing is kept)."""
    return feed_files.groupBy("file_id").agg(
        F.min_by("path", "listed_at").alias("path"),
        F.min_by("feed", "listed_at").alias("feed"),
        F.min("landed_at").alias("landed_at"),
        F.min_by("byte_size", "listed_at").alias("byte_size"),
        F.min("listed_at").alias("listed_at"),
    )


def suffix_of(path) -> "F.Column":
    """Lower-cased text after the last dot of the path; NULL when there is no dot."""
    return F.when(path.contains("."), F.lower(F.regexp_extract(path, r"\.([^.]*)$", 1)))


def classify_files(feed_files: DataFrame, feed_lines: DataFrame, sheet_cells: DataFrame) -> DataFrame:
    """Per distinct file: reader ('csv', 'xlsx' or NULL), status and apply_rank.

    status is 'unsupported' without a reader, 'missing' when the reader finds no
    content (no text lines, or no cells on the first sheet), else 'readable'.
    apply_rank orders all files by landing time, then file_id; every load
    applies files in this order.
    """
    files = distinct_files(feed_files)
    suffix = suffix_of(F.col("path"))
    reader = F.when(suffix == "csv", "csv").when(suffix == "xlsx", "xlsx")
    files = files.withColumn("reader", reader)

    with_text = feed_lines.select("file_id").distinct().withColumn("_has_text", F.lit(True))
    with_cells = (
        sheet_cells.filter(F.col("sheet_index") == 0)
        .select("file_id").distinct().withColumn("_has_cells", F.lit(True))
    )
    files = files.join(with_text, "file_id", "left").join(with_cells, "file_id", "left")
    status = (
        F.when(F.col("reader").isNull(), "unsupported")
        .when((F.col("reader") == "csv") & F.col("_has_text").isNull(), "missing")
        .when((F.col("reader") == "xlsx") & F.col("_has_cells").isNull(), "missing")
        .otherwise("readable")
    )
    files = files.withColumn("status", status).drop("_has_text", "_has_cells")
    ranked = dense_position(files, ["landed_at", "file_id"], "apply_rank")
    return ranked.select("file_id", "path", "reader", "status", "apply_rank", "feed", "landed_at", "listed_at")
