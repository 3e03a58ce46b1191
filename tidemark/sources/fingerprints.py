"""Content digests of landed files.

The digest of a file is the SHA-256 of its content as bytes: for a CSV file its
lines joined with line feeds, for a workbook one tab-separated line per cell of
every sheet.  SHA-256 is a sequential function of the bytes, so each file is
hashed by one task; that task streams the file's lines in order through an
incremental hasher, one Arrow batch at a time.
"""

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _content_lines(feed_lines: DataFrame, sheet_cells: DataFrame, files: DataFrame) -> DataFrame:
    """(file_id, o1, o2, o3, line) in content order for every readable file."""
    readable = files.filter(F.col("status") == "readable").select("file_id", "reader")
    csv = feed_lines.join(readable.filter(F.col("reader") == "csv"), "file_id", "left_semi").select(
        "file_id", F.lit(0).cast("bigint").alias("o1"), F.col("line_no").alias("o2"),
        F.lit(0).cast("bigint").alias("o3"), F.col("text").alias("line"),
    )
    cell_line = F.concat_ws(
        "\t", F.col("sheet_index").cast("string"), F.col("row_no").cast("string"),
        F.col("col_no").cast("string"), F.col("kind"), F.col("text"),
    )
    book = sheet_cells.join(readable.filter(F.col("reader") == "xlsx"), "file_id", "left_semi").select(
        "file_id", F.col("sheet_index").alias("o1"), F.col("row_no").alias("o2"),
        F.col("col_no").alias("o3"), cell_line.alias("line"),
    )
    return csv.unionByName(book)


def digest_lines(lines: DataFrame) -> DataFrame:
    """(file_id, sha256, n_bytes) of content given as (file_id, o1, o2, o3, line) rows.

    The content of a file is its lines in (o1, o2, o3) order, each followed by a
    line feed, encoded as UTF-8.
    """
    # Defined here so it travels to the tasks by value.
    def _hash_sorted(batches):
        """Hash runs of lines sorted by file, a run of a batch at once; emits one row per file."""
        current, digest, size = None, None, 0
        for batch in batches:
            ids = batch.column(0).to_numpy()
            lines = batch.column(1).cast(pa.large_string())
            _, offsets, data = lines.buffers()
            offsets, data = np.frombuffer(offsets, np.int64)[lines.offset :], memoryview(data or b"")
            starts = np.flatnonzero(np.diff(ids, prepend=~ids[:1])) if len(ids) else []
            done = []
            for start, end in zip(starts, [*starts[1:], len(ids)]):
                if ids[start] != current:
                    if current is not None:
                        done.append((current, digest.hexdigest(), size))
                    current, digest, size = ids[start], hashlib.sha256(), 0
                digest.update(data[offsets[start] : offsets[end]])
                size += int(offsets[end] - offsets[start])
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], names)
        if current is not None:
            yield pa.RecordBatch.from_arrays([pa.array([v]) for v in (current, digest.hexdigest(), size)], names)

    names = ["file_id", "sha256", "n_bytes"]
    n = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = lines.repartition(n, "file_id").sortWithinPartitions("file_id", "o1", "o2", "o3")
    return ordered.select("file_id", F.concat(F.coalesce("line", F.lit("")), F.lit("\n")).alias("line")).mapInArrow(
        _hash_sorted, "file_id bigint, sha256 string, n_bytes bigint"
    )


def file_fingerprints(feed_lines: DataFrame, sheet_cells: DataFrame, files: DataFrame) -> DataFrame:
    """(file_id, sha256, n_bytes) for every readable file."""
    return digest_lines(_content_lines(feed_lines, sheet_cells, files))
