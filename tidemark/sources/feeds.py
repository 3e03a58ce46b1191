"""Readers for landed feed files.

A CSV file arrives as its text lines (``feed_lines``), a workbook as its cells
(``sheet_cells``).  Both readers produce the same shapes:

* a *header* per file (column names by position),
* *long* fields, one row per (file_id, line_no, col_no) as a user inspects them,
* *wide* rows, one row per data line with the raw text of each contract column,
  which is what validation and cleaning work on.

The wide CSV rows are built without a shuffle: each file's header is reduced to
the position of every contract column (one small row per file) and each line
picks its fields by position.  Workbook cells are pivoted with one aggregation
keyed on (file_id, row_no), which has partial aggregation on the map side.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.contract import DEFAULT_CONTRACT, ORDINAL, FeedContract
from tidemark.functions.text import (
    drop_byte_order_mark,
    drop_carriage_return,
    split_csv_fields,
    strip_text,
    unquote_field,
)


def _files_with(files: DataFrame, reader: str) -> DataFrame:
    return files.filter((F.col("reader") == reader) & (F.col("status") == "readable")).select("file_id")


def csv_lines(feed_lines: DataFrame, files: DataFrame) -> DataFrame:
    """Lines of readable CSV files: carriage return and BOM removed, empty data lines skipped."""
    lines = feed_lines.join(_files_with(files, "csv"), "file_id", "left_semi")
    text = drop_carriage_return(F.col("text"))
    text = F.when(F.col("line_no") == 1, drop_byte_order_mark(text)).otherwise(text)
    lines = lines.select("file_id", "line_no", text.alias("text"))
    return lines.filter((F.col("line_no") == 1) | (F.col("text") != ""))


def _csv_split(lines: DataFrame) -> DataFrame:
    """(file_id, line_no, fields): every field unquoted; an empty unquoted field is NULL."""
    return lines.select(
        "file_id", "line_no", F.transform(split_csv_fields(F.col("text")), unquote_field).alias("fields")
    )


def csv_headers(feed_lines: DataFrame, files: DataFrame) -> DataFrame:
    """(file_id, names): header fields of each readable CSV file, as written."""
    head = csv_lines(feed_lines, files).filter(F.col("line_no") == 1)
    return _csv_split(head).select("file_id", F.col("fields").alias("names"))


def workbook_cells(sheet_cells: DataFrame, files: DataFrame) -> DataFrame:
    """Cells of the first sheet of readable workbooks."""
    return sheet_cells.filter(F.col("sheet_index") == 0).join(
        _files_with(files, "xlsx"), "file_id", "left_semi"
    )


def workbook_headers(sheet_cells: DataFrame, files: DataFrame) -> DataFrame:
    """(file_id, names): row 1 of the first sheet; an absent header cell is NULL at its position.

    One row per file; the grouped rows are header cells only, so the group is as
    small as a header.
    """
    head = workbook_cells(sheet_cells, files).filter(F.col("row_no") == 1)
    by_file = head.groupBy("file_id").agg(
        F.map_from_entries(F.collect_list(F.struct("col_no", "text"))).alias("_cells"),
        F.max("col_no").alias("_width"),
    )
    names = F.transform(F.sequence(F.lit(1), F.col("_width").cast("int")),
                        lambda i: F.element_at(F.col("_cells"), i.cast("bigint")))
    return by_file.select("file_id", names.alias("names"))


def headers(feed_lines: DataFrame, sheet_cells: DataFrame, files: DataFrame) -> DataFrame:
    """(file_id, names, clean_names) for every readable file; clean names are trimmed.

    A file without a header row has no names.
    """
    found = csv_headers(feed_lines, files).unionByName(workbook_headers(sheet_cells, files))
    readable = files.filter(F.col("status") == "readable").select("file_id")
    both = readable.join(found, "file_id", "left").withColumn(
        "names", F.coalesce("names", F.array().cast("array<string>")))
    return both.withColumn("clean_names", F.transform("names", lambda n: strip_text(F.coalesce(n, F.lit("")))))


def header_signatures(feed_lines, sheet_cells, files, contract: FeedContract = DEFAULT_CONTRACT) -> DataFrame:
    """Cleaned header per readable file, the measures it delivers, and whether it has '#'."""
    return header_signatures_of(headers(feed_lines, sheet_cells, files), contract)


def header_signatures_of(h: DataFrame, contract: FeedContract = DEFAULT_CONTRACT) -> DataFrame:
    """header_signatures from already read headers (file_id, names, clean_names)."""
    cols = F.filter("clean_names", lambda n: n != F.lit(ORDINAL))
    measures = F.array_compact(F.array(*[
        F.when(F.array_contains("clean_names", m), F.lit(m)) for m in contract.measure_names
    ]))
    return h.select(
        "file_id",
        F.array_join(cols, ",").alias("source_columns"),
        F.array_join(measures, ",").alias("measures"),
        F.array_contains("clean_names", ORDINAL).alias("has_ordinal"),
    )


def parse_csv_rows(feed_lines: DataFrame, files: DataFrame) -> DataFrame:
    """One row per field of every CSV data line, with the header name at its position."""
    lines = _csv_split(csv_lines(feed_lines, files))
    head = lines.filter(F.col("line_no") == 1).select("file_id", F.col("fields").alias("_names"))
    data = lines.filter(F.col("line_no") > 1).join(head, "file_id")
    exploded = data.select("file_id", "line_no", "_names", F.posexplode("fields").alias("_pos", "value"))
    return exploded.select(
        "file_id",
        "line_no",
        (F.col("_pos") + 1).cast("bigint").alias("col_no"),
        F.try_element_at("_names", (F.col("_pos") + 1).cast("int")).alias("column_name"),
        "value",
    )


def parse_workbook_rows(sheet_cells: DataFrame, files: DataFrame) -> DataFrame:
    """One row per cell of rows 2 and later on the first sheet, with the header text of its column."""
    cells = workbook_cells(sheet_cells, files)
    head = cells.filter(F.col("row_no") == 1).select("file_id", "col_no", F.col("text").alias("column_name"))
    data = cells.filter(F.col("row_no") > 1)
    return data.join(head, ["file_id", "col_no"], "left").select(
        "file_id",
        F.col("row_no").alias("line_no"),
        "col_no",
        "column_name",
        F.col("text").alias("value"),
        "kind",
    )


def _positions(hdr: DataFrame, columns) -> DataFrame:
    """Per file, the 1-based position of each named column in the cleaned header (0 if absent)."""
    return hdr.select(
        "file_id",
        *[F.array_position("clean_names", F.lit(c)).cast("int").alias(f"_at_{i}") for i, c in enumerate(columns)],
    )


def wide_rows(feed_lines, sheet_cells, files, contract: FeedContract = DEFAULT_CONTRACT) -> DataFrame:
    """One row per data line of every readable file: file_id, line_no and the raw text of each
    contract column (NULL when the column or field is absent).
    """
    return wide_rows_of(feed_lines, sheet_cells, files, headers(feed_lines, sheet_cells, files), contract)


def wide_rows_of(feed_lines, sheet_cells, files, hdr: DataFrame, contract: FeedContract = DEFAULT_CONTRACT) -> DataFrame:
    """wide_rows of the files in ``hdr``, whose headers are already read."""
    columns = contract.data_columns
    at = _positions(hdr, columns)

    # CSV: pick fields by position; the per-file position row is tiny.
    lines = _csv_split(csv_lines(feed_lines, files).filter(F.col("line_no") > 1)).join(at, "file_id")
    csv_wide = lines.select(
        "file_id",
        "line_no",
        *[F.when(F.col(f"_at_{i}") > 0, F.try_element_at("fields", F.col(f"_at_{i}"))).alias(c)
          for i, c in enumerate(columns)],
    )

    # Workbooks: label every data cell with its cleaned header name, then pivot per row.
    cells = workbook_cells(sheet_cells, files).join(hdr.select("file_id"), "file_id", "left_semi")
    names = hdr.select("file_id", F.posexplode("clean_names").alias("_pos", "_name")).select(
        "file_id", (F.col("_pos") + 1).cast("bigint").alias("col_no"), "_name"
    )
    labelled = cells.filter(F.col("row_no") > 1).join(names, ["file_id", "col_no"], "left")
    # first occurrence of a name wins, as array_position does for CSV headers
    book_wide = labelled.groupBy("file_id", F.col("row_no").alias("line_no")).agg(*[
        F.min_by("text", F.when(F.col("_name") == c, F.col("col_no"))).alias(c) for c in columns
    ])
    return csv_wide.unionByName(book_wide)
