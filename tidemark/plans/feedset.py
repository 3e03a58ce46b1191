"""A set of landed files and everything derived from it before a load writes anything.

``FeedSet`` holds the three landing tables (the inventory, CSV lines and
workbook cells) and exposes each step as a lazily built DataFrame: which reader
applies, headers, digests, contract and value violations, rejected files, and
the clean rows a load merges.  Restricting the set to some files (``only``)
filters the landing tables by file_id first, so Parquet skips the rest.

The per-file frames (classification, headers, digests, rejections) have one
row per landed file, whatever the number of lines, and every later step joins
them, so each is computed once and written as a small table below the shared
folder, then read back.  That cuts their lineage: later plans stay small, and
a lost executor never recomputes the landing text behind them.  The text of
data lines is parsed once: typed rows and their violations are written as one
table, which validation, cleaning and quality checks read.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.contract import DEFAULT_CONTRACT, FeedContract
from tidemark.operators import cleaning, validation
from tidemark.session import fresh_dir, read_table
from tidemark.sources import feeds, fingerprints, inventory


class FeedSet:
    def __init__(self, feed_files: DataFrame, feed_lines: DataFrame, sheet_cells: DataFrame,
                 contract: FeedContract = DEFAULT_CONTRACT):
        self.feed_files = feed_files
        self.feed_lines = feed_lines
        self.sheet_cells = sheet_cells
        self.contract = contract

    @classmethod
    def read(cls, spark: SparkSession, root: str, contract: FeedContract = DEFAULT_CONTRACT) -> "FeedSet":
        """The landing tables stored as ``<root>/{feed_files,feed_lines,sheet_cells}.parquet``."""
        return cls(read_table(spark, root, "feed_files"), read_table(spark, root, "feed_lines"),
                   read_table(spark, root, "sheet_cells"), contract)

    def under(self, contract: FeedContract) -> "FeedSet":
        """The same files under another contract; what does not depend on it is shared, not computed again."""
        other = FeedSet(self.feed_files, self.feed_lines, self.sheet_cells, contract)
        other.__dict__.update(files=self.files, headers=self.headers, fingerprints=self.fingerprints)
        return other

    def only(self, file_ids=None, condition: F.Column | None = None, files: DataFrame | None = None) -> "FeedSet":
        """The same landing tables restricted to some files: a short id list, a listing condition or a table of ids."""
        ff = self.feed_files
        if condition is not None:
            ff = ff.filter(condition)
        if file_ids is not None:
            ids = [int(i) for i in file_ids]
            # A list of ids reaches the Parquet scan, so other files are skipped.
            keep = F.col("file_id").isin(ids)
            return FeedSet(ff.filter(keep), self.feed_lines.filter(keep), self.sheet_cells.filter(keep), self.contract)
        if files is not None:
            ff = ff.join(files.select("file_id"), "file_id", "left_semi")
        chosen = ff.select("file_id").distinct()
        return FeedSet(ff, self.feed_lines.join(chosen, "file_id", "left_semi"),
                       self.sheet_cells.join(chosen, "file_id", "left_semi"), self.contract)

    _KEPT = ("files", "headers", "signatures", "fingerprints", "checked", "rejected", "valid_files", "load_facts")

    def release(self) -> None:
        """Forget the kept per-file frames of this set."""
        for name in self._KEPT:
            self.__dict__.pop(name, None)

    def _kept(self, df: DataFrame, name: str) -> DataFrame:
        """``df`` written once below the shared folder and read back."""
        spark = df.sparkSession
        folder = fresh_dir(spark, f"feedset-{name}")
        df.write.parquet(folder)
        return spark.read.parquet(folder)

    # -- inventory --------------------------------------------------------
    @cached_property
    def files(self) -> DataFrame:
        """classify_files: one row per distinct file with reader, status and apply_rank."""
        return self._kept(inventory.classify_files(self.feed_files, self.feed_lines, self.sheet_cells), "files")

    @cached_property
    def headers(self) -> DataFrame:
        return self._kept(feeds.headers(self.feed_lines, self.sheet_cells, self.files), "headers")

    @cached_property
    def signatures(self) -> DataFrame:
        return self._kept(feeds.header_signatures_of(self.headers, self.contract), "signatures")

    @cached_property
    def fingerprints(self) -> DataFrame:
        return self._kept(fingerprints.file_fingerprints(self.feed_lines, self.sheet_cells, self.files), "fingerprints")

    # -- readers ----------------------------------------------------------
    def csv_rows(self) -> DataFrame:
        return feeds.parse_csv_rows(self.feed_lines, self.files)

    def workbook_rows(self) -> DataFrame:
        return feeds.parse_workbook_rows(self.sheet_cells, self.files)

    # -- validation -------------------------------------------------------
    @cached_property
    def header_violations(self) -> DataFrame:
        return validation.header_contract_violations(self.headers, self.contract)

    @cached_property
    def checked(self) -> DataFrame:
        """Every data row of the files that keep the header contract, typed, with its violations."""
        headers = self.headers.join(self.header_violations.select("file_id"), "file_id", "left_anti")
        wide = feeds.wide_rows_of(self.feed_lines, self.sheet_cells, self.files, headers, self.contract)
        return self._kept(validation.checked_rows(wide, self.contract), "rows")

    @cached_property
    def value_violations(self) -> DataFrame:
        return validation.row_value_violations(self.checked)

    @cached_property
    def rejected(self) -> DataFrame:
        return self._kept(validation.rejected_files(self.files, self.header_violations, self.value_violations), "rejected")

    @cached_property
    def valid_files(self) -> DataFrame:
        """Readable files with no header or value violation."""
        return self._kept(self.files.filter(F.col("status") == "readable").select("file_id")
                          .join(self.rejected.select("file_id"), "file_id", "left_anti"), "valid")

    # -- cleaning ---------------------------------------------------------
    @cached_property
    def typed(self) -> DataFrame:
        """Typed rows of valid files, repeats included; mktcap_usd is NULL where not delivered."""
        rows = self.checked.join(self.valid_files, "file_id", "left_semi")
        return rows.drop("violations", "padded_name")

    @cached_property
    def clean(self) -> DataFrame:
        return cleaning.clean_feed_rows(self.typed, self.contract)

    def clean_of(self, files: DataFrame) -> DataFrame:
        """The clean rows of some ``files (file_id)``; others are left out before repeats are looked for."""
        return cleaning.clean_feed_rows(self.typed.join(files, "file_id", "left_semi"), self.contract)

    def duplicate_company_days(self) -> DataFrame:
        return cleaning.duplicate_company_days(self.typed)

    def duplicate_file_content(self) -> DataFrame:
        """Readable files whose digest equals that of a file with a lower apply_rank.

        One row per file, so a window per digest holds file listings, not content.
        """
        ranked = self.fingerprints.join(self.files.select("file_id", "apply_rank"), "file_id")
        w = Window.partitionBy("sha256").orderBy("apply_rank")
        numbered = ranked.select(
            "file_id",
            F.first("file_id").over(w).alias("first_file_id"),
            (F.row_number().over(w) - 1).cast("bigint").alias("copies_before"),
        )
        return numbered.filter(F.col("copies_before") > 0)

    # -- what a load needs per file ---------------------------------------
    @cached_property
    def load_facts(self) -> DataFrame:
        """Per distinct file: path, apply_rank, whether it can be applied, digest and header."""
        ok = self.valid_files.withColumn("valid", F.lit(True))
        return self._kept(
            self.files.select("file_id", "path", "apply_rank", "landed_at", "listed_at")
            .join(ok, "file_id", "left")
            .join(self.fingerprints.select("file_id", "sha256"), "file_id", "left")
            .join(self.signatures.select("file_id", "source_columns", "measures"), "file_id", "left")
            .select("file_id", "path", "apply_rank", "landed_at", "listed_at",
                    F.coalesce("valid", F.lit(False)).alias("valid"),
                    "sha256", "source_columns", "measures"),
            "facts")
