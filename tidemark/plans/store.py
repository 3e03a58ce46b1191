"""The published store: sectors, companies, prices and the load ledger.

Tables are Parquet folders.  A *version* of the store is a small JSON manifest
naming, for every table, the folders that make it up.  A load writes new
folders next to the old ones and then publishes a new manifest; readers always
read the newest manifest, so they see the store after some number of whole
loads and never part of one.  A load that stops before publishing leaves only
unreferenced folders behind, which block nothing: its retry writes fresh ones.

Prices are laid out in parts keyed by the month of ``asof`` and a hash bucket of
``company_id``; a load rewrites only the parts its rows fall in and the new
manifest keeps pointing at the untouched parts of older versions.  Sectors and
companies are dimensions with one row per label pair or name and are rewritten
whole.  The ledger is append-only: each load adds one folder.  So is the
*deliveries* table: the clean rows each run applied, tagged with their run id,
which audit reports (lineage, restatements, sector history) replay on read.

Many loads can be written in one pass and still leave a version each.  Their manifests then name
the same folders and differ in ``as_of``, the last load that readers see of them: price and company
rows carry the load that replaced them, and rows of every other table the load that added them.

Content can be *withdrawn*: its ledger rows move to the table of that name, its
delivered rows are no longer read, and it is never applied again.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.contract import COMPANIES_SCHEMA, DEFAULT_CONTRACT, LEDGER_SCHEMA, SECTORS_SCHEMA, SPAN_FIELDS, carried_flag

TABLES = ("sectors", "companies", "prices", "load_runs")

WITHDRAWN_SCHEMA = T.StructType([
    T.StructField("sha256", T.StringType(), False),
    T.StructField("run_id", T.LongType(), True),
    T.StructField("file_id", T.LongType(), True),
    T.StructField("withdrawn_at", T.TimestampType(), False),
])


@dataclass
class Manifest:
    version: int = 0
    buckets: int = 1
    measures: list = field(default_factory=lambda: ["volume", "close_usd"])
    sectors: list = field(default_factory=list)
    companies: list = field(default_factory=list)
    load_runs: list = field(default_factory=list)
    deliveries: list = field(default_factory=list)
    withdrawn: list = field(default_factory=list)
    prices: dict = field(default_factory=dict)  # "month/bucket" -> folder
    as_of: dict = field(default_factory=dict)  # folder of a pass with many versions -> last load seen
    loads: int = 1  # how many versions, one per load, are published with this one

    def to_json(self) -> str:
        return json.dumps(self.__dict__, sort_keys=True)

    @classmethod
    def from_json(cls, text: str) -> "Manifest":
        return cls(**json.loads(text))


class _Fs:
    """Small file operations through the Hadoop file system of the session."""

    def __init__(self, spark: SparkSession, root: str):
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        self.fs = self._Path(root).getFileSystem(conf)
        self._jvm = jvm

    def path(self, p: str):
        return self._Path(p)

    def list_names(self, folder: str) -> list:
        p = self.path(folder)
        if not self.fs.exists(p):
            return []
        return [s.getPath().getName() for s in self.fs.listStatus(p)]

    def read_text(self, p: str) -> str:
        stream = self.fs.open(self.path(p))
        try:
            reader = self._jvm.java.io.BufferedReader(self._jvm.java.io.InputStreamReader(stream, "UTF-8"))
            lines = []
            line = reader.readLine()
            while line is not None:
                lines.append(line)
                line = reader.readLine()
            return "\n".join(lines)
        finally:
            stream.close()

    def write_new(self, p: str, text: str) -> None:
        out = self.fs.create(self.path(p), False)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()

    def publish(self, tmp: str, final: str) -> bool:
        """Move a finished file into place; False if the name is taken."""
        if self.fs.exists(self.path(final)):
            return False
        return bool(self.fs.rename(self.path(tmp), self.path(final)))

    def exists(self, p: str) -> bool:
        return bool(self.fs.exists(self.path(p)))


class StoreConflict(RuntimeError):
    """Another load published the version this load meant to publish."""


class Store:
    """A store rooted at a folder; created empty on first publication.

    ``buckets`` splits each month of prices by company, so that a load rewrites
    less; choose it so that a part holds some hundred megabytes.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int = 1, contract=DEFAULT_CONTRACT):
        self.spark = spark
        self.root = root.rstrip("/")
        self.contract = contract
        self._fs = _Fs(spark, self.root)
        self._default_buckets = buckets

    # -- versions ---------------------------------------------------------
    @property
    def _log(self) -> str:
        return f"{self.root}/_log"

    def manifest(self, version: int | None = None) -> Manifest:
        """The newest published manifest, or an empty one for a new store."""
        versions = sorted(int(n[:-5]) for n in self._fs.list_names(self._log)
                          if n.endswith(".json") and n[:-5].isdigit())
        if version is not None:
            versions = [v for v in versions if v <= version]
        if not versions:
            return Manifest(buckets=self._default_buckets)
        return Manifest.from_json(self._fs.read_text(f"{self._log}/{versions[-1]:012d}.json"))

    def new_data_folder(self, version: int) -> str:
        """A folder no manifest refers to yet, for the tables of one load."""
        return f"{self.root}/data/{version:012d}-{uuid.uuid4().hex}"

    def publish(self, manifest: Manifest) -> None:
        """Make ``manifest`` the current version, atomically; fails if that version exists."""
        tmp = f"{self._log}/.pending-{uuid.uuid4().hex}"
        self._fs.write_new(tmp, manifest.to_json())
        if not self._fs.publish(tmp, f"{self._log}/{manifest.version:012d}.json"):
            raise StoreConflict(f"version {manifest.version} of {self.root} was published by another load")

    def branch(self, root: str, version: int | None = None, contract=None) -> "Store":
        """A new store that starts from a published version of this one.

        No table is copied: both stores read the same folders, and each load adds its own.
        """
        other = Store(self.spark, root, self._default_buckets, contract or self.contract)
        m = self.manifest(version)
        if m.version:
            other.publish(m)
        return other

    # -- reading ----------------------------------------------------------
    def prices_schema(self, m: Manifest) -> T.StructType:
        fields = [T.StructField("company_id", T.LongType(), False), T.StructField("asof", T.DateType(), False)]
        fields += [T.StructField(c, self.contract.measure_type(c), True) for c in m.measures]
        fields += [T.StructField("first_run_id", T.LongType(), False), T.StructField("last_run_id", T.LongType(), False)]
        return T.StructType(fields)

    def _read_all(self, paths, schema: T.StructType) -> DataFrame:
        if not paths:
            return self.spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema])
        return self.spark.read.schema(schema).parquet(*paths)

    def _read(self, paths, schema: T.StructType, m: Manifest, since: str) -> DataFrame:
        """The rows of a table in version ``m``; ``since`` names the column of the load a row counts from."""
        by_load = {}
        for path in paths:
            seen = next((run for folder, run in m.as_of.items() if path.startswith(f"{folder}/")), None)
            by_load.setdefault(seen, []).append(path)
        rows = self._read_all(by_load.pop(None, []), schema) if None in by_load or not paths else None
        for seen, folders in by_load.items():
            spans = T.StructType([*schema, *[f for f in SPAN_FIELDS if f.name not in schema.names]])
            found = self._read_all(folders, spans).filter(
                (F.col(since) <= seen) & (F.col("until_run_id").isNull() | (F.col("until_run_id") > seen)))
            found = found.select(*schema.names)
            rows = found if rows is None else rows.unionByName(found)
        return rows

    def sectors(self, m: Manifest | None = None) -> DataFrame:
        m = m or self.manifest()
        return self._read(m.sectors, SECTORS_SCHEMA, m, "first_run_id")

    def companies(self, m: Manifest | None = None) -> DataFrame:
        m = m or self.manifest()
        return self._read(m.companies, COMPANIES_SCHEMA, m, "since_run_id")

    def company_spans(self, m: Manifest) -> DataFrame:
        """Companies of every version in the folders of ``m``, with the loads between which a row counts."""
        return self._read_all(m.companies, T.StructType([*COMPANIES_SCHEMA, *SPAN_FIELDS]))

    def load_runs(self, m: Manifest | None = None) -> DataFrame:
        m = m or self.manifest()
        return self._read(m.load_runs, LEDGER_SCHEMA, m, "run_id")

    def deliveries(self, m: Manifest | None = None) -> DataFrame:
        """The clean rows every published run applied, with run_id and a flag for each optional
        measure (``has_mktcap``) that tells whether the file carries it."""
        m = m or self.manifest()
        schema = T.StructType().add("file_id", "long").add("seq", "long").add("name", "string").add("asof", "date")
        for measure, dtype in self.contract.measures:
            schema = schema.add(measure, dtype)
        schema = schema.add("sector_level1", "string").add("sector_level2", "string").add("run_id", "long")
        for measure in self.contract.optional_measures:
            schema = schema.add(carried_flag(measure), "boolean")
        rows = self._read(m.deliveries, schema, m, "run_id")
        if m.withdrawn:
            rows = rows.join(self.withdrawn(m).select("run_id"), "run_id", "left_anti").select(*schema.fieldNames())
        return rows

    def withdrawn(self, m: Manifest | None = None) -> DataFrame:
        """Content that was taken back and stays blocked, with the run that had applied it, if any."""
        m = m or self.manifest()
        return self._read_all(m.withdrawn, WITHDRAWN_SCHEMA)

    def prices(self, m: Manifest | None = None, parts=None) -> DataFrame:
        """Stored prices; ``parts`` limits the read to some "month/bucket" parts."""
        m = m or self.manifest()
        keys = sorted(m.prices) if parts is None else sorted(p for p in parts if p in m.prices)
        return self._read([m.prices[k] for k in keys], self.prices_schema(m), m, "last_run_id")

    def price_spans(self, m: Manifest) -> DataFrame:
        """Prices of every version in the folders of ``m``; a row counts from ``last_run_id`` until ``until_run_id``."""
        return self._read_all(list(m.prices.values()), T.StructType([*self.prices_schema(m), *SPAN_FIELDS]))

    def table(self, name: str, m: Manifest | None = None) -> DataFrame:
        return {"sectors": self.sectors, "companies": self.companies,
                "prices": self.prices, "load_runs": self.load_runs}[name](m)

    def has_measure(self, measure: str, m: Manifest | None = None) -> bool:
        return measure in (m or self.manifest()).measures


def price_part(company_id: F.Column, asof: F.Column, buckets: int) -> F.Column:
    """The "month/bucket" part a price row belongs to, such as ``2024-03/0``."""
    bucket = F.pmod(F.xxhash64(company_id), F.lit(buckets))
    return F.concat_ws("/", F.date_format(asof, "yyyy-MM"), bucket.cast("string"))


def parts_between(m: Manifest, first: str, last: str) -> list:
    """The stored parts with days from ``first`` to ``last`` (``yyyy-MM-dd`` texts)."""
    return [p for p in m.prices if first[:7] <= p.split("/")[0] <= last[:7]]
