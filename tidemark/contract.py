"""The column contract of a price feed.

A feed carries one wide row per company and day.  The names below are matched
case-sensitively after trimming; the measure map is ordered and its order is the
order in which measures are reported.
"""

from dataclasses import dataclass, field, replace

from pyspark.sql import types as T

ORDINAL = "#"
KEYS = ("name", "asof")
LABELS = ("sector_level1", "sector_level2")


@dataclass(frozen=True)
class FeedContract:
    """Required columns, optional columns, and the ordered measure → type map."""

    required: tuple = ("name", "asof", "volume", "close_usd", "sector_level1", "sector_level2")
    optional: tuple = (ORDINAL, "mktcap_usd")
    measures: tuple = (
        ("volume", T.LongType()),
        ("close_usd", T.DoubleType()),
        ("mktcap_usd", T.DoubleType()),
    )
    exact_money: bool = field(default=False)

    @property
    def allowed(self) -> tuple:
        return self.required + self.optional

    @property
    def measure_names(self) -> tuple:
        return tuple(m for m, _ in self.measures)

    @property
    def data_columns(self) -> tuple:
        """Contract columns that carry data, in a fixed order (no ordinal)."""
        return KEYS + tuple(m for m, _ in self.measures) + LABELS

    @property
    def optional_measures(self) -> tuple:
        """Measures that a file may leave out; such a file keeps what is stored."""
        return tuple(m for m in self.measure_names if m not in self.required)

    def measure_type(self, name: str) -> T.DataType:
        return dict(self.measures)[name]

    def with_measure(self, name: str, dtype: T.DataType = T.DoubleType()) -> "FeedContract":
        """This contract with one more optional measure, last in measure order."""
        return replace(self, optional=(*self.optional, name), measures=(*self.measures, (name, dtype)))


def carried_flag(measure: str) -> str:
    """The column of delivered rows that tells whether their file carries an optional measure."""
    return f"has_{measure.removesuffix('_usd')}"


DEFAULT_CONTRACT = FeedContract()

# Money as exact decimals with six places, for a production record.
MONEY = T.DecimalType(38, 6)
EXACT_MONEY_CONTRACT = FeedContract(
    measures=(("volume", T.LongType()), ("close_usd", MONEY), ("mktcap_usd", MONEY)),
    exact_money=True,
)

# Store schemas.  Integers are 64-bit, money is a double unless exact money is asked for.
SECTORS_SCHEMA = T.StructType([
    T.StructField("sector_id", T.LongType(), False),
    T.StructField("sector_level1", T.StringType(), False),
    T.StructField("sector_level2", T.StringType(), False),
    T.StructField("first_run_id", T.LongType(), False),
])

COMPANIES_SCHEMA = T.StructType([
    T.StructField("company_id", T.LongType(), False),
    T.StructField("name", T.StringType(), False),
    T.StructField("sector_id", T.LongType(), False),
    T.StructField("first_run_id", T.LongType(), False),
])

# Where a table keeps the rows of several versions, a row counts from the load that wrote it
# until the next load that replaced it.
SPAN_FIELDS = (T.StructField("since_run_id", T.LongType(), True), T.StructField("until_run_id", T.LongType(), True))

LEDGER_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType(), False),
    T.StructField("file_id", T.LongType(), True),
    T.StructField("loaded_at", T.TimestampType(), False),
    T.StructField("source_path", T.StringType(), False),
    T.StructField("source_sha256", T.StringType(), False),
    T.StructField("source_columns", T.StringType(), False),
    T.StructField("rows_read", T.LongType(), False),
    T.StructField("rows_upserted", T.LongType(), False),
])
