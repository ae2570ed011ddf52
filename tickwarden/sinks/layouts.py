"""Table interfaces, and the schemas, keys and conflict resolution rules of keyed tables."""

from abc import ABC, abstractmethod
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickwarden.functions.clock import SECONDS_PER_DAY, period_number
from tickwarden.operators.ordered import greatest_per_key
from tickwarden.sources import schemas


@dataclass(frozen=True)
class TableLayout:
    """Storage-independent definition of a keyed table.

    Attributes:
        ddl: The schema as a DDL string.
        key: Primary key columns.
        time: Timestamp key column used to partition folder tables by UTC day.
        version: Non-null columns that order the versions of a row. A row never replaces one with a
            higher version. If empty, upserts are last-write-wins.
    """

    ddl: str
    key: tuple[str, ...]
    time: str | None = None
    version: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        if self.time and self.time not in self.key:
            raise ValueError("the partitioning time must be part of the key")

    @property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.ddl)

    @property
    def values(self) -> list[str]:
        """Names of the non-key columns."""
        return [name for name in self.schema.names if name not in self.key]

    @property
    def sort_key(self) -> list[str]:
        """Key columns, timestamp first: it sorts faster than strings and keeps files ordered."""
        return sorted(self.key, key=lambda name: name != self.time)

    def one_row_per_key(self, df: DataFrame, order: Sequence[str] = ()) -> DataFrame:
        """Deduplicate ``df`` by key and conform it to the table schema.

        Keeps the greatest row per key by version, then by ``order``. Remaining ties are broken by
        the non-key columns, so replaying a batch produces the same rows.
        """
        if not self.values:
            return self.conformed(df).distinct()
        deduplicated_df = greatest_per_key(
            df, self.sort_key, [*self.version, *order, *self.values]
        )
        return self.conformed(deduplicated_df)

    def days_of(self, df: DataFrame) -> set[int]:
        """Collect the distinct epoch days in ``df``. The date range bounds the result size."""
        return set(
            df.agg(F.collect_set(period_number(self.time, SECONDS_PER_DAY))).first()[0]
        )

    def conformed(self, df: DataFrame) -> DataFrame:
        """Select the table's columns from ``df`` and cast them to their declared types."""
        return df.select(
            *[F.col(column.name).cast(column.dataType) for column in self.schema]
        )


class KeyedTable(ABC):
    """A table with one row per key and atomic writes."""

    layout: TableLayout

    def upsert(self, df: DataFrame, order: Sequence[str] = ()) -> None:
        """Deduplicate ``df`` by key, keeping the greatest row by ``order``, and upsert it."""
        self.upsert_unique(self.layout.one_row_per_key(df, order))

    @abstractmethod
    def upsert_unique(self, df: DataFrame) -> None:
        """Upsert ``df``, whose keys must be unique. Nulls overwrite existing values."""

    @abstractmethod
    def read(self, days: Collection[int] | None = None) -> DataFrame:
        """Read the table, optionally filtered to the UTC epoch days in ``days``."""

    def unknown(self, df: DataFrame) -> DataFrame:
        """Return one row of ``df`` per key not yet in the table, reading only the matching days."""
        existing_keys = self.read(self.layout.days_of(df)).select(*self.layout.key)
        combined_df = df.unionByName(
            existing_keys.withColumn("_stored", F.lit(True)), allowMissingColumns=True
        )
        deduplicated_df = greatest_per_key(
            combined_df, self.layout.sort_key, ["_stored"]
        )
        return deduplicated_df.where(F.isnull("_stored")).drop("_stored")


class AppendTable(Protocol):
    """An append-only table without a primary key."""

    def append(self, df: DataFrame) -> None:
        """Append ``df``, creating the table if it does not exist."""

    def read(self) -> DataFrame:
        """Read all rows of the table."""


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer recognizes as empty and prunes from query plans."""
    null_cols = [
        F.lit(None).cast(column.dataType).alias(column.name) for column in schema
    ]
    return spark.range(1).select(*null_cols).where(F.lit(False))


TICK_SCORES = TableLayout(
    "symbol string, price double, timestamp timestamp, timestamp_utc timestamp, "
    "percent_change double, is_anomaly boolean",
    key=("symbol", "timestamp"),
    time="timestamp",
)

MODEL_SCORES = TableLayout(
    "symbol string, price double, timestamp timestamp, percent_change double, score double, "
    "is_anomaly boolean, model_version int",
    key=("symbol", "timestamp"),
    time="timestamp",
)

ALERTS = TableLayout(
    "symbol string, timestamp timestamp, price double, message string, withdrawn boolean",
    key=("symbol", "timestamp"),
    time="timestamp",
)

DISTINCT_QUOTES = TableLayout(
    "symbol string, timestamp timestamp, price double, percent_change double",
    key=("symbol", "timestamp", "price", "percent_change"),
    time="timestamp",
)

PROCESSED_POLLS = TableLayout(
    "poll_id bigint, polled_at timestamp",
    key=("poll_id", "polled_at"),
    time="polled_at",
)

TICKS = TableLayout(
    schemas.STORED_TICKS, key=("symbol", "quote_time"), time="quote_time"
)

TICK_FLAGS = TableLayout(
    "tick_id bigint, symbol string, quote_time timestamp, is_late boolean, was_flagged boolean, "
    "is_flagged boolean, rescored boolean",
    key=("tick_id", "quote_time"),
    time="quote_time",
)

CURRENT_INDICATORS = TableLayout(
    "country string, indicator_id string, year int, value double, fetched_at timestamp, "
    "response_id bigint, position int",
    key=("country", "indicator_id", "year"),
    version=("fetched_at", "response_id", "position"),
)

LATEST_QUOTES = TableLayout(
    "symbol string, timestamp timestamp, price double, percent_change double, quotes bigint",
    key=("symbol",),
)

NOTIFICATIONS = TableLayout(
    "tick_id bigint, symbol string, quote_time timestamp, price double, held_back bigint, "
    "counted_through timestamp",
    key=("symbol", "quote_time"),
    time="quote_time",
)

FEED_GAPS = TableLayout(
    "symbol string, last_seen timestamp, due_at timestamp, resumed_at timestamp",
    key=("symbol", "last_seen"),
    time="last_seen",
)

LAST_SEEN = TableLayout("symbol string, last_seen timestamp", key=("symbol",))

LAYOUTS_BY_NAME = {
    "verdicts": TICK_SCORES,
    "learned-verdicts": MODEL_SCORES,
    "alerts": ALERTS,
    "distinct-quotes": DISTINCT_QUOTES,
    "handled-polls": PROCESSED_POLLS,
    "ticks": TICKS,
    "tick-flags": TICK_FLAGS,
    "current-indicators": CURRENT_INDICATORS,
    "quote-board": LATEST_QUOTES,
    "notifications": NOTIFICATIONS,
    "silences": FEED_GAPS,
    "sightings": LAST_SEEN,
}
