"""Relational database tables accessed through JDBC."""

import logging
import uuid
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType

from tickwarden.functions.clock import SECONDS_PER_DAY, period_number, period_start
from tickwarden.sinks.layouts import KeyedTable, TableLayout, empty_dataframe
from tickwarden.storage import cached

logger = logging.getLogger(__name__)

# PostgreSQL rejects index entries larger than about 2,700 bytes.
_POSTGRESQL_KEY_BYTES = 2600


@dataclass(frozen=True)
class Database:
    """A JDBC database.

    Attributes:
        spark: The Spark session.
        url: The JDBC connection URL.
        options: Spark's JDBC options, such as ``user``, ``password`` and ``numPartitions``, which
            limits the number of concurrent connections.
    """

    spark: SparkSession
    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    @property
    def is_postgresql(self) -> bool:
        return self.url.startswith("jdbc:postgresql:")

    def read(self, table: str, split_by: str | None = None) -> DataFrame:
        """Read ``table``, optionally partitioned on an integer or timestamp column ``split_by``."""
        partition_options = self._ranges(table, split_by) if split_by else {}
        return self.spark.read.load(
            format="jdbc", **self._options(table), **partition_options
        )

    def write(self, df: DataFrame, table: str, mode: str) -> None:
        df.write.save(format="jdbc", mode=mode, **self._options(table))

    def has_table(self, table: str) -> bool:
        with self._connection() as connection:
            return self._jdbc_package().JdbcUtils.tableExists(
                connection, self._settings(table)
            )

    def execute(self, statement: str) -> None:
        """Execute a single SQL statement in its own transaction."""
        with self._connection() as connection:
            connection.createStatement().executeUpdate(statement)

    def quoted(self, column: str) -> str:
        return self._dialect().quoteIdentifier(column)

    def type_name(self, data_type: DataType) -> str:
        """Return the database column type that Spark maps ``data_type`` to."""
        jvm_type = self.spark._jvm.org.apache.spark.sql.types.DataType.fromJson(
            data_type.json()
        )
        jdbc_type = self._jdbc_package().JdbcUtils.getJdbcType(
            jvm_type, self._dialect()
        )
        return jdbc_type.databaseTypeDefinition()

    @contextmanager
    def _connection(self) -> Iterator:
        connection = (
            self._dialect().createConnectionFactory(self._settings("unused")).apply(-1)
        )
        try:
            yield connection
        finally:
            connection.close()

    def _ranges(self, table: str, column: str) -> dict[str, str]:
        name = self.quoted(column)
        bounds = self.read(
            f"(SELECT MIN({name}) AS low, MAX({name}) AS high FROM {table}) ends"
        )
        low, high = bounds.select(
            F.col("low").cast("string"), F.col("high").cast("string")
        ).first()
        return (
            {"partitionColumn": column, "lowerBound": low, "upperBound": high}
            if low
            else {}
        )

    def _options(self, table: str) -> dict[str, str]:
        defaults = {"numPartitions": "16", "batchsize": "10000"}
        return {**defaults, **self.options, "url": self.url, "dbtable": table}

    def _settings(self, table: str):
        options = self.spark._jvm.PythonUtils.toScalaMap(self._options(table))
        return self._jdbc_package().JdbcOptionsInWrite(options)

    def _jdbc_package(self):
        return self.spark._jvm.org.apache.spark.sql.execution.datasources.jdbc

    def _dialect(self):
        return self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)


@dataclass(frozen=True)
class AppendDatabaseTable:
    """An append-only database table, created on the first append."""

    database: Database
    name: str

    def append(self, df: DataFrame) -> None:
        self.database.write(df, self.name, "append")

    def read(self) -> DataFrame:
        return self.database.read(self.name)


@dataclass(frozen=True)
class KeyedDatabaseTable(KeyedTable):
    """A keyed database table, created with its primary key on the first upsert.

    Executors write each batch to a staging table in parallel. A single statement then applies it
    atomically: ``INSERT ... ON CONFLICT`` in PostgreSQL, or standard ``MERGE`` elsewhere. Staged
    rows are deduplicated because a task that is retried after committing writes its rows twice.

    String columns use ``TEXT`` in PostgreSQL. Other databases use ``VARCHAR(text_length)``, since
    many cannot compare values of their unbounded text type. Rows with strings that the database
    cannot store or index are appended to ``rejects`` instead of failing the batch. Replaying the
    batch appends them again.
    """

    database: Database
    name: str
    layout: TableLayout
    text_length: int = 700

    @property
    def rejects(self) -> AppendDatabaseTable:
        """Dead-letter table that stores each rejected row as JSON in ``rejected_row``."""
        return AppendDatabaseTable(self.database, f"{self.name}_rejects")

    def upsert_unique(self, df: DataFrame) -> None:
        if not self.database.has_table(self.name):
            primary_key = f"PRIMARY KEY ({self._listed(self.layout.key)})"
            self.database.execute(self.create_statement(self.name, primary_key))

        with cached(self.layout.conformed(df)) as df:
            row_json = F.to_json(F.struct("*")).alias("rejected_row")
            rejected_df = df.where(~self.fits()).select(row_json)
            if count := rejected_df.count():
                logger.warning(
                    "%d rows do not fit and go to %s", count, self.rejects.name
                )
                self.rejects.append(rejected_df)
            with self._staged(df.where(self.fits())) as staging:
                if self.database.is_postgresql:
                    self.database.execute(self.on_conflict_statement(staging))
                else:
                    self._merge(staging)

    def read(self, days: Collection[int] | None = None) -> DataFrame:
        if (days is not None and not days) or not self.database.has_table(self.name):
            return self._no_rows()
        df = self.layout.conformed(
            self.database.read(self.name, split_by=self.layout.time)
        )
        if days is None:
            return df
        start_day = min(days)
        end_day = max(days) + 1
        time_col = F.col(self.layout.time)
        df = df.where(
            time_col >= period_start(F.lit(start_day).cast("long"), SECONDS_PER_DAY)
        )
        df = df.where(
            time_col < period_start(F.lit(end_day).cast("long"), SECONDS_PER_DAY)
        )
        has_gaps = len(days) < end_day - start_day
        return (
            df.where(period_number(time_col, SECONDS_PER_DAY).isin(list(days)))
            if has_gaps
            else df
        )

    def fits(self) -> Column:
        """Return a predicate matching rows whose strings the database can store and index.

        PostgreSQL does not allow NUL characters in text.
        """
        text_cols = [
            column.name
            for column in self.layout.schema
            if column.dataType == StringType()
        ]
        if not self.database.is_postgresql:
            byte_lengths = (F.octet_length(name) for name in text_cols)
            return F.array_max(F.array(F.lit(0), *byte_lengths)) <= self.text_length
        key_text = F.concat_ws(
            "", *(name for name in text_cols if name in self.layout.key)
        )
        has_nul = F.concat_ws("", *text_cols).contains("\0")
        return (F.octet_length(key_text) <= _POSTGRESQL_KEY_BYTES) & ~has_nul

    def create_statement(self, table: str, *constraints: str) -> str:
        """Build a ``CREATE TABLE`` statement for ``table`` using this table's schema."""
        text_type = (
            "TEXT" if self.database.is_postgresql else f"VARCHAR({self.text_length})"
        )
        to_sql_type = self.database.type_name
        column_defs = [
            f"{self.database.quoted(column.name)} "
            + (
                text_type
                if column.dataType == StringType()
                else to_sql_type(column.dataType)
            )
            for column in self.layout.schema
        ]
        return f"CREATE TABLE {table} ({', '.join([*column_defs, *constraints])})"

    def on_conflict_statement(self, staging: str) -> str:
        """Build the PostgreSQL statement that upserts the ``staging`` table into this one."""
        columns = self._listed(self.layout.schema.names)
        version_check = (
            f" WHERE {self._not_older(self.layout.version)}"
            if self.layout.version
            else ""
        )
        return (
            f"INSERT INTO {self.name} AS kept ({columns}) SELECT DISTINCT {columns} FROM {staging} "
            f"ON CONFLICT ({self._listed(self.layout.key)}) DO {self._overwrite()}{version_check}"
        )

    def _merge(self, staging: str) -> None:
        """Merge the distinct rows of ``staging`` into this table.

        Some databases require a base table as the ``MERGE`` source, so the deduplicated rows are
        written to a second staging table first.
        """
        columns = self.layout.schema.names
        key_cols = map(self.database.quoted, self.layout.key)
        join_condition = " AND ".join(
            f"kept.{name} = excluded.{name}" for name in key_cols
        )
        version_check = (
            f" AND {self._not_older(self.layout.version)}"
            if self.layout.version
            else ""
        )
        with self._staged(self._no_rows()) as dedup_table:
            self.database.execute(
                f"INSERT INTO {dedup_table} SELECT DISTINCT * FROM {staging}"
            )
            self.database.execute(
                f"MERGE INTO {self.name} kept USING {dedup_table} excluded ON {join_condition} "
                f"WHEN MATCHED{version_check} THEN {self._overwrite()} "
                f"WHEN NOT MATCHED THEN INSERT ({self._listed(columns)}) "
                f"VALUES ({self._listed(columns, 'excluded.')})"
            )

    def _overwrite(self) -> str:
        """Build the ``UPDATE SET`` clause for the non-key columns.

        The target row is aliased ``kept``. The source row is ``excluded``, as in PostgreSQL.
        """
        value_cols = map(self.database.quoted, self.layout.values)
        return "UPDATE SET " + ", ".join(
            f"{name} = excluded.{name}" for name in value_cols
        )

    def _not_older(self, version_cols: Sequence[str]) -> str:
        name = self.database.quoted(version_cols[0])
        if len(version_cols) == 1:
            return f"excluded.{name} >= kept.{name}"
        tiebreaker = (
            f"excluded.{name} = kept.{name} AND {self._not_older(version_cols[1:])}"
        )
        return f"(excluded.{name} > kept.{name} OR ({tiebreaker}))"

    def _no_rows(self) -> DataFrame:
        return empty_dataframe(self.database.spark, self.layout.schema)

    def _listed(self, columns: Sequence[str], prefix: str = "") -> str:
        return ", ".join(prefix + self.database.quoted(name) for name in columns)

    @contextmanager
    def _staged(self, df: DataFrame) -> Iterator[str]:
        staging = f"{self.name}_{uuid.uuid4().hex[:12]}"
        self.database.execute(self.create_statement(staging))
        try:
            self.database.write(df, staging, "append")
            yield staging
        finally:
            try:
                self.database.execute(f"DROP TABLE {staging}")
            except Py4JJavaError:
                logger.warning("Could not drop the staging table %s", staging)
