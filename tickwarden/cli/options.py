"""CLI option groups and the factory functions that build objects from the parsed options.

Secrets are read from environment variables to keep them out of process lists and shell history.
"""

import json
import os
from argparse import ArgumentParser, BooleanOptionalAction, Namespace
from collections.abc import Callable
from dataclasses import fields
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from tickwarden.settings import (
    CLOCKS,
    DEFAULT_DETECTOR,
    DEFAULT_YEARS,
    DetectorSettings,
    YearRange,
)
from tickwarden.sinks.databases import AppendDatabaseTable, Database, KeyedDatabaseTable
from tickwarden.sinks.folders import AppendFolderTable, KeyedFolderTable
from tickwarden.sinks.layouts import AppendTable, KeyedTable, TableLayout
from tickwarden.sources import defaults, schemas
from tickwarden.sources.streams import FolderSource, FolderTopic, KafkaTopic, Topic
from tickwarden.streaming.runtime import Mode, StreamRun

DATABASE_ENV_VARS = {"user": "TICKWARDEN_DB_USER", "password": "TICKWARDEN_DB_PASSWORD"}
KAFKA_OPTIONS_ENV_VAR = "TICKWARDEN_KAFKA_OPTIONS"

_KAFKA, _JDBC = "kafka://", "jdbc:"
_TOPIC_HELP = f"a folder, or {_KAFKA}SERVERS[/NAME] with more connector options as JSON in {KAFKA_OPTIONS_ENV_VAR}"
_DEFAULT_HELP_SUFFIX = " (default: %(default)s)"

OptionGroup = Callable[[ArgumentParser], object]


def option(*names: str, **settings) -> OptionGroup:
    """Return an option group that adds a single argument."""
    return lambda parser: parser.add_argument(*names, **settings)


def folder_option(name: str, help_text: str) -> OptionGroup:
    """Return an option group that adds a required folder argument."""
    return option(name, required=True, metavar="FOLDER", help=help_text)


def add_run(parser: ArgumentParser) -> None:
    folder_option("--checkpoint", "the stream's progress and state, on shared storage")(
        parser
    )
    parser.add_argument(
        "--mode",
        choices=[mode.value for mode in Mode],
        default=Mode.LIVE.value,
        help="run until stopped, stop when caught up, or also close all windows"
        + _DEFAULT_HELP_SUFFIX,
    )
    parser.add_argument(
        "--max-files-per-batch", type=int, metavar="N", help="limit on a folder"
    )
    parser.add_argument(
        "--max-offsets-per-batch", type=int, metavar="N", help="limit on Kafka"
    )


def build_stream_run(spark: SparkSession, options: Namespace) -> StreamRun:
    return StreamRun(spark, options.checkpoint, Mode(options.mode))


def build_folder_source(options: Namespace, path: str, schema: str) -> FolderSource:
    return FolderSource(
        path, schema, **_get_provided_options(options, "max_files_per_batch")
    )


def add_topic(parser: ArgumentParser) -> None:
    parser.add_argument("--topic", required=True, help=_TOPIC_HELP)
    parser.add_argument(
        "--from-latest",
        action=BooleanOptionalAction,
        help="skip what the topic holds at the first start (default: only on Kafka)",
    )


def topic(options: Namespace) -> Topic:
    if not options.topic.startswith(_KAFKA):
        return FolderTopic(
            options.topic,
            **_get_provided_options(options, "from_latest", "max_files_per_batch"),
        )
    bootstrap_servers, _, topic_name = options.topic.removeprefix(_KAFKA).partition("/")
    return KafkaTopic(
        bootstrap_servers,
        topic_name or defaults.QUOTE_TOPIC,
        options=json.loads(os.environ.get(KAFKA_OPTIONS_ENV_VAR, "{}")),
        **_get_provided_options(options, "from_latest", "max_offsets_per_batch"),
    )


def add_table(default_name: str) -> OptionGroup:
    def add_options(parser: ArgumentParser) -> None:
        parser.add_argument(
            "--table", required=True, help=f"a folder, or a {_JDBC} address"
        )
        parser.add_argument(
            "--table-name",
            default=default_name,
            help="its name in a database" + _DEFAULT_HELP_SUFFIX,
        )

    return add_options


def build_keyed_table(
    spark: SparkSession, options: Namespace, layout: TableLayout
) -> KeyedTable:
    if options.table.startswith(_JDBC):
        return KeyedDatabaseTable(
            _build_database(spark, options.table), options.table_name, layout
        )
    return KeyedFolderTable(spark, options.table, layout)


def build_append_table(spark: SparkSession, options: Namespace) -> AppendTable:
    return _resolve_append_table(spark, options.table, options.table_name)


def add_report(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--report", required=True, help="the account of every pair, as for --table"
    )
    parser.add_argument(
        "--report-name",
        default="indicator_load_report",
        help="as --table-name" + _DEFAULT_HELP_SUFFIX,
    )


def build_report_table(spark: SparkSession, options: Namespace) -> AppendTable:
    return _resolve_append_table(spark, options.report, options.report_name)


def add_allowances(parser: ArgumentParser) -> None:
    _add_setting(
        parser, "lateness_seconds", "how long a stream keeps an ended window open"
    )
    _add_setting(
        parser, "max_lead_seconds", "a stream skips quotes dated this far in the future"
    )


def add_detector(parser: ArgumentParser) -> None:
    _add_setting(parser, "window_seconds", "length of a sliding window")
    _add_setting(parser, "slide_seconds", "distance between the starts of windows")
    _add_setting(
        parser, "threshold", "absolute z-score from which a tick is flagged", type=float
    )
    _add_setting(
        parser, "clock", "the zone-shifted or the true time", type=str, choices=CLOCKS
    )
    add_allowances(parser)


def build_detector_settings(options: Namespace) -> DetectorSettings:
    return DetectorSettings(
        *(getattr(options, field.name) for field in fields(DetectorSettings))
    )


def add_markets(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--markets", metavar="FOLDER", help="the registry (default: five markets)"
    )


def markets(spark: SparkSession, options: Namespace) -> DataFrame:
    if options.markets:
        return FolderSource(options.markets, schemas.MARKETS).read(spark)
    return defaults.create_default_markets_df(spark)


def add_selection(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--between",
        nargs=2,
        type=_parse_timestamp,
        required=True,
        metavar=("START", "END"),
        help="ISO times, both included; UTC unless they have an offset",
    )
    parser.add_argument(
        "--only-markets", nargs="+", metavar="NAME", help="default: all"
    )
    parser.add_argument(
        "--only-symbols", nargs="+", metavar="SYMBOL", help="default: all"
    )
    parser.add_argument(
        "--flagged-only", action="store_true", help="leave out the normal ticks"
    )


def add_series(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--countries",
        nargs="+",
        default=defaults.COUNTRIES,
        help="codes" + _DEFAULT_HELP_SUFFIX,
    )
    parser.add_argument(
        "--indicators",
        nargs="+",
        default=defaults.INDICATORS,
        help="ids" + _DEFAULT_HELP_SUFFIX,
    )


def load_countries_and_indicators(
    spark: SparkSession, options: Namespace
) -> tuple[DataFrame, DataFrame]:
    """Return DataFrames of the requested countries and indicators."""
    countries_df = defaults.create_countries_df(spark, options.countries)
    return countries_df, defaults.create_indicators_df(spark, options.indicators)


def add_years(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--years",
        nargs=2,
        type=int,
        default=(DEFAULT_YEARS.first, DEFAULT_YEARS.last),
        metavar=("FIRST", "LAST"),
        help="both included" + _DEFAULT_HELP_SUFFIX,
    )


def years(options: Namespace) -> YearRange:
    return YearRange(*options.years)


def _add_setting(parser: ArgumentParser, name: str, help_text: str, **kwargs) -> None:
    """Add an option for a ``DetectorSettings`` field, parsed as ``int`` by default."""
    kwargs = {"type": int, "default": getattr(DEFAULT_DETECTOR, name), **kwargs}
    parser.add_argument(
        f"--{name.replace('_', '-')}", help=help_text + _DEFAULT_HELP_SUFFIX, **kwargs
    )


def _get_provided_options(options: Namespace, *names: str) -> dict[str, object]:
    """Return the named options, omitting any that are unset or not defined for the command."""
    return {
        name: vars(options)[name]
        for name in names
        if vars(options).get(name) is not None
    }


def _resolve_append_table(
    spark: SparkSession, location: str, table_name: str
) -> AppendTable:
    if location.startswith(_JDBC):
        return AppendDatabaseTable(_build_database(spark, location), table_name)
    return AppendFolderTable(spark, location)


def _parse_timestamp(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=timezone.utc)


def _build_database(spark: SparkSession, url: str) -> Database:
    credentials = {
        key: os.environ.get(env_var) for key, env_var in DATABASE_ENV_VARS.items()
    }
    return Database(
        spark, url, {key: value for key, value in credentials.items() if value}
    )
