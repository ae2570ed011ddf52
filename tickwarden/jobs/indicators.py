"""Batch jobs that load landed indicator responses into tables."""

from pyspark.sql import DataFrame

from tickwarden.operators.indicators import (
    build_history_rows,
    build_load_report,
    extract_observations,
    filter_requested,
    filter_valid_responses,
)
from tickwarden.settings import DEFAULT_YEARS, YearRange
from tickwarden.sinks.layouts import AppendTable, KeyedTable
from tickwarden.storage import materialize


class HistoryWriteError(RuntimeError):
    """Raised when appending to the history table fails."""


def load_history(
    responses: DataFrame,
    countries: DataFrame,
    catalog: DataFrame,
    table: AppendTable,
    report: AppendTable,
    years: YearRange = DEFAULT_YEARS,
) -> None:
    """Append the yearly values of the requested countries and indicators to ``table``.

    The load is not idempotent: the table has no key, so reloading responses duplicates their rows.
    After a successful write, ``report`` gets one row per requested pair with its appended and
    dropped counts. Pairs without a valid response are reported as failed but do not abort the load.

    Raises:
        HistoryWriteError: If the rows could not be written.
    """
    valid_df = materialize(
        filter_valid_responses(filter_requested(responses, countries, catalog)),
        "responses",
    )
    try:
        table.append(build_history_rows(valid_df, years))
    except Exception as error:
        raise HistoryWriteError(
            f"could not append the indicator history to {table}"
        ) from error
    report.append(build_load_report(valid_df, countries, catalog, years))


def merge_current(
    responses: DataFrame, table: KeyedTable, years: YearRange = DEFAULT_YEARS
) -> None:
    """Upsert responses into a ``CURRENT_INDICATORS`` table, keeping the latest fetch per key.

    Loads are idempotent and may be applied in any order.
    """
    table.upsert(extract_observations(filter_valid_responses(responses), years))
