"""Plans for loading and analysing yearly country indicators."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwarden.jobs import indicators as jobs
from tickwarden.operators import economy, indicators
from tickwarden.operators.anomalies import find_anomalies, market_totals
from tickwarden.operators.arrivals import arrival_batches
from tickwarden.plans.scratch import new_append_table, new_keyed_table
from tickwarden.sinks.layouts import CURRENT_INDICATORS, AppendTable
from tickwarden.sources.tables import read_documents, read_table, read_tables

# Indicator catalog IDs for GDP and yearly CPI inflation (in percent).
GDP_ID = "AC.GDP.FULL.CU"
CPI_ID = "PR.CPI.YEAR.PC"


def indicator_history_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all requested countries and indicators once and return the history table."""
    history, _ = _load_history(spark, data_dir)
    return history.read()


def indicator_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report appended entries, dropped entries and failures per country-indicator pair."""
    _, report = _load_history(spark, data_dir)
    return report.read()


def indicator_failed_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requested country-indicator pairs that lack a valid response and need a retry."""
    responses = _read_responses(spark, data_dir)
    missing_pairs = indicators.find_missing_pairs(
        indicators.filter_valid_responses(responses),
        read_table(spark, data_dir, "countries"),
        read_table(spark, data_dir, "indicator_catalog"),
    )
    return indicators.with_attempts(missing_pairs, responses)


def indicator_history_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the responses into a keyed table in batches and return the current values."""
    table = new_keyed_table(spark, CURRENT_INDICATORS)
    for batch in arrival_batches(_read_responses(spark, data_dir), "fetched_at", 3):
        jobs.merge_current(batch, table)
    return table.read().select(*indicators.OBSERVATION_KEY, "value", "fetched_at")


def indicator_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the point-in-time revision history of each indicator value."""
    return indicators.build_revision_history(_read_responses(spark, data_dir))


def indicator_yearly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute year-on-year and five-year growth for each series."""
    return economy.yearly_growth(_read_latest_values(spark, data_dir))


def indicator_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each series to all years and interpolate interior gaps."""
    return economy.fill_gaps(_read_latest_values(spark, data_dir))


def indicator_top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five countries per indicator and year, with their prior-year rank."""
    countries = read_table(spark, data_dir, "countries")
    return economy.top_countries(_read_latest_values(spark, data_dir), countries)


def indicator_trend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend to each series and project it to 2025."""
    return economy.linear_trends(_read_latest_values(spark, data_dir))


def gdp_cpi_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return GDP, inflation and real GDP at 2004 prices per country and year."""
    countries = read_table(spark, data_dir, "countries")
    return economy.real_gdp_panel(
        _read_gdp_and_cpi(spark, data_dir), countries, GDP_ID, CPI_ID
    )


def market_macro_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each market's anomaly counts with its country's latest GDP and inflation."""
    archive, markets = read_tables(spark, data_dir, "tick_archive", "markets")
    return economy.with_latest_figures(
        market_totals(archive, find_anomalies(archive), markets),
        _read_gdp_and_cpi(spark, data_dir),
        read_table(spark, data_dir, "countries"),
        GDP_ID,
        CPI_ID,
    )


def _load_history(
    spark: SparkSession, data_dir: str
) -> tuple[AppendTable, AppendTable]:
    history = new_append_table(spark)
    report = new_append_table(spark)
    request_tables = read_tables(spark, data_dir, "countries", "indicator_catalog")
    jobs.load_history(
        _read_responses(spark, data_dir), *request_tables, history, report
    )
    return history, report


def _read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_documents(spark, data_dir, "indicator_responses")


def _read_latest_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return indicators.get_latest_values(_read_responses(spark, data_dir))


def _read_gdp_and_cpi(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_latest_values(spark, data_dir).where(
        F.col("indicator_id").isin(GDP_ID, CPI_ID)
    )
