"""Price series, risk metrics and market views for dashboards and analysts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwarden.functions.clock import SECONDS_PER_HOUR, add_seconds
from tickwarden.jobs.ticks import store_bars
from tickwarden.operators import comovement, factors, panels, prices, risk, sessions
from tickwarden.operators.quotes import parse_ticks
from tickwarden.plans.scratch import new_append_table
from tickwarden.sources.tables import read_documents, read_table, read_tables


def dashboard_price_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return prices for all markets over the 72 hours ending at the latest stored tick."""
    stored_ticks = read_table(spark, data_dir, "stored_ticks")
    latest_micros = stored_ticks.agg(F.unix_micros(F.max("quote_time"))).first()[0]
    end = F.timestamp_micros(F.lit(latest_micros).cast("long"))
    markets = read_table(spark, data_dir, "markets")
    return panels.price_series(
        stored_ticks, markets, add_seconds(end, -72 * SECONDS_PER_HOUR), end
    )


def dashboard_volume_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute traded volume per symbol in five-minute intervals."""
    return panels.volume_series(
        parse_ticks(read_documents(spark, data_dir, "quote_messages"))
    )


def price_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return one-minute, five-minute, hourly and daily price bars."""
    table = new_append_table(spark)
    store_bars(read_table(spark, data_dir, "tick_archive"), table)
    return table.read()


def minute_price_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one price per symbol and minute, forward-filling gaps of up to 30 minutes."""
    return prices.forward_fill_minutes(read_table(spark, data_dir, "tick_archive"))


def moving_average_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fast and slow moving averages of minute closes, with Bollinger bands."""
    return prices.bollinger_bands(read_table(spark, data_dir, "tick_archive"))


def realized_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's daily and five-day realized volatility from minute returns."""
    return risk.realized_volatility(read_table(spark, data_dir, "tick_archive"))


def return_tail_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the tail quantiles of each symbol's tick-to-tick returns."""
    return risk.tail_quantiles(read_table(spark, data_dir, "tick_archive"))


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's maximum drawdown and its recovery."""
    return risk.drawdowns(read_table(spark, data_dir, "tick_archive"))


def market_session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each symbol's local trading sessions, with overnight gap and daily return."""
    return sessions.session_summaries(*_read_archive_and_markets(spark, data_dir))


def daily_top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three gainers and losers per market and local date."""
    return sessions.top_movers(*_read_archive_and_markets(spark, data_dir))


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count advancing and declining symbols per market in five-minute intervals."""
    return sessions.breadth(*_read_archive_and_markets(spark, data_dir))


def cross_market_lead_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure same-day and next-day relationships between the daily returns of markets."""
    return sessions.lead_lag(*_read_archive_and_markets(spark, data_dir))


def return_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of minute returns between symbols in each market."""
    archive, markets = _read_archive_and_markets(spark, data_dir)
    return comovement.correlations(prices.minute_returns(archive), markets)


def correlated_symbol_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group symbols that are linked by correlated returns, directly or transitively."""
    archive, markets = _read_archive_and_markets(spark, data_dir)
    return comovement.group_correlated_symbols(prices.minute_returns(archive), markets)


def market_factor_loadings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's loading on its market's dominant common factor."""
    archive, markets = _read_archive_and_markets(spark, data_dir)
    return factors.factor_loadings(prices.minute_returns(archive), markets)


def _read_archive_and_markets(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "tick_archive", "markets")
