"""Default markets, indicators, and topic and table names used by the jobs."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tickwarden.sources import schemas

# The five largest economies: market, time zone, local polling hours and benchmark index.
MARKETS = (
    ("USA", "America/New_York", 9, 10, ["^GSPC"]),
    ("India", "Asia/Kolkata", 10, 12, ["^BSESN"]),
    ("Japan", "Asia/Tokyo", 9, 11, ["^N225"]),
    ("China", "Asia/Shanghai", 10, 12, ["^HSI"]),
    ("Germany", "Europe/Berlin", 9, 18, ["^GDAXI"]),
)

# Statistics API codes for those countries, and indicator IDs for annual CPI inflation and GDP.
COUNTRIES = ("US", "CN", "DE", "JP", "IN")
INDICATORS = ("FP.CPI.TOTL.ZG", "NY.GDP.MKTP.CD")

# Existing consumers and dashboards depend on these topic and table names.
QUOTE_TOPIC = "stock_data"
SCORE_TABLE = "stock_data"
HISTORY_TABLE = "historical_gdp_cpi_data"


def create_default_markets_df(spark: SparkSession) -> DataFrame:
    """Create a DataFrame containing the default market registry."""
    return spark.createDataFrame(list(MARKETS), schemas.MARKETS)


def create_countries_df(
    spark: SparkSession, codes: Iterable[str] = COUNTRIES
) -> DataFrame:
    """Create a DataFrame of countries to request, with a single ``country`` column."""
    return spark.createDataFrame(
        [(code,) for code in sorted(set(codes))], "country string"
    )


def create_indicators_df(
    spark: SparkSession, ids: Iterable[str] = INDICATORS
) -> DataFrame:
    """Create a DataFrame of indicators to request, with a single ``indicator_id`` column."""
    return spark.createDataFrame(
        [(indicator,) for indicator in sorted(set(ids))], "indicator_id string"
    )
