"""Readers for raw tables, each stored as a ``<name>.parquet`` file or directory in ``data_dir``."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tickwarden.sources.schemas import RAW_TABLE_SCHEMAS
from tickwarden.sources.streams import FolderSource


def get_raw_source(data_dir: str, name: str) -> FolderSource:
    """Return a source for the raw table ``name`` that supports batch and streaming reads."""
    return FolderSource(
        f"{data_dir.rstrip('/')}/{name}.parquet", RAW_TABLE_SCHEMAS[name]
    )


def get_raw_document_source(data_dir: str, name: str) -> FolderSource:
    """Like ``get_raw_source``, but repartition small inputs to parallelize JSON parsing."""
    return replace(get_raw_source(data_dir, name), spread=True)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the raw table ``name`` with its declared schema."""
    return get_raw_source(data_dir, name).read(spark)


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple raw tables."""
    return [read_table(spark, data_dir, name) for name in names]


def read_documents(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Like ``read_table``, but repartition small inputs to parallelize JSON parsing."""
    return get_raw_document_source(data_dir, name).read(spark)
