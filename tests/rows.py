"""Building small inputs, and reading small results. All symbols and prices are made up."""

import itertools
import json
import uuid
from collections.abc import Callable, Iterable
from datetime import datetime, timedelta, timezone
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickwarden.sources import schemas

NOON = datetime(2025, 1, 15, 12, tzinfo=timezone.utc)
EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
NAN, INFINITY = float("nan"), float("inf")

_id_counter = itertools.count(1)


class Tick(NamedTuple):
    """A row of the tick archive."""

    tick_id: int
    symbol: str | None
    quote_time: datetime | None
    price: float | None
    zone_name: str | None
    percent_change: float | None
    received_at: datetime


def timestamp_at(seconds: float) -> datetime:
    """The instant ``seconds`` after ``NOON``."""
    return NOON + timedelta(seconds=seconds)


def make_tick(second: int, price: float | None, **others) -> Tick:
    """A tick at ``second`` that arrives at once. Later calls give greater ids."""
    usual = Tick(
        next(_id_counter),
        "^A",
        timestamp_at(second),
        price,
        "UTC",
        0.5,
        timestamp_at(second),
    )
    return usual._replace(**others)


def make_constant_price_ticks(start: int, count: int = 10, **others) -> list[Tick]:
    """``count`` ticks of 100.0, one per second: with ten, one other price scores just above 3."""
    return [make_tick(start + step, 100.0, **others) for step in range(count)]


def make_quote(source: Tick, **fields) -> dict:
    """The quote service's object for a tick."""
    return {
        "symbol": source.symbol,
        "regularMarketPrice": source.price,
        "regularMarketTime": source.quote_time and int(source.quote_time.timestamp()),
        "exchangeTimezoneName": source.zone_name,
        "regularMarketChangePercent": source.percent_change,
        **fields,
    }


def make_quote_response(*elements, error=None) -> str:
    """The quote service's answer."""
    answer = {"quoteResponse": {"result": elements, "error": error}}
    return json.dumps(answer, ensure_ascii=False)


def make_message(payload: str | bytes | None, received_at: datetime = NOON) -> tuple:
    """A row of the quote topic. Later calls give greater offsets."""
    encoded = payload.encode() if isinstance(payload, str) else payload
    return 0, next(_id_counter), received_at, encoded


def ticks_to_messages(ticks: Iterable[Tick]) -> list[tuple]:
    """One message for each tick."""
    return [
        make_message(make_quote_response(make_quote(each)), each.received_at)
        for each in ticks
    ]


def make_df(columns: str, rows: Iterable[tuple]) -> DataFrame:
    """``rows`` as a DataFrame of the test session."""
    return SparkSession.active().createDataFrame(_to_arrow_table(columns, rows))


def make_archive_df(ticks: Iterable[Tick]) -> DataFrame:
    return make_df(schemas.TICK_ARCHIVE, ticks)


def write_landing_file(folder: Path | str, columns: str, rows: Iterable[tuple]) -> Path:
    """Add a Parquet file of ``rows`` to ``folder``; a running stream never sees it half written."""
    name = f"{uuid.uuid4().hex}.parquet"
    draft = Path(folder) / f".{name}"
    draft.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(columns, rows), draft)
    return draft.rename(draft.with_name(name))


def values(rows: DataFrame, *columns: str) -> list:
    """The sorted values of one column, or the sorted tuples of several or all; nulls come first."""
    table = (rows.select(*columns) if columns else rows).toArrow()
    tuples = zip(*(column.to_pylist() for column in table.columns), strict=True)
    ordered = sorted(
        tuples, key=lambda row: [(value is not None, value) for value in row]
    )
    return [row[0] for row in ordered] if len(columns) == 1 else ordered


def evaluate_column_function(
    function: Callable[[Column], Column], input_type: str, inputs: list
) -> list:
    """The value of ``function`` for each of ``inputs``, which it gets as the column ``input``."""
    rows = make_df(f"place int, input {input_type}", enumerate(inputs))
    # Behind a shuffle the expression runs as in a real job, instead of being folded into the plan.
    results = (
        rows.repartition(1)
        .sortWithinPartitions("place")
        .select(function(rows["input"]))
    )
    return results.toArrow().column(0).to_pylist()


def _to_arrow_table(columns: str, rows: Iterable[tuple]) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(columns))
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )
