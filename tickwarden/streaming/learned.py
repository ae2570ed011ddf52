"""Score streaming quotes with the trained classifier."""

from dataclasses import replace
from functools import lru_cache

from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickwarden.learning.classifier import ModelStore
from tickwarden.learning.features import (
    CENTRED_WINDOW_INDEX,
    FEATURE_WINDOWS,
    with_features,
)
from tickwarden.sinks.layouts import KeyedTable
from tickwarden.sources.streams import StreamSource
from tickwarden.streaming.detector import parsed_once, tick_stream
from tickwarden.streaming.runtime import StreamRun
from tickwarden.streaming.windows import Closing, deliver_closings


def start_model_scoring(
    run: StreamRun,
    messages: StreamSource,
    model_store: ModelStore,
    table: KeyedTable,
    lateness_seconds: int = 60,
    max_lead_seconds: int | None = None,
) -> StreamingQuery:
    """Score each quote that has a positive price and upsert the result into ``MODEL_SCORES``.

    The checkpoint stores only ticks and window statistics, not model state. Each batch uses the
    latest model version, so retraining requires no restart and loses no window state.
    """
    load_model = lru_cache(maxsize=1)(model_store.load)
    load_model(model_store.newest_version())
    window_settings = replace(
        FEATURE_WINDOWS,
        lateness_seconds=lateness_seconds,
        max_lead_seconds=max_lead_seconds,
    )
    ticks = (
        tick_stream(run, messages, window_settings)
        .where(F.col("price") > 0)
        .drop("timestamp_utc")
    )

    def score_batch(batch: Closing) -> None:
        features = with_features(batch.paired(F.col("slide") - CENTRED_WINDOW_INDEX))
        table.upsert(
            load_model(model_store.newest_version()).score(features), ["score"]
        )

    return deliver_closings(
        run, parsed_once(ticks), "timestamp", window_settings, score_batch
    )
