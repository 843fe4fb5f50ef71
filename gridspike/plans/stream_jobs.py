"""Streaming jobs over the landed tables, run until the input is exhausted.

Each job reads its landed table as a file stream, applies it step by step
with durable state, flushes the files still open at the end of the input and
returns the resulting table. State lives in the folder passed as ``state``; a
later call with the same folder resumes there and reads only new files. Without
one, a job starts afresh in a new folder of the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridspike.models import spike_model as sm
from gridspike.plans import model_jobs
from gridspike.session import new_work_dir
from gridspike.sources import tables
from gridspike.streaming import derived
from gridspike.streaming.price_stream import PriceLandingStream
from gridspike.streaming.weather_stream import WeatherPayloadStream


def _price_stream(spark: SparkSession, root: str, purpose: str, state: str | None) -> PriceLandingStream:
    return PriceLandingStream(spark, state or new_work_dir(spark, purpose), tables.price_store(spark, root),
                              tables.landing_batches(spark, root),
                              initial_path=tables.table_path(root, "price_store"))


def _landing(spark: SparkSession, root: str) -> DataFrame:
    return tables.stream_table(spark, root, "price_landing")


def stream_price_landing(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    stream = _price_stream(spark, root, "price-stream", state)
    stream.run(_landing(spark, root))
    return stream.stored()


def stream_spike_alerts(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    stream = _price_stream(spark, root, "spike-alerts", state)
    alerts = derived.SpikeAlerts()
    stream.on_applied.append(alerts)
    stream.run(_landing(spark, root))
    return alerts.current(stream)


def stream_region_month_summary(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    stream = _price_stream(spark, root, "region-month", state)
    summary = derived.RegionMonthSummary()
    stream.on_applied.append(summary)
    stream.run(_landing(spark, root))
    return summary.current(stream)


def stream_live_risk(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    model = model_jobs.saved_model(spark, root, sm.NOWCAST)
    stream = _price_stream(spark, root, "live-risk", state)
    risk = derived.LiveRisk(model, tables.weather_store(spark, root))
    stream.on_applied.append(risk)
    stream.run(_landing(spark, root))
    return risk.current(stream)


def stream_weather_payloads(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    stream = WeatherPayloadStream(spark, state or new_work_dir(spark, "weather-stream"),
                                  tables.weather_store(spark, root))
    stream.run(tables.stream_table(spark, root, "weather_payloads"))
    return stream.stored()
