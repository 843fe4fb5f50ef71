"""Jobs over the landed price lines and weather replies."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from gridspike.operators import ingest, weather
from gridspike.plans import loads
from gridspike.session import new_work_dir
from gridspike.sources import tables

# Load time stamped on rows inserted by the price load.
LOADED_AT = dt.datetime(2026, 7, 15)


def _typed(spark, root):
    return ingest.type_lines(tables.price_landing(spark, root))


def parse_price_lines(spark: SparkSession, root: str) -> DataFrame:
    return ingest.parse_price_lines(tables.price_landing(spark, root))


def price_line_violations(spark: SparkSession, root: str) -> DataFrame:
    return ingest.price_line_violations(tables.price_landing(spark, root),
                                        tables.landing_batches(spark, root))


def batch_quality_report(spark: SparkSession, root: str) -> DataFrame:
    return ingest.batch_quality_report(tables.price_landing(spark, root),
                                       tables.landing_batches(spark, root))


def first_landed_prices(spark: SparkSession, root: str) -> DataFrame:
    return ingest.first_landed(_typed(spark, root))


def ignored_price_revisions(spark: SparkSession, root: str) -> DataFrame:
    return ingest.ignored_revisions(ingest.first_landed(_typed(spark, root)),
                                    tables.price_store(spark, root))


def conflicting_revisions(spark: SparkSession, root: str) -> DataFrame:
    return ingest.conflicting_revisions(_typed(spark, root))


def file_latency(spark: SparkSession, root: str) -> DataFrame:
    return (ingest.file_latency(_typed(spark, root))
            .select("batch_id", "region", "lines", "first_stamp", "last_stamp", "landed_at",
                    "delay_hours"))


def distinct_landed_intervals(spark: SparkSession, root: str) -> DataFrame:
    return ingest.distinct_landed_intervals(_typed(spark, root))


def load_price_batches(spark: SparkSession, root: str) -> DataFrame:
    return loads.run_price_load(spark, root, new_work_dir(spark, "price-load"), LOADED_AT)


def publish_checked_loads(spark: SparkSession, root: str) -> DataFrame:
    return loads.run_checked_loads(spark, root, new_work_dir(spark, "checked-loads"), LOADED_AT)


def rejected_file_losses(spark: SparkSession, root: str) -> DataFrame:
    return ingest.rejected_file_losses(_typed(spark, root), tables.landing_batches(spark, root),
                                       tables.price_store(spark, root))


def revision_impact_by_month(spark: SparkSession, root: str) -> DataFrame:
    return ingest.revision_impact_by_month(load_price_batches(spark, root), _typed(spark, root))


def explode_weather_payloads(spark: SparkSession, root: str) -> DataFrame:
    return weather.explode_payloads(tables.weather_payloads(spark, root))


def weather_payload_violations(spark: SparkSession, root: str) -> DataFrame:
    return weather.payload_violations(tables.weather_payloads(spark, root))


def load_weather_payloads(spark: SparkSession, root: str) -> DataFrame:
    return loads.run_weather_load(spark, root, new_work_dir(spark, "weather-load"))


def weather_revision_report(spark: SparkSession, root: str) -> DataFrame:
    return weather.revision_report(tables.weather_store(spark, root),
                                   tables.weather_payloads(spark, root))


def weather_gaps(spark: SparkSession, root: str) -> DataFrame:
    return weather.weather_gaps(tables.weather_store(spark, root))
