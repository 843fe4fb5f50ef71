"""Constraint checks, table versions and the weather file load."""

import datetime as dt
import json
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from gridspike.sources import store, tables


REPLY = {"latitude": -36.4, "longitude": 148.0, "timezone": "UTC",
         "hourly": {"time": ["2025-05-31T14:00", "2025-05-31T15:00"], "temperature_2m": [9.4, None]}}


PRICES = [(1, "A", dt.datetime(2026, 1, 1), Decimal(5), Decimal(6), "TRADE", None)]


def test_loads_share_files_and_readers_see_whole_versions(spark, tmp_path):
    root = str(tmp_path / "t")
    prices = spark.createDataFrame(PRICES, tables.PRICE_STORE)
    first = store.publish_version(prices, root)
    second = store.draft_version(prices.withColumn("id", F.lit(2).cast("long")), root, keep=first)
    assert store.latest_version(spark, root) == first  # as after a stop before the end
    assert store.read_latest(spark, root).count() == 1 and store.read_version(spark, second).count() == 2
    store.publish_draft(spark, second)
    assert store.read_latest(spark, root).count() == 2
    assert store.version_parts(spark, second) == [first, second]
    for number in range(3, 40):
        path = store.draft_version(prices.withColumn("id", F.lit(number).cast("long")), root, keep=store.latest_version(spark, root))
        store.publish_draft(spark, path)
    assert sorted(r.id for r in store.read_latest(spark, root).collect()) == list(range(1, 40))
    assert len(store.version_parts(spark, path)) < store.MOST_SMALL_PARTS
