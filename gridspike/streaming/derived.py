"""Outputs kept current by the price stream after each applied step.

Each is a hook ``(stream, step)`` registered on
:class:`~gridspike.streaming.price_stream.PriceLandingStream`; it runs after the
step's merge and before the step is marked done, so a replayed step reruns it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridspike.functions import calendar as cal
from gridspike.operators import reports
from gridspike.sources import store
from gridspike.streaming.price_stream import PriceLandingStream


def _stage(stream: PriceLandingStream, step: str) -> DataFrame | None:
    return stream.stage(step)


class SpikeAlerts:
    """Writes one alert per inserted spike interval as its file is applied.

    A key alerts once: keys with an alert from an earlier step are left out, also when
    an earlier-landed file takes them over later.
    """

    def __init__(self, threshold: float = 300):
        self.threshold = threshold

    def __call__(self, stream: PriceLandingStream, step: str) -> None:
        raised = _stage(stream, step).where(F.col("rrp") > F.lit(self.threshold))
        before = stream._read("alerts")
        if before is not None:
            before = before.where(F.col("step") < step)
            raised = raised.join(before, ["region", "settlement_date"], "left_anti")
        self.shape(raised).write.mode("overwrite").parquet(stream._p("alerts", step))

    def written(self, stream: PriceLandingStream) -> DataFrame:
        """The alerts as they were raised."""
        return stream._read("alerts").drop("step")

    @staticmethod
    def shape(rows: DataFrame) -> DataFrame:
        return rows.select("region", "settlement_date", "rrp", "batch_id", "landed_at",
                           cal.hours_between("settlement_date", "landed_at").alias("delay_hours"))

    def current(self, stream: PriceLandingStream) -> DataFrame:
        """Alerts as they stand: inserted keys whose winning line is a spike."""
        return self.shape(stream.inserted().where(F.col("rrp") > F.lit(self.threshold)))


class RegionMonthSummary:
    """Keeps the per-series monthly summary current for the months a step touched."""

    def __init__(self):
        self.path = None

    def _path(self, stream: PriceLandingStream) -> str:
        return stream._p("region_month_summary")

    def bootstrap(self, stream: PriceLandingStream) -> None:
        path = self._path(stream)
        if store.exists(stream.spark, f"{path}/_SUCCESS"):
            return
        summary = reports.monthly_summary_by_region(stream.initial)
        # Only a static overwrite leaves the marker that ends the setup.
        (summary.write.mode("overwrite").option("partitionOverwriteMode", "static")
         .partitionBy("month").parquet(path))

    def __call__(self, stream: PriceLandingStream, step: str) -> None:
        self.bootstrap(stream)
        stage = _stage(stream, step)
        if stage is None:
            return
        months = [r.month for r in stage.select("month").distinct().collect()]
        if not months:
            return
        stored = stream.stored()
        in_months = stored.where(cal.year_month("settlement_date").isin(*months))
        fresh = reports.monthly_summary_by_region(in_months)
        # One row without a region keeps a month's folder, so months that lost all rows are replaced, too.
        empty = stage.select("month", F.lit(0).cast("long").alias("rows")).distinct()
        fresh = fresh.unionByName(empty, allowMissingColumns=True)
        tmp = stream._p("summary_stage", step)
        fresh.write.mode("overwrite").partitionBy("month").parquet(tmp)
        store.overwrite_partitions(stream.spark.read.parquet(tmp), self._path(stream), ("month",))

    def current(self, stream: PriceLandingStream) -> DataFrame:
        self.bootstrap(stream)
        return (stream.spark.read.parquet(self._path(stream)).where("rows > 0")
                .select("region", "month", "avg_price", "avg_demand", "spike_count",
                        "negative_count", "rows"))


class LiveRisk:
    """Scores the stream's inserted intervals with a saved spike model.

    After each step the series it touched are re-featured over their stored
    rows (a late line changes its neighbours' previous and rolling prices) and
    their inserted intervals with a known previous price are scored again; the
    scores of other series are carried over.
    """

    def __init__(self, model, weather_table: DataFrame):
        self.model = model
        self.weather = weather_table

    def _steps(self, stream: PriceLandingStream) -> list[str]:
        fs, p, jvm = store._fs(stream.spark, stream._p("risk"))
        if not fs.exists(p):
            return []
        return sorted(st.getPath().getName()[len("step="):] for st in fs.listStatus(p)
                      if fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")))

    def __call__(self, stream: PriceLandingStream, step: str) -> None:
        from gridspike.models import spike_model as sm
        from gridspike.operators import features as feat
        stage = _stage(stream, step)
        if stage is None:
            return
        regions = stage.select("region").distinct()
        stored = stream.stored().join(regions, "region", "left_semi")
        features = feat.scoreable(feat.build_features(stored, self.weather))
        inserted = stream.inserted().select("region", "settlement_date")
        fresh = sm.score(self.model, features.join(inserted, ["region", "settlement_date"],
                                                   "left_semi"))
        fresh = fresh.select("region", "settlement_date", "rrp", "probability", "predicted")
        prior = [s for s in self._steps(stream) if s < step]
        if prior:
            kept = (stream.spark.read.parquet(stream._p("risk", prior[-1]))
                    .join(regions, "region", "left_anti"))
            fresh = kept.unionByName(fresh)
        fresh.write.mode("overwrite").parquet(stream._p("risk", step))

    def current(self, stream: PriceLandingStream) -> DataFrame:
        steps = self._steps(stream)
        if not steps:
            return stream.spark.createDataFrame(
                [], "region string, settlement_date timestamp_ntz, rrp decimal(10,2), "
                    "probability double, predicted int")
        return stream.spark.read.parquet(stream._p("risk", steps[-1]))
