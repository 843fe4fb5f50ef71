"""Continuous weather load: landed replies stream into the stored hourly table.

Each step (``foreachBatch`` epoch) rejects bad replies whole and records them
with their reason, merges the readings of the accepted ones into the per-hour
winners (newest reply by fetched_at, then payload_id, whatever order replies
arrive in) and writes the stored hourly table: the initial table overwritten
by the winners. Outputs of a step are written to ``<name>/step=<s>`` and the
step is marked done last; readers take the last done step, so a replayed step
overwrites its own outputs and a restart neither loses nor repeats a reply.
The hourly table grows with the time span only, so each step rewrites it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridspike.operators import weather
from gridspike.sources import store, tables


def payload_stream(spark: SparkSession, path: str, glob: str | None = None,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(tables.WEATHER_PAYLOADS)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


class WeatherPayloadStream:
    def __init__(self, spark: SparkSession, state_root: str, initial: DataFrame):
        self.spark = spark
        self.root = state_root.rstrip("/")
        self.initial = initial.select("nem_hour", "temperature_2m")

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    def _p(self, name: str, step: str) -> str:
        return f"{self.root}/{name}/step={step}"

    def _done_steps(self) -> list[str]:
        fs, p, jvm = store._fs(self.spark, f"{self.root}/done")
        if not fs.exists(p):
            return []
        return sorted(st.getPath().getName()[len("step="):] for st in fs.listStatus(p)
                      if fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")))

    def _winners_before(self, step: str) -> DataFrame | None:
        prior = [s for s in self._done_steps() if s < step]
        if not prior:
            return None
        return self.spark.read.parquet(self._p("winners", prior[-1]))

    def process(self, batch: DataFrame, epoch_id: int) -> None:
        step = f"e{epoch_id:012d}"
        if step in self._done_steps():
            return
        weather.payload_violations(batch).write.mode("overwrite").parquet(
            self._p("rejected", step))
        cand = weather.readings(batch).select("nem_hour", "temperature_2m", "fetched_at",
                                              "payload_id")
        prev = self._winners_before(step)
        both = cand if prev is None else prev.unionByName(cand)
        winners = (both.groupBy("nem_hour")
                   .agg(F.max_by(F.struct("temperature_2m", "fetched_at", "payload_id"),
                                 F.struct("fetched_at", "payload_id")).alias("w"))
                   .select("nem_hour", "w.*"))
        winners.write.mode("overwrite").parquet(self._p("winners", step))
        merged = weather.upsert_hours(self.initial,
                                      self.spark.read.parquet(self._p("winners", step)))
        merged.write.mode("overwrite").parquet(self._p("table", step))
        self.spark.createDataFrame([(step,)], "step string").write.mode("overwrite").parquet(
            self._p("done", step))

    def stored(self) -> DataFrame:
        done = self._done_steps()
        if not done:
            return self.initial
        return self.spark.read.schema(tables.WEATHER_STORE).parquet(self._p("table", done[-1]))

    def rejected(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/rejected")

    def run(self, source: DataFrame) -> None:
        query = (source.writeStream.foreachBatch(self.process)
                 .option("checkpointLocation", self.checkpoint)
                 .trigger(availableNow=True).start())
        query.awaitTermination()
