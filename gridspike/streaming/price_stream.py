"""Continuous price load: landed lines stream into the stored price table.

The stream applies the batch load's rules incrementally with ``foreachBatch``
and keeps its own durable state under one folder on shared storage:

* ``lines/step=<s>``: the lines received in step ``s``, typed and judged once.
* ``places/step=<s>``: the files those lines belong to, one row each.
* ``decisions/step=<s>``: files decided in step ``s``: accepted or rejected,
  with the file name and the first failing reason (the quarantine report).
* ``inserted/month=<yyyy-MM>``: rows the stream inserted, with the winning
  line's load order (landed_at, batch_id, line_no) and id.
* ``stored/v=<n>``: the whole stored table after each step that changed it, for other
  jobs to read. Versions share files (see :mod:`gridspike.sources.store`).
* ``marks/step=<s>``: the id base and the landing-time watermark of the step.
* ``done/step=<s>``: written last; a step with it is never applied again.

A file is decided and applied as a whole once a line with a later landing time has
arrived (lines of a file share one landing time and mostly land in landing order), or by
:meth:`PriceLandingStream.flush` at the end of the input. If more of its lines arrive after
that, the file is decided anew over all its lines. When a bad line turns an accepted file into a rejected one,
its rows are taken back, and the next line in load order from another accepted file fills each of
their keys. So lines may be split over increments in any order, and the result is that of the
batch load. A step reads only the earlier steps that hold lines of the files it decides; only taking
rows back searches all lines.

Every step is idempotent: its outputs are recomputed from the staged lines
and overwritten in place, its id base is fixed in ``marks`` before any row is
written, and the merge is a minimum over load order that keeps the id a key first received. Spark's
checkpoint records which offsets were committed; a replayed step (after a crash or restart)
produces the same state, so nothing is lost or applied twice.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridspike.functions import calendar as cal
from gridspike.operators import ingest
from gridspike.sources import store, tables

log = logging.getLogger("gridspike.streaming")

STORED_COLUMNS = ["id", "region", "settlement_date", "total_demand", "rrp", "period_type",
                  "created_at"]
INSERTED_COLUMNS = STORED_COLUMNS + ["batch_id", "line_no", "landed_at"]
STAGE_SCHEMA = T.StructType(
    [f for f in tables.PRICE_STORE.fields]
    + [T.StructField("batch_id", T.LongType()), T.StructField("line_no", T.IntegerType()),
       T.StructField("landed_at", T.TimestampNTZType()), T.StructField("month", T.StringType())])


def landed_lines_stream(spark: SparkSession, path: str, glob: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed price lines under ``path`` as a stream, files taken in landing order."""
    reader = spark.readStream.schema(tables.PRICE_LANDING)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


class PriceLandingStream:
    """Applies landed price lines to a stored price table, step by step."""

    def __init__(self, spark: SparkSession, state_root: str, initial: DataFrame,
                 batches: DataFrame | None = None, loaded_at: dt.datetime | None = None,
                 initial_path: str | None = None):
        """``initial`` is the stored table before the stream. If ``initial_path`` tells where it
        lies, the published table shares its files; otherwise they are copied once."""
        self.spark = spark
        self.root = state_root.rstrip("/")
        self.initial = initial.select(*STORED_COLUMNS)
        self.batches = batches
        self.loaded_at = loaded_at
        self.initial_path = initial_path
        self.on_applied = []

    # -- paths -------------------------------------------------------------
    def _p(self, name: str, step: str | None = None) -> str:
        return f"{self.root}/{name}" + (f"/step={step}" if step is not None else "")

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    def stage(self, step: str) -> DataFrame | None:
        """The rows of the months step ``step`` rewrote, as merged by that step."""
        path = self._p("stage", step)
        if not store.exists(self.spark, path):
            return None
        return self.spark.read.schema(STAGE_SCHEMA).parquet(path)

    def _read(self, name: str, schema=None) -> DataFrame | None:
        path = self._p(name)
        if not store.exists(self.spark, path):
            return None
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.option("basePath", path).parquet(path)

    def _has_rows(self, name: str) -> bool:
        fs, p, _ = store._fs(self.spark, self._p(name))
        return bool(fs.exists(p)) and any(
            st.getPath().getName().startswith("month=") for st in fs.listStatus(p))

    def _done(self, step: str) -> bool:
        return store.exists(self.spark, f"{self._p('done', step)}/_SUCCESS")

    # -- views -------------------------------------------------------------
    def inserted(self) -> DataFrame:
        df = self._read("inserted", STAGE_SCHEMA) if self._has_rows("inserted") else None
        if df is None:
            return self.spark.createDataFrame([], self.initial.schema).select(
                *STORED_COLUMNS, F.lit(None).cast("long").alias("batch_id"),
                F.lit(None).cast("int").alias("line_no"),
                F.lit(None).cast("timestamp_ntz").alias("landed_at"))
        # A key whose row was taken back and not filled again keeps only its id.
        return df.where(F.col("batch_id").isNotNull()).select(*INSERTED_COLUMNS)

    def stored(self) -> DataFrame:
        """The stored table now: the initial rows plus the rows the stream inserted."""
        return self.initial.unionByName(self.inserted().select(*STORED_COLUMNS))

    def decisions(self) -> DataFrame | None:
        """Every decision with its step; the last one of a file holds."""
        return self._read("decisions")

    def published(self) -> DataFrame:
        """The stored table as other jobs see it, which is :meth:`stored` after each step."""
        return store.read_latest(self.spark, self._p("stored"), tables.PRICE_STORE)

    # -- one step ----------------------------------------------------------
    def process(self, batch: DataFrame, epoch_id: int) -> None:
        """``foreachBatch`` handler for streaming epoch ``epoch_id``."""
        self.apply(batch, f"e{epoch_id:012d}", flush=False)

    def _steps(self, prefix: str) -> list[str]:
        fs, p, _ = store._fs(self.spark, self._p("lines"))
        if not fs.exists(p):
            return []
        names = [st.getPath().getName() for st in fs.listStatus(p)]
        return sorted(n[len("step="):] for n in names if n.startswith(f"step={prefix}"))

    def flush(self) -> None:
        """Close every file still open (end of input).

        The flush step is named after the last streaming step, so a repeated
        flush with no new input is a no-op, and the names of all steps sort in
        the order in which they were applied.
        """
        empty = self.spark.createDataFrame([], tables.PRICE_LANDING)
        steps = [step for step in self._steps("e") if not step.endswith("f")]
        self.apply(empty, f"{steps[-1] if steps else 'd'}f", flush=True)

    def apply(self, batch: DataFrame, step: str, flush: bool) -> None:
        if self._done(step):
            log.info("step %s already applied", step)
            return
        ingest.type_lines(batch).write.mode("overwrite").parquet(self._p("lines", step))
        arrived = self.spark.read.parquet(self._p("lines", step))
        (arrived.groupBy("batch_id").agg(F.max("landed_at").alias("landed_at"))
         .write.mode("overwrite").parquet(self._p("places", step)))
        marks = self._marks(step)

        earlier = self._decided_before(step)
        places = self._read("places")
        pending = (places.groupBy("batch_id")
                   .agg(F.max("landed_at").alias("_landed"), F.max("step").alias("_last"))
                   .join(earlier, "batch_id", "left")
                   .where(F.col("_decided").isNull() | (F.col("_decided") < F.col("_last"))))
        if not flush:
            pending = pending.where(F.col("_landed") < cal.ntz_literal(marks["watermark"]))
        closing = pending.select("batch_id")
        steps = [r.step for r in places.join(closing, "batch_id", "left_semi").select("step").distinct().collect()]
        self._lines(steps).join(closing, "batch_id", "left_semi").write.mode("overwrite").parquet(self._p("closing", step))
        closing_lines = self.spark.read.parquet(self._p("closing", step))
        self._write_decisions(closing_lines, step)
        self._merge(closing_lines, earlier, step, marks["base"])
        for hook in self.on_applied:
            hook(self, step)
        self.spark.createDataFrame([(step,)], "step string").write.mode("overwrite").parquet(
            self._p("done", step))

    def _lines(self, steps: list[str] | None = None) -> DataFrame:
        """Typed lines of some steps, or of all."""
        empty = ingest.type_lines(self.spark.createDataFrame([], tables.PRICE_LANDING))
        if steps is None:
            steps = self._steps("")
        return self.spark.read.schema(empty.schema).parquet(*[self._p("lines", s) for s in steps]) if steps else empty

    def _decided_before(self, step: str) -> DataFrame:
        """(batch_id, _status, _decided): the last decision on each file before ``step``."""
        decided = self.decisions()
        if decided is None:
            return self.spark.createDataFrame([], "batch_id long, _status string, _decided string")
        return (decided.where(F.col("step") < step).groupBy("batch_id")
                .agg(F.max_by("status", "step").alias("_status"), F.max("step").alias("_decided")))

    def _marks(self, step: str) -> dict:
        path = self._p("marks", step)
        if not store.exists(self.spark, f"{path}/_SUCCESS"):
            ids = [self._initial_max_id(), self.inserted().agg(F.max("id")).first()[0] or 0]
            wm = self._read("places").agg(F.max("landed_at")).first()[0]
            df = self.spark.createDataFrame([(max(ids) + 1, wm or dt.datetime(1900, 1, 1))],
                                            "base long, watermark timestamp_ntz")
            df.write.mode("overwrite").parquet(path)
        row = self.spark.read.parquet(path).first()
        return {"base": row.base, "watermark": row.watermark}

    def _initial_max_id(self) -> int:
        """The largest id stored before the stream began, read once and kept in state."""
        path = f"{self.root}/initial_max_id"
        if not store.exists(self.spark, f"{path}/_SUCCESS"):
            top = self.initial.agg(F.max("id")).first()[0] or 0
            self.spark.createDataFrame([(int(top),)], "max_id long").write.mode(
                "errorifexists").parquet(path)
        return self.spark.read.parquet(path).first().max_id

    def _write_decisions(self, closing_lines: DataFrame, step: str) -> None:
        first_bad = F.min_by(F.col("reason"), F.when(~F.col("valid"), F.col("line_no")))
        d = (closing_lines.groupBy("batch_id")
             .agg(F.count_if(~F.col("valid")).alias("bad_lines"),
                  first_bad.alias("reason"),
                  F.min("landed_at").alias("landed_at"))
             .withColumn("status", F.when(F.col("bad_lines") > 0, F.lit("rejected"))
                         .otherwise(F.lit("accepted"))))
        if self.batches is not None:
            d = d.join(self.batches.select("batch_id", "file_name"), "batch_id", "left")
        else:
            d = d.withColumn("file_name", F.lit(None).cast("string"))
        (d.select("batch_id", "file_name", "landed_at", "status", "bad_lines", "reason")
         .write.mode("overwrite").parquet(self._p("decisions", step)))

    def _merge(self, closing_lines: DataFrame, earlier: DataFrame, step: str, base: int) -> None:
        """Rewrite the months whose rows this step's decisions change, then publish the table."""
        key = list(ingest.KEY)
        created = (cal.ntz_literal(self.loaded_at) if self.loaded_at is not None
                   else F.localtimestamp())
        first = ingest.new_rows(ingest.first_landed(closing_lines), self.initial)
        cand = (first.join(ingest.id_offsets(closing_lines), "batch_id")
                .withColumn("id", F.lit(base) + F.col("id_offset") + F.col("line_no").cast("long"))
                .withColumn("created_at", created).select(*INSERTED_COLUMNS))
        rejected = self.spark.read.parquet(self._p("decisions", step)).where("status = 'rejected'")
        withdrawn = rejected.join(earlier.where("_status = 'accepted'"), "batch_id", "left_semi").select("batch_id")
        existing = self._read("inserted", STAGE_SCHEMA) if self._has_rows("inserted") else None
        if existing is None:
            existing = self.spark.createDataFrame([], STAGE_SCHEMA)
        if not withdrawn.isEmpty():
            lost = existing.join(withdrawn, "batch_id", "left_semi").select(*key)
            good = self._decided_before(f"{step}~").where("_status = 'accepted'").select("batch_id")
            others = (self._lines().where("settlement_date is not null").join(lost, key, "left_semi")
                      .join(good, "batch_id", "left_semi"))
            refill = ingest.first_landed(others).withColumn("id", F.lit(None).cast("long"))
            cand = cand.unionByName(refill.withColumn("created_at", created).select(*INSERTED_COLUMNS))
            gone = existing.join(withdrawn, "batch_id", "left_semi").select(
                "id", *key, *[F.lit(None).cast(existing.schema[c].dataType).alias(c)
                              for c in INSERTED_COLUMNS if c not in ("id", *key)])
            cand = cand.unionByName(gone.select(*INSERTED_COLUMNS))
            existing = existing.join(withdrawn, "batch_id", "left_anti")
        cand = cand.withColumn("month", cal.year_month("settlement_date"))
        touched = existing.join(cand.select("month").distinct(), "month", "left_semi")
        both = touched.select(*INSERTED_COLUMNS, "month").unionByName(cand)
        order = F.when(F.col("batch_id").isNotNull(), F.struct("landed_at", "batch_id", "line_no"))
        merged = (both.groupBy(*key, "month")
                  .agg(F.min_by(F.struct("total_demand", "rrp", "period_type", "batch_id",
                                         "line_no", "landed_at", "created_at"), order).alias("w"),
                       F.min("id").alias("id"))
                  .select("id", *key, "w.total_demand", "w.rrp", "w.period_type", "w.created_at",
                          "w.batch_id", "w.line_no", "w.landed_at", "month"))
        (merged.write.mode("overwrite").option("partitionOverwriteMode", "static")
         .partitionBy("month").parquet(self._p("stage", step)))
        staged = self.stage(step)
        if not staged.isEmpty():
            store.overwrite_partitions(staged, self._p("inserted"), ("month",))
        self._publish(staged)

    def _publish(self, staged: DataFrame) -> None:
        """Bring the published table up to date with the months in ``staged``.

        New rows are added to the files of the version before. Only where published rows
        changed are all rows of the stream written again.
        """
        root = self._p("stored")
        if store.latest_version(self.spark, root) is None:
            if self.initial_path:
                store.adopt_table(self.spark, self.initial_path, root)
            else:
                store.publish_version(self.initial, root)
        current = store.latest_version(self.spark, root)
        rows = staged.where(F.col("batch_id").isNotNull()).select(*STORED_COLUMNS)
        months = staged.select("month").distinct()
        known = (self.published().where(F.col("id") > self._initial_max_id())
                 .withColumn("month", cal.year_month("settlement_date"))
                 .join(months, "month", "left_semi").select(*STORED_COLUMNS))
        if known.exceptAll(rows).isEmpty():
            added = rows.exceptAll(known)
            if added.isEmpty():
                return
            draft = store.draft_version(added, root, keep=current)
        else:
            draft = store.draft_version(self.inserted().select(*STORED_COLUMNS), root, keep=store.version_path(root, 1))
        store.publish_draft(self.spark, draft)

    # -- running -----------------------------------------------------------
    def run(self, source: DataFrame, flush_at_end: bool = True) -> None:
        """Process everything available now, then optionally close the remaining files."""
        query = (source.writeStream
                 .foreachBatch(self.process)
                 .option("checkpointLocation", self.checkpoint)
                 .trigger(availableNow=True)
                 .start())
        query.awaitTermination()
        if flush_at_end:
            self.flush()
