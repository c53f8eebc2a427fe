"""Continuous alerting: compare, alert and commit as poll runs arrive.

The poll log is read as a stream; the landed feed records are read as they
are. Each micro-batch appends its newly committed runs to a stored runs
table, rebuilds the lineage from that table, and recomputes the alerts of
every poll whose comparison changed: the new polls and the polls that now
follow them. A late run can therefore slot in between two polls that were
already compared, and the later poll's alerts are replaced.

All state lives in stored tables, written one folder per batch id, so a
batch that is run again after a failure rewrites exactly its own output.
The streaming checkpoint records which input was consumed; together this
gives the same alerts however the poll log is batched, ordered, repeated or
delayed, and across stops and restarts. No member table is ever held in
streaming state or in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType

from snapdiff import schemas
from snapdiff.operators import lineage
from snapdiff.plans import monitors
from snapdiff.session import checkpoint_root
from snapdiff.sources.landed import LandedTables
from snapdiff.streaming._batches import read_batches, write_batch

RUNS_SCHEMA = StructType([
    StructField("run_id", LongType()), StructField("session_id", LongType()),
    StructField("poll_id", LongType()), StructField("feed", StringType()),
    StructField("target", StringType()),
])
POLL_KEY_SCHEMA = StructType([
    StructField("feed", StringType()), StructField("target", StringType()),
    StructField("poll_id", LongType()),
])
KEY = ["feed", "target", "poll_id"]


class AlertStream:
    """Paths and per-batch logic of one continuous alerting job."""

    def __init__(self, spark: SparkSession, tables: LandedTables, state_dir: str):
        self.spark = spark
        self.tables = tables
        self.state_dir = state_dir.rstrip("/")
        checkpoint_root(spark)  # each batch cuts lineage with checkpoint()

    def path(self, name: str) -> str:
        return f"{self.state_dir}/{name}"

    def process(self, batch: DataFrame, batch_id: int) -> None:
        prior = read_batches(self.spark, self.path("runs"), RUNS_SCHEMA, before=batch_id)
        new = lineage.committed_runs(batch).join(prior.select("run_id"), "run_id", "left_anti")
        write_batch(new, self.path("runs"), batch_id)
        new = read_batches(self.spark, self.path("runs"), RUNS_SCHEMA).where(
            F.col("batch") == batch_id).select(*RUNS_SCHEMA.fieldNames())
        if new.isEmpty():
            return
        committed = read_batches(self.spark, self.path("runs"), RUNS_SCHEMA, up_to=batch_id).select(
            *RUNS_SCHEMA.fieldNames()).distinct()
        runs = lineage.with_neighbours(committed)
        new_polls = new.select(*KEY)
        followers = runs.join(
            new_polls.withColumnRenamed("poll_id", "prev_poll_id"), ["feed", "target", "prev_poll_id"]
        ).select(*KEY)
        affected = new_polls.unionByName(followers).distinct()
        focused = lineage.focus(runs, affected).checkpoint()
        tables = self.tables.for_runs(focused)
        alerts = monitors.all_alerts(tables, focused)
        write_batch(alerts, self.path("alerts"), batch_id)
        write_batch(affected, self.path("computed"), batch_id)

    def alerts(self) -> DataFrame:
        """Current alerts: for each poll, those of the latest batch that computed it."""
        computed = read_batches(self.spark, self.path("computed"), POLL_KEY_SCHEMA)
        latest = computed.groupBy(*KEY).agg(F.max("batch").alias("batch"))
        written = read_batches(self.spark, self.path("alerts"), schemas.ALERTS)
        return written.join(latest, [*KEY, "batch"], "left_semi").select(*schemas.ALERTS.fieldNames())


def watch(spark: SparkSession, poll_runs_path: str, tables: LandedTables, state_dir: str,
          trigger: dict | None = None, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the continuous alerting job.

    ``poll_runs_path`` is where poll-log files land (a folder, or a glob).
    ``trigger`` is passed to ``DataStreamWriter.trigger``, e.g.
    ``{"processingTime": "5 minutes"}`` or ``{"availableNow": True}``.
    """
    job = AlertStream(spark, tables, state_dir)
    reader = spark.readStream.schema(schemas.POLL_RUNS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(poll_runs_path)
    writer = (stream.writeStream.foreachBatch(job.process)
              .option("checkpointLocation", job.path("checkpoint")))
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def read_alerts(spark: SparkSession, tables: LandedTables, state_dir: str) -> DataFrame:
    return AlertStream(spark, tables, state_dir).alerts()
