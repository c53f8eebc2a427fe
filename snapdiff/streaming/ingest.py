"""Keep the normalised snapshot table current as records and poll runs arrive.

The five membership feed tables and the poll log are read as streams and
unioned into one stream, so a single micro-batch sees both kinds of rows in
order and no two batches race on the same snapshot folder. Each batch:

1. appends its records, projected to member key and label, to a buffer in
   the order of their runs;
2. appends its newly committed runs (repeated log rows add nothing);
3. writes the snapshots of the runs that gained rows: newly committed ones,
   and already committed ones whose records arrived late. Only the range of
   these runs is read from the buffer.

Buffer and runs are written one folder per batch id, and a snapshot written
again replaces the earlier one, so a replayed batch changes nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType

from snapdiff import schemas
from snapdiff.feeds import MEMBER_FEEDS
from snapdiff.operators import lineage
from snapdiff.sinks.snapshot_store import SnapshotStore, new_batch
from snapdiff.streaming._batches import read_batches, write_batch
from snapdiff.streaming.alerts import RUNS_SCHEMA

EVENT_SCHEMA = StructType([
    StructField("source", StringType()), StructField("run_id", LongType()),
    StructField("session_id", LongType()), StructField("poll_id", LongType()),
    StructField("feed", StringType()), StructField("target", StringType()),
    StructField("status", StringType()), StructField("member_key", StringType()),
    StructField("label", StringType()),
])
BUFFER_SCHEMA = StructType([
    StructField("feed", StringType()), StructField("run_id", LongType()),
    StructField("member_key", StringType()), StructField("label", StringType()),
])


def _events(df: DataFrame, **values) -> DataFrame:
    cols = []
    for field in EVENT_SCHEMA.fields:
        value = values.get(field.name, F.col(field.name) if field.name in df.columns else None)
        if value is None:
            value = F.lit(None)
        elif isinstance(value, str):
            value = F.lit(value)
        cols.append(value.cast(field.dataType).alias(field.name))
    return df.select(*cols)


class IngestStream:
    def __init__(self, spark: SparkSession, state_dir: str):
        self.spark = spark
        self.state_dir = state_dir.rstrip("/")
        self.store = SnapshotStore(spark, f"{self.state_dir}/store")

    def path(self, name: str) -> str:
        return f"{self.state_dir}/{name}"

    def process(self, batch: DataFrame, batch_id: int) -> None:
        records = batch.where(F.col("source") == "record").select(*BUFFER_SCHEMA.fieldNames())
        write_batch(records.sortWithinPartitions("run_id"), self.path("buffer"), batch_id)
        prior = read_batches(self.spark, self.path("runs"), RUNS_SCHEMA, before=batch_id)
        polls = batch.where(F.col("source") == "run")
        new = lineage.committed_runs(polls).join(prior.select("run_id"), "run_id", "left_anti")
        write_batch(new, self.path("runs"), batch_id)

        runs = read_batches(self.spark, self.path("runs"), RUNS_SCHEMA, up_to=batch_id).select(
            *RUNS_SCHEMA.fieldNames()).distinct()
        buffer = read_batches(self.spark, self.path("buffer"), BUFFER_SCHEMA, up_to=batch_id)
        arrived = buffer.where(F.col("batch") == batch_id).select("feed", "run_id")
        newly = read_batches(self.spark, self.path("runs"), RUNS_SCHEMA).where(
            F.col("batch") == batch_id).select("feed", "run_id")
        touched = (lineage.with_neighbours(runs).join(arrived.unionByName(newly).distinct(), ["feed", "run_id"], "left_semi")
                   .where(F.col("feed").isin(*MEMBER_FEEDS)))
        low, high = touched.agg(F.min("run_id"), F.max("run_id")).first()
        if low is None:
            return
        rows = buffer.where(F.col("run_id").between(low, high)).drop("batch").join(touched, ["feed", "run_id"])
        name = new_batch()
        self.store.write_members(rows, name)
        self.store.commit(touched, name)

    def snapshots(self) -> DataFrame:
        return self.store.read_members()


def watch_ingest(spark: SparkSession, paths: dict[str, str], state_dir: str,
                 trigger: dict | None = None, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the snapshot landing job.

    ``paths`` maps ``poll_runs`` and each membership feed's table name to the
    folder (or glob) where its files land.
    """
    def stream(table: str) -> DataFrame:
        reader = spark.readStream.schema(schemas.LANDED[table])
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return reader.parquet(paths[table])

    parts = [_events(stream("poll_runs"), source="run")]
    for feed in MEMBER_FEEDS.values():
        parts.append(_events(
            stream(feed.table), source="record", feed=feed.feed,
            member_key=feed.key(), label=feed.label(), target=F.lit(None)))
    job = IngestStream(spark, state_dir)
    events = reduce(DataFrame.unionByName, parts)
    writer = (events.writeStream.foreachBatch(job.process)
              .option("checkpointLocation", job.path("checkpoint")))
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_snapshots(spark: SparkSession, state_dir: str) -> DataFrame:
    return IngestStream(spark, state_dir).snapshots()
