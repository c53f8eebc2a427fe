"""Tables written one folder per micro-batch, so that a replayed batch replaces its own output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{path.rstrip('/')}/batch={batch_id}")


def read_batches(spark: SparkSession, path: str, schema: StructType,
                 up_to: int | None = None, before: int | None = None) -> DataFrame:
    """Rows of all batches (or those up to / before a batch id), with a ``batch`` column."""
    full = StructType(schema.fields + [StructField("batch", LongType())])
    try:
        df = spark.read.schema(full).option("basePath", path).parquet(path)
    except Exception as exc:  # no batch written yet
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], full)
        raise
    if up_to is not None:
        df = df.where(F.col("batch") <= up_to)
    if before is not None:
        df = df.where(F.col("batch") < before)
    return df
