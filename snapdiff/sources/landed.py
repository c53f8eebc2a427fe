"""Readers for landed API records.

Each poll of a feed lands the API's full listing for one target as records
that name their ``run_id``. Records may be Parquet (the default) or JSON
Lines; either way they are read with the table's fixed schema so that an
empty or partial landing never changes the columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapdiff import schemas


def read_landed(spark: SparkSession, path: str, table: str, fmt: str = "parquet") -> DataFrame:
    """Read one landed table at ``path`` with its fixed schema."""
    schema = schemas.LANDED[table]
    return spark.read.schema(schema).format(fmt).load(path)


class LandedTables:
    """The landed tables of one folder, ``<root>/<table>.parquet`` (or ``.json``)."""

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fmt = fmt

    def path(self, table: str) -> str:
        ext = "parquet" if self.fmt == "parquet" else self.fmt
        return f"{self.root}/{table}.{ext}"

    def read(self, table: str) -> DataFrame:
        return read_landed(self.spark, self.path(table), table, self.fmt)

    def __getattr__(self, table: str) -> DataFrame:
        if table in schemas.LANDED:
            return self.read(table)
        raise AttributeError(table)

    def for_runs(self, runs: DataFrame) -> "LandedTables":
        """The same tables with feed records limited to the range of the given runs.

        Incremental work (one poll, one streaming batch) then skips the records
        of most other runs: run numbers grow with time, and the range reaches the
        Parquet scan, where file and row-group statistics rule out the rest. Records
        belong to a run by ``run_id`` alone, so the join on it still has to follow.
        """
        low, high = runs.agg(F.min("run_id"), F.max("run_id")).first()
        return _RunTables(self.spark, self.root, self.fmt, low, high)


class _RunTables(LandedTables):
    def __init__(self, spark: SparkSession, root: str, fmt: str, low: int | None, high: int | None):
        super().__init__(spark, root, fmt)
        self.low, self.high = low, high

    def read(self, table: str) -> DataFrame:
        df = super().read(table)
        if table != "poll_runs" and "run_id" in df.columns:
            df = df.where(F.col("run_id").between(F.lit(self.low), F.lit(self.high)))
        return df


def scan_stargazers(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Who starred each repository: owner, repo, login per poll run."""
    return read_landed(spark, path, "repo_stargazers", fmt).select(
        "run_id", "poll_id", "owner", "repo", "login")


def scan_watchers(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Who watches each repository."""
    return read_landed(spark, path, "repo_watchers", fmt).select(
        "run_id", "poll_id", "owner", "repo", "login")


def scan_forks(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Forks with their owner object kept as JSON text."""
    return read_landed(spark, path, "repo_forks", fmt).select(
        "run_id", "poll_id", "owner", "repo", "fork_owner")


def scan_issues(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Issues in every state, with their author object kept as JSON text."""
    return read_landed(spark, path, "repo_issues", fmt).select(
        "run_id", "poll_id", "owner", "repo", "id", "user")


def scan_followers(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """An account's followers."""
    return read_landed(spark, path, "org_followers", fmt).select(
        "run_id", "poll_id", "username", "login")


def scan_releases(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Releases with their asset array kept as JSON text."""
    return read_landed(spark, path, "repo_releases", fmt).select(
        "run_id", "poll_id", "owner", "repo", "release_id", "assets")


def scan_formulae(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """A formula's install analytics kept as JSON text."""
    return read_landed(spark, path, "formula_analytics", fmt).select(
        "run_id", "poll_id", "formula_name", "analytics")
