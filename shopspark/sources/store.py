"""Versioned, atomic publication of table sets.

Parquet directories cannot be updated in place, so every publication writes a
complete new version::

    {root}/versions/{version}/{attempt}/{table}/part-*.parquet
    {root}/commits/{version}/{attempt}/part-*.json      <- written last

A version is visible only once its commit record exists; Spark's output
committer makes that record appear atomically (with ``_SUCCESS``).  Readers
resolve the newest committed version and read all of its tables, so they
never observe a mix of old and new tables, and a failed writer leaves no
visible trace.  Each write attempt gets its own folder and the commit record
names the attempt it publishes, so nothing is ever overwritten or deleted.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def work_root(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of job ``name`` under the cluster's shared
    checkpoint folder (``spark.checkpoint.dir``)."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        raise RuntimeError("spark.checkpoint.dir is not set; pass an explicit output folder")
    return f"{base.rstrip('/')}/shopspark/{name}/{new_version_id()}"


def new_version_id() -> str:
    """Sortable, unique version id: UTC time then a random suffix."""
    now = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{now}-{uuid.uuid4().hex[:8]}"


def committed_versions(spark: SparkSession, root: str) -> DataFrame | None:
    """Commit records under ``root`` (one row per committed version), or None."""
    try:
        return spark.read.schema(
            "version string, location string, tables array<string>, committed_at timestamp"
        ).json(
            f"{root.rstrip('/')}/commits/*/*"
        )
    except AnalysisException:
        return None


def latest_version(spark: SparkSession, root: str, table: str | None = None) -> str | None:
    """The version committed last, whatever its name; with ``table``, the last one that holds it."""
    commits = committed_versions(spark, root)
    if commits is None:
        return None
    if table is not None:
        commits = commits.filter(F.array_contains("tables", table))
    row = commits.agg(F.max(F.struct("committed_at", "version")).alias("last")).first()
    return row["last"]["version"] if row and row["last"] else None


# Commit records never change once written, so locations resolved or written
# by this process are remembered instead of re-reading the commit folder.
_KNOWN_LOCATIONS: dict[tuple[str, str], str] = {}


def _location(spark: SparkSession, root: str, version: str) -> str | None:
    known = _KNOWN_LOCATIONS.get((root.rstrip("/"), version))
    if known is not None:
        return known
    commits = committed_versions(spark, root)
    if commits is None:
        return None
    row = commits.filter(F.col("version") == version).agg(F.max("location").alias("location")).first()
    if row is None or row["location"] is None:
        return None
    _KNOWN_LOCATIONS[(root.rstrip("/"), version)] = row["location"]
    return row["location"]


TableSource = DataFrame | Callable[[dict[str, DataFrame]], DataFrame]


def publish(
    spark: SparkSession,
    root: str,
    tables: dict[str, TableSource],
    version: str | None = None,
    partition_by: dict[str, list[str]] | None = None,
) -> str:
    """Write ``tables`` as one new version under ``root`` and commit it.

    Tables are written in the given order.  A table may be given as a
    function of the tables written before it in this attempt (each read back
    from its files), so a table that several others are derived from is
    computed once, and the later tables start from stored files rather than
    from its lineage.

    Passing the same ``version`` again after a failure writes a fresh attempt
    of that still uncommitted version; an already committed version is left
    untouched and returned, which makes a rerun of the same batch a no-op.
    """
    root = root.rstrip("/")
    version = version or new_version_id()
    if _location(spark, root, version) is not None:
        return version
    attempt = uuid.uuid4().hex
    location = f"{root}/versions/{version}/{attempt}"
    written: dict[str, DataFrame] = {}
    for name, source in tables.items():
        df = source(dict(written)) if callable(source) else source
        writer = df.write.mode("errorifexists")
        if partition_by and name in partition_by:
            writer = writer.partitionBy(*partition_by[name])
        writer.parquet(f"{location}/{name}")
        written[name] = spark.read.parquet(f"{location}/{name}")
    record = spark.createDataFrame(
        [(version, location, sorted(tables))], "version string, location string, tables array<string>"
    ).withColumn("committed_at", F.current_timestamp())
    record.coalesce(1).write.mode("errorifexists").json(f"{root}/commits/{version}/{attempt}")
    _KNOWN_LOCATIONS[(root, version)] = location
    return version


def read_published(spark: SparkSession, root: str, table: str, version: str | None = None) -> DataFrame:
    """Read ``table`` from the given committed version, or from the newest one that holds it."""
    version = version or latest_version(spark, root, table)
    location = None if version is None else _location(spark, root, version)
    if location is None:
        raise FileNotFoundError(f"no committed version under {root}")
    return spark.read.parquet(f"{location}/{table}")


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` and return a DataFrame reading it back.

    Cuts lineage the way a reliable checkpoint does: the written files live in
    shared storage, so a lost executor does not force recomputation.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)
