"""Reading the corpus tables and storing intermediate results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopspark.sources import store
from shopspark.sources.tables import table_path

# Words are runs of anything but space, tab, line feed, vertical tab, form feed and carriage return.
WORD_BREAK = r"[\x20\x09-\x0D]+"


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan ``{root}/{name}.parquet``."""
    return spark.read.parquet(table_path(root, name))


def save(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a fresh folder under the cluster's shared
    ``spark.checkpoint.dir`` and read it back, which cuts its lineage."""
    return store.materialize(df, store.work_root(df.sparkSession, job))


def carried(df: DataFrame, *columns: str) -> DataFrame:
    """The rows of ``df`` as the struct ``row``, beside copies of the named
    columns.  ``select("row.*")`` gives them back, so no input column can clash
    with those that an operator adds."""
    return df.select(F.struct("*").alias("row"), *columns)


def word_count(text: str | Column) -> Column:
    """Number of words in a text; 0 for null."""
    column = F.col(text) if isinstance(text, str) else text
    words = F.array_remove(F.split(column, WORD_BREAK), "")
    return F.coalesce(F.size(words).cast("long"), F.lit(0).cast("long"))
