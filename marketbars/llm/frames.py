"""Small DataFrame helpers shared by the text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from marketbars.session import shared_dir
from marketbars.sources.tables import settings

LONG_MAX = 2**63 - 1
DROP_SHUFFLES = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}


def kept(df: DataFrame) -> DataFrame:
    """`df` computed once and stored in the shared checkpoint folder, so lost executors cost no recomputation.

    Nothing reads the shuffle files of its computation again, so they go at once.  Else
    those of all steps of an operator would lie on the executors' disks together.
    """
    spark = df.sparkSession
    folder = shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)
    with settings(spark, DROP_SHUFFLES):
        return df.select("*").checkpoint()  # Spark settles this for each new DataFrame


def spread_if_small(df: DataFrame, most_rows: int = 100_000) -> DataFrame:
    """`df` stored and, if it has few rows, marked to be copied to every task instead of shuffling what it is joined with."""
    df = kept(df)
    return F.broadcast(df) if df.count() <= most_rows else df


def shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def whole_text(name: str = "text") -> Column:
    """The text column with null read as the empty text."""
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def word_count(text: Column) -> Column:
    """How many runs of characters other than space, tab and line breaks a text has."""
    return F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def hashed_share(*columns: Column) -> Column:
    """A number from 0 up to 1 that depends only on the given values."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / F.lit(float(2**53))
