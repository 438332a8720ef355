"""Exact duplicates of whole texts, found with two passes over a Bloom filter.

The first pass sends only the hashes of texts to tasks that each own a range of
them, and keeps those met a second time in one filter of fixed size.  The second
pass asks that filter about every row: a "maybe" goes to the exact grouping, all
other rows are unique and pass straight through without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from marketbars.llm.bloom import FILTER_BYTES, may_be_in
from marketbars.llm.frames import kept, whole_text


def _hashed(df: DataFrame, id: str, text: str, normalise: Column | None) -> tuple[Column, ...]:
    value = whole_text(text) if normalise is None else F.coalesce(normalise, F.lit(""))
    return F.col(id).alias("_id"), F.sha2(value.cast("binary"), 256).alias("_sha"), F.xxhash64(value).alias("_hash")


def exact_duplicates(
    df: DataFrame, id: str = "doc_id", text: str = "text", normalise: Column | None = None, filter_bytes: int = FILTER_BYTES
) -> DataFrame:
    """(id, keep_id, group_size, kept, text_sha256) for every row of `df`, dropped ones included.

    Texts are equal when `normalise` (the text itself, unless given) is equal; null
    counts as empty.  Of equal texts the row with the largest id stays; rows that
    share that id too all count as kept, and a null id stays only where its whole
    group has no other.  An empty table gives no rows.
    """
    rows = kept(df.select(*_hashed(df, id, text, normalise)))  # narrow: the texts are read once
    rows = kept(rows.withColumn("_maybe", may_be_in(rows, "_hash", True, filter_bytes)("_hash")))
    repeated = rows.where("_maybe")
    groups = repeated.groupBy("_sha").agg(F.max("_id").alias("_keep"), F.count("*").alias("_size"))
    met = repeated.join(groups, "_sha").select("_id", "_keep", "_size", "_sha")
    alone = rows.where("not _maybe").select("_id", F.col("_id").alias("_keep"), F.lit(1).cast("long").alias("_size"), "_sha")
    return alone.union(met).select(
        F.col("_id").alias(id),
        F.col("_keep").alias("keep_id"),
        F.col("_size").alias("group_size"),
        F.col("_id").eqNullSafe(F.col("_keep")).alias("kept"),
        F.col("_sha").alias("text_sha256"),
    )


def drop_exact_duplicates(
    df: DataFrame, id: str = "doc_id", text: str = "text", normalise: Column | None = None, filter_bytes: int = FILTER_BYTES
) -> DataFrame:
    """The rows of `df` that `exact_duplicates` keeps, with all their columns; repeats of a kept row go too.

    Only texts that may be repeated are shuffled, by text and id together, so that
    a text with very many copies is spread over all tasks.
    """
    columns = df.columns
    hashed = df.select("*", *_hashed(df, id, text, normalise))
    hashes = kept(hashed.select("_id", "_sha", "_hash"))
    maybe = may_be_in(hashes, "_hash", True, filter_bytes)("_hash")
    stays = hashes.where(maybe).groupBy("_sha").agg(F.max("_id").alias("_id"))
    rows = hashed.withColumn("_maybe", maybe)
    met = rows.where("_maybe").alias("r").join(
        stays.alias("s"), (F.col("r._sha") == F.col("s._sha")) & F.col("r._id").eqNullSafe(F.col("s._id")), "left_semi"
    )
    return rows.where("not _maybe").select(*columns).union(met.dropDuplicates(["_sha", "_id"]).select(*columns))
