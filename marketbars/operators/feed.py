"""Batch operators on the live feed of bar snapshots.

A feed row is the state of one symbol's bar for one day at `received_at`;
later updates supersede earlier ones, ties going to the larger update_id.  The
feed is delivered at least once, so an update_id may repeat (as a whole-row
copy).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from marketbars.functions.dates import calendar_date

FEED_COLUMNS = (
    "stockcode", "date", "open", "high", "low", "close", "adjclose", "volume", "received_at", "update_id",
)


def recency(received_at: str = "received_at", update_id: str = "update_id") -> Column:
    """The ordering that decides which update of a bar is current."""
    return F.struct(F.col(received_at), F.col(update_id))


def latest_bars(updates: DataFrame, key: tuple[str, ...] = ("stockcode", "date")) -> DataFrame:
    """The current update of each (stockcode, date): latest received_at, then larger update_id.

    `max_by` is an aggregate with a partial step, so each task forwards only
    its own latest update per key; a busy symbol-day never gathers all of its
    updates into one task.  Repeats and arrival order cannot change the pick.
    """
    cols = [c for c in updates.columns]
    return (
        updates.groupBy(*key)
        .agg(F.max_by(F.struct(*[F.col(c) for c in cols]), recency()).alias("bar"))
        .select("bar.*")
    )


def dedupe_updates(updates: DataFrame) -> DataFrame:
    """Each update once: repeated deliveries share update_id and are whole-row copies."""
    return updates.dropDuplicates(["update_id"])


def utc_date(ts: str | Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(86_400_000_000)).cast("int"))


def late_updates(updates: DataFrame) -> DataFrame:
    """Updates received on a later UTC day than their trading day, once per update_id.

    Output (update_id, stockcode, date, received_at, days_late), days_late >= 1.
    Late rows are selected before repeats are removed, so only they are
    shuffled; a repeated delivery is a whole-row copy, so a hash `distinct`
    over the reported columns keeps one row per update.
    """
    days = F.datediff(utc_date("received_at"), calendar_date("date"))
    return (
        updates.select("update_id", "stockcode", "date", "received_at", days.cast("int").alias("days_late"))
        .where(F.col("days_late") >= 1)
        .distinct()
    )


def bar_changes(updates: DataFrame) -> DataFrame:
    """(stockcode, date, revisions, close_change): how often the feed revised each bar and how far its close moved.

    Repeated deliveries are removed first.  The change runs from the first non-null
    close to the last; it is null when no update has one.
    """
    once = updates.select("stockcode", "date", "update_id", "received_at", F.col("close").cast("double").alias("close")).distinct()
    with_close = F.when(F.col("close").isNotNull(), recency())
    return once.groupBy("stockcode", "date").agg(
        (F.count(F.lit(1)) - 1).alias("revisions"),
        (F.max_by("close", with_close) - F.min_by("close", with_close)).alias("close_change"),
    )


def half_hour_bars(updates: DataFrame) -> DataFrame:
    """(stockcode, bar_start, open, high, low, close, updates) from the closes that arrived in each half hour, UTC.

    Updates without a close and corrections of earlier days do not count.  Open and
    close are the first and last by received_at, ties ordered by update_id.  Repeated
    deliveries count once: they fall into the same half hour, which knows its update ids.
    """
    counting = F.col("close").isNotNull() & (calendar_date("date") == utc_date("received_at"))
    start = F.timestamp_seconds(F.floor(F.unix_micros("received_at") / 1_800_000_000) * 1800)
    without_id = F.max(F.col("update_id").isNull().cast("long"))
    return updates.where(counting).groupBy("stockcode", start.alias("bar_start")).agg(
        F.min_by("close", recency()).alias("open"), F.max("close").alias("high"), F.min("close").alias("low"),
        F.max_by("close", recency()).alias("close"), (F.size(F.collect_set("update_id")) + without_id).alias("updates"),
    )
