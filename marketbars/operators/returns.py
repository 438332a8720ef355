"""Daily prices and what follows from them: trends, correlations of symbols, and stock splits the prices were never adjusted for."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

from marketbars.functions.dates import calendar_date
from marketbars.schemas import PRICE_COLUMNS

MIN_COMMON_DAYS = 20
LEAST_DEVIATION = 1e-6  # returns that vary less have no correlation
SYMBOLS_IN_BLOCK = 512  # every history is sent once for each block
BLOCKS = 8  # at least, of 64 symbols or more, so that few symbols keep several tasks busy

# New shares for one old share; merged shares have the inverse ratios.
SHARES = (2, 3, 4, 5, 10, 20)
SPLIT_TOLERANCE = 1.2


def daily_prices(bars: DataFrame, column: str) -> DataFrame:
    """(stockcode, day, price, before): each symbol-day's greatest finite price above zero, and the one before it.

    Rows of a day are merged before the ordered pass, so the calendar bounds a pass
    however many rows a busy symbol has.
    """
    price = F.col(column).cast("double")
    days = (
        bars.select("stockcode", calendar_date("date").alias("day"), price.alias("price"))
        .where("day IS NOT NULL AND price > 0 AND price < double('infinity')")
        .groupBy("stockcode", "day").agg(F.max("price").alias("price"))
    )
    return days.withColumn("before", F.lag("price").over(Window.partitionBy("stockcode").orderBy("day")))


def moving_averages(bars: DataFrame) -> DataFrame:
    """(date, price, average_50, average_200, signal, stockcode) for every symbol and day with a price.

    The averages cover the symbol's last 50 and 200 priced days and are null while it
    has fewer.  `signal` is 'up' or 'down' on the days on which the short average
    crosses the long one; it is above when it exceeds it by more than a millionth.
    """
    in_time = Window.partitionBy("stockcode").orderBy("day")

    def average(days: int) -> Column:
        last = in_time.rowsBetween(1 - days, Window.currentRow)
        return F.when(F.count("price").over(last) == days, F.avg("price").over(last))

    rows = daily_prices(bars, "adjclose").withColumns({"average_50": average(50), "average_200": average(200)})
    rows = rows.withColumn("above", F.col("average_50") - F.col("average_200") > F.col("average_200") * 1e-6)
    rows = rows.withColumn("was", F.lag("above").over(in_time))
    signal = F.when(F.col("above") & ~F.col("was"), "up").when(~F.col("above") & F.col("was"), "down")
    return rows.select(F.col("day").cast("string").alias("date"), "price", "average_50", "average_200", signal.alias("signal"), "stockcode")


def return_histories(bars: DataFrame) -> DataFrame:
    """(stockcode, days, moves): every symbol's daily returns in one row, for symbols with enough of them to correlate."""
    moves = daily_prices(bars, "adjclose").where("before IS NOT NULL")
    one = F.struct(F.unix_date("day").alias("day"), (F.col("price") / F.col("before") - 1).alias("move"))
    rows = moves.groupBy("stockcode").agg(F.sort_array(F.collect_list(one)).alias("history"))
    return rows.where(F.size("history") >= MIN_COMMON_DAYS).select("stockcode", F.col("history.day").alias("days"), F.col("history.move").alias("moves"))


def blocks_of(symbols: int) -> int:
    return max(1, -(-symbols // SYMBOLS_IN_BLOCK), min(BLOCKS, symbols // 64))


def return_correlations(histories: DataFrame, symbols: int) -> DataFrame:
    """(days, correlation, stockcode_a, stockcode_b) of every pair of symbols with enough common days.

    `histories` comes from `return_histories` and holds about `symbols` rows.  Symbols
    are dealt into blocks, and each pair of blocks is one task's matrix product, so
    rows of different symbols are never joined and a task's memory depends neither on
    the number of symbols nor on the number of price rows.
    """
    blocks = blocks_of(symbols)
    dealt = histories.withColumn("block", F.pmod(F.xxhash64("stockcode"), F.lit(blocks)).cast("int"))
    met = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    met = met.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")}).drop("other")
    schema = "days long, correlation double, stockcode_a string, stockcode_b string"
    return met.groupBy("low", "high").applyInPandas(_correlate_blocks, schema)


def _correlate_blocks(rows: pd.DataFrame) -> pd.DataFrame:
    calendar = np.unique(np.concatenate(rows["days"].to_list()))
    known, moves = np.zeros((2, len(rows), len(calendar)))
    for k, (days, values) in enumerate(zip(rows["days"], rows["moves"])):
        at = np.searchsorted(calendar, days)
        known[k, at] = 1
        moves[k, at] = values - np.median(values)  # a shift changes no correlation and keeps the sums exact
    names, block = rows["stockcode"].to_numpy(), rows["block"].to_numpy()
    a, b = np.flatnonzero(block == rows["low"].iloc[0]), np.flatnonzero(block == rows["high"].iloc[0])
    n = known[a] @ known[b].T
    mean_a, mean_b = (moves[a] @ known[b].T / np.maximum(n, 1), known[a] @ moves[b].T / np.maximum(n, 1))
    var_a = moves[a] ** 2 @ known[b].T / np.maximum(n, 1) - mean_a**2
    var_b = known[a] @ (moves[b] ** 2).T / np.maximum(n, 1) - mean_b**2
    both = moves[a] @ moves[b].T / np.maximum(n, 1) - mean_a * mean_b
    varied = np.minimum(var_a, var_b) >= LEAST_DEVIATION**2
    found = np.where(varied, both / np.sqrt(np.where(varied, var_a * var_b, 1)), np.nan)
    one_block = rows["low"].iloc[0] == rows["high"].iloc[0]
    i, j = np.nonzero((n >= MIN_COMMON_DAYS) & ((names[a][:, None] < names[b]) if one_block else True))
    first, second = names[a][i], names[b][j]
    swap = first > second
    return pd.DataFrame({
        "days": n[i, j].astype("int64"), "correlation": pd.array(found[i, j]).astype("Float64") if len(i) else np.empty(0),
        "stockcode_a": np.where(swap, second, first), "stockcode_b": np.where(swap, first, second),
    })


def unadjusted_splits(bars: DataFrame) -> DataFrame:
    """(date, ratio, stockcode): the days on which a symbol's close jumps by the ratio of a usual stock split.

    `date` is the first day at the new level and `ratio` the number of new shares for
    one old share, below 1 where shares were merged.
    """
    days = daily_prices(bars, "close").where("before IS NOT NULL").withColumn("jump", F.col("before") / F.col("price"))

    def near(ratio: float) -> Column:
        off = F.greatest(F.col("jump") / ratio, F.lit(ratio) / F.col("jump"))
        return F.struct(off.alias("off"), F.lit(ratio).alias("ratio"))

    nearest = F.array_min(F.array(*(near(r) for n in SHARES for r in (float(n), 1 / n))))
    found = days.withColumn("nearest", nearest).where(F.col("nearest.off") <= SPLIT_TOLERANCE)
    return found.select(F.col("day").cast("string").alias("date"), "nearest.ratio", "stockcode")


def adjusted_for_splits(bars: DataFrame, splits: DataFrame) -> DataFrame:
    """`bars` with the prices before each split divided by its ratio; rows without a valid date stay as they are."""
    one = F.struct(calendar_date("date").alias("day"), "ratio")
    by_symbol = splits.groupBy("stockcode").agg(F.sort_array(F.collect_list(one)).alias("_splits"))
    later = F.filter("_splits", lambda s: s["day"] > F.col("_day"))
    rows = bars.withColumn("_day", calendar_date("date")).join(by_symbol, "stockcode", "left")
    rows = rows.withColumn("_by", F.coalesce(F.aggregate(later, F.lit(1.0), lambda by, s: by * s["ratio"]), F.lit(1.0)))
    return rows.select(*((F.col(c) / F.col("_by")).alias(c) if c in PRICE_COLUMNS else F.col(c) for c in bars.columns))
