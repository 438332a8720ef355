"""The yearly mean adjusted close and its ordering.

The mean is per row (not volume weighted, not rounded), skips null prices and
yields null for a group with none; bars whose date is not a date form a group
with a null year.  Every symbol is computed in one aggregate: Spark computes a
partial (sum, count) per task before the shuffle, so a symbol holding a third
of all rows still sends one small record per task and year.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from marketbars.functions.dates import calendar_date, year_of_date
from marketbars.functions.symbols import symbol_group

MEAN_COLUMN = "average_adj_close_price"


def avg_by_year(bars: DataFrame) -> DataFrame:
    """(year, average_adj_close_price) over all bars, symbols ignored."""
    return (
        bars.select(year_of_date("date").alias("year"), F.col("adjclose").cast("double").alias("adjclose"))
        .groupBy("year")
        .agg(F.avg("adjclose").alias(MEAN_COLUMN))
    )


def yearly_avg_price(bars: DataFrame) -> DataFrame:
    """(year, average_adj_close_price, stockcode): every symbol's yearly means in one pass."""
    return (
        bars.select(
            "stockcode",
            year_of_date("date").alias("year"),
            F.col("adjclose").cast("double").alias("adjclose"),
        )
        .groupBy("stockcode", "year")
        .agg(F.avg("adjclose").alias(MEAN_COLUMN))
        .select("year", MEAN_COLUMN, "stockcode")
    )


def monthly_avg_price(bars: DataFrame) -> DataFrame:
    """(year, month, average_adj_close_price, stockcode): the yearly mean's finer grain, by the same rules."""
    day = calendar_date("date")
    return (
        bars.select("stockcode", F.year(day).alias("year"), F.month(day).alias("month"), F.col("adjclose").cast("double").alias("adjclose"))
        .groupBy("stockcode", "year", "month")
        .agg(F.avg("adjclose").alias(MEAN_COLUMN))
        .select("year", "month", MEAN_COLUMN, "stockcode")
    )


def yearly_sums(bars: DataFrame) -> DataFrame:
    """Per symbol and year, the sum and count of non-null adjusted closes.

    The additive form of the mean: sums and counts of disjoint row sets add up,
    which is what incremental and streaming refreshes need.
    """
    return (
        bars.select("stockcode", year_of_date("date").alias("year"), F.col("adjclose").cast("double").alias("adjclose"))
        .groupBy("stockcode", "year")
        .agg(F.sum("adjclose").alias("adj_sum"), F.count("adjclose").alias("adj_count"))
    )


def day_totals(bars: DataFrame) -> DataFrame:
    """Sum and count of the non-null adjusted closes of each symbol and date, with the symbol's group and the date's year."""
    price = F.col("adjclose").cast("double")
    totals = bars.groupBy("stockcode", "date").agg(F.sum(price).alias("adj_sum"), F.count("adjclose").alias("adj_count"))
    return totals.select("date", "adj_sum", "adj_count", "stockcode", symbol_group("stockcode").alias("symbol_group"), year_of_date("date").alias("year"))


def total_by_year(totals: DataFrame) -> DataFrame:
    """`yearly_sums` of the bars that `day_totals` summed."""
    return totals.groupBy("stockcode", "year").agg(F.sum("adj_sum").alias("adj_sum"), F.sum("adj_count").alias("adj_count"))


def mean_of_sums(sums: DataFrame) -> DataFrame:
    """Summary rows from `yearly_sums`-shaped rows (null mean where the count is 0)."""
    return sums.select(
        "year",
        F.when(F.col("adj_count") > 0, F.col("adj_sum") / F.col("adj_count")).alias(MEAN_COLUMN),
        "stockcode",
    )


def sort_by_year(summary: DataFrame) -> DataFrame:
    """Order summary rows by symbol, then year ascending with the null year first."""
    keys = [F.col("stockcode").asc_nulls_first()] if "stockcode" in summary.columns else []
    return summary.orderBy(*keys, F.col("year").asc_nulls_first())


def weekly_bars(bars: DataFrame) -> DataFrame:
    """One bar per symbol and week (Monday to Sunday), in the price table's columns.

    Repeated and restated rows of a day are first merged into one: the least low and
    the greatest of every other value.  `date` is the week's Monday.  A value is null
    when every day of the week lacks it; bars whose date is not a date are left out.
    """
    day = calendar_date("date")
    greatest = [F.max(c).alias(c) for c in ("open", "high", "close", "adjclose", "volume")]
    days = bars.withColumn("day", day).where("day IS NOT NULL").groupBy("stockcode", "day").agg(F.min("low").alias("low"), *greatest)

    def when_known(column: str):
        return F.when(F.col(column).isNotNull(), F.col("day"))

    weeks = days.groupBy("stockcode", F.trunc("day", "week").alias("monday")).agg(
        F.min_by("open", when_known("open")).alias("open"), F.max("high").alias("high"), F.min("low").alias("low"),
        F.max_by("close", when_known("close")).alias("close"), F.max_by("adjclose", when_known("adjclose")).alias("adjclose"),
        F.sum("volume").alias("volume"),
    )
    return weeks.select(F.col("monday").cast("string").alias("date"), "open", "high", "low", "close", "adjclose", "volume", "stockcode")


def yearly_performance(bars: DataFrame) -> DataFrame:
    """(stockcode, year, days, total_return, volatility, max_drawdown) from adjusted closes above zero.

    A day's price is its greatest adjusted close.  Returns run from the previous priced
    day, also across a year's start.  The windows hold one symbol's days after repeats
    are merged, so the calendar bounds them however many rows a symbol has.
    """
    prices = (
        bars.select("stockcode", calendar_date("date").alias("day"), "adjclose")
        .where("day IS NOT NULL AND adjclose > 0")
        .groupBy("stockcode", "day").agg(F.max("adjclose").alias("price"))
        .withColumn("year", F.year("day"))
    )
    history = Window.partitionBy("stockcode").orderBy("day")
    this_year = Window.partitionBy("stockcode", "year").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    moves = prices.withColumn("before", F.lag("price").over(history)).withColumn("peak", F.max("price").over(this_year))
    base = F.coalesce(F.min_by("before", "day"), F.min_by("price", "day"))
    return moves.groupBy("stockcode", "year").agg(
        F.count(F.lit(1)).alias("days"),
        (F.max_by("price", "day") / base - 1).alias("total_return"),
        F.stddev_samp(F.col("price") / F.col("before") - 1).alias("volatility"),
        F.max((F.col("peak") - F.col("price")) / F.col("peak")).alias("max_drawdown"),
    )
