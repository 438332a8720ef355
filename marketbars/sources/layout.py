"""A copy of the price table laid out by symbol and date together.

A table partitioned by symbol answers "these symbols" from few files but reads all of
them for "these days".  Here rows are ordered along a curve that alternates between
the two, so each file holds a short range of symbols and a short range of days, and
the least and greatest values kept with every file tell Spark which ones to skip.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from marketbars.functions.dates import calendar_date

RANGES = 64  # of symbols, and as many of days
BITS = 7  # of a position on the curve


def _position(value: Column, bounds: list[int]) -> Column:
    """A value's place among equally filled ranges.

    A value that fills whole ranges alone is a bound several times over; counting the
    bounds below it and those up to it gives it a place of its own.  The bounds are
    halved at each comparison, so a row needs few of them.
    """
    distinct = sorted(set(bounds))
    below = [sum(b < d for b in bounds) for d in distinct] + [len(bounds)]

    def among(low: int, high: int) -> Column:
        if low == high:
            return F.lit(2 * below[low])
        middle = (low + high) // 2
        bound = F.lit(distinct[middle])
        return F.when(value < bound, among(low, middle)).when(value == bound, below[middle] + below[middle + 1]).otherwise(among(middle + 1, high))

    return F.when(value.isNull(), 0).otherwise(among(0, len(distinct)))


def _interleaved(first: Column, second: Column) -> Column:
    place = F.lit(0)
    for bit in range(BITS):
        for k, position in enumerate((first, second)):
            one = F.shiftright(position, bit).bitwiseAND(F.lit(1))
            place = place.bitwiseOR(F.shiftleft(one, 2 * bit + k))
    return place


def write_clustered(prices: DataFrame, path: str, files: int) -> None:
    """Write the rows unchanged to about `files` Parquet files, replacing what the folder held.

    The ranges hold equally many rows each, from approximate quantiles, so a symbol
    with very many rows is spread over many files by its days.  Rows with a null or
    impossible date lie together.
    """
    code = F.conv(F.rpad(F.substr(F.hex("stockcode"), F.lit(1), F.lit(12)), 12, "0"), 16, 10).cast("long")  # in the order of the symbols
    day = F.coalesce(F.unix_date(calendar_date("date")), F.lit(-(10**6))).cast("long")
    shares = [k / RANGES for k in range(1, RANGES)]
    placed = prices.withColumns({"_code": code, "_day": day})
    codes, days = placed.agg(F.percentile_approx("_code", shares), F.percentile_approx("_day", shares)).first()
    placed = placed.withColumns({"_code": _position(F.col("_code"), codes or []), "_day": _position(F.col("_day"), days or [])})
    ordered = placed.withColumn("_place", _interleaved(F.col("_code"), F.col("_day"))).drop("_code", "_day")
    order = ["_place", "stockcode", "date"]
    ordered.repartitionByRange(files, *order).sortWithinPartitions(*order).drop("_place").write.mode("overwrite").parquet(path)
