"""Data-quality operators on bars: duplicates, conflicts, overlaps, bad lines.

All of them are aggregations with partial (map-side) combining, never
self-joins or per-group collections, so a symbol-day with many copies costs one
small record per task instead of pairs of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from marketbars.functions.dates import calendar_date
from marketbars.functions.symbols import symbol_of_path
from marketbars.operators.aggregates import MEAN_COLUMN, yearly_avg_price
from marketbars.operators.transforms import requested_symbols, widen_prices

KEY = ("stockcode", "date")


def dedupe(rows: DataFrame) -> DataFrame:
    """One copy of each distinct row; nulls compare equal, differing rows all stay."""
    return rows.distinct()


def _row_counts(rows: DataFrame, name: str) -> DataFrame:
    return rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias(name))


def _weekdays_before(day: Column) -> Column:
    """Mondays to Fridays from a fixed Monday up to the day before `day`, by arithmetic."""
    n = F.datediff(day, F.lit("1969-12-29").cast("date"))
    return 5 * F.floor(n / 7) + F.least(F.pmod(n, F.lit(7)), F.lit(5))


def symbol_coverage(bars: DataFrame) -> DataFrame:
    """(stockcode, first_day, last_day, bars, missing_weekdays) for every symbol.

    Repeated rows of one day are one bar, dates that are not real days count
    nowhere, and holidays count as missing weekdays.
    """
    days = bars.select("stockcode", calendar_date("date").alias("day")).distinct()
    found = days.groupBy("stockcode").agg(
        F.min("day").alias("first"), F.max("day").alias("last"), F.count("day").alias("bars"),
        F.count(F.when(F.dayofweek("day").between(2, 6), 1)).alias("on_weekdays"),
    )
    span = _weekdays_before(F.date_add("last", 1)) - _weekdays_before(F.col("first"))
    return found.select(
        "stockcode", F.col("first").cast("string").alias("first_day"), F.col("last").cast("string").alias("last_day"),
        "bars", F.coalesce(span - F.col("on_weekdays"), F.lit(0)).cast("long").alias("missing_weekdays"),
    )


def conflicting_bars(prices: DataFrame) -> DataFrame:
    """Symbol-days that hold more than one different bar.

    Output (stockcode, date, rows, versions): all rows of the symbol-day with
    repeats counted, and its number of distinct rows.  A null date is one
    symbol-day of its own; groups of exact copies only are not conflicts.
    """
    versions = _row_counts(prices, "n")
    return (
        versions.groupBy(*KEY)
        .agg(F.sum("n").cast("bigint").alias("rows"), F.count(F.lit(1)).cast("bigint").alias("versions"))
        .where(F.col("versions") > 1)
        .select("stockcode", "date", "rows", "versions")
    )


def overlapping_bars(table: DataFrame, batch: DataFrame) -> DataFrame:
    """Symbol-days (non-null date) that a batch shares with the price table.

    Output (stockcode, date, table_rows, batch_rows, same): the row counts on
    each side with repeats, and whether both sides hold the same set of
    distinct rows once the batch's prices are widened to double.

    Only table rows of the batch's symbol-days take part: a semi join on the
    batch's symbols prunes the table's partitions, a second one on its keys
    keeps the rows to compare, so the cost follows the batch, not the table.
    Both sides are then reduced to distinct rows with counts, unioned and
    reduced again: a distinct row seen on both sides carries both counts, so
    a symbol-day agrees exactly when each of its distinct rows is on both sides.
    """
    cols = table.columns
    incoming = widen_prices(batch).select(*cols).where(F.col("date").isNotNull())
    keys = incoming.select(*KEY).distinct()
    relevant = table.join(requested_symbols(keys), "stockcode", "left_semi").join(keys, list(KEY), "left_semi")
    t = _row_counts(relevant.select(*cols), "t_n").withColumn("b_n", F.lit(0).cast("bigint"))
    b = _row_counts(incoming, "b_n").withColumn("t_n", F.lit(0).cast("bigint")).select(*cols, "t_n", "b_n")
    both = t.unionByName(b).groupBy(*cols).agg(F.sum("t_n").alias("t_n"), F.sum("b_n").alias("b_n"))
    return (
        both.groupBy(*KEY)
        .agg(
            F.sum("t_n").cast("bigint").alias("table_rows"),
            F.sum("b_n").cast("bigint").alias("batch_rows"),
            F.min((F.col("t_n") > 0) & (F.col("b_n") > 0)).alias("same"),
        )
        .where((F.col("table_rows") > 0) & (F.col("batch_rows") > 0))
        .select("stockcode", "date", "table_rows", "batch_rows", "same")
    )


# Reasons a delivered line is quarantined, in the order they are tested.
FIELD_COUNT, BAD_DATE, BAD_PRICE, BAD_VOLUME = "field_count", "bad_date", "bad_price", "bad_volume"

_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
_INTEGER = r"^[+-]?[0-9]+$"
INT32_MIN, INT32_MAX = -(2**31), 2**31 - 1


def data_lines(lines: DataFrame) -> DataFrame:
    """Data lines of delivered files: header (line 1) and empty lines dropped, trailing CR removed."""
    text = F.regexp_replace("line", r"\r$", "")
    return lines.withColumn("line", text).where((F.col("line_no") != 1) & (F.col("line") != ""))


def line_reason(line: str = "line"):
    """The first reason a data line is bad, or null for a good line."""
    fields = F.split(F.col(line), ",", -1)
    price_ok = F.lit(True)
    for i in range(1, 6):
        price_ok = price_ok & fields.getItem(i).rlike(_DECIMAL)
    vol = fields.getItem(6)
    vol_num = vol.try_cast("decimal(38,0)")
    vol_ok = vol.rlike(_INTEGER) & vol_num.isNotNull() & vol_num.between(INT32_MIN, INT32_MAX)
    return (
        F.when(F.size(fields) != 7, F.lit(FIELD_COUNT))
        .when(calendar_date(fields.getItem(0)).isNull(), F.lit(BAD_DATE))
        .when(~price_ok, F.lit(BAD_PRICE))
        .when(~vol_ok, F.lit(BAD_VOLUME))
    )


def validate_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split delivered lines into (good data lines, quarantined lines with a reason).

    The quarantine has (file_name, line_no, stockcode, reason), one row per bad
    line; good lines keep (file_name, line_no, line) and continue to parsing.
    """
    checked = data_lines(lines).withColumn("reason", line_reason())
    good = checked.where(F.col("reason").isNull()).select("file_name", "line_no", "line")
    bad = checked.where(F.col("reason").isNotNull()).select(
        "file_name", F.col("line_no").cast("int").alias("line_no"), symbol_of_path("file_name").alias("stockcode"), "reason"
    )
    return good, bad


MISSING, ORPHAN, STALE, REPEATED = "missing", "orphan", "stale", "repeated"


def summary_audit(prices: DataFrame, summary: DataFrame, tolerance: float = 1e-6) -> DataFrame:
    """Symbol-years where a summary table disagrees with the prices, with the first problem that holds.

    Output (stockcode, year, problem, summary_rows, average_adj_close_price), the mean
    being the one the prices give now.  A summary mean is stale when it differs from
    that by more than `tolerance` of it.  The least and the greatest summary mean of a
    symbol-year tell whether any is stale, so repeats are never compared row by row.
    """
    fresh = yearly_avg_price(prices).select(F.col("stockcode").alias("s"), F.col("year").alias("y"), F.col(MEAN_COLUMN).alias("mean"), F.lit(True).alias("priced"))
    held = summary.groupBy("stockcode", "year").agg(
        F.count(F.lit(1)).alias("rows"), F.count(MEAN_COLUMN).alias("means"), F.min(MEAN_COLUMN).alias("least"), F.max(MEAN_COLUMN).alias("most")
    )
    both = fresh.join(held, (F.col("s") == held["stockcode"]) & F.col("y").eqNullSafe(held["year"]), "full_outer")
    apart = F.greatest(F.abs(F.col("least") - F.col("mean")), F.abs(F.col("most") - F.col("mean"))) > tolerance * F.abs("mean")
    stale = F.when(F.col("mean").isNull(), F.col("means") > 0).otherwise((F.col("means") < F.col("rows")) | apart)
    problem = (
        F.when(F.col("rows").isNull(), MISSING).when(F.col("priced").isNull(), ORPHAN).when(stale, STALE).when(F.col("rows") > 1, REPEATED)
    )
    return both.select(
        F.coalesce("s", "stockcode").alias("stockcode"), F.when(F.col("priced"), F.col("y")).otherwise(F.col("year")).alias("year"),
        problem.alias("problem"), F.coalesce("rows", F.lit(0)).cast("long").alias("summary_rows"), F.col("mean").alias(MEAN_COLUMN),
    ).where(F.col("problem").isNotNull())


def last_deliveries(good: DataFrame) -> DataFrame:
    """Of the good lines of each symbol and date, the one delivered last: by folder, then file, then line."""
    folder = F.regexp_replace("file_name", "/?[^/]*$", "")
    bar = [symbol_of_path("file_name").alias("_symbol"), F.substring_index("line", ",", 1).alias("_date")]
    last = F.max_by(F.struct("file_name", "line_no", "line"), F.struct(folder, "file_name", "line_no"))
    return good.groupBy(*bar).agg(last.alias("last")).select("last.*")
