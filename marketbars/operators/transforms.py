"""Row-level operators: symbol filters, projections, tagging, widening, unions.

None of these shuffles.  Each is a projection or a filter that Catalyst folds
into the scan below it, so a symbol filter on the price table prunes its
partitions and a two-column projection reads two columns.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F, types as T

from marketbars.functions.dates import year_of_date
from marketbars.schemas import PRICE_TABLE

Symbols = DataFrame | Iterable[str] | None


def requested_symbols(requests: DataFrame, column: str = "stockcode") -> DataFrame:
    """Distinct non-null symbols of a request list, exactly as typed.

    No trimming or case folding: ' QVZ ' and 'qvz' stay what they are, so they
    later match nothing unless a symbol is spelled that way.
    """
    symbol = F.col("stockcode")
    # The length test holds for every non-null symbol.  Spark's dynamic partition
    # pruning only counts comparison filters as selective, so it lets a request
    # list prune the partitions of a symbol-partitioned table at run time.
    return requests.select(F.col(column).alias("stockcode")).where(symbol.isNotNull() & (F.length(symbol) >= 0)).distinct()


def filter_symbols(rows: DataFrame, symbols: Symbols, column: str = "stockcode") -> DataFrame:
    """Rows whose symbol equals one of `symbols` exactly; `None` keeps every row.

    A list becomes an IN filter that reaches the scan (and prunes partitions of
    a table partitioned by symbol).  A DataFrame of symbols becomes a left semi
    join, so repeated requests never multiply rows and repeated rows stay
    repeated.  Spark broadcasts the request side only when its measured size is
    below the broadcast threshold; otherwise both sides are shuffled.
    """
    if symbols is None:
        return rows
    if isinstance(symbols, DataFrame):
        wanted = requested_symbols(symbols, symbols.columns[0] if column not in symbols.columns else column)
        return rows.join(wanted.withColumnRenamed("stockcode", column), on=column, how="left_semi").select(*rows.columns)
    values = sorted({s for s in symbols if s is not None})
    return rows.where(F.col(column).isin(values))


def project_year_price(bars: DataFrame) -> DataFrame:
    """Reduce bars to (year INT, adjclose DOUBLE), one row per bar."""
    return bars.select(year_of_date("date").alias("year"), F.col("adjclose").cast("double").alias("adjclose"))


def tag_symbol(rows: DataFrame, symbol: str | Column, column: str = "stockcode") -> DataFrame:
    """Append the symbol as a trailing column: a literal, or an expression such as a file's name."""
    value = symbol if isinstance(symbol, Column) else F.lit(symbol)
    return rows.withColumn(column, value.cast("string"))


def rename_column(rows: DataFrame, old: str, new: str) -> DataFrame:
    """Give a column its published name; the old name disappears."""
    return rows.withColumnRenamed(old, new)


def widen_prices(bars: DataFrame) -> DataFrame:
    """Bars in the price table's column order with float prices widened to double.

    float -> double is exact (10.1f becomes 10.100000381469727).  A volume
    that does not fit a 32-bit int becomes null instead of failing.
    """
    return conform(bars, PRICE_TABLE)


def conform(rows: DataFrame, schema: T.StructType) -> DataFrame:
    """Select `schema`'s columns by name, in its order, cast to its types.

    Casts are `try_cast`, so a narrowing that does not fit gives null rather
    than an error; widening casts are exact.  A missing column is an error.
    """
    present = {c.lower(): c for c in rows.columns}
    missing = [f.name for f in schema.fields if f.name.lower() not in present]
    if missing:
        raise ValueError(f"columns missing from the input: {missing}")
    cols = []
    for f in schema.fields:
        src = rows[present[f.name.lower()]]
        cols.append((src if rows.schema[present[f.name.lower()]].dataType == f.dataType else src.try_cast(f.dataType)).alias(f.name))
    return rows.select(*cols)


def union_all(*frames: DataFrame) -> DataFrame:
    """Concatenate bar sets, columns matched by name, duplicates kept.

    Every input is first conformed to the first input's schema, so a float
    batch joins a double table with its prices widened.
    """
    if not frames:
        raise ValueError("union_all needs at least one DataFrame")
    first = frames[0]
    rest = [conform(f, first.schema) for f in frames[1:]]
    return reduce(lambda a, b: a.unionByName(b), rest, first)
