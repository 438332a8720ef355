"""Schemas of the bar data in its raw, merged, stored and summarised forms."""

from pyspark.sql import types as T

PRICE_COLUMNS = ("open", "high", "low", "close", "adjclose")

# A delivered CSV file, bound by position: the header names are never trusted.
RAW_BARS = T.StructType(
    [T.StructField("date", T.StringType())]
    + [T.StructField(c, T.FloatType()) for c in PRICE_COLUMNS]
    + [T.StructField("volume", T.IntegerType())]
)

# Raw bars tagged with the symbol of the file they came from (the merged dataset).
TAGGED_BARS = T.StructType(RAW_BARS.fields + [T.StructField("stockcode", T.StringType())])

# The price table: prices widened to double, partitioned by stockcode.
PRICE_TABLE = T.StructType(
    [T.StructField("date", T.StringType())]
    + [T.StructField(c, T.DoubleType()) for c in PRICE_COLUMNS]
    + [T.StructField("volume", T.IntegerType()), T.StructField("stockcode", T.StringType())]
)

# Current bars of the feed, partitioned by a group of symbols (`functions.symbols.symbol_group`)
# and the calendar year, so that refreshing a symbol-year's mean reads and rewrites one year
# of few symbols.  A folder for each symbol and year would hold one very small file.
GROUP_AND_YEAR = [T.StructField("symbol_group", T.IntegerType()), T.StructField("year", T.IntegerType())]
CURRENT_BARS = T.StructType(PRICE_TABLE.fields + GROUP_AND_YEAR)
CURRENT_BARS_PARTITIONS = ("symbol_group", "year")

# The yearly summary table, also partitioned by stockcode.
SUMMARY = T.StructType(
    [
        T.StructField("year", T.IntegerType()),
        T.StructField("average_adj_close_price", T.DoubleType()),
        T.StructField("stockcode", T.StringType()),
    ]
)

# Each symbol's return, volatility and deepest fall per year, partitioned by stockcode.
PERFORMANCE = T.StructType(
    [T.StructField("year", T.IntegerType()), T.StructField("days", T.LongType())]
    + [T.StructField(c, T.DoubleType()) for c in ("total_return", "volatility", "max_drawdown")]
    + [T.StructField("stockcode", T.StringType())]
)

# Half-hourly bars made from the feed, partitioned by stockcode.
INTRADAY_BARS = T.StructType(
    [T.StructField("bar_start", T.TimestampType())]
    + [T.StructField(c, T.FloatType()) for c in ("open", "high", "low", "close")]
    + [T.StructField("updates", T.LongType()), T.StructField("stockcode", T.StringType())]
)

# Every state of a feed bar and when it held, partitioned by stockcode.
BAR_HISTORY = T.StructType(
    [T.StructField("date", T.StringType())]
    + [T.StructField(c, T.FloatType()) for c in PRICE_COLUMNS]
    + [T.StructField("volume", T.LongType()), T.StructField("valid_from", T.TimestampType()), T.StructField("valid_to", T.TimestampType())]
    + [T.StructField("stockcode", T.StringType())]
)

# Mergeable summaries of a symbol's prices in a year, partitioned by stockcode.
PRICE_SKETCHES = T.StructType(
    [T.StructField("year", T.IntegerType()), T.StructField("prices", T.LongType())]
    + [T.StructField("sketch", T.BinaryType()), T.StructField("stockcode", T.StringType())]
)

# Correlation of the daily returns of two symbols, partitioned by the first of them.
CORRELATIONS = T.StructType(
    [T.StructField("days", T.LongType()), T.StructField("correlation", T.DoubleType())]
    + [T.StructField("stockcode_b", T.StringType()), T.StructField("stockcode_a", T.StringType())]
)

# Each symbol's daily price beside its moving averages, partitioned by stockcode.
TRENDS = T.StructType(
    [T.StructField("date", T.StringType())]
    + [T.StructField(c, T.DoubleType()) for c in ("price", "average_50", "average_200")]
    + [T.StructField("signal", T.StringType()), T.StructField("stockcode", T.StringType())]
)

# Stock splits found in unadjusted prices.  A symbol has few, so a folder holds those of a group of symbols.
SPLITS = T.StructType(
    [T.StructField("date", T.StringType()), T.StructField("ratio", T.DoubleType())]
    + [T.StructField("stockcode", T.StringType()), T.StructField("symbol_group", T.IntegerType())]
)

# Sum and count of the adjusted closes valid for each symbol and date, partitioned like the current bars.
DAY_TOTALS = T.StructType(
    [T.StructField("date", T.StringType()), T.StructField("adj_sum", T.DoubleType()), T.StructField("adj_count", T.LongType())]
    + [T.StructField("stockcode", T.StringType()), *GROUP_AND_YEAR]
)

# The live feed of bar snapshots.
BAR_UPDATES = T.StructType(
    [
        T.StructField("update_id", T.LongType()),
        T.StructField("stockcode", T.StringType()),
        T.StructField("date", T.StringType()),
    ]
    + [T.StructField(c, T.FloatType()) for c in PRICE_COLUMNS]
    + [T.StructField("volume", T.LongType()), T.StructField("received_at", T.TimestampType())]
)

# Delivered files as lines of text, the form a line-oriented feed delivers them in.
BAR_LINES = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

PARTITION_COLUMN = "stockcode"


def ddl(schema: T.StructType) -> str:
    """Column list of a schema as SQL DDL, e.g. for CREATE TABLE."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString().upper()}" for f in schema.fields)
