"""Runnable queries over a folder of bar tables, one function per published query.

Each function takes a session and a folder holding the bar tables as Parquet
(`stock_prices`, `merged_bars`, `bar_updates`, `yearly_summaries`,
`symbol_requests`, `bar_lines`) and returns the query's result as a
DataFrame.  Queries that write (tables, reports, datasets) do their work in a
fresh folder under the session's shared checkpoint folder, with their own
table names, and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from marketbars.functions import dates
from marketbars.operators import aggregates, feed, history, quality, transforms
from marketbars.plans import jobs
from marketbars.schemas import CURRENT_BARS, CURRENT_BARS_PARTITIONS, DAY_TOTALS, INTRADAY_BARS, PERFORMANCE, PRICE_TABLE, SUMMARY, TRENDS
from marketbars.session import scratch_path, unique_name
from marketbars.sources import files, tables
from marketbars.streaming import sources as stream_sources


def source(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One of the bar tables in `folder`, stored as `<name>.parquet`."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def new_table(spark: SparkSession, prefix: str, schema=PRICE_TABLE) -> tuple[str, str]:
    """A new, empty symbol-partitioned table in the shared folder; returns (name, location)."""
    name, location = unique_name(prefix), scratch_path(spark, prefix)
    tables.create_table(spark, name, schema, location)
    return name, location


def load_table(spark: SparkSession, rows: DataFrame, prefix: str, schema=PRICE_TABLE) -> str:
    """A new symbol-partitioned table in the shared folder holding `rows`; returns its name."""
    name, _ = new_table(spark, prefix, schema)
    tables.append(rows, name)
    return name


# --- the flagship and its parts -------------------------------------------------------


def yearly_avg_price(spark: SparkSession, folder: str) -> DataFrame:
    """Every symbol's mean adjusted close per calendar year, in one pass over the prices."""
    return aggregates.yearly_avg_price(source(spark, folder, "stock_prices"))


def monthly_avg_price(spark: SparkSession, folder: str) -> DataFrame:
    """Every symbol's mean adjusted close per calendar month."""
    return aggregates.monthly_avg_price(source(spark, folder, "stock_prices"))


def symbol_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Which days the price table holds of each symbol, and how many weekdays it lacks in between."""
    return quality.symbol_coverage(source(spark, folder, "stock_prices"))


def weekly_bars(spark: SparkSession, folder: str) -> DataFrame:
    """The daily bars rolled up into one bar per symbol and week."""
    return aggregates.weekly_bars(source(spark, folder, "stock_prices"))


def yearly_performance_job(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly return, volatility and deepest fall of every symbol, read back from their table."""
    prices = load_table(spark, source(spark, folder, "stock_prices"), "prices")
    name, location = new_table(spark, "performance", PERFORMANCE)
    jobs.yearly_performance_job(spark, prices, name, location)
    return spark.table(name).select("stockcode", "year", "days", "total_return", "volatility", "max_drawdown")


def moving_averages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every symbol's 50-day and 200-day averages and the days on which they cross, read back from their table."""
    prices = load_table(spark, source(spark, folder, "stock_prices"), "prices")
    name, location = new_table(spark, "trends", TRENDS)
    jobs.moving_averages_job(spark, prices, name, location)
    return spark.table(name).select("stockcode", "date", "price", "average_50", "average_200", "signal")


def return_correlations_job(spark: SparkSession, folder: str) -> DataFrame:
    """Correlation of the daily returns of every pair of symbols, read back from their table."""
    prices = load_table(spark, source(spark, folder, "stock_prices"), "prices")
    name = unique_name("correlations")
    jobs.return_correlations_job(spark, prices, name, scratch_path(spark, "correlations"))
    return spark.table(name).select("stockcode_a", "stockcode_b", "days", "correlation")


def avg_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Mean adjusted close per year over all merged bars, symbols ignored."""
    return aggregates.avg_by_year(source(spark, folder, "merged_bars"))


def rename_column(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly mean over all prices, renamed from Spark's generated name to its published one."""
    projected = transforms.project_year_price(source(spark, folder, "stock_prices"))
    raw = projected.groupBy("year").agg({"adjclose": "avg"})
    return transforms.rename_column(raw, "avg(adjclose)", aggregates.MEAN_COLUMN)


def sort_by_year(spark: SparkSession, folder: str, symbol: str = "QVZ") -> DataFrame:
    """One symbol's yearly means ordered by year, null year first."""
    prices = transforms.filter_symbols(source(spark, folder, "stock_prices"), [symbol])
    return aggregates.sort_by_year(aggregates.yearly_avg_price(prices))


def filter_symbol(spark: SparkSession, folder: str) -> DataFrame:
    """Price rows of the symbols users asked for, matched exactly."""
    return transforms.filter_symbols(source(spark, folder, "stock_prices"), source(spark, folder, "symbol_requests"))


def project_year_price(spark: SparkSession, folder: str) -> DataFrame:
    """Each price row reduced to its calendar year and adjusted close."""
    return transforms.project_year_price(source(spark, folder, "stock_prices"))


def widen_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Merged bars with float prices widened exactly to double."""
    return transforms.widen_prices(source(spark, folder, "merged_bars"))


def year_of_date(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct date string of the prices with its calendar year (null when not a date)."""
    distinct_dates = source(spark, folder, "stock_prices").select("date").distinct()
    return distinct_dates.select("date", dates.year_of_date("date").alias("year"))


def union_all(spark: SparkSession, folder: str) -> DataFrame:
    """Prices and merged bars together, matched by name, duplicates kept."""
    return transforms.union_all(source(spark, folder, "stock_prices"), source(spark, folder, "merged_bars"))


# --- files and tables -------------------------------------------------------------------


def parquet_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Merged bars staged as a Parquet dataset and read back with their own types."""
    path = scratch_path(spark, "merged")
    files.write_parquet_overwrite(source(spark, folder, "merged_bars"), path)
    return files.read_parquet(spark, path)


def parquet_overwrite(spark: SparkSession, folder: str) -> DataFrame:
    """Prices written to a folder, then merged bars written over them: only the latter remain."""
    path = scratch_path(spark, "bars")
    files.write_parquet_overwrite(source(spark, folder, "stock_prices"), path)
    files.write_parquet_overwrite(source(spark, folder, "merged_bars"), path)
    return files.read_parquet(spark, path)


def table_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The price table written under a name, then found and read by that name from a new session."""
    name, location = new_table(spark, "prices")
    tables.append(source(spark, folder, "stock_prices"), name)
    later = spark.newSession()
    return tables.open_table(later, name, PRICE_TABLE, location)


def create_partitioned_table(spark: SparkSession, folder: str) -> DataFrame:
    """Create the price table, load it, create it again (a no-op), count rows per symbol."""
    name, location = new_table(spark, "prices")
    tables.append(source(spark, folder, "stock_prices"), name)
    tables.create_table(spark, name, PRICE_TABLE, location)
    return spark.table(name).groupBy("stockcode").agg(F.count(F.lit(1)).alias("rows"))


def append_prices(spark: SparkSession, folder: str) -> DataFrame:
    """The price table after appending the merged batch twice to it."""
    name = load_table(spark, source(spark, folder, "stock_prices"), "prices")
    batch = source(spark, folder, "merged_bars")
    tables.append(batch, name)
    tables.append(batch, name)
    return spark.table(name)


def append_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """The summary table after appending freshly computed yearly means to its earlier rows."""
    name = load_table(spark, source(spark, folder, "yearly_summaries"), "summaries", SUMMARY)
    tables.append(aggregates.yearly_avg_price(source(spark, folder, "stock_prices")), name)
    return spark.table(name)


def csv_overwrite(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct summary rows written as per-symbol CSV reports twice over, read back."""
    root = scratch_path(spark, "reports")
    rows = quality.dedupe(source(spark, folder, "yearly_summaries"))
    files.write_reports(rows, root)
    files.write_reports(rows, root)
    return files.read_reports(spark, root)


# --- jobs -------------------------------------------------------------------------------


def ingest_job(spark: SparkSession, folder: str) -> DataFrame:
    """The price table after loading the merged batch into it."""
    name, location = new_table(spark, "prices")
    tables.append(source(spark, folder, "stock_prices"), name)
    jobs.ingest_job(spark, f"{folder}/merged_bars.parquet", name, location)
    return spark.table(name)


def summary_job(spark: SparkSession, folder: str) -> DataFrame:
    """The summary table after appending the requested symbols' yearly means."""
    prices = load_table(spark, source(spark, folder, "stock_prices"), "prices")
    summary, location = new_table(spark, "summaries", SUMMARY)
    tables.append(source(spark, folder, "yearly_summaries"), summary)
    jobs.summary_job(spark, prices, source(spark, folder, "symbol_requests"), summary, location)
    return spark.table(summary)


def summary_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """The summary table after replacing the requested symbols' rows with fresh means (run twice)."""
    prices = load_table(spark, source(spark, folder, "stock_prices"), "prices")
    summary, location = new_table(spark, "summaries", SUMMARY)
    tables.append(source(spark, folder, "yearly_summaries"), summary)
    requests = source(spark, folder, "symbol_requests")
    jobs.summary_refresh(spark, prices, requests, summary, location)
    jobs.summary_refresh(spark, prices, requests, summary, location)
    return spark.table(summary)


def ingest_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """The price table after merging the batch in by (stockcode, date), applied twice."""
    prices = load_table(spark, source(spark, folder, "stock_prices"), "prices")
    batch = source(spark, folder, "merged_bars")
    jobs.ingest_upsert(spark, batch, prices)
    jobs.ingest_upsert(spark, batch, prices)
    return spark.table(prices)


def yearly_avg_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Summary after a new batch: only the symbol-years the batch touches are recomputed."""
    price_rows = source(spark, folder, "stock_prices")
    prices = load_table(spark, price_rows, "prices")
    summary = load_table(spark, aggregates.yearly_avg_price(price_rows), "summaries", SUMMARY)
    jobs.yearly_avg_incremental(spark, source(spark, folder, "merged_bars"), prices, summary)
    return spark.table(summary)


def daily_load_job(spark: SparkSession, folder: str) -> DataFrame:
    """The price table after the delivered lines were loaded into it twice; summaries and quarantine are written too."""
    prices = load_table(spark, source(spark, folder, "stock_prices"), "prices")
    summary = load_table(spark, source(spark, folder, "yearly_summaries"), "summaries", SUMMARY)
    lines, quarantine = source(spark, folder, "bar_lines"), scratch_path(spark, "quarantine")
    jobs.daily_load_job(spark, lines, prices, summary, quarantine)
    jobs.daily_load_job(spark, lines, prices, summary, quarantine)
    return spark.table(prices)


def undo_load_job(spark: SparkSession, folder: str) -> DataFrame:
    """The price table after the merged batch was loaded twice and one of the loads was undone."""
    prices, batch = load_table(spark, source(spark, folder, "stock_prices"), "prices"), source(spark, folder, "merged_bars")
    tables.append(batch, prices)
    tables.append(batch, prices)
    jobs.undo_load_job(spark, batch, prices)
    return spark.table(prices)


# --- data quality -----------------------------------------------------------------------


def dedupe_prices(spark: SparkSession, folder: str) -> DataFrame:
    """The price table after rewriting its partitions without repeated rows."""
    prices = load_table(spark, source(spark, folder, "stock_prices"), "prices")
    jobs.dedupe_table(spark, prices)
    return spark.table(prices)


def compact_prices(spark: SparkSession, folder: str) -> DataFrame:
    """The price table after ten appends that left many small files, and their compaction."""
    prices, _ = new_table(spark, "prices")
    rows = source(spark, folder, "stock_prices")
    load = F.pmod(F.xxhash64("date"), F.lit(10))  # each load carries some days of most symbols
    for k in range(10):
        tables.append(rows.where(load == k), prices)
    tables.compact(spark, prices)
    return spark.table(prices)


def clustered_prices(spark: SparkSession, folder: str) -> DataFrame:
    """A copy of the price table laid out by symbol and date together, written twice and read back."""
    prices, path = load_table(spark, source(spark, folder, "stock_prices"), "prices"), scratch_path(spark, "clustered")
    jobs.clustered_prices_job(spark, prices, path)
    jobs.clustered_prices_job(spark, prices, path)
    return files.read_parquet(spark, path)


def price_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Price quantiles of every symbol and range of years, answered from a stored summary of each year."""
    prices = load_table(spark, source(spark, folder, "stock_prices"), "prices")
    sketches = unique_name("price_sketches")
    jobs.price_sketches_job(spark, prices, sketches, scratch_path(spark, "price-sketches"))
    return history.quantiles_of_years(spark.table(sketches))


def dedupe_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct summary rows, each once."""
    return quality.dedupe(source(spark, folder, "yearly_summaries"))


def conflicting_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Symbol-days of the price table holding more than one different bar."""
    return quality.conflicting_bars(source(spark, folder, "stock_prices"))


def overlapping_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Symbol-days the merged batch shares with the price table, and whether they agree."""
    return quality.overlapping_bars(source(spark, folder, "stock_prices"), source(spark, folder, "merged_bars"))


def validate_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered CSV lines that fail a check, with the first failing reason, read from the quarantine."""
    quarantine = scratch_path(spark, "quarantine")
    jobs.validated_merge_job(spark, source(spark, folder, "bar_lines"), scratch_path(spark, "merged"), quarantine)
    return files.read_parquet(spark, quarantine)


def validated_merge(spark: SparkSession, folder: str) -> DataFrame:
    """The merged dataset of the delivered lines that pass every check; the others go to a quarantine."""
    merged = scratch_path(spark, "merged")
    jobs.validated_merge_job(spark, source(spark, folder, "bar_lines"), merged, scratch_path(spark, "quarantine"))
    return files.read_parquet(spark, merged)


def summary_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Problems of the summary table after the requested symbols' fresh means were appended to it."""
    prices = source(spark, folder, "stock_prices")
    fresh = jobs.summaries(prices, source(spark, folder, "symbol_requests"))
    return quality.summary_audit(prices, transforms.union_all(source(spark, folder, "yearly_summaries"), fresh))


# --- the live feed, in batch ------------------------------------------------------------


def latest_bar_updates(spark: SparkSession, folder: str) -> DataFrame:
    """The current bar of each symbol and trading day."""
    updates = source(spark, folder, "bar_updates")
    return feed.latest_bars(updates).select(*feed.FEED_COLUMNS)


def late_feed_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Updates received on a later UTC day than their trading day."""
    return feed.late_updates(source(spark, folder, "bar_updates"))


def feed_bar_changes(spark: SparkSession, folder: str) -> DataFrame:
    """How often the feed revised each bar, and by how much its close moved."""
    return feed.bar_changes(source(spark, folder, "bar_updates"))


def bar_history_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every state the feed gave a bar, with the span of time in which it held, as a table."""
    table = unique_name("bar_history")
    jobs.bar_history_job(source(spark, folder, "bar_updates"), table, scratch_path(spark, "bar-history"))
    return spark.table(table).select("stockcode", "date", "open", "high", "low", "close", "adjclose", "volume", "valid_from", "valid_to")


def live_day_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Each feed update beside the last stored close before its day, and the change since."""
    return history.day_changes(source(spark, folder, "bar_updates"), source(spark, folder, "stock_prices"))


def quotes_at_request(spark: SparkSession, folder: str) -> DataFrame:
    """Each symbol request with the price that was known when it was made."""
    return history.quotes_at_request(*(source(spark, folder, name) for name in ("symbol_requests", "bar_updates", "stock_prices")))


# --- streams ----------------------------------------------------------------------------
