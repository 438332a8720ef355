"""End-to-end jobs over files and tables.

Each job is one Spark application step with paths, table names and symbols
passed in.  However many symbols are involved, a job reads its input once and
runs one aggregate: the symbol is a key, never a loop of per-symbol actions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F

from marketbars.functions.dates import year_of_date
from marketbars.functions.symbols import symbol_group
from marketbars.operators import history, quality, returns
from marketbars.operators.aggregates import day_totals, mean_of_sums, total_by_year, yearly_avg_price, yearly_performance
from marketbars.operators.transforms import Symbols, conform, filter_symbols, requested_symbols
from marketbars.schemas import BAR_HISTORY, CORRELATIONS, PARTITION_COLUMN, PERFORMANCE, PRICE_SKETCHES, PRICE_TABLE, SPLITS, SUMMARY, TRENDS
from marketbars.sources import files, layout, tables


def validated_merge_job(spark: SparkSession, lines: DataFrame, out_path: str, quarantine_path: str) -> None:
    """Delivered lines -> quarantine of bad lines (one reason each) + merged Parquet of the good ones.

    `lines` holds (file_name, line_no, line), e.g. from
    `files.read_bar_files_as_lines`.  Both outputs replace their folders, so a
    rerun gives the same datasets.
    """
    good, bad = quality.validate_lines(lines)
    files.write_parquet_overwrite(bad, quarantine_path)
    files.write_parquet_overwrite(files.parse_bar_lines(good), out_path)


def merge_job(spark: SparkSession, csv_paths: str | Sequence[str], out_path: str, symbols: DataFrame | None = None) -> None:
    """Delivered per-symbol CSV files -> one Parquet dataset of tagged bars, replacing the folder.

    One multi-file scan with the fixed seven-column schema; each row is tagged
    with its file's symbol; nothing is dropped or deduplicated.  `symbols`
    (file, stockcode) names the symbols of files whose names do not tell them.
    """
    bars = files.read_bar_csv(spark, csv_paths, with_symbol=True, symbols=symbols)
    files.write_parquet_overwrite(bars, out_path)


def ingest_job(spark: SparkSession, merged_path: str, table: str, location: str, provider: str = "parquet") -> None:
    """Merged Parquet bars -> the price table, created if absent, appended to.

    Prices are widened exactly to double; an existing table with other
    columns is refused.  A rerun appends the batch again.
    """
    tables.create_table(spark, table, PRICE_TABLE, location, provider=provider)
    tables.append(files.read_parquet(spark, merged_path), table)


def summaries(prices: DataFrame, symbols: Symbols = None) -> DataFrame:
    """Yearly means of the chosen symbols (all when None) from one scan of the prices."""
    return yearly_avg_price(filter_symbols(prices, symbols))


def summary_job(
    spark: SparkSession, price_table: str, symbols: Symbols, summary_table: str, summary_location: str,
    provider: str = "parquet",
) -> None:
    """Append the requested symbols' yearly means to the summary table (created if absent).

    Earlier summary rows are kept as they are; a symbol without price rows adds nothing.
    """
    tables.create_table(spark, summary_table, SUMMARY, summary_location, provider=provider)
    tables.append(summaries(tables.read_table(spark, price_table), symbols), summary_table)


def summary_refresh(
    spark: SparkSession, price_table: str, symbols: Symbols, summary_table: str, summary_location: str,
    provider: str = "parquet",
) -> None:
    """Replace the requested symbols' summary partitions with fresh yearly means.

    Other symbols' partitions are untouched.  The step only reads the price
    table and overwrites whole partitions, so running it again - also after
    it stopped part-way - gives the same table.  A requested symbol that has
    no price rows any more loses its old summary rows; with `symbols=None`
    every symbol counts as requested.
    """
    tables.create_table(spark, summary_table, SUMMARY, summary_location, provider=provider)
    tables.finish_rewrite(spark, summary_table)
    # The fresh means are small (symbols x years); staging them once also
    # tells which requested symbols still have price rows.
    with tables.staged(summaries(tables.read_table(spark, price_table), symbols)) as (fresh, _):
        existing = spark.table(summary_table).select(PARTITION_COLUMN).distinct()
        if symbols is not None:
            wanted = (
                requested_symbols(symbols) if isinstance(symbols, DataFrame)
                else spark.createDataFrame([(s,) for s in symbols if s is not None], "stockcode string")
            )
            existing = existing.join(wanted, PARTITION_COLUMN, "left_semi")
        gone = existing.join(fresh.select(PARTITION_COLUMN), PARTITION_COLUMN, "left_anti")
        # At most one row per symbol: the names of summary partitions to empty.
        stale = [r[0] for r in gone.collect()]
        tables.replace_partitions(fresh, summary_table)
    tables.clear_partitions(spark, summary_table, stale)


def yearly_performance_job(spark: SparkSession, price_table: str, table: str, location: str) -> None:
    """Every symbol's yearly return, volatility and deepest fall -> a table that replaces the earlier result."""
    tables.create_table(spark, table, PERFORMANCE, location)
    tables.replace_table(yearly_performance(tables.read_table(spark, price_table)), table)


def bar_history_job(updates: DataFrame, table: str, location: str) -> None:
    """Every state of the feed's bars and when it held -> a table that replaces the earlier result."""
    tables.create_table(updates.sparkSession, table, BAR_HISTORY, location)
    tables.replace_table(history.bar_history(updates), table)


def price_sketches_job(spark: SparkSession, price_table: str, table: str, location: str) -> None:
    """One small summary of the prices per symbol and year -> a table that answers quantiles of any years."""
    tables.create_table(spark, table, PRICE_SKETCHES, location)
    tables.replace_table(history.price_sketches(tables.read_table(spark, price_table)), table)


def moving_averages_job(spark: SparkSession, price_table: str, table: str, location: str) -> None:
    """Every symbol's moving averages and the days on which they cross -> a table that replaces the earlier result."""
    tables.create_table(spark, table, TRENDS, location)
    tables.replace_table(returns.moving_averages(tables.read_table(spark, price_table)), table)


def return_correlations_job(spark: SparkSession, price_table: str, table: str, location: str) -> None:
    """Correlation of the daily returns of every pair of symbols -> a table that replaces the earlier result."""
    tables.create_table(spark, table, CORRELATIONS, location, partition_by="stockcode_a")
    with tables.staged(returns.return_histories(tables.read_table(spark, price_table))) as (histories, _):
        tables.replace_table(returns.return_correlations(histories, histories.count()), table)


def split_repair_job(
    spark: SparkSession, price_table: str, splits_table: str, splits_location: str, repaired_table: str, repaired_location: str,
) -> None:
    """Find stock splits the prices were never adjusted for -> a table of them, and one of the prices restated.

    The price table stays as it is, and both results replace earlier ones, so the job may be run again.
    """
    tables.create_table(spark, splits_table, SPLITS, splits_location, partition_by="symbol_group")
    tables.create_table(spark, repaired_table, PRICE_TABLE, repaired_location)
    prices = tables.read_table(spark, price_table)
    tables.replace_table(returns.unadjusted_splits(prices).withColumn("symbol_group", symbol_group("stockcode")), splits_table)
    tables.replace_table(returns.adjusted_for_splits(prices, spark.table(splits_table)), repaired_table)


def clustered_prices_job(spark: SparkSession, price_table: str, path: str, target_bytes: int = 128 << 20) -> None:
    """Price table -> a copy of it, in files of about `target_bytes`, that serves short date ranges as well as single symbols."""
    prices = tables.read_table(spark, price_table)
    size = tables.files_by_symbol(prices).agg(F.sum("bytes")).first()[0] or 0
    layout.write_clustered(prices, path, max(1, -(-size // target_bytes)))


def start_live_summary(spark: SparkSession, price_table: str, totals_table: str, summary_table: str) -> None:
    """Fill the two tables that `streaming.jobs.live_summary` keeps current, from one pass over the stored prices.

    Run it once before the stream starts; after a stop, run it again.
    """
    tables.replace_table(day_totals(tables.read_table(spark, price_table)), totals_table)
    tables.replace_table(mean_of_sums(total_by_year(spark.table(totals_table))), summary_table)


def csv_report_job(spark: SparkSession, csv_paths: str | Sequence[str], report_root: str) -> None:
    """Delivered CSV files -> yearly mean reports, one headered CSV folder per symbol.

    All files of a symbol count together; reports of the written symbols are
    replaced, others kept.
    """
    bars = files.read_bar_csv(spark, csv_paths, with_symbol=True)
    files.write_reports(yearly_avg_price(bars), report_root)


def end_to_end_job(
    spark: SparkSession,
    csv_paths: str | Sequence[str],
    merged_path: str,
    price_table: str,
    price_location: str,
    symbols: Symbols,
    summary_table: str,
    summary_location: str,
) -> None:
    """Merge delivered files, load them into the price table, append requested yearly means.

    The three stages run in order in one session; each hands over through
    storage (the merged dataset, then the price table), as separate runs would.
    """
    merge_job(spark, csv_paths, merged_path)
    ingest_job(spark, merged_path, price_table, price_location)
    summary_job(spark, price_table, symbols, summary_table, summary_location)


def ingest_upsert(spark: SparkSession, batch: DataFrame, price_table: str) -> None:
    """Merge a batch into the price table by (stockcode, date); idempotent on rerun."""
    tables.upsert(batch, price_table, key=("stockcode", "date"))


def undo_load_job(spark: SparkSession, batch: DataFrame, price_table: str) -> None:
    """Take one load of a batch back out of the price table: as many copies of each row as the batch holds.

    Rows are equal when all columns are, nulls included; rows the table lacks are
    ignored.  Only the batch's symbols are rewritten, and a rewrite that stopped is
    finished by the next job on the table.  Running the job again undoes another load.
    """
    current = tables.read_table(spark, price_table)
    columns = current.columns
    loaded = conform(batch, current.schema)
    held = tables.touched_partitions(current, loaded, [PARTITION_COLUMN])
    # counted on both sides at once, so that no row is ever joined with its copies
    counted = held.withColumn("_n", F.lit(1)).unionByName(loaded.select(*columns).withColumn("_n", F.lit(-1)))
    left = counted.groupBy(*columns).agg(F.sum("_n").alias("_n"), F.count_if(F.col("_n") > 0).alias("_held"))
    copies = F.explode(F.sequence(F.lit(1), F.col("_n")))
    kept = left.where("_n > 0 AND _held > 0").select(*columns, copies.alias("_copy")).drop("_copy")
    with tables.staged(kept, tables.small_tasks(spark, price_table)) as (rows, _):
        emptied = requested_symbols(held).join(requested_symbols(rows), PARTITION_COLUMN, "left_anti")
        gone = [r[0] for r in emptied.collect()]  # symbols that only the batch held
        tables.clear_partitions(spark, price_table, gone)  # first: after a stop here the job may simply run again
        tables.rewrite_partitions(rows, price_table)


def dedupe_table(spark: SparkSession, table: str) -> None:
    """Rewrite, in place, only the partitions of `table` that hold repeated rows, each row once."""
    tables.finish_rewrite(spark, table)
    current = spark.table(table)
    repeated = (
        current.groupBy(*current.columns).count().where(F.col("count") > 1).select(PARTITION_COLUMN).distinct()
    )
    cleaned = current.join(requested_symbols(repeated), PARTITION_COLUMN, "left_semi").distinct()
    tables.rewrite_partitions(cleaned, table)


def yearly_avg_incremental(spark: SparkSession, batch: DataFrame, price_table: str, summary_table: str) -> None:
    """Append a batch to the prices and refresh only the summary rows it touches.

    The touched (symbol, year) groups are recomputed from the price table -
    reading only the touched symbols' partitions - and replace those groups'
    rows; every other summary row stays.  The result equals a full
    recomputation.
    """
    tables.finish_rewrite(spark, summary_table)
    with tables.staged(batch) as (batch, _):
        tables.append(batch, price_table)
        refresh_years_of(batch, price_table, summary_table)


def refresh_years_of(batch: DataFrame, price_table: str, summary_table: str) -> None:
    """Replace the summary rows of the symbols and years that a batch holds by fresh means of the price table."""
    spark = batch.sparkSession
    touched = batch.select(PARTITION_COLUMN, year_of_date("date").alias("year")).distinct()
    prices = tables.touched_partitions(spark.table(price_table), touched, [PARTITION_COLUMN])
    prices = prices.withColumn("_year", year_of_date("date"))
    on_touched = [prices[PARTITION_COLUMN] == touched[PARTITION_COLUMN], prices["_year"].eqNullSafe(touched["year"])]
    fresh = yearly_avg_price(prices.join(touched, on_touched, "left_semi").drop("_year"))
    old = tables.touched_partitions(spark.table(summary_table), touched, [PARTITION_COLUMN])
    on_old = [old[PARTITION_COLUMN] == touched[PARTITION_COLUMN], old["year"].eqNullSafe(touched["year"])]
    kept = old.join(touched, on_old, "left_anti")
    tables.rewrite_partitions(kept.unionByName(fresh), summary_table)


def daily_load_job(spark: SparkSession, lines: DataFrame, price_table: str, summary_table: str, quarantine_path: str) -> None:
    """Delivered lines -> quarantine of bad lines, corrected price table and fresh yearly means of what they touch.

    The last good line of each symbol and date replaces the stored bars of that day.
    Every step replaces what it writes, so the job may be run again, also after it
    stopped at any point, and gives the same tables.
    """
    good, bad = quality.validate_lines(lines)
    files.write_parquet_overwrite(bad, quarantine_path)
    tables.finish_rewrite(spark, summary_table)
    with tables.staged(files.parse_bar_lines(quality.last_deliveries(good))) as (bars, _):
        tables.upsert(bars, price_table, batch_is_staged=True)
        refresh_years_of(bars, price_table, summary_table)
