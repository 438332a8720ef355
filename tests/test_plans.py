"""Physical plans: pruning reaches the scans, aggregates combine before shuffles, no Python runs."""

import contextlib
import io
import os
import re

import pytest
from pyspark.sql import functions as F

from marketbars.plans import jobs, queries
from marketbars.session import scratch_path


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="module")
def price_table(spark, folder):
    return queries.load_table(spark, queries.source(spark, folder, "stock_prices"), "prices")


def test_symbol_list_prunes_partitions_and_columns(spark, price_table):
    text = plan(jobs.summaries(spark.table(price_table), ["QVZ", "XKR"]))
    assert "PartitionFilters: [stockcode" in text and "IN (QVZ,XKR)" in text
    assert "ReadSchema: struct<date:string,adjclose:double>" in text


def test_request_table_prunes_partitions_at_run_time(spark, price_table, folder):
    requests = queries.source(spark, folder, "symbol_requests")
    text = plan(jobs.summaries(spark.table(price_table), requests))
    assert "dynamicpruningexpression(stockcode" in text


def test_yearly_mean_is_one_scan_with_partial_aggregation(spark):
    # Made-up bars for 1,000 symbols: the plan must not grow with the number of symbols.
    bars = spark.range(20000).select(
        F.date_format(F.date_add(F.lit("2020-01-01").cast("date"), (F.col("id") % 700).cast("int")), "yyyy-MM-dd").alias("date"),
        *[F.lit(1.0).alias(c) for c in ("open", "high", "low", "close")],
        (F.col("id") % 97).cast("double").alias("adjclose"),
        F.lit(1).alias("volume"),
        F.concat(F.lit("S"), (F.col("id") % 1000).cast("string")).alias("stockcode"),
    )
    path = scratch_path(spark, "many")
    bars.write.parquet(path)
    stored = spark.read.parquet(path)
    text = plan(jobs.summaries(stored))
    assert len(re.findall(r"^\(\d+\) Scan parquet", text, re.M)) == 1
    assert len(re.findall(r"^\(\d+\) Exchange", text, re.M)) == 1
    assert "partial_avg" in text
    assert jobs.summaries(stored).select("stockcode").distinct().count() == 1000


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")
BATCH_QUERIES = [
    queries.yearly_avg_price, queries.avg_by_year, queries.rename_column, queries.sort_by_year,
    queries.filter_symbol, queries.project_year_price, queries.widen_prices, queries.year_of_date,
    queries.union_all, queries.dedupe_summaries, queries.conflicting_bars, queries.overlapping_bars,
    queries.validate_bars, queries.latest_bar_updates, queries.late_feed_updates,
]


@pytest.mark.parametrize("query", BATCH_QUERIES, ids=[q.__name__ for q in BATCH_QUERIES])
def test_no_python_in_plans(spark, folder, query):
    text = plan(query(spark, folder))
    assert not any(node in text for node in PYTHON_NODES)


def test_filters_reach_the_scan(spark, folder):
    df = queries.source(spark, folder, "stock_prices").where(F.col("stockcode") == "QVZ")
    text = plan(jobs.summaries(df))
    assert "PushedFilters: [IsNotNull(stockcode), EqualTo(stockcode,QVZ)]" in text


def test_upsert_reads_only_touched_partitions(spark, price_table, folder):
    from marketbars.operators.transforms import conform
    from marketbars.sources.tables import unreplaced_rows

    current = spark.table(price_table)
    batch = conform(queries.source(spark, folder, "merged_bars"), current.schema)
    kept = unreplaced_rows(current, batch, ("stockcode", "date"), ["stockcode"])
    assert "dynamicpruningexpression(stockcode" in plan(kept)


def test_streaming_aggregates_combine_before_the_shuffle(spark, folder):
    from marketbars.operators.aggregates import yearly_sums
    from marketbars.operators.feed import latest_bars
    from marketbars.streaming import sources

    feed = plan(latest_bars(sources.feed_stream(spark, f"{folder}/bar_updates.parquet")))
    assert "partial_max_by" in feed and "StateStoreSave" in feed
    sums = plan(yearly_sums(sources.bars_stream(spark, f"{folder}/merged_bars.parquet")))
    assert "partial_sum" in sums and "StateStoreSave" in sums


def test_reports_sort_within_tasks_only(spark, folder):
    from marketbars.sources.files import report_rows

    text = plan(report_rows(queries.source(spark, folder, "yearly_summaries")))
    assert "hashpartitioning(symbol" in text
    assert "rangepartitioning" not in text
