"""A table rewrite that stops half-way loses no rows, and input that does not fit is refused."""

import re

import pytest
from pyspark.sql import functions as F

from marketbars.plans import jobs
from marketbars.schemas import BAR_LINES, PRICE_TABLE, SUMMARY
from marketbars.session import scratch_path, unique_name
from marketbars.sources import files, tables

# made-up bars
BARS = [("2020-01-02", 1.0, 1.0, 1.0, 1.0, 1.0, 5, "A"), ("2020-01-03", 2.0, 2.0, 2.0, 2.0, 2.0, 6, "A"), ("2020-01-02", 3.0, 3.0, 3.0, 3.0, 3.0, 7, "B")]


@pytest.fixture
def prices(spark):
    name = unique_name("rewritten")
    tables.create_table(spark, name, PRICE_TABLE, scratch_path(spark, name))
    tables.append(spark.createDataFrame(BARS, PRICE_TABLE), name)
    yield name
    spark.sql(f"DROP TABLE {name}")


def rows_of(spark, table):
    return sorted(map(tuple, spark.table(table).collect()))


def stop_while_overwriting(monkeypatch, spark):
    """The next overwrite empties the partition of A, as Spark does first, and then stops."""
    real = tables.replace_partitions

    def stopped(rows, table):
        monkeypatch.setattr(tables, "replace_partitions", real)
        spark.sql(f"ALTER TABLE {table} DROP PARTITION (stockcode = 'A')")
        fs, record = tables._pending(spark, table)
        fs.delete(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(record.getParent(), "stockcode=A"), True)
        raise KeyboardInterrupt

    monkeypatch.setattr(tables, "replace_partitions", stopped)


def test_upsert_after_a_stop(spark, prices, monkeypatch):
    batch = spark.createDataFrame([("2020-01-03", 9.0, 9.0, 9.0, 9.0, 9.0, 9, "A")], PRICE_TABLE)
    stop_while_overwriting(monkeypatch, spark)
    with pytest.raises(KeyboardInterrupt):
        jobs.ingest_upsert(spark, batch, prices)
    assert len(rows_of(spark, prices)) == 1
    jobs.ingest_upsert(spark, batch, prices)
    assert rows_of(spark, prices) == sorted([BARS[0], BARS[2], tuple(batch.first())])


def test_jobs_that_read_a_table_finish_its_rewrite_first(spark, prices, monkeypatch):
    summary, performance = unique_name("summary"), unique_name("performance")
    batch = spark.createDataFrame(BARS[1:2], PRICE_TABLE)
    want = [(2020, 1.5, "A"), (2020, 3.0, "B")]
    runs = [
        lambda: jobs.summary_job(spark, prices, None, summary, scratch_path(spark, summary)),
        lambda: jobs.summary_refresh(spark, prices, ["A", "B"], summary, scratch_path(spark, summary)),
        lambda: jobs.yearly_performance_job(spark, prices, performance, scratch_path(spark, performance)),
    ]
    for run in runs:
        stop_while_overwriting(monkeypatch, spark)
        with pytest.raises(KeyboardInterrupt):
            jobs.ingest_upsert(spark, batch, prices)
        run()
        assert rows_of(spark, summary) == want
    assert {r.stockcode for r in spark.table(performance).collect()} == {"A", "B"}


def test_deduplication_after_a_stop(spark, prices, monkeypatch):
    tables.append(spark.createDataFrame(BARS[:1], PRICE_TABLE), prices)
    stop_while_overwriting(monkeypatch, spark)
    with pytest.raises(KeyboardInterrupt):
        jobs.dedupe_table(spark, prices)
    jobs.dedupe_table(spark, prices)
    assert rows_of(spark, prices) == sorted(BARS)


def test_a_table_without_partitions_is_refused_unchanged(spark):
    name = unique_name("flat")
    spark.createDataFrame(BARS, PRICE_TABLE).write.saveAsTable(name)
    with pytest.raises(tables.SchemaMismatch):
        tables.upsert(spark.createDataFrame(BARS[:1], PRICE_TABLE), name)
    with pytest.raises(tables.SchemaMismatch):
        tables.create_table(spark, name, PRICE_TABLE, scratch_path(spark, name))
    assert rows_of(spark, name) == sorted(BARS)
    spark.sql(f"DROP TABLE {name}")


def test_append_refuses_what_it_would_change(spark, prices):
    good = spark.createDataFrame(BARS, PRICE_TABLE)
    for bad in (good.withColumn("close", F.lit("x")), good.withColumn("volume", F.lit(3_000_000_000)), good.withColumn("note", F.lit(1))):
        with pytest.raises(tables.SchemaMismatch):
            tables.append(bad, prices)
    with pytest.raises(Exception, match="empty stockcode"):
        tables.append(good.withColumn("stockcode", F.lit("")), prices)
    assert rows_of(spark, prices) == sorted(BARS)


def test_fields_that_are_not_plain_numbers_are_null(spark):
    forms = ["NaN", "Infinity", "Inf", "-Inf", "1e60", "1.5f", "10d", "0x1p3", "null", "", "1e2", " 2.5", "-.5"]
    lines = spark.createDataFrame([("X.csv", k + 2, f"2020-01-02,{v},1,1,1,1,7") for k, v in enumerate(forms)], "file_name string, line_no int, line string")
    assert [r.open for r in files.parse_bar_lines(lines).collect()] == [None] * 10 + [100.0, 2.5, -0.5]
    folder = scratch_path(spark, "numbers")
    lines.coalesce(1).select("line").write.option("header", "false").text(folder)
    renamed = spark.read.schema(files.TEXT_BARS).csv(folder).select(*files.typed_fields())
    assert [r.open for r in renamed.collect()] == [None] * 10 + [100.0, 2.5, -0.5]


def test_daily_load_after_a_stop(spark, prices, monkeypatch):
    summary = unique_name("summary")
    tables.create_table(spark, summary, SUMMARY, scratch_path(spark, summary))
    tables.append(spark.createDataFrame([(2020, 0.5, "A"), (2020, 3.0, "B"), (2019, 7.0, "A")], SUMMARY), summary)
    delivered = {
        "in/2/A.csv": ["Date", "2020-01-03,1,1,1,1,4.0,1", "2020-01-03,1,1,1,1,5.0,2\r", "2020-01-03,1,1,1,1,x,3", "", "2020-02-30,1,1,1,1,1,1"],
        "in/10/A.csv": ["Date", "2020-01-03,1,1,1,1,9.0,1", "2020-01-06,1,1,1,1,6.0,1"],  # '10' sorts before '2'
    }
    lines = spark.createDataFrame([(f, k, line) for f, text in delivered.items() for k, line in enumerate(text, 1)], BAR_LINES)
    run = lambda: jobs.daily_load_job(spark, lines, prices, summary, scratch_path(spark, "quarantine"))
    stop_while_overwriting(monkeypatch, spark)
    with pytest.raises(KeyboardInterrupt):
        run()
    for _ in range(2):
        run()
        assert [(r[0], r[5], r[7]) for r in rows_of(spark, prices)] == [("2020-01-02", 1.0, "A"), ("2020-01-02", 3.0, "B"), ("2020-01-03", 5.0, "A"), ("2020-01-06", 6.0, "A")]
        assert rows_of(spark, summary) == [(2019, 7.0, "A"), (2020, 3.0, "B"), (2020, 4.0, "A")]


def test_undoing_a_load_takes_out_one_copy_of_each_row(spark, prices):
    odd = [(None, None, None, None, None, None, None, "A"), ("2020-01-02", 3.0, 3.0, 3.0, 3.0, 3.0, 7, "NEW")]
    batch = spark.createDataFrame([BARS[0], BARS[0], *odd], PRICE_TABLE)
    before = sorted(rows_of(spark, prices), key=str)
    tables.append(batch, prices)
    tables.append(batch, prices)
    jobs.undo_load_job(spark, batch.unionByName(spark.createDataFrame([("2020-01-09", *BARS[2][1:])], PRICE_TABLE)), prices)
    assert sorted(map(tuple, spark.table(prices).collect()), key=str) == sorted([*before, BARS[0], BARS[0], *odd], key=str)
    jobs.undo_load_job(spark, batch, prices)  # nothing of NEW is left
    assert rows_of(spark, prices) == before


def test_undoing_a_load_leaves_the_table_where_it_is_and_groups_it_in_small_tasks(spark, prices, monkeypatch):
    rows, seen, staged = spark.createDataFrame(BARS, PRICE_TABLE), [], tables.staged

    def watched(copied, under=None):
        with_settings = tables.settings(spark, under or {})
        with with_settings:
            seen.append(copied._jdf.queryExecution().executedPlan().toString())
        return staged(copied, under)

    tables.append(rows, prices)
    monkeypatch.setattr(tables, "staged", watched)
    monkeypatch.setattr(tables, "TASK_BYTES", 64)
    with tables.settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):  # as for a large batch
        jobs.undo_load_job(spark, rows, prices)
    shuffles = [int(n) for n in re.findall(r"Exchange hashpartitioning\(date.*?, (\d+)\)", seen[0])]
    assert shuffles and min(shuffles) > 8
    assert "SortMergeJoin" not in seen[0] and "ShuffledHashJoin" not in seen[0]
