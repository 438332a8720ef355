"""Catalog tables and file sinks: creation, appends, replacement, upserts, reports, reruns."""

import glob
import os
import subprocess
import sys
import uuid

import pytest
from pyspark.sql import functions as F

from marketbars.plans import jobs
from marketbars.schemas import PRICE_TABLE, SUMMARY
from marketbars.sources import files, tables

# Made-up bars with awkward symbols.
BARS = [
    ("2020-01-02", 1.0, 2.0, 0.5, 1.5, 1.25, 10, "0700"),
    ("2020-01-02", 1.0, 2.0, 0.5, 1.5, 1.25, 10, "0700"),
    ("2020-01-03", 1.0, 2.0, 0.5, 1.5, 2.0, None, "^X/Y"),
    ("2021-01-04", 1.0, 2.0, 0.5, 1.5, 3.0, 7, "B.B"),
    (None, None, None, None, None, None, None, "B.B"),
]


def name():
    return f"t_{uuid.uuid4().hex[:10]}"


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_create_append_and_create_again(spark, tmp_path):
    t = name()
    tables.create_table(spark, t, PRICE_TABLE, str(tmp_path / "prices"))
    df = spark.createDataFrame(BARS, PRICE_TABLE)
    tables.append(df, t)
    tables.create_table(spark, t, PRICE_TABLE, str(tmp_path / "prices"))
    assert rows(spark.table(t)) == rows(df)
    assert {r.stockcode for r in spark.table(t).collect()} == {"0700", "^X/Y", "B.B"}


def test_existing_table_with_other_columns_is_refused(spark, tmp_path):
    t = name()
    tables.create_table(spark, t, SUMMARY, str(tmp_path / "s"))
    with pytest.raises(tables.SchemaMismatch):
        tables.create_table(spark, t, PRICE_TABLE, str(tmp_path / "s"))
    with pytest.raises(tables.SchemaMismatch):
        jobs.ingest_job(spark, str(tmp_path / "nothing"), t, str(tmp_path / "s"))


def test_append_matches_by_name_and_widens(spark, tmp_path):
    t = name()
    tables.create_table(spark, t, PRICE_TABLE, str(tmp_path / "p"))
    batch = spark.createDataFrame(
        [("X", 10.1, "2020-01-01", 1.0, 1.0, 1.0, 1.0, 3)],
        "stockcode string, adjclose float, date string, open float, high float, low float, close float, volume int",
    )
    tables.append(batch, t)
    tables.append(batch, t)
    got = spark.table(t).collect()
    assert len(got) == 2 and got[0].adjclose == 10.100000381469727 and got[0].stockcode == "X"


NEW_PROCESS = """
import sys
sys.path.insert(0, {root!r})
from pyspark.sql import SparkSession
from marketbars.schemas import PRICE_TABLE
from marketbars.sources import tables
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").getOrCreate()
df = tables.open_table(spark, {name!r}, PRICE_TABLE, {location!r})
print("ROWS", df.count(), sorted({{r.stockcode for r in df.collect()}}))
"""


def test_table_is_found_from_a_new_process(spark, tmp_path):
    t, location = name(), str(tmp_path / "prices")
    tables.create_table(spark, t, PRICE_TABLE, location)
    tables.append(spark.createDataFrame(BARS, PRICE_TABLE), t)
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    code = NEW_PROCESS.format(root=root, name=t, location=location)
    out = subprocess.run([sys.executable, "-c", code], capture_output=True, text=True, timeout=300)
    assert "ROWS 5 ['0700', 'B.B', '^X/Y']" in out.stdout, out.stderr[-2000:]


def summary_rows(spark, data):
    return spark.createDataFrame(data, SUMMARY)


def test_summary_refresh_replaces_only_requested_and_is_rerun_safe(spark, tmp_path):
    prices, summary = name(), name()
    tables.create_table(spark, prices, PRICE_TABLE, str(tmp_path / "p"))
    tables.append(spark.createDataFrame(BARS, PRICE_TABLE), prices)
    tables.create_table(spark, summary, SUMMARY, str(tmp_path / "s"))
    earlier = [(2019, 1.0, "0700"), (2019, 1.0, "0700"), (2018, 5.0, "KEEP"), (2018, 5.0, "KEEP"), (2017, 2.0, "GONE")]
    tables.append(summary_rows(spark, earlier), summary)
    asked = ["0700", "GONE", " KEEP "]
    # A run that stopped after writing part of its partitions.
    partial = jobs.summaries(spark.table(prices), ["0700"]).where(F.col("year") == 2020)
    tables.replace_partitions(partial, summary)
    jobs.summary_refresh(spark, prices, asked, summary, str(tmp_path / "s"))
    first = rows(spark.table(summary))
    jobs.summary_refresh(spark, prices, asked, summary, str(tmp_path / "s"))
    assert rows(spark.table(summary)) == first
    assert first == sorted([(2020, 1.25, "0700"), (2018, 5.0, "KEEP"), (2018, 5.0, "KEEP")], key=str)


def test_upsert_replaces_keys_and_is_idempotent(spark, tmp_path):
    t = name()
    tables.create_table(spark, t, PRICE_TABLE, str(tmp_path / "p"))
    tables.append(spark.createDataFrame(BARS, PRICE_TABLE), t)
    batch = spark.createDataFrame(
        [("2020-01-02", 9.0, 9.0, 9.0, 9.0, 9.0, 9, "0700"), ("2020-01-02", 9.0, 9.0, 9.0, 9.0, 9.0, 9, "0700"),
         (None, 1.0, 1.0, 1.0, 1.0, 1.0, 1, "B.B")],
        PRICE_TABLE,
    )
    jobs.ingest_upsert(spark, batch, t)
    once = rows(spark.table(t))
    jobs.ingest_upsert(spark, batch, t)
    assert rows(spark.table(t)) == once
    assert once == sorted([
        ("2020-01-02", 9.0, 9.0, 9.0, 9.0, 9.0, 9, "0700"),
        ("2020-01-03", 1.0, 2.0, 0.5, 1.5, 2.0, None, "^X/Y"),
        ("2021-01-04", 1.0, 2.0, 0.5, 1.5, 3.0, 7, "B.B"),
        (None, 1.0, 1.0, 1.0, 1.0, 1.0, 1, "B.B"),
    ], key=str)


def test_dedupe_table_rewrites_in_place(spark, tmp_path):
    t = name()
    tables.create_table(spark, t, PRICE_TABLE, str(tmp_path / "p"))
    tables.append(spark.createDataFrame(BARS, PRICE_TABLE), t)
    jobs.dedupe_table(spark, t)
    assert spark.table(t).count() == 4
    jobs.dedupe_table(spark, t)
    assert spark.table(t).count() == 4


def test_reports_layout_order_and_overwrite(spark, tmp_path):
    root = str(tmp_path / "reports")
    first = summary_rows(spark, [(2021, 2.0, "^X/Y"), (None, 1.0, "^X/Y"), (2020, 3.0, "^X/Y"), (2020, 4.0, "0700")])
    files.write_reports(first, root)
    files.write_reports(summary_rows(spark, [(2022, 5.0, "0700")]), root)
    folders = sorted(os.path.basename(p) for p in glob.glob(os.path.join(root, "symbol=*")))
    assert len(folders) == 2
    for path in glob.glob(os.path.join(root, "symbol=*", "*.csv")):
        with open(path) as f:
            lines = f.read().splitlines()
        assert lines[0] == "year,average_adj_close_price,stockcode"
        if "X" in path:
            assert [line.split(",")[0] for line in lines[1:]] == ["", "2020", "2021"]
    got = rows(files.read_reports(spark, root))
    assert got == sorted([(2021, 2.0, "^X/Y"), (None, 1.0, "^X/Y"), (2020, 3.0, "^X/Y"), (2022, 5.0, "0700")], key=str)


def test_parquet_overwrite_replaces(spark, tmp_path):
    path = str(tmp_path / "bars")
    files.write_parquet_overwrite(spark.createDataFrame(BARS, PRICE_TABLE), path)
    files.write_parquet_overwrite(spark.createDataFrame(BARS[:2], PRICE_TABLE), path)
    assert files.read_parquet(spark, path).count() == 2


def test_reports_keep_symbol_text_exactly(spark, tmp_path):
    root = str(tmp_path / "reports")
    data = [(2020, 1.5, " X "), (2021, None, "0700"), (None, 2.5, "A,B"), (2020, 10.100000381469727, "^K/V")]
    files.write_reports(summary_rows(spark, data), root)
    assert rows(files.read_reports(spark, root)) == sorted(data, key=str)


def test_recommended_settings_fill_only_unset_keys(spark):
    from marketbars.session import RECOMMENDED, apply_recommended

    applied = apply_recommended(spark)
    assert set(applied) <= set(RECOMMENDED)
    assert "spark.sql.session.timeZone" not in applied  # set by the test session itself
    for key, value in applied.items():
        assert spark.conf.get(key) == value


def test_incremental_refresh_touches_only_batch_groups(spark, tmp_path):
    prices, summary = name(), name()
    tables.create_table(spark, prices, PRICE_TABLE, str(tmp_path / "p"))
    tables.append(spark.createDataFrame(BARS, PRICE_TABLE), prices)
    tables.create_table(spark, summary, SUMMARY, str(tmp_path / "s"))
    # A deliberately stale mean for an untouched group, and one for the group the batch touches.
    tables.append(summary_rows(spark, [(2021, 99.0, "B.B"), (2020, 99.0, "0700")]), summary)
    batch = spark.createDataFrame([("2020-02-03", 1.0, 1.0, 1.0, 1.0, 4.0, 1, "0700")],
                                  "date string, open float, high float, low float, close float, adjclose float, "
                                  "volume int, stockcode string")
    jobs.yearly_avg_incremental(spark, batch, prices, summary)
    assert rows(spark.table(summary)) == sorted([(2021, 99.0, "B.B"), (2020, 2.1666666666666665, "0700")], key=str)
    assert spark.table(prices).count() == len(BARS) + 1


def test_staged_copies_are_removed_and_only_they(spark, tmp_path):
    from marketbars.session import remove_scratch, shared_dir

    root = shared_dir(spark).replace("file:", "")
    before = {n for n in os.listdir(root) if n.startswith("stage-")}
    t = name()
    tables.create_table(spark, t, PRICE_TABLE, str(tmp_path / "p"))
    tables.append(spark.createDataFrame(BARS, PRICE_TABLE), t)
    jobs.ingest_upsert(spark, spark.createDataFrame(BARS[:1], PRICE_TABLE), t)
    jobs.dedupe_table(spark, t)
    assert {n for n in os.listdir(root) if n.startswith("stage-")} == before
    assert spark.table(t).count() == 4
    with pytest.raises(ValueError):
        remove_scratch(spark, str(tmp_path))
    with pytest.raises(ValueError):
        remove_scratch(spark, shared_dir(spark) + "/../elsewhere")


def test_staged_copy_is_kept_when_the_step_fails(spark):
    from marketbars.session import shared_dir

    root = shared_dir(spark).replace("file:", "")
    before = {n for n in os.listdir(root) if n.startswith("stage-")}
    with pytest.raises(RuntimeError):
        with tables.staged(spark.createDataFrame(BARS, PRICE_TABLE)) as (rows, _):
            assert rows.count() == len(BARS)
            raise RuntimeError("stopped")
    kept = {n for n in os.listdir(root) if n.startswith("stage-")} - before
    assert len(kept) == 1


def test_few_rows_of_many_symbols_are_written_by_several_tasks(spark, tmp_path):
    means = spark.createDataFrame([(2000 + k % 30, k / 7, f"S{k // 30}") for k in range(1800)], "year int, average_adj_close_price double, stockcode string")
    table = name()
    tables.create_table(spark, table, SUMMARY, str(tmp_path / "summary"))
    writers = lambda folder: {os.path.basename(f).split("-")[1] for f in glob.glob(f"{folder}/*/part-*")}
    for write in (tables.append, tables.replace_table, tables.replace_partitions):
        write(means, table)
        assert len(writers(tmp_path / "summary")) > 2, write
    files.write_reports(means, str(tmp_path / "reports"))
    assert len(writers(tmp_path / "reports")) > 2
    assert spark.table(table).count() == 1800


def test_many_folders_are_listed_in_few_tasks(spark, tmp_path):
    table = name()
    session = spark.newSession()
    tables.create_table(session, table, SUMMARY, str(tmp_path / "summary"))
    tables.append(session.createDataFrame([(2000, 1.0, f"S{k}") for k in range(120)], SUMMARY), table)
    spark.sparkContext.setJobGroup(table, "count")
    assert session.table(table).count() == 120
    tracker = spark.sparkContext.statusTracker()
    stages = [s for job in tracker.getJobIdsForGroup(table) for s in tracker.getJobInfo(job).stageIds]
    assert max(info.numTasks for s in stages if (info := tracker.getStageInfo(s))) < 120
    session.conf.set(tables.LISTING_TASKS, "7")
    tables.create_table(session, table, SUMMARY, str(tmp_path / "summary"))
    assert session.conf.get(tables.LISTING_TASKS) == "7"
