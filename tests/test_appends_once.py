"""A batch appended by name is in its table once, wherever an earlier attempt stopped."""

import glob
import os

import pytest

from marketbars.schemas import PRICE_TABLE
from marketbars.session import unique_name
from marketbars.sources import files, tables

ROWS = [("2024-01-02", 1.0, 1.0, 1.0, 1.0, 1.0, 5, s) for s in ("AAA", "^KVX", "B/WS", "0100005")]


@pytest.fixture
def prices(spark, tmp_path):
    name = unique_name("prices")
    tables.create_table(spark, name, PRICE_TABLE, str(tmp_path / "prices"))
    return name


def symbols(spark, table):
    return sorted(r.stockcode for r in spark.table(table).collect())


def test_a_repeated_batch_adds_nothing(spark, prices):
    rows = spark.createDataFrame(ROWS, PRICE_TABLE)
    for batch in ("a", "a", "b"):
        tables.append_once(rows, prices, batch)
    assert symbols(spark, prices) == sorted([r[-1] for r in ROWS] * 2)


def test_a_stop_before_the_rows_are_complete(spark, prices, monkeypatch):
    def stop(*_):
        raise KeyboardInterrupt

    rows = spark.createDataFrame(ROWS, PRICE_TABLE)
    monkeypatch.setattr(tables, "move_files", stop)
    with pytest.raises(KeyboardInterrupt):
        tables.append_once(rows, prices, "a")
    monkeypatch.undo()
    assert symbols(spark, prices) == []
    for done in glob.glob(str(tables._about(spark, prices)[0]).replace("file:", "") + "/_batch-a/try*/_SUCCESS"):
        os.remove(done)  # as if the stop had come while the rows were written
    tables.append_once(rows, prices, "a")
    assert symbols(spark, prices) == sorted(r[-1] for r in ROWS)


def test_a_stop_while_files_are_moved(spark, prices, monkeypatch):
    rows, real, moved = spark.createDataFrame(ROWS, PRICE_TABLE), tables._on_store, []

    def stops_after_two(session, name):
        if "part-" in name:
            moved.append(name)
            if len(moved) == 3:
                raise KeyboardInterrupt
        return real(session, name)

    monkeypatch.setattr(tables, "_on_store", stops_after_two)
    with pytest.raises(KeyboardInterrupt):
        tables.append_once(rows, prices, "a")
    monkeypatch.undo()
    tables.append_once(rows, prices, "a")
    assert symbols(spark, prices) == sorted(r[-1] for r in ROWS)


def test_lines_of_a_file_in_many_splits_are_numbered_through(spark, tmp_path):
    for name, n in (("A", 3000), ("B", 1), ("C", 777)):
        (tmp_path / f"{name}.csv").write_text("\n".join(f"{k}{'x' * (k % 40)}\r" for k in range(1, n + 1)), newline="")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        rows = files.read_bar_files_as_lines(spark, str(tmp_path)).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert len(rows) == 3778 and all(r.line == f"{r.line_no}{'x' * (r.line_no % 40)}\r" for r in rows)
