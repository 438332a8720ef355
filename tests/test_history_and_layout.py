"""Bar history, day changes, quantiles of years, compaction and half-hour bars, on rows made up for the tests."""

import datetime as dt
import itertools
import os

import pytest
from pyspark.sql import functions as F

from marketbars.operators import history
from marketbars.schemas import BAR_UPDATES, PRICE_TABLE
from marketbars.session import scratch_path, unique_name
from marketbars.sources import layout, tables


def at(text):
    return dt.datetime.fromisoformat(f"2026-03-{text}")


def update(id, close, received, date="2026-03-04", symbol="A", volume=1):
    return (id, symbol, date, 1.0, 1.0, 1.0, close, close, volume, at(received))


FEED = [
    update(1, 10.0, "04T09:59:59"), update(2, 11.0, "04T10:00:00"), update(3, 9.0, "04T10:10:00"), update(4, 9.0, "04T10:20:00"),
    update(5, 12.0, "04T10:20:00"), update(6, None, "04T10:25:00"), update(7, 99.0, "05T08:00:00"), update(3, 9.0, "04T10:10:00"),
]


def test_history_has_one_span_for_each_change(spark):
    spans = history.bar_history(spark.createDataFrame(FEED, BAR_UPDATES)).orderBy("valid_from").collect()
    assert [(r.close, r.valid_from) for r in spans] == [
        (10.0, at("04T09:59:59")), (11.0, at("04T10:00:00")), (9.0, at("04T10:10:00")), (12.0, at("04T10:20:00")), (None, at("04T10:25:00")), (99.0, at("05T08:00:00")),
    ]
    assert [r.valid_to for r in spans] == [r.valid_from for r in spans[1:]] + [None]


def test_day_changes_use_the_last_close_before_the_day(spark):
    bars = [("2026-03-04", 50.0), ("2026-02-02", 8.0), ("2026-02-02", 10.0), ("2026-03-01", float("nan")), ("2026-03-02", None), ("x", 7.0)]
    prices = spark.createDataFrame([(d, c, c, c, c, c, 1, "A") for d, c in bars], PRICE_TABLE)
    rows = FEED[:2] + [update(8, 5.0, "04T10:00:00", symbol="B"), update(9, 5.0, "04T10:00:00", date="no day")]
    found = {r.update_id: (r.previous_date, r.previous_close, r.change) for r in history.day_changes(spark.createDataFrame(rows * 2, BAR_UPDATES), prices).collect()}
    assert found == {1: ("2026-02-02", 10.0, 0.0), 2: ("2026-02-02", 10.0, 11.0 / 10 - 1), 8: (None, None, None), 9: (None, None, None)}


def test_quantiles_of_all_ranges_stay_within_their_error(spark):
    values = {year: [float((k * 7919 + year) % 5000) for k in range(n)] for year, n in ((2001, 4000), (2002, 1), (2005, 3000))}
    rows = [(f"{y}-01-02", v, v, v, v, v, 1, "A") for y, vs in values.items() for v in vs] + [("2003-01-01", 1.0, 1.0, 1.0, 1.0, None, 1, "A"), (None, 1.0, 1.0, 1.0, 1.0, 1.0, 1, "A")]
    found = history.quantiles_of_years(history.price_sketches(spark.createDataFrame(rows, PRICE_TABLE))).collect()
    assert {(r.first_year, r.last_year) for r in found} == set(itertools.combinations_with_replacement(values, 2)) and len(found) == 6
    for r in found:
        inside = [v for y, vs in values.items() if r.first_year <= y <= r.last_year for v in vs]
        assert r.prices == len(inside)
        for q, value in ((0.05, r.p05), (0.5, r.p50), (0.95, r.p95)):
            assert value in inside
            assert sum(v <= value for v in inside) >= (q - 0.01) * len(inside) and sum(v >= value for v in inside) >= (0.99 - q) * len(inside)


@pytest.fixture
def scattered(spark):
    """A table whose symbols lie in three small files each, and its rows."""
    name = unique_name("scattered")
    tables.create_table(spark, name, PRICE_TABLE, scratch_path(spark, name))
    for day in (1, 2, 3):
        tables.append(spark.createDataFrame([(f"2026-03-0{day}", *[float(k)] * 5, k, s) for k in range(400) for s in ("A", "^B", "001")], PRICE_TABLE), name)
    yield name
    spark.sql(f"DROP TABLE {name}")


def test_compaction_leaves_one_file_for_each_small_symbol(spark, scattered):
    before = sorted(map(tuple, spark.table(scattered).collect()))
    assert {r.files for r in tables.files_by_symbol(spark.table(scattered)).collect()} == {3}
    for _ in range(2):
        tables.compact(spark, scattered)
        files = spark.table(scattered).select("_metadata.file_path").distinct()
        names = {r[0] for r in files.collect()}
        assert len(names) == 3 and sorted(map(tuple, spark.table(scattered).collect())) == before
    tables.append(spark.createDataFrame([("2026-03-09", *[1.0] * 5, 1, "A")], PRICE_TABLE), scattered)
    tables.compact(spark, scattered)
    assert len(names & {r[0] for r in spark.table(scattered).select("_metadata.file_path").distinct().collect()}) == 2  # only A was rewritten


def test_compaction_after_a_stop(spark, scattered, monkeypatch):
    before = sorted(map(tuple, spark.table(scattered).collect()))
    real = tables.replace_partitions

    def stopped(rows, table, deal=None):
        monkeypatch.setattr(tables, "replace_partitions", real)
        real(rows.where("stockcode = 'A'").limit(5), table)
        raise KeyboardInterrupt

    monkeypatch.setattr(tables, "replace_partitions", stopped)
    with pytest.raises(KeyboardInterrupt):
        tables.compact(spark, scattered)
    tables.compact(spark, scattered)
    assert sorted(map(tuple, spark.table(scattered).collect())) == before


def test_clustered_copy_reads_few_files_for_days_and_for_symbols(spark, tmp_path):
    days = [str(dt.date(2025, 1, 1) + dt.timedelta(k)) for k in range(200)]
    held = [(d, s) for s in [f"S{k:03}" for k in range(150)] for d in days] + [(d, "HOT") for d in days for _ in range(75)]
    rows = [(d, *[float(k)] * 5, k, s) for k, (d, s) in enumerate(held + [(None, "S001"), ("no day", "^X/Y")] + held[:9])]
    prices, path = spark.createDataFrame(rows, PRICE_TABLE), str(tmp_path / "copy")
    for _ in range(2):
        layout.write_clustered(prices, path, 64)
    copy = spark.read.parquet(path)
    assert sorted(map(str, map(tuple, copy.collect()))) == sorted(map(str, rows))
    spans = copy.groupBy("_metadata.file_path").agg(*(f(c) for c in ("date", "stockcode") for f in (F.min, F.max))).collect()
    assert len(spans) >= 60
    for k in (0, 50, 195):  # by the least and greatest values of each file, as Spark skips them
        assert sum(r[1] <= days[k + 4] and r[2] >= days[k] for r in spans) < len(spans) / 2
    for symbol in ("S000", "S077", "S149"):
        assert sum(r[3] <= symbol <= r[4] for r in spans) < len(spans) / 2
    layout.write_clustered(prices.limit(0), path, 1)
    assert spark.read.parquet(path).count() == 0


def test_quotes_use_only_what_was_known(spark):
    prices = spark.createDataFrame([(d, c, c, c, c, c, 1, "A") for d, c in (("2026-03-03", 5.0), ("2026-03-03", 6.0), ("2026-03-04", 70.0), ("2026-03-05", None))], PRICE_TABLE)
    asked = [("03T23:59:59", None), ("04T00:00:00", ("2026-03-03", 6.0)), ("04T09:59:59", ("2026-03-04", 10.0)), ("04T10:20:00", ("2026-03-04", 12.0)), ("06T00:00:00", ("2026-03-04", 99.0))]
    requests = spark.createDataFrame([(k, at(t), "A") for k, (t, _) in enumerate(asked)] * 2 + [(9, at("06T00:00:00"), None), (10, at("06T00:00:00"), "a")], "request_id long, requested_at timestamp, stockcode string")
    found = {r.request_id: r.date and (r.date, r.close) for r in history.quotes_at_request(requests, spark.createDataFrame(FEED, BAR_UPDATES), prices).collect()}
    assert found == {**{k: want for k, (_, want) in enumerate(asked)}, 9: None, 10: None}


def test_places_among_bounds_need_few_comparisons(spark):
    bounds = [-3, 0, 0, 0, 4, 9, 9]
    values = [None, *range(-5, 12)]
    place = layout._position(F.col("v"), bounds)
    found = spark.createDataFrame([(v,) for v in values], "v long").select("v", place.alias("place"))
    want = {v: 0 if v is None else sum(b < v for b in bounds) + sum(b <= v for b in bounds) for v in values}
    assert {r.v: r.place for r in found.collect()} == want
    assert "lambda" not in found._jdf.queryExecution().optimizedPlan().toString()  # no pass over all bounds for each row
    assert spark.range(1).select(layout._position(F.col("id"), [])).first()[0] == 0
