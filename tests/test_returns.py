"""Correlations of returns and stock splits, on prices made up for the tests."""

import datetime as dt
import os

import numpy as np
import pytest

from marketbars.functions.symbols import SYMBOL_GROUPS
from marketbars.operators import returns
from marketbars.plans import jobs, queries, sql
from marketbars.schemas import PRICE_TABLE
from marketbars.session import unique_name
from tests.oracle import duck


def bars(spark, prices):
    """Price rows from (symbol, day number or text, price)."""
    day = lambda d: d if d is None or isinstance(d, str) else str(dt.date(2026, 1, 1) + dt.timedelta(d))
    return spark.createDataFrame([(day(d), *[p] * 5, 1, s) for s, d, p in prices], PRICE_TABLE)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_correlations_match_sql(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    found = {(r.stockcode_a, r.stockcode_b): (r.days, r.correlation) for r in queries.return_correlations_job(spark, folder).collect()}
    want = {(a, b): (n, c) for a, b, n, c in duck(folder).execute(sql.RETURN_CORRELATIONS).fetchall()}
    assert found.keys() == want.keys() and len(want) > 0
    for pair, (n, c) in want.items():
        assert found[pair] == (n, None if c is None else pytest.approx(c, abs=1e-10)), pair


def test_correlations_in_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(returns, "SYMBOLS_IN_BLOCK", 3)
    rng = np.random.default_rng(1)
    moves = {f"S{k}": rng.normal(0, 0.02, 60) for k in range(11)}
    held = {s: [d for d in range(60) if s != "S3" or d >= 45] for s in moves}  # S3 has too few days
    prices = [(s, d, float(np.prod(1 + m[: d + 1]))) for s, m in moves.items() for d in held[s]]
    prices += [("flat", d, 2.0) for d in range(60)] + [("S1", "no day", 5.0), ("S1", None, 5.0), ("S2", 7, None), ("S2", 8, float("nan"))] + prices[:40]
    histories = returns.return_histories(bars(spark, prices))
    found = {(r.stockcode_a, r.stockcode_b): r for r in returns.return_correlations(histories, histories.count()).collect()}
    names = sorted([s for s in moves if s != "S3"] + ["flat"])
    assert set(found) == {(a, b) for a in names for b in names if a < b}
    for (a, b), r in found.items():
        assert r.days == 59
        assert r.correlation == (None if b == "flat" else pytest.approx(np.corrcoef(moves[a][1:], moves[b][1:])[0, 1], abs=1e-9))
    assert returns.return_correlations(histories.limit(0), 0).count() == 0


def test_splits_are_found_and_repaired(spark):
    level = {"A": lambda d: 100.0 if d < 10 else 25.0 if d < 20 else 250.0, "B": lambda d: 100.0 + 20 * (d % 2), "C": lambda d: 9.0 if d < 5 else 3.3}
    prices = [(s, d, f(d)) for s, f in level.items() for d in range(30)] + [("A", "no day", 7.0), ("A", None, 7.0)]
    table = bars(spark, prices + prices[:15])
    found = returns.unadjusted_splits(table)
    assert sorted(map(tuple, found.collect())) == [("2026-01-06", 3.0, "C"), ("2026-01-11", 4.0, "A"), ("2026-01-21", 0.1, "A")]
    repaired = returns.adjusted_for_splits(table, found)
    assert repaired.columns == table.columns and repaired.count() == table.count()
    assert returns.unadjusted_splits(repaired).count() == 0
    of_a = repaired.where("stockcode = 'A'")
    assert {round(r.close, 9) for r in of_a.where("date LIKE '2026%'").collect()} == {250.0}
    assert {r.close for r in of_a.where("date IS NULL OR date = 'no day'").collect()} == {7.0}


def test_moving_averages_cross(spark):
    prices = [("A", d, 10.0 if d < 210 else 20.0 if d < 250 else 1.0) for d in range(300)] + [("A", "no day", 5.0), ("B", 3, 2.0)]
    found = {(r.stockcode, r.date): r for r in returns.moving_averages(bars(spark, prices + prices[:9])).collect()}
    day = lambda d: ("A", str(dt.date(2026, 1, 1) + dt.timedelta(d)))
    assert len(found) == 301 and found["B", "2026-01-04"].average_50 is None
    assert found[day(48)].average_50 is None and found[day(49)].average_50 == 10 and found[day(198)].average_200 is None and found[day(199)].average_200 == 10
    signals = {k: r.signal for k, r in found.items() if r.signal}
    short = lambda d: sum(p for _, _, p in prices[d - 49 : d + 1]) / 50
    long = lambda d: sum(p for _, _, p in prices[d - 199 : d + 1]) / 200
    falls = next(d for d in range(250, 300) if short(d) <= long(d))
    assert signals == {day(210): "up", day(falls): "down"}


def test_histories_are_sent_few_times():
    assert returns.blocks_of(1) == 1
    assert returns.blocks_of(600) == 8  # several tasks
    assert returns.blocks_of(36_000) <= 80


def test_splits_of_many_symbols_lie_in_few_files(spark, tmp_path):
    symbols = [f"S{k}" for k in range(SYMBOL_GROUPS + 8)]
    prices = queries.load_table(spark, bars(spark, [(s, d, 100.0 if d < 3 else 25.0) for s in symbols for d in range(6)]), "prices")
    splits, repaired = unique_name("splits"), unique_name("repaired")
    jobs.split_repair_job(spark, prices, splits, str(tmp_path / "splits"), repaired, str(tmp_path / "repaired"))
    found = spark.table(splits).select("stockcode", "date", "ratio").collect()
    assert sorted(map(tuple, found)) == sorted((s, "2026-01-04", 4.0) for s in symbols)
    assert len(list((tmp_path / "splits").rglob("part-*.parquet"))) <= SYMBOL_GROUPS
    assert {r.close for r in spark.table(repaired).collect()} == {25.0}
