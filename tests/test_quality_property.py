"""Overlap and conflict reports agree with plain-Python brute force on random rows (made up for the test)."""

from collections import Counter

from hypothesis import HealthCheck, given, settings, strategies as st

from marketbars.operators.quality import conflicting_bars, overlapping_bars
from marketbars.schemas import PRICE_TABLE, TAGGED_BARS

price = st.sampled_from([None, 1.5, 2.25, 10.0])
row = st.tuples(
    st.sampled_from(["2020-01-02", "2020-01-03", None]),
    price, price, st.sampled_from([None, 7]), st.sampled_from(["AAA", "0700"]),
)


def bars(rows):
    return [(d, p, p, p, p, a, v, s) for d, p, a, v, s in rows]


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, max_size=12), st.lists(row, max_size=12))
def test_overlaps_and_conflicts_match_brute_force(spark, table_rows, batch_rows):
    table, batch = bars(table_rows), bars(batch_rows)
    t = spark.createDataFrame(table, PRICE_TABLE)
    b = spark.createDataFrame(batch, TAGGED_BARS)

    got = {(r.stockcode, r.date): (r.table_rows, r.batch_rows, r.same) for r in overlapping_bars(t, b).collect()}
    want = {}
    for key in {(r[7], r[0]) for r in table} & {(r[7], r[0]) for r in batch}:
        if key[1] is None:
            continue
        tk = [r for r in table if (r[7], r[0]) == key]
        bk = [r for r in batch if (r[7], r[0]) == key]
        want[key] = (len(tk), len(bk), set(tk) == set(bk))
    assert got == want

    got = {(r.stockcode, r.date): (r.rows, r.versions) for r in conflicting_bars(t).collect()}
    per_key = Counter((r[7], r[0]) for r in table)
    want = {}
    for key, n in per_key.items():
        versions = len({r for r in table if (r[7], r[0]) == key})
        if versions > 1:
            want[key] = (n, versions)
    assert got == want


def _feed_rows(draws):
    import datetime as dt

    base = dt.datetime(2026, 3, 2, 23, 30, tzinfo=dt.timezone.utc)
    rows = []
    for uid, (sym, day, minutes, price) in enumerate(draws, start=1):
        rows.append((uid, sym, day, price, price, price, price, price, 5, base + dt.timedelta(minutes=minutes)))
    return rows


update = st.tuples(
    st.sampled_from(["QVZ", "^KVX"]), st.sampled_from(["2026-03-02", "2026-03-01", "2026-02-30"]),
    st.sampled_from([0, 0, 15, 45, 60 * 30]), st.sampled_from([None, 1.5, 3.0]),
)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(update, min_size=1, max_size=20), st.lists(st.integers(0, 19), max_size=6))
def test_feed_operators_match_brute_force(spark, draws, repeats):
    import datetime as dt

    from marketbars.operators.feed import late_updates, latest_bars
    from marketbars.schemas import BAR_UPDATES

    rows = _feed_rows(draws)
    rows += [rows[i] for i in repeats if i < len(rows)]
    df = spark.createDataFrame(rows, BAR_UPDATES)

    got = {(r.stockcode, r.date): r.update_id for r in latest_bars(df).collect()}
    want = {}
    for r in rows:
        key = (r[1], r[2])
        if key not in want or (r[9], r[0]) > (want[key][9], want[key][0]):
            want[key] = r
    assert got == {k: v[0] for k, v in want.items()}

    got = {r.update_id: r.days_late for r in late_updates(df).collect()}
    want = {}
    for r in rows:
        try:
            day = dt.date.fromisoformat(r[2])
        except ValueError:
            continue
        late = (r[9].astimezone(dt.timezone.utc).date() - day).days
        if late >= 1:
            want[r[0]] = late
    assert got == want
