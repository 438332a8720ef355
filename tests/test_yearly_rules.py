"""The yearly mean: strict dates, null handling, repeats counted, exact symbol matching."""

from hypothesis import HealthCheck, given, settings, strategies as st
from pyspark.sql import functions as F

from marketbars.functions.dates import year_of_date
from marketbars.operators import aggregates, transforms
from marketbars.schemas import PRICE_TABLE

ROWS = [
    # Made-up bars covering the edge cases of the mean.
    ("2020-01-02", 1.0, 1.0, 1.0, 1.0, 10.0, 1, "AAA"),
    ("2020-01-02", 1.0, 1.0, 1.0, 1.0, 10.0, 1, "AAA"),
    ("2020-01-03", 1.0, 1.0, 1.0, 1.0, 40.0, 1, "AAA"),
    ("2021-01-04", 1.0, 1.0, 1.0, 1.0, None, 1, "AAA"),
    ("2019-02-30", 1.0, 1.0, 1.0, 1.0, 5.0, 1, "AAA"),
    (None, 1.0, 1.0, 1.0, 1.0, 7.0, 1, "AAA"),
    ("2020-05-05", 1.0, 1.0, 1.0, 1.0, 3.0, 1, "0700"),
    ("2020-05-05", 1.0, 1.0, 1.0, 1.0, 9.0, 1, "aaa"),
]


def test_year_of_date_is_strict(spark):
    df = spark.createDataFrame(
        [("2019-02-28",), ("2019-02-30",), ("02/14/2019",), ("n/a",), ("",), (None,), ("2019-2-3",)], "date string"
    )
    got = dict(df.select("date", year_of_date("date").alias("y")).collect())
    assert got == {"2019-02-28": 2019, "2019-02-30": None, "02/14/2019": None, "n/a": None, "": None,
                   None: None, "2019-2-3": None}


def test_mean_rules(spark):
    bars = spark.createDataFrame(ROWS, PRICE_TABLE)
    got = {(r.stockcode, r.year): r.average_adj_close_price for r in aggregates.yearly_avg_price(bars).collect()}
    assert got == {
        ("AAA", 2020): 20.0,   # repeated row counted twice: (10 + 10 + 40) / 3
        ("AAA", 2021): None,   # only null prices
        ("AAA", None): 6.0,    # invalid and null dates form one group
        ("0700", 2020): 3.0,
        ("aaa", 2020): 9.0,
    }


def test_filter_is_exact(spark):
    bars = spark.createDataFrame(ROWS, PRICE_TABLE)
    requests = spark.createDataFrame([("AAA",), (" AAA ",), ("AAA",), (None,), ("ZZZ",)], "stockcode string")
    kept = transforms.filter_symbols(bars, requests)
    assert kept.count() == 6 and kept.columns == PRICE_TABLE.fieldNames()
    assert transforms.filter_symbols(bars, ["aaa"]).count() == 1


def test_sort_puts_null_year_first(spark):
    bars = spark.createDataFrame(ROWS, PRICE_TABLE).where(F.col("stockcode") == "AAA")
    years = [r.year for r in aggregates.sort_by_year(aggregates.yearly_avg_price(bars)).collect()]
    assert years == [None, 2020, 2021]


def test_widening_is_exact(spark):
    df = spark.createDataFrame([("2020-01-01", 10.1, 1.0, 1.0, 1.0, 10.1, 5, "X")],
                               "date string, open float, high float, low float, close float, adjclose float, "
                               "volume int, stockcode string")
    row = transforms.widen_prices(df).collect()[0]
    assert row.adjclose == 10.100000381469727 and row.volume == 5


prices = st.floats(min_value=0.5, max_value=5000, allow_nan=False, width=32)
bar = st.tuples(
    st.sampled_from(["2019-12-31", "2020-01-02", "2020-06-30", "bad", None]),
    st.one_of(st.none(), prices),
    st.sampled_from(["A", "B", "C"]),
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(bar, min_size=1, max_size=40))
def test_laws_of_the_mean(spark, rows):
    data = [(d, 1.0, 1.0, 1.0, 1.0, p, 1, s) for d, p, s in rows]
    bars = spark.createDataFrame(data, PRICE_TABLE)
    whole = aggregates.yearly_avg_price(bars)
    per_symbol = None
    for s in ["A", "B", "C"]:
        part = aggregates.yearly_avg_price(transforms.filter_symbols(bars, [s]))
        per_symbol = part if per_symbol is None else per_symbol.unionByName(part)
    assert sorted(map(tuple, whole.collect()), key=str) == sorted(map(tuple, per_symbol.collect()), key=str)
    bounds = (
        bars.withColumn("year", year_of_date("date"))
        .groupBy("stockcode", "year")
        .agg(F.min("adjclose").alias("lo"), F.max("adjclose").alias("hi"))
    )
    joined = whole.join(bounds, [whole.stockcode == bounds.stockcode, whole.year.eqNullSafe(bounds.year)])
    for r in joined.collect():
        if r.average_adj_close_price is not None:
            assert r.lo - 1e-9 <= r.average_adj_close_price <= r.hi + 1e-9
    assert transforms.union_all(bars, bars).count() == 2 * bars.count()
