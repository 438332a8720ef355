"""Line validation agrees with a plain-Python checker on random lines (made up for the test)."""

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings, strategies as st

from marketbars.operators.quality import validate_lines

DECIMAL = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)")
INTEGER = re.compile(r"[+-]?[0-9]+")


def expected_reason(line: str):
    fields = line.split(",")
    if len(fields) != 7:
        return "field_count"
    try:
        ok_date = re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", fields[0]) is not None
        if ok_date:
            dt.date.fromisoformat(fields[0])
    except ValueError:
        ok_date = False
    if not ok_date:
        return "bad_date"
    if not all(DECIMAL.fullmatch(f) for f in fields[1:6]):
        return "bad_price"
    v = fields[6]
    if not INTEGER.fullmatch(v) or not (-(2**31) <= int(v) <= 2**31 - 1):
        return "bad_volume"
    return None


dates = st.sampled_from(["2020-01-02", "2019-02-29", "2020-02-29", "02/14/2019", "", "n/a", "2021-13-01"])
numbers = st.sampled_from(["1", "1.5", "-2.25", "+3", ".5", "7.", "1e5", "", "null", " 1", "-", ".", "12.000001"])
volumes = st.sampled_from(["10", "-5", "+7", "2147483647", "2147483648", "-2147483648", "-2147483649", "", "1.0",
                           "99999999999999999999999"])
lines = st.builds(
    lambda d, ps, v, extra: ",".join([d, *ps, v] + extra),
    dates, st.lists(numbers, min_size=5, max_size=5), volumes,
    st.sampled_from([[], ["x"]]),
) | st.builds(lambda parts: ",".join(parts), st.lists(numbers, min_size=1, max_size=4))


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(lines, min_size=1, max_size=30))
def test_validation_matches_plain_python(spark, sample):
    rows = [("inbox/d/X.csv", i + 2, line) for i, line in enumerate(sample)]
    df = spark.createDataFrame(rows, "file_name string, line_no int, line string")
    _, bad = validate_lines(df)
    got = {r.line_no: r.reason for r in bad.collect()}
    want = {n: expected_reason(line) for _, n, line in rows if line != "" and expected_reason(line)}
    assert got == want


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.lists(lines, min_size=0, max_size=8), min_size=1, max_size=3))
def test_file_reader_and_line_parser_agree(spark, tmp_path_factory, deliveries):
    from marketbars.sources import files

    root = tmp_path_factory.mktemp("deliveries")
    for k, body in enumerate(deliveries):
        path = root / f"S{k}.csv"
        path.write_text("\n".join(["Date,Open,High,Low,Close,AdjClose,Volume", *body]) + "\n", newline="")
    from_files = files.read_bar_csv(spark, str(root), with_symbol=True)
    from_lines = files.parse_bar_lines(files.read_bar_files_as_lines(spark, str(root)))
    assert sorted(map(tuple, from_files.collect()), key=str) == sorted(map(tuple, from_lines.collect()), key=str)
