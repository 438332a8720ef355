"""Reading delivered CSV files: fixed schema, permissive fields, symbols from file names."""

from pyspark.sql import functions as F

from marketbars.operators.aggregates import yearly_avg_price
from marketbars.sources import files
from tests import fixtures


def summary_set(df):
    return {tuple(r) for r in df.collect()}


def test_clean_files_give_expected_means(spark, tmp_path):
    root = fixtures.write(tmp_path, fixtures.CLEAN)
    bars = files.read_bar_csv(spark, f"{root}/*/*/*.csv", with_symbol=True)
    assert bars.count() == 4
    assert summary_set(yearly_avg_price(bars)) == fixtures.CLEAN_SUMMARY


def test_schema_is_fixed_and_positional(spark, tmp_path):
    root = fixtures.write(tmp_path, fixtures.CLEAN)
    bars = files.read_bar_csv(spark, f"{root}/*/*/*.csv")
    assert bars.schema.simpleString() == (
        "struct<date:string,open:float,high:float,low:float,close:float,adjclose:float,volume:int>"
    )


def test_dirty_file_keeps_every_data_row(spark, tmp_path):
    root = fixtures.write(tmp_path, fixtures.DIRTY)
    bars = files.read_bar_csv(spark, f"{root}/*/*/*.csv", with_symbol=True)
    rows = bars.orderBy("date", "adjclose").collect()
    assert len(rows) == 7
    overflow = [r for r in rows if r.date == "2021-01-06"][0]
    assert overflow.volume is None and overflow.adjclose == 10.0
    short = [r for r in rows if r.date == "2022-01-03"][0]
    assert short.open == 1.0 and short.low is None and short.adjclose is None
    extra = [r for r in rows if r.date == "2023-01-02"][0]
    assert extra.volume == 10 and extra.adjclose == 2.5
    assert summary_set(yearly_avg_price(bars)) == fixtures.DIRTY_SUMMARY


def test_symbols_keep_their_text(spark, tmp_path):
    root = fixtures.write(tmp_path, fixtures.AWKWARD)
    bars = files.read_bar_csv(spark, f"{root}/*/*/*.csv", with_symbol=True)
    assert {r.stockcode for r in bars.collect()} == {"B.B", "0700", "^X=Y", "A+B C"}


def test_lines_parse_like_files(spark, tmp_path):
    root = fixtures.write(tmp_path, {**fixtures.DIRTY, **fixtures.CLEAN})
    lines = files.read_bar_files_as_lines(spark, f"{root}/*/*/*.csv")
    from_lines = files.parse_bar_lines(lines)
    from_files = files.read_bar_csv(spark, f"{root}/*/*/*.csv", with_symbol=True)
    assert sorted(map(tuple, from_lines.collect()), key=str) == sorted(map(tuple, from_files.collect()), key=str)
    assert lines.where(F.col("line_no") == 1).count() == 4


def test_only_line_one_is_the_header(spark, tmp_path):
    from marketbars.streaming import sources

    # made-up files: an empty line 1, a line of blanks, only a header, nothing at all
    texts = {"A.csv": "\n2020-01-02,1,1,1,1,1,1\n", "B.csv": "Date\n  \n\n2020-01-03,2,2,2,2,2,2", "C.csv": "Date,Open\n", "D.csv": "", "E.csv": "\r\n2020-01-04,3,3,3,3,3,3\r\n"}
    for name, text in texts.items():
        (tmp_path / name).write_bytes(text.encode())
    want = [("A", "2020-01-02", 1), ("B", "2020-01-03", 2), ("B", None, None), ("E", "2020-01-04", 3)]
    from_files = files.read_bar_csv(spark, str(tmp_path), with_symbol=True)
    from_lines = files.parse_bar_lines(files.read_bar_files_as_lines(spark, str(tmp_path)))
    landed = sources.landing_stream(spark, str(tmp_path)).writeStream.format("memory").queryName("landed").trigger(availableNow=True).start()
    landed.awaitTermination()
    for bars in (from_files, from_lines, spark.table("landed")):
        got = [(r.stockcode, (r.date or "").strip() or None, r.volume) for r in bars.collect()]
        assert sorted(got, key=str) == sorted(want, key=str)


def test_validation_quarantines_with_first_reason(spark, tmp_path):
    from marketbars.operators.quality import validate_lines

    # Made-up delivered lines, one per reason plus good ones.
    lines = spark.createDataFrame(
        [
            ("inbox/d/ABC.A.csv", 1, "Date,Open,High,Low,Close,AdjClose,Volume"),
            ("inbox/d/ABC.A.csv", 2, "2020-01-02,1,2,3,4,5,6\r"),
            ("inbox/d/ABC.A.csv", 3, "2020-01-02,1,2,3,4,5,6,7"),
            ("inbox/d/ABC.A.csv", 4, "2020-02-30,1,2,3,4,5,6"),
            ("inbox/d/ABC.A.csv", 5, "2020-01-03,1,,3,4,5,6"),
            ("inbox/d/ABC.A.csv", 6, "2020-01-03,1,2,3,4,null,6"),
            ("inbox/d/ABC.A.csv", 7, "2020-01-03,1,2,3,4,5,3000000000"),
            ("inbox/d/ABC.A.csv", 8, "2020-01-03,1,2,3,4,5,"),
            ("inbox/d/ABC.A.csv", 9, ""),
            ("inbox/d/ABC.A.csv", 10, "n/a,x,2,3"),
            ("inbox/d/ABC.A.csv", 11, "2020-01-03,-1.5,.5,3.,4,5,-7"),
        ],
        "file_name string, line_no int, line string",
    )
    good, bad = validate_lines(lines)
    assert sorted(r.line_no for r in good.collect()) == [2, 11]
    got = {r.line_no: (r.stockcode, r.reason) for r in bad.collect()}
    assert got == {
        3: ("ABC.A", "field_count"), 4: ("ABC.A", "bad_date"), 5: ("ABC.A", "bad_price"),
        6: ("ABC.A", "bad_price"), 7: ("ABC.A", "bad_volume"), 8: ("ABC.A", "bad_volume"),
        10: ("ABC.A", "field_count"),
    }


def test_validated_merge_keeps_good_lines_and_quarantines_bad(spark, tmp_path):
    from marketbars.plans.jobs import validated_merge_job

    root = fixtures.write(tmp_path / "in", {**fixtures.DIRTY, **fixtures.CLEAN})
    lines = files.read_bar_files_as_lines(spark, f"{root}/*/*/*.csv")
    merged, quarantine = str(tmp_path / "merged"), str(tmp_path / "quarantine")
    validated_merge_job(spark, lines, merged, quarantine)
    good = files.read_parquet(spark, merged)
    bad = files.read_parquet(spark, quarantine)
    # DIRTY holds 7 non-empty data lines: 2 good, 5 bad; CLEAN holds 4 good lines.
    assert good.count() == 6 and bad.count() == 5
    assert {r.reason for r in bad.collect()} == {"bad_price", "bad_volume", "bad_date", "field_count"}
    assert {r.stockcode for r in bad.collect()} == {"DIRTY"}
    assert good.where("volume IS NULL OR adjclose IS NULL").count() == 0


def test_a_folder_is_read_to_any_depth(spark, tmp_path):
    fixtures.write(tmp_path, fixtures.CLEAN, subdir="inbox/2024-01-02")
    fixtures.write(tmp_path, fixtures.AWKWARD, subdir="inbox/late/2024-01-05/retry")
    (tmp_path / "inbox" / "notes.txt").write_text("not a delivery\n")
    bars = files.read_bar_csv(spark, str(tmp_path / "inbox"), with_symbol=True)
    assert bars.count() == 8
    assert {r.stockcode for r in bars.collect()} == {"AAA", "BBB", "B.B", "0700", "^X=Y", "A+B C"}
    lines = files.read_bar_files_as_lines(spark, str(tmp_path / "inbox"))
    assert lines.select("file_name").distinct().count() == 7


def test_one_symbol_from_one_untagged_file(spark, tmp_path):
    from marketbars.operators.aggregates import yearly_avg_price
    from marketbars.operators.transforms import tag_symbol

    root = fixtures.write(tmp_path, {"AAA.csv": fixtures.CLEAN["AAA.csv"]})
    got = yearly_avg_price(tag_symbol(files.read_bar_csv(spark, root), "AAA"))
    assert got.columns == ["year", "average_adj_close_price", "stockcode"]
    assert [tuple(r) for r in got.collect()] == [(2021, 15.0, "AAA"), (2022, 30.5, "AAA")]
