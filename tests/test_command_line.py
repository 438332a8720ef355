"""The command line runs the jobs end to end on files it is given."""

import uuid

from marketbars.__main__ import main
from marketbars.sources import files
from tests import fixtures


def test_load_and_report_from_the_command_line(spark, tmp_path):
    root = fixtures.write(tmp_path / "in", fixtures.CLEAN)
    csv = f"{root}/*/*/*.csv"
    prices, summaries = f"p_{uuid.uuid4().hex[:8]}", f"s_{uuid.uuid4().hex[:8]}"
    main(["load", "--csv", csv, "--merged", str(tmp_path / "merged"), "--prices", prices,
          "--prices-location", str(tmp_path / "prices"), "--symbols", "AAA", "BBB",
          "--table", summaries, "--location", str(tmp_path / "summaries")])
    main(["summary", "--prices", prices, "--symbols", "AAA", "--table", summaries,
          "--location", str(tmp_path / "summaries"), "--replace"])
    got = {tuple(r) for r in spark.table(summaries).collect()}
    assert got == fixtures.CLEAN_SUMMARY
    main(["report", "--csv", csv, "--out", str(tmp_path / "reports")])
    assert {tuple(r) for r in files.read_reports(spark, str(tmp_path / "reports")).collect()} == fixtures.CLEAN_SUMMARY


def test_validate_and_dedupe_from_the_command_line(spark, tmp_path):
    root = fixtures.write(tmp_path / "in", {**fixtures.DIRTY, **fixtures.CLEAN})
    main(["validate", "--csv", str(root), "--out", str(tmp_path / "merged"),
          "--quarantine", str(tmp_path / "quarantine")])
    assert files.read_parquet(spark, str(tmp_path / "merged")).count() == 6
    assert files.read_parquet(spark, str(tmp_path / "quarantine")).count() == 5
    prices = f"p_{uuid.uuid4().hex[:8]}"
    main(["load", "--csv", str(root), "--merged", str(tmp_path / "m2"), "--prices", prices,
          "--prices-location", str(tmp_path / "prices"), "--symbols", "DIRTY",
          "--table", f"s_{uuid.uuid4().hex[:8]}", "--location", str(tmp_path / "summaries")])
    assert spark.table(prices).count() == 11
    main(["dedupe", "--table", prices, "--location", str(tmp_path / "prices")])
    assert spark.table(prices).count() == 10


def test_summary_from_a_request_list(spark, tmp_path):
    root = fixtures.write(tmp_path / "in", fixtures.CLEAN)
    prices, summaries = f"p_{uuid.uuid4().hex[:8]}", f"s_{uuid.uuid4().hex[:8]}"
    main(["merge", "--csv", str(root), "--out", str(tmp_path / "merged")])
    main(["ingest", "--merged", str(tmp_path / "merged"), "--table", prices, "--location", str(tmp_path / "prices")])
    # Made-up requests: padded and lower-case entries must select nothing.
    spark.createDataFrame([("BBB",), (" AAA ",), ("aaa",), (None,)], "stockcode string").write.parquet(
        str(tmp_path / "requests"))
    main(["summary", "--prices", prices, "--requests", str(tmp_path / "requests"), "--table", summaries,
          "--location", str(tmp_path / "summaries")])
    assert {tuple(r) for r in spark.table(summaries).collect()} == {(2021, 10.100000381469727, "BBB")}


def test_feed_command_upserts_the_latest_bars(spark, tmp_path):
    import datetime as dt

    from marketbars.schemas import BAR_UPDATES

    at = dt.datetime(2024, 1, 2, 15, 0, tzinfo=dt.timezone.utc)
    # Made-up feed: a later update supersedes an earlier one; a repeated delivery changes nothing.
    first = [(1, "AAA", "2024-01-02", 1.0, 1.0, 1.0, 1.0, 1.0, 10, at)]
    later = [(2, "AAA", "2024-01-02", 2.0, 2.0, 2.0, 2.0, 2.0, 20, at + dt.timedelta(minutes=5)), first[0]]
    for k, rows in enumerate([first, later]):
        spark.createDataFrame(rows, BAR_UPDATES).coalesce(1).write.parquet(str(tmp_path / "feed" / f"drop-{k}"))
    prices = f"p_{uuid.uuid4().hex[:8]}"
    main(["feed", "--feed", str(tmp_path / "feed"), "--prices", prices, "--prices-location", str(tmp_path / "prices"),
          "--checkpoint", str(tmp_path / "ck"), "--max-files", "1"])
    assert [tuple(r) for r in spark.table(prices).collect()] == [("2024-01-02", 2.0, 2.0, 2.0, 2.0, 2.0, 20, "AAA")]
