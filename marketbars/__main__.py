"""Command line for the jobs, for `spark-submit` or `python -m marketbars`.

    python -m marketbars merge   --csv 'inbox/*/*.csv' --out merged
    python -m marketbars ingest  --merged merged --table market.prices --location tables/prices
    python -m marketbars summary --prices market.prices --symbols AMZN GOOG TSLA \\
                                 --table market.summaries --location tables/summaries [--replace]
    python -m marketbars report  --csv 'inbox/*/*.csv' --out reports
    python -m marketbars validate --csv inbox/ --out merged --quarantine quarantine
    python -m marketbars dedupe  --table market.prices --location tables/prices
    python -m marketbars load    --csv 'inbox/*/*.csv' --merged merged --prices market.prices \\
                                 --prices-location tables/prices --symbols AMZN \\
                                 --table market.summaries --location tables/summaries
    python -m marketbars feed    --feed feed/ --prices market.prices --prices-location tables/prices \\
                                 --checkpoint checkpoints/feed

Tables given with --location are registered in the session's catalog first,
so each run can start from a fresh session.  Symbols may also come from a
Parquet request list (`--requests`), matched exactly.
"""

from __future__ import annotations

import argparse
import logging
import time

from pyspark.sql import SparkSession

from marketbars.plans import jobs
from marketbars.schemas import PRICE_TABLE, SUMMARY
from marketbars.session import apply_recommended
from marketbars.sources import files, tables
from marketbars.streaming import jobs as streams, sources

log = logging.getLogger("marketbars")


def _symbols(spark: SparkSession, args: argparse.Namespace):
    if getattr(args, "requests", None):
        return spark.read.parquet(args.requests)
    return args.symbols or None


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="marketbars", description="Daily stock-bar ETL jobs on Spark.")
    sub = p.add_subparsers(dest="command", required=True)

    merge = sub.add_parser("merge", help="delivered CSV files -> one Parquet dataset")
    merge.add_argument("--csv", nargs="+", required=True)
    merge.add_argument("--out", required=True)

    ingest = sub.add_parser("ingest", help="merged Parquet -> price table (append)")
    ingest.add_argument("--merged", required=True)
    ingest.add_argument("--table", required=True)
    ingest.add_argument("--location", required=True)

    for name, helptext in (("summary", "yearly means -> summary table"), ("load", "merge, ingest and summary")):
        s = sub.add_parser(name, help=helptext)
        s.add_argument("--symbols", nargs="*")
        s.add_argument("--requests", help="Parquet request list with a stockcode column")
        s.add_argument("--table", required=True)
        s.add_argument("--location", required=True)
        s.add_argument("--prices", required=True)
        if name == "summary":
            s.add_argument("--prices-location", help="location of the price table, to register it")
            s.add_argument("--replace", action="store_true", help="replace the symbols' partitions (rerun-safe)")
        else:
            s.add_argument("--prices-location", required=True)
            s.add_argument("--csv", nargs="+", required=True)
            s.add_argument("--merged", required=True)

    validate = sub.add_parser("validate", help="delivered CSV files -> quarantine of bad lines + merged good bars")
    validate.add_argument("--csv", nargs="+", required=True)
    validate.add_argument("--out", required=True)
    validate.add_argument("--quarantine", required=True)

    dedupe = sub.add_parser("dedupe", help="remove repeated rows from a table, in place")
    dedupe.add_argument("--table", required=True)
    dedupe.add_argument("--location", required=True)
    dedupe.add_argument("--summary", action="store_true", help="the table holds yearly summaries")

    report = sub.add_parser("report", help="delivered CSV files -> per-symbol CSV reports")
    report.add_argument("--csv", nargs="+", required=True)
    report.add_argument("--out", required=True)

    feed = sub.add_parser("feed", help="stream the bar-update feed into the price table")
    feed.add_argument("--feed", required=True)
    feed.add_argument("--prices", required=True)
    feed.add_argument("--prices-location", required=True)
    feed.add_argument("--checkpoint", required=True)
    feed.add_argument("--every", help="processing-time trigger, e.g. '1 minute'; default: catch up and stop")
    feed.add_argument("--max-files", type=int, help="at most this many new feed files per micro-batch")
    return p


def main(argv: list[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    if not log.handlers:
        handler = logging.StreamHandler()
        handler.setFormatter(logging.Formatter("%(asctime)s %(name)s %(message)s"))
        log.addHandler(handler)
        log.setLevel(logging.INFO)
    spark = SparkSession.builder.appName(f"marketbars-{args.command}").getOrCreate()
    for key, value in apply_recommended(spark).items():
        log.info("using %s=%s", key, value)
    start = time.perf_counter()
    if args.command == "merge":
        jobs.merge_job(spark, args.csv, args.out)
    elif args.command == "ingest":
        jobs.ingest_job(spark, args.merged, args.table, args.location)
    elif args.command == "summary":
        if args.prices_location:
            tables.open_table(spark, args.prices, PRICE_TABLE, args.prices_location)
        tables.open_table(spark, args.table, SUMMARY, args.location)
        step = jobs.summary_refresh if args.replace else jobs.summary_job
        step(spark, args.prices, _symbols(spark, args), args.table, args.location)
    elif args.command == "load":
        tables.open_table(spark, args.table, SUMMARY, args.location)
        jobs.end_to_end_job(
            spark, args.csv, args.merged, args.prices, args.prices_location,
            _symbols(spark, args), args.table, args.location,
        )
    elif args.command == "validate":
        jobs.validated_merge_job(spark, files.read_bar_files_as_lines(spark, args.csv), args.out, args.quarantine)
    elif args.command == "dedupe":
        tables.open_table(spark, args.table, SUMMARY if args.summary else PRICE_TABLE, args.location)
        jobs.dedupe_table(spark, args.table)
    elif args.command == "report":
        jobs.csv_report_job(spark, args.csv, args.out)
    elif args.command == "feed":
        tables.open_table(spark, args.prices, PRICE_TABLE, args.prices_location)
        updates = sources.feed_stream(spark, args.feed, args.max_files)
        query = streams.feed_to_prices(updates, args.prices, args.checkpoint, processing_time=args.every)
        query.awaitTermination()
    log.info("%s finished in %.2f s", args.command, time.perf_counter() - start)


if __name__ == "__main__":
    main()
