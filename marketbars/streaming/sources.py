"""Streaming readers for the feed, bar datasets and landing folders."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from marketbars.functions.symbols import symbol_of_file
from marketbars.schemas import BAR_UPDATES, TAGGED_BARS
from marketbars.sources.files import DELIVERED_FILES, bars_below_headers

_GLOB_CHARS = set("{}[]*?\\")


def stream_path(path: str) -> str:
    """A path the file stream source accepts for a folder or for one file.

    The last component is wrapped in a one-element glob ('{name}'), which
    matches the same folder or file; a plain path to a single file is
    otherwise refused as a stream base path.
    """
    authority = re.match(r"^[A-Za-z][\w+.-]*://[^/]*", path)
    start = authority.end() if authority else 0
    head, _, tail = path.rstrip("/").rpartition("/")
    if not tail or len(head) < start or _GLOB_CHARS & set(tail):
        return path
    return f"{head}/{{{tail}}}"


def _files(spark: SparkSession, fmt: str, schema: T.StructType, path: str, max_files: int | None) -> DataFrame:
    # Files may land in sub-folders (e.g. one per day); all of them are read,
    # and folder names are never turned into columns.
    reader = spark.readStream.schema(schema).format(fmt).option("recursiveFileLookup", "true")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.load(stream_path(path))


def feed_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The bar-update feed as a stream of Parquet files landing anywhere below `path`."""
    return _files(spark, "parquet", BAR_UPDATES, path, max_files_per_trigger)


def bars_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Tagged bars (the merged-dataset shape) appended as Parquet files anywhere below `path`."""
    return _files(spark, "parquet", TAGGED_BARS, path, max_files_per_trigger)


def landing_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Delivered per-symbol CSV files arriving anywhere below `folder`, tagged with their symbol.

    Only '.csv' files are taken, so files still being written under another name wait.
    The seven-column schema is fixed and bound by position; each file is
    taken once, and the files already taken are recorded in the query's
    checkpoint.
    """
    reader = spark.readStream.options(**DELIVERED_FILES, lineSep="\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return bars_below_headers(reader.text(folder), symbol_of_file(F.col("_metadata.file_name")).alias("stockcode"))
