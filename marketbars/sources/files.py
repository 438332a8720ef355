"""File sources and sinks: delivered CSV bars, merged Parquet, per-symbol CSV reports."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F, types as T

from marketbars.functions.symbols import decoded_path, symbol_of_file, symbol_of_path
from marketbars.schemas import RAW_BARS, SUMMARY, ddl
from marketbars.sources.tables import all_cores_write, dynamic_overwrite

# A folder of deliveries is read to any depth (e.g. inbox/<drop date>/<SYMBOL>.csv),
# taking only '.csv' files and never turning folder names into columns.
DELIVERED_FILES = {"recursiveFileLookup": "true", "pathGlobFilter": "*.csv"}


# Every field is read as text first, because Spark's own number parsing also takes
# 'NaN', 'Infinity', '1.5f' and hexadecimal forms.
TEXT_BARS = T.StructType([T.StructField(f.name, T.StringType()) for f in RAW_BARS.fields])
DECIMAL_NUMBER = r"^\s*[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?\s*$"
WHOLE_NUMBER = r"^[+-]?\d+$"


def typed_fields(prefix: str = "") -> list[Column]:
    """The bar columns from their text: fields that are not numbers, or out of range, become null."""

    def typed(field: T.StructField) -> Column:
        text = F.col(prefix + field.name)
        if isinstance(field.dataType, T.StringType):
            return text.alias(field.name)
        if isinstance(field.dataType, T.IntegerType):
            return F.when(text.rlike(WHOLE_NUMBER), text.try_cast("int")).alias(field.name)
        number = F.when(text.rlike(DECIMAL_NUMBER), F.trim(text).try_cast(field.dataType))
        return F.when(F.abs(number) < float("inf"), number).alias(field.name)

    return [typed(f) for f in RAW_BARS.fields]


def bars_below_headers(lines: DataFrame, *more: Column) -> DataFrame:
    """The bars of text files that are read or streamed by lines, with `more` columns; line 1 of each file is its header.

    Spark's CSV reader takes the first line that is not blank for the header, which
    loses a bar where line 1 is empty.  Tasks read a file's lines in order, so the first
    line of a file is the one at which the file changes.
    """
    begins = F.when(F.col("_metadata.file_block_start") == 0, F.xxhash64("_metadata.file_path")).alias("_file")
    rows = lines.select(begins, F.col("value").alias("line"), *more)

    def below(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = 0
        for batch in batches:
            if batch.num_rows:
                file = pc.fill_null(batch.column(0), 0).to_numpy()
                first = (file != np.append(before, file[:-1])) & (file != 0)
                before = file[-1]
                yield batch.filter(pa.array(~first))

    return _parsed(rows.mapInArrow(below, rows.schema), *rows.columns[2:])


def _parsed(lines: DataFrame, *more: str | Column) -> DataFrame:
    """The typed bars of CSV lines; a carriage return at the end does not count, and an empty line gives no row."""
    text = F.regexp_replace("line", r"\r$", "")
    bars = lines.where(text != "").select(F.from_csv(text, F.lit(ddl(TEXT_BARS)), {"mode": "PERMISSIVE"}).alias("_bar"), *more)
    return bars.select(*typed_fields("_bar."), *bars.columns[1:])


def read_bar_csv(spark: SparkSession, paths: str | Sequence[str], with_symbol: bool = False, symbols: DataFrame | None = None) -> DataFrame:
    """Read delivered bar files into the seven typed columns, never inferring a schema.

    Fields are bound by position: date as text, five FLOAT prices, an INT
    volume.  Missing, empty, non-numeric or out-of-range fields are null;
    extra fields are ignored; empty lines give no row; CR LF endings are fine.
    `paths` are files, globs or folders (read to any depth, '.csv' files only).
    With `with_symbol`, each row also gets `stockcode`, its file's base name
    without the final '.csv' - one scan for any number of files and symbols.
    `symbols` (file, stockcode), one row a full file path, overrides that name;
    files it lacks keep theirs.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    lines = spark.read.options(**DELIVERED_FILES, lineSep="\n").text(paths)
    symbol = symbol_of_file(F.col("_metadata.file_name")).alias("stockcode")
    if symbols is None:
        return bars_below_headers(lines, *([symbol] if with_symbol else []))
    named = symbols.select(_without_scheme(F.col("file")).alias("_file"), F.col("stockcode").alias("_named"))
    bars = bars_below_headers(lines, symbol, _without_scheme(decoded_path("_metadata.file_path")).alias("_of"))
    return bars.join(named, F.col("_of") == F.col("_file"), "left").select(
        *RAW_BARS.fieldNames(), F.coalesce("_named", "stockcode").alias("stockcode")
    )


def _without_scheme(path: Column) -> Column:
    """A local file's path in one spelling, whether given as '/a', 'file:/a' or 'file:///a'; others stay."""
    return F.regexp_replace(path, "^file:/+", "/")


def read_bar_files_as_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Delivered files as (file_name, line_no, line) rows, for line-level checks.

    Lines end with LF; a trailing CR stays on its line.  A large file is read in
    several splits: each numbers its own lines, and the line counts of the splits
    before it in the file are added.  An empty last line gives no row.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    lines = spark.read.options(**DELIVERED_FILES, lineSep="\n").text(paths).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("id"), F.col("value").alias("line"),
    )
    splits = lines.groupBy("file", "split").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    starts = splits.select("file", "split", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first") + 1).alias("shift"))
    return lines.join(starts, ["file", "split"]).select(
        decoded_path("file").alias("file_name"), (F.col("id") + F.col("shift")).cast("int").alias("line_no"), "line"
    )


def parse_bar_lines(lines: DataFrame) -> DataFrame:
    """Parse (file_name, line_no, line) rows with the CSV reader's rules; adds `stockcode`.

    Same result as `read_bar_csv(..., with_symbol=True)` on the files the
    lines came from: header and empty lines give no row, fields bind by
    position, bad fields are null.
    """
    return _parsed(lines.where("line_no != 1"), symbol_of_path("file_name").alias("stockcode"))


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet dataset with the types stored in its files."""
    return spark.read.parquet(path)


def write_parquet_overwrite(rows: DataFrame, path: str) -> None:
    """Write rows as Parquet, replacing whatever the folder held; reruns give the same content."""
    rows.write.mode("overwrite").parquet(path)


REPORT_PARTITION = "symbol"


def write_reports(summary: DataFrame, root: str, partitions: int | None = None) -> None:
    """Write summary rows as one headered CSV folder per symbol, rows by ascending year.

    Folders are `<root>/symbol=<escaped symbol>/`, and `stockcode` stays inside
    the files.  Only the written symbols' folders are replaced (dynamic
    partition overwrite), so reports of other symbols survive.  A summary has
    one row per symbol and year, so hashing by symbol puts each report in one
    task and one file, sorted within it.
    """
    rows = report_rows(summary, partitions)
    with dynamic_overwrite(summary.sparkSession), all_cores_write(summary.sparkSession):
        (
            rows.write.mode("overwrite")
            .option("header", "true")
            # Keep symbols and values exactly; the CSV writer trims spaces by default.
            .option("ignoreLeadingWhiteSpace", "false")
            .option("ignoreTrailingWhiteSpace", "false")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(REPORT_PARTITION)
            .csv(root)
        )


def report_rows(summary: DataFrame, partitions: int | None = None) -> DataFrame:
    """Summary rows laid out for the report sink: hashed by symbol, sorted by year within each task.

    No global sort: each symbol's few rows meet in one task and are ordered there.
    """
    rows = summary.select("year", "average_adj_close_price", "stockcode").withColumn(
        REPORT_PARTITION, F.col("stockcode")
    )
    rows = rows.repartition(partitions, REPORT_PARTITION) if partitions else rows.repartition(REPORT_PARTITION)
    return rows.sortWithinPartitions(REPORT_PARTITION, F.col("year").asc_nulls_first())


def read_reports(spark: SparkSession, root: str) -> DataFrame:
    """Read every report under `root` back with the summary types."""
    schema = T.StructType(SUMMARY.fields + [T.StructField(REPORT_PARTITION, T.StringType())])
    return (
        spark.read.schema(schema)
        .option("header", "true")
        .option("mode", "PERMISSIVE")
        .csv(root)
        .select(*SUMMARY.fieldNames())
    )
