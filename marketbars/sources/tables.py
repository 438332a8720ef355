"""Catalog tables partitioned by symbol: create, open, append, replace, upsert, read.

Tables are external (they live at a LOCATION the caller chooses), so their
files outlive the session; `open_table` registers a table again in a new
session and recovers its partitions.  The provider defaults to Parquet; any
file-based provider the session has on its classpath works the same way.

Writes cluster rows by symbol with a REBALANCE hint: adaptive execution then
splits a symbol that holds a large share of the rows over several tasks and
merges small ones, instead of funnelling each symbol through one task.
"""

from __future__ import annotations

import contextlib
import logging
from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from marketbars.schemas import PARTITION_COLUMN, ddl
from marketbars.operators.transforms import conform
from marketbars.session import remove_scratch, scratch_path, unique_name

log = logging.getLogger(__name__)

OVERWRITE_MODE_KEY = "spark.sql.sources.partitionOverwriteMode"
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
BALANCED_WRITE = {
    "spark.sql.adaptive.enabled": "true",  # streams turn it off for their batches; without it nothing is balanced
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "true",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
}

# Of a table's files, what one task holds when all of its rows are grouped.
TASK_BYTES = 8 << 20

# Providers whose partitions are folders that Spark's catalog must discover.
FILE_PROVIDERS = ("parquet", "orc", "csv", "json", "avro", "text")


# Beside a table's partitions while some of them are being replaced: where the new rows are
# staged.  Readers skip the name, as they do every name that starts with an underscore.
PENDING_REWRITE = "_pending_rewrite"

# Casts that keep every value.
EXACT_WIDENING = {("float", "double"), ("tinyint", "smallint"), ("tinyint", "int"), ("tinyint", "bigint"), ("smallint", "int"),
                  ("smallint", "bigint"), ("int", "bigint"), ("smallint", "double"), ("int", "double")}


class SchemaMismatch(ValueError):
    """A table's or a batch's columns differ from the ones a job expects."""


@contextlib.contextmanager
def dynamic_overwrite(spark: SparkSession, mode: str = "dynamic") -> Iterator[None]:
    """Within the block, an overwrite replaces only the partitions it writes (or, if "static", the whole table).

    The session key is what `insertInto` honours (a writer option is ignored
    there), so it is set for the block and restored afterwards.
    """
    with settings(spark, {OVERWRITE_MODE_KEY: mode}):
        yield


@contextlib.contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Within the block, the session has these settings."""
    before = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def all_cores_write(spark: SparkSession):
    """Within the block, even a few rows are dealt to as many tasks as there are cores.

    A partition costs a file however small it is, so the files of many symbols with few
    rows each take long in the one task that their bytes alone would call for.
    """
    return settings(spark, BALANCED_WRITE)


def _same_columns(a: T.StructType, b: T.StructType) -> bool:
    return [(f.name.lower(), f.dataType) for f in a.fields] == [(f.name.lower(), f.dataType) for f in b.fields]


def create_table(
    spark: SparkSession,
    name: str,
    schema: T.StructType,
    location: str,
    partition_by: str | Sequence[str] = PARTITION_COLUMN,
    provider: str = "parquet",
) -> None:
    """Create a table partitioned by `partition_by` (one column or several) unless it exists.

    Creating again keeps the rows.  An existing table whose columns (names,
    order or types) or partitioning differ raises `SchemaMismatch`, because
    writing to it would silently misplace or drop data.
    """
    list_in_few_tasks(spark)
    wanted = [partition_by] if isinstance(partition_by, str) else list(partition_by)
    if spark.catalog.tableExists(name):
        existing = spark.table(name).schema
        if not _same_columns(existing, schema):
            raise SchemaMismatch(f"table {name} has columns {existing.simpleString()}, expected {schema.simpleString()}")
        if (parts := partition_columns(spark, name)) != wanted:
            raise SchemaMismatch(f"table {name} is partitioned by {parts}, expected {wanted}")
        return
    location = location.replace("'", "\\'")
    parts = ", ".join(wanted)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({ddl(schema)}) USING {provider} "
        f"PARTITIONED BY ({parts}) LOCATION '{location}'"
    )
    if provider.lower() in FILE_PROVIDERS:
        recover_partitions(spark, name)


def list_in_few_tasks(spark: SparkSession) -> None:
    """From now on the session lists a table's folders in a few tasks for each core, unless it names another number.

    Spark's own choice is a task for each folder, which takes far longer to start than to run.
    """
    if spark.conf.get(LISTING_TASKS, None) is None:
        spark.conf.set(LISTING_TASKS, str(4 * max(8, spark.sparkContext.defaultParallelism)))


def recover_partitions(spark: SparkSession, name: str) -> None:
    """Register the partition folders found at the table's location (none if it is still empty)."""
    try:
        spark.catalog.recoverPartitions(name)
    except Exception as err:  # the location does not exist until the first write
        if "FileNotFoundException" not in str(err):
            raise


def open_table(
    spark: SparkSession, name: str, schema: T.StructType, location: str, provider: str = "parquet"
) -> DataFrame:
    """Register a table stored at `location` (e.g. in a new session) and read it by name."""
    create_table(spark, name, schema, location, provider=provider)
    if provider.lower() in FILE_PROVIDERS:
        recover_partitions(spark, name)
    return spark.table(name)


def partition_columns(spark: SparkSession, table: str) -> list[str]:
    """The partition columns of a catalog table, in order."""
    return [c.name for c in spark.catalog.listColumns(table) if c.isPartition]


def _prepare(rows: DataFrame, table: str) -> DataFrame:
    spark = rows.sparkSession
    target = spark.table(table).schema
    return conform(rows, target).hint("rebalance", *partition_columns(spark, table))


def append(rows: DataFrame, table: str) -> None:
    """Append rows, matched by column name; nothing is deduplicated.

    Types may only widen.  Any other type, a column the table lacks or an empty
    symbol raises an error, so that no value is lost or changed on the way.
    """
    finish_rewrite(rows.sparkSession, table)
    with all_cores_write(rows.sparkSession):
        _prepare(_checked(rows, table), table).write.insertInto(table, overwrite=False)


def _checked(rows: DataFrame, table: str) -> DataFrame:
    """`rows`, unless they do not fit the table exactly; an empty symbol fails the job that reads it."""
    target = {f.name.lower(): f.dataType.simpleString() for f in rows.sparkSession.table(table).schema.fields}
    for name, kind in rows.dtypes:
        into = target.get(name.lower())
        if into is None:
            raise SchemaMismatch(f"table {table} has no column {name}")
        if kind != into and (kind, into) not in EXACT_WIDENING and kind != "void":
            raise SchemaMismatch(f"column {name} is {kind}, which does not fit {table}'s {into} exactly")
    symbol = F.col(PARTITION_COLUMN)
    return rows.withColumn(PARTITION_COLUMN, F.when(symbol == "", F.raise_error(F.lit(f"an empty {PARTITION_COLUMN} cannot be stored"))).otherwise(symbol))


def replace_partitions(rows: DataFrame, table: str, deal: Callable[[DataFrame], DataFrame] | None = None) -> None:
    """Replace the partitions that `rows` holds; partitions it does not hold are untouched.

    `deal`, if given, decides which rows one task writes, in place of the usual balance.

    A stop half-way can leave a partition without its rows, so `rows` must be
    there to be written again.  Use `rewrite_partitions` for rows that come from
    the table itself.
    """
    spark = rows.sparkSession
    if not partition_columns(spark, table):
        raise SchemaMismatch(f"table {table} has no partitions; an overwrite would replace all of it")
    with dynamic_overwrite(spark), all_cores_write(spark):
        (conform(deal(rows), spark.table(table).schema) if deal else _prepare(rows, table)).write.insertInto(table, overwrite=True)


def replace_table(rows: DataFrame, table: str) -> None:
    """Replace all rows of a table; `rows` must not come from the table itself."""
    with dynamic_overwrite(rows.sparkSession, "static"), all_cores_write(rows.sparkSession):
        _prepare(rows, table).write.insertInto(table, overwrite=True)


def _about(spark: SparkSession, table: str) -> tuple[str, str]:
    """(location, provider) of a table."""
    about = {r[0]: r[1] for r in spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()}
    return about["Location"].rstrip("/"), about["Provider"].lower()


def _on_store(spark: SparkSession, name: str):
    """(file system, path) of a file or folder."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(name)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def _pending(spark: SparkSession, table: str):
    """(file system, path) of the table's record of an unfinished rewrite."""
    return _on_store(spark, f"{_about(spark, table)[0]}/{PENDING_REWRITE}")


def append_once(rows: DataFrame, table: str, batch: str) -> None:
    """Append rows to a file-based table under a batch name; a batch that is already there adds nothing.

    The rows are first written in full beside the table's partitions, then their files
    are moved in one by one.  After a stop, the same call moves only the files that are
    left, or writes the rows anew if they were not complete.  The emptied folder stays
    as the sign that the batch is in the table.  Only file names pass through the driver.
    """
    spark = rows.sparkSession
    finish_rewrite(spark, table)
    location, provider = _about(spark, table)
    if provider not in FILE_PROVIDERS:
        raise ValueError(f"table {table} is not made of files but of {provider}")
    place = f"{location}/_batch-{batch}"
    fs, folder = _on_store(spark, place)
    tries = [f.getPath().toString() for f in fs.listStatus(folder)] if fs.exists(folder) else []
    complete = next((t for t in tries if fs.exists(_on_store(spark, f"{t}/_SUCCESS")[1])), None)
    if complete is None:
        complete = unique_name(f"{place}/try")
        writer = _prepare(_checked(rows, table), table).write.format(provider).partitionBy(*partition_columns(spark, table))
        with all_cores_write(spark):
            writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true").save(complete)
    move_files(spark, complete, location)
    recover_partitions(spark, table)
    spark.catalog.refreshTable(table)


def move_files(spark: SparkSession, source: str, target: str) -> None:
    """Move every data file below `source` to the same place below `target`."""
    fs, root = _on_store(spark, source)
    top = len(fs.makeQualified(root).toString()) + 1
    found, names = fs.listFiles(root, True), []
    while found.hasNext():
        names.append(found.next().getPath())
    for path in names:
        if path.getName()[0] in "_.":
            continue
        into = _on_store(spark, f"{target}/{path.toString()[top:]}")[1]
        fs.mkdirs(into.getParent())
        if not fs.rename(path, into):
            raise OSError(f"could not move {path.toString()} to {into.toString()}")


def rewrite_partitions(rows: DataFrame, table: str, deal: Callable[[DataFrame], DataFrame] | None = None) -> None:
    """Replace the partitions that `rows` holds, so that a stop at any moment loses nothing.

    The rows are staged first and their place is recorded beside the table.  After
    a stop, the next write to the table finishes the replacement from there.
    """
    spark = rows.sparkSession
    with staged(rows) as (copy, where):
        fs, record = _pending(spark, table)
        out = fs.create(record, True)
        out.write(bytearray(f"{where}\n".encode()))
        out.close()
        replace_partitions(copy, table, *([deal] if deal else []))
        fs.delete(record, False)


def finish_rewrite(spark: SparkSession, table: str) -> None:
    """Complete a replacement of partitions that a stop interrupted, if there is one."""
    fs, record = _pending(spark, table)
    if not fs.exists(record):
        return
    stream = fs.open(record)
    where = bytes(stream.readAllBytes()).decode()
    stream.close()
    if where.endswith("\n"):  # else the stop came before any partition was touched
        log.warning("finishing an interrupted rewrite of %s from %s", table, where.strip())
        recover_partitions(spark, table)
        replace_partitions(spark.read.parquet(where.strip()), table)
    fs.delete(record, False)


def read_table(spark: SparkSession, table: str) -> DataFrame:
    """A table's rows, after completing a rewrite that a stop interrupted."""
    finish_rewrite(spark, table)
    return spark.table(table)


def clear_partitions(spark: SparkSession, table: str, values: Sequence[str]) -> None:
    """Empty the given partitions of a table (those with no replacement rows)."""
    schema = spark.table(table).schema
    empty = spark.createDataFrame([], schema).drop(PARTITION_COLUMN)
    view = f"_empty_{abs(hash(table))}"
    empty.createOrReplaceTempView(view)
    try:
        for value in values:
            literal = value.replace("\\", "\\\\").replace("'", "\\'")
            spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION ({PARTITION_COLUMN} = '{literal}') SELECT * FROM {view}")
    finally:
        spark.catalog.dropTempView(view)


def files_by_symbol(table: DataFrame) -> DataFrame:
    """(stockcode, files, bytes) of a file-based table, from what Spark knows of the files; no column is read."""
    files = table.select(PARTITION_COLUMN, "_metadata.file_path", "_metadata.file_size").distinct()
    return files.groupBy(PARTITION_COLUMN).agg(F.count("*").alias("files"), F.sum("file_size").alias("bytes"))


def compact(spark: SparkSession, table: str, target_bytes: int = 128 << 20) -> None:
    """Rewrite the symbols that lie in more files than their size needs, without changing any row.

    A symbol that fits into `target_bytes` ends in one file, a larger one in as few files of
    about that size as hold it.  Other symbols' files stay, so running it again changes
    nothing.  After a stop at any point the next write to the table, or this job, completes it.
    """
    finish_rewrite(spark, table)
    needed = F.ceil(F.col("bytes") / target_bytes).cast("int")
    with staged(files_by_symbol(spark.table(table)).withColumn("needed", needed).where("files > needed").select(PARTITION_COLUMN, "needed")) as (plan, _):
        total, most = plan.agg(F.sum("needed"), F.max("needed")).first()
        if not total:
            return
        tasks = max(most, min(total, int(spark.conf.get("spark.sql.shuffle.partitions"))))

        def deal(rows: DataFrame) -> DataFrame:
            values = [F.col(c) for c in rows.columns]
            part = F.pmod(F.xxhash64(*values), F.col("needed"))  # neighbouring tasks write a symbol's files
            to = F.pmod(F.xxhash64(PARTITION_COLUMN) + part, F.lit(tasks)).cast("int")
            return rows.join(plan, PARTITION_COLUMN).repartitionById(tasks, to).select(*values)

        rewrite_partitions(spark.table(table).join(plan, PARTITION_COLUMN, "left_semi"), table, deal)


def small_tasks(spark: SparkSession, table: str) -> dict[str, str]:
    """Settings under which tasks that group a table's rows need no more memory however large the table is."""
    fs, folder = _on_store(spark, _about(spark, table)[0])
    size = fs.getContentSummary(folder).getLength() if fs.exists(folder) else 0
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-size // TASK_BYTES))
    return {
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(parts),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(2 * TASK_BYTES),  # rows take more room in a shuffle than in files
    }


@contextlib.contextmanager
def staged(rows: DataFrame, under: dict[str, str] | None = None) -> Iterator[tuple[DataFrame, str]]:
    """Within the block, `rows` as a Parquet copy in the shared checkpoint folder, and the copy's path.

    The copy cuts the lineage: needed before overwriting a table the rows
    were read from, and a retried task reads the same rows again instead of
    recomputing them from changed inputs (or re-running an expensive
    micro-batch).  Parquet keeps the copy columnar and compressed.  The copy
    is removed when the block succeeds.  When it fails - e.g. a partition
    replacement stopped half-way - the copy may be the only complete copy of
    the rows being rewritten, so it is kept and its location logged.
    `under` holds session settings for making the copy.
    """
    spark = rows.sparkSession
    path = scratch_path(spark, "stage")
    with settings(spark, under or {}):
        rows.write.parquet(path)
    try:
        yield spark.read.schema(rows.schema).parquet(path), path
    except BaseException:
        log.warning("step failed; its staged rows are kept at %s", path)
        raise
    remove_scratch(spark, path)


def upsert(
    batch: DataFrame, table: str, key: Sequence[str] = ("stockcode", "date"), batch_is_staged: bool = False
) -> None:
    """Merge a batch by key: its distinct rows replace the table's rows with the same key.

    Rows whose key is absent from the batch stay as they are, repeats
    included; a null in the key matches null.  A key must determine the
    partition a row lives in.  Only the partitions the batch touches are read
    and rewritten, so rerunning the same batch changes nothing.  The batch is
    evaluated once (it may be an expensive micro-batch): it is staged first
    unless the caller already holds it staged (`batch_is_staged`).
    """
    finish_rewrite(batch.sparkSession, table)
    current = batch.sparkSession.table(table)
    rows = conform(batch, current.schema).distinct()
    if batch_is_staged:
        _merge_into(rows, table, key)
    else:
        with staged(rows) as (incoming, _):
            _merge_into(incoming, table, key)


def _merge_into(incoming: DataFrame, table: str, key: Sequence[str]) -> None:
    spark = incoming.sparkSession
    kept = unreplaced_rows(spark.table(table), incoming, key, partition_columns(spark, table))
    rewrite_partitions(kept.unionByName(incoming), table)


def unreplaced_rows(current: DataFrame, incoming: DataFrame, key: Sequence[str], parts: Sequence[str]) -> DataFrame:
    """Rows of the partitions `incoming` touches whose key `incoming` does not hold.

    The key matches null to null.
    """
    kept = touched_partitions(current, incoming, parts)
    keys = incoming.select(*key).distinct()
    return kept.join(keys, [kept[k].eqNullSafe(keys[k]) for k in key], "left_anti")


def touched_partitions(current: DataFrame, incoming: DataFrame, parts: Sequence[str]) -> DataFrame:
    """Rows of the partitions that `incoming` has rows for; all rows if there are no partition columns.

    A symbol or a group of symbols, which is never null, is joined by equality so that
    dynamic partition pruning reads only the touched partitions; other columns match null
    to null.  Partition values are sent to every task, so the table's rows stay where
    they are: there are no more of them than folders, which Spark's driver lists anyway.
    """
    if not parts:
        return current
    touched, never_null = incoming.select(*parts), [p for p in parts if p in (PARTITION_COLUMN, "symbol_group")][:1]
    for p in never_null:
        touched = touched.where(F.length(p) >= 0)  # true for every value; Spark prunes only where there is a comparison
    touched = touched.distinct()
    cond = [current[p] == touched[p] if p in never_null else current[p].eqNullSafe(touched[p]) for p in parts]
    return current.join(F.broadcast(touched), cond, "left_semi")
